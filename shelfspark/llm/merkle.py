"""A Merkle manifest of a dataset, and proofs that single records belong to it.

Records are grouped into trees (say, one a language) and ordered in each. Eight
neighbouring nodes have one parent, and the roots of all trees are the leaves of
a last tree. Its root digest stands for the whole dataset.

A tree is cut into aligned blocks of up to 512 leaves. The nodes of a block are
stored in van Emde Boas order: the upper half of the levels first, then each
subtree below it, all halved again in the same way. A node's place follows from
its level and number, so building a block and reading the siblings on a path use
the same address arithmetic. The roots of the blocks are the leaves of the next
round of blocks, until each tree is a single block.

A manifest is a table with a row for each block: part ("records" or "trees"),
round, tree, block, digest (of the block's root), leaves and nodes (the digests in
hexadecimal text, in the order above). It can be written and used again later.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.llm.common import rank_in_buckets, stored

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK_LEAVES = FANOUT**BLOCK_LEVELS
PATH = "array<struct<before:string,after:string>>"


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the columns in hexadecimal: each as its length in bytes, ":" and
    its text, or "-" if it is null, so that no two records give the same input."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _nodes_in(levels: int) -> int:
    return (FANOUT**levels - 1) // (FANOUT - 1)


@cache
def addresses(levels: int, depth: int) -> np.ndarray:
    """The places of all nodes `depth` levels below the root, left to right, in a
    complete tree of `levels` levels in van Emde Boas order."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth)
    subtrees = _nodes_in(upper) + np.arange(FANOUT**upper) * _nodes_in(levels - upper)
    return (subtrees[:, None] + addresses(levels - upper, depth - upper)).ravel()


def _levels(block: int, leaves: int) -> int:
    """Levels of a block. Only a tree's first block can be the whole tree, and then
    it ends at its first single node; all others grow to full height."""
    if block:
        return BLOCK_LEVELS + 1
    return next(h for h in range(BLOCK_LEVELS + 1) if FANOUT**h >= leaves) + 1


def _digest(text: bytes) -> bytes:
    return hashlib.sha256(text).hexdigest().encode()


def _grow(key: tuple, rows: pa.Table) -> pa.Table:
    """One block from its leaves."""
    tree, block = (k.as_py() for k in key)
    row = rows.sort_by("position").column("digest").to_numpy().astype("S64")
    leaves, levels = len(row), _levels(block, len(row))
    nodes = np.zeros(_nodes_in(levels), "S64")
    for depth in reversed(range(levels)):
        nodes[addresses(levels, depth)[: len(row)]] = row
        if depth:
            row = np.array([_digest(row[i : i + FANOUT].tobytes()) for i in range(0, len(row), FANOUT)], "S64")
    return pa.table({"tree": [tree], "block": [block], "digest": [row[0].decode()], "leaves": [leaves], "nodes": [nodes.tobytes()]})


def _siblings(block: int, leaves: int, nodes: bytes) -> list[list[tuple[bytes, bytes]]]:
    """For each leaf of a block, the digests before and after the path's node in
    its run, from the leaf upwards."""
    levels, stored_nodes = _levels(block, leaves), np.frombuffer(nodes, "S64")
    paths: list[list[tuple[bytes, bytes]]] = [[] for _ in range(leaves)]
    count = leaves
    for up in range(levels - 1):
        row = stored_nodes[addresses(levels, levels - 1 - up)[:count]].tobytes()
        sides = []
        for node in range(count):
            first = node // FANOUT * FANOUT
            sides.append((row[64 * first : 64 * node], row[64 * (node + 1) : 64 * (first + FANOUT)]))
        for leaf, path in enumerate(paths):
            path.append(sides[leaf // FANOUT**up])
        count = -(-count // FANOUT)
    return paths


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The paths of a block's leaves: those inside the block, then the block's own."""
    for batch in batches:
        for row in batch.to_pylist():
            paths = [[{"before": b.decode(), "after": a.decode()} for b, a in p] + row["path"]
                     for p in _siblings(row["block"], row["leaves"], row["nodes"])]
            first = row["block"] * BLOCK_LEAVES
            yield pa.RecordBatch.from_pylist(
                [{"tree": row["tree"], "block": first + i, "path": p, "tree_digest": row["tree_digest"]} for i, p in enumerate(paths)],
                pa.schema([("tree", pa.string()), ("block", pa.int64()),
                           ("path", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))), ("tree_digest", pa.string())]))


def _fold(key: tuple, records: pa.Table, blocks: pa.Table) -> pa.Table:
    """The records of one block with their proofs and the roots they lead to."""
    records = records.drop_columns("_block")
    proofs, roots, digests = [], [], []
    for block in blocks.to_pylist():
        paths = _siblings(block["block"], block["leaves"], block["nodes"])
        above = [(s["before"].encode(), s["after"].encode()) for s in block["path"]]
        digests = [block["tree_digest"]] * records.num_rows
        for position, digest in zip(records.column("position").to_pylist(), records.column("presented").to_pylist()):
            path = paths[position % BLOCK_LEAVES] + above
            proofs.append(hashlib.sha256(b"".join(b + a for b, a in path)).hexdigest())
            roots.append(reduce(lambda node, side: _digest(side[0] + node + side[1]), path, digest.encode()).decode())
    records = records.slice(0, len(proofs))
    for name, values in (("tree_digest", digests), ("proof_sha256", proofs), ("folded_root", roots)):
        records = records.append_column(name, pa.array(values, pa.string()))
    return records


def with_positions(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `position`, from 0 in each `tree`, by `order`. Equal rows may take each
    other's places. Rows are sorted in ranges, so a tree of any size is shared
    between tasks."""
    ranges = stored(stored(rows).repartitionByRange("tree", *order).withColumn("_range", F.spark_partition_id()))
    return stored(rank_in_buckets(ranges, ["tree"], "_range", order, "position").drop("_range"))


def _blocks(leaves: DataFrame, part: str) -> tuple[list[DataFrame], DataFrame]:
    """All rounds of blocks over leaves (tree, position, digest), and the trees' roots."""
    rounds: list[DataFrame] = []
    while True:
        keyed = leaves.select("tree", "position", "digest", F.expr(f"position div {BLOCK_LEAVES}").alias("block"))
        grown = keyed.groupBy("tree", "block").applyInArrow(_grow, "tree string, block long, digest string, leaves long, nodes binary")
        blocks = stored(grown)
        rounds.append(blocks.select(F.lit(part).alias("part"), F.lit(len(rounds)).alias("round"), "*"))
        leaves = blocks.select("tree", F.col("block").alias("position"), "digest")
        if blocks.where("block > 0").isEmpty():
            return rounds, leaves


def build_manifest(records: DataFrame) -> DataFrame:
    """The manifest of records (tree, position, digest); see the module's text.

    Positions run from 0 in each tree, as `with_positions` gives them. A tree of one
    record has that record's digest as its root. No records give no rows.
    """
    rounds, roots = _blocks(records, "records")
    top, _ = _blocks(_trees(roots), "trees")
    return reduce(DataFrame.unionAll, rounds + top)


def _trees(roots: DataFrame) -> DataFrame:
    """The trees' roots as leaves of the last tree, in the order of the trees' names."""
    named = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    return with_positions(named, ["name"])


def root_digest(manifest: DataFrame) -> str | None:
    """The digest that stands for all records; None if there are none."""
    row = manifest.where("part = 'trees'").orderBy(F.desc("round")).select("digest").first()
    return row and row[0]


def _paths(manifest: DataFrame, part: str, above: DataFrame, down_to: int) -> DataFrame:
    """Paths (tree, block, path, tree_digest) of what lies under the rounds from the
    last to `down_to`, given those of the trees themselves."""
    rounds = manifest.where(F.col("part") == part)
    for number in reversed(range(down_to, (rounds.agg(F.max("round")).first()[0] or 0) + 1)):
        blocks = rounds.where(F.col("round") == number).select("tree", "block", "leaves", "nodes")
        above = blocks.join(above, ["tree", "block"]).mapInArrow(_descend, f"tree string, block long, path {PATH}, tree_digest string")
    return above


def prove(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check records against a manifest.

    `records` has tree, position, presented (the digest of the record as it is now)
    and any other columns. They come back with tree_digest, proof_sha256 (a digest of
    all siblings on the record's path, from the bottom, left to right) and
    folded_root, the root that follows from `presented` and those siblings. It
    equals `root_digest` only if the record is unchanged. Records whose block isn't
    in the manifest are left out.
    """
    last = F.max(F.struct("round", "digest"))["digest"]
    trees = _trees(manifest.where("part = 'records' and block = 0").groupBy("tree").agg(last.alias("digest")))
    whole = trees.select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(PATH).alias("path"), F.lit("").alias("tree_digest")).distinct()
    top = _paths(manifest, "trees", whole, 0).select(F.col("block").alias("position"), "path")
    above = trees.join(top, "position").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("digest").alias("tree_digest"))
    lowest = manifest.where("part = 'records' and round = 0").select("tree", "block", "leaves", "nodes")
    blocks = lowest.join(_paths(manifest, "records", above, 1), ["tree", "block"])
    keyed = records.withColumn("_block", F.expr(f"position div {BLOCK_LEAVES}"))
    proven = T.StructType(records.schema.fields + [T.StructField(n, T.StringType()) for n in ("tree_digest", "proof_sha256", "folded_root")])
    return keyed.groupBy("tree", "_block").cogroup(
        blocks.withColumn("_block", F.col("block")).groupBy("tree", "_block")).applyInArrow(_fold, proven)
