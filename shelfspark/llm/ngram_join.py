"""Exact Jaccard join of documents as sets of word n-grams.

Most n-grams occur in one document only and can never be shared, so a document
with too few shared ones has no links and leaves early. The n-grams of the rest
are ordered from rare to frequent. Two sets above the threshold must share one
in the first part of that order, so only those parts are indexed.

Relations between sets save the rest of the work. Copies are one set. In the
index, each set is first compared with one highly similar set, the leader of its
list. Sets found similar to a leader are linked through it and skip each other;
only a set that missed its leader, and sets with different leaders that share an
index list, still meet. They meet in groups of bounded size with inverted lists. The
lists are in order of set size, so blocks of sets too small or too large to be similar
are skipped by position. A set starts from the overlaps of the most similar set answered before it
and looks up only the n-grams in which the two differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.common import as_bytes, by_shard, hash_words, stored
from shelfspark.llm.graph import components

BLOCK_BYTES = 4_000_000
SHARD_BYTES = 8_000_000
# Most documents of either side that meet in one group.
SIDE = 1024
# Sets to a block of an inverted list.
BLOCK = 512
MULTIPLIER = 0x9E3779B97F4A7C15


def ngram_set(text: bytes, n: int) -> np.ndarray:
    """Distinct hashed n-grams of the words of a text, lower-cased in A-Z, ascending.
    A text with fewer words is one n-gram; one without words has none."""
    words = hash_words(text.lower().split())
    if not len(words):
        return words
    width = min(n, len(words))
    grams = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(MULTIPLIER) + words[k : k + len(grams)]
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(MULTIPLIER)
    return np.unique(grams + np.uint64(width))


def _sets(block: pa.Table, copies: pa.Table, n: int) -> tuple[pa.Table, list[np.ndarray]]:
    """The block's documents that aren't later copies, and their n-gram sets. A
    block without copies comes with a table that has no columns."""
    copied = set(copies["copy"].to_pylist()) if copies.num_columns else set()
    block = block.filter(pa.array([d not in copied for d in block["doc_id"].to_pylist()], pa.bool_()))
    return block, [ngram_set(t.as_py(), n) for t in block["text"]]


def _ask(shards: int, n: int):
    """How many documents of a block hold each of its n-grams, by shard. The
    n-grams are cut to 32 bits: a collision only keeps a set a little longer."""
    def ask(key: tuple, block: pa.Table, copies: pa.Table) -> pa.Table:
        _, sets = _sets(block, copies, n)
        grams, held = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
        short, held = (grams >> np.uint64(32)).astype(np.uint32), np.minimum(held, 255).astype(np.uint8)
        places = by_shard(grams, shards)
        return pa.table({"block": pa.array([key[0].as_py()] * len(places), pa.int64()), "shard": pa.array(list(places), pa.int64()),
                         "grams": pa.array([short[at].tobytes() for at in places.values()], pa.binary()),
                         "held": pa.array([held[at].tobytes() for at in places.values()], pa.binary())})
    return ask


def _answer(parts: pa.Table) -> pa.Table:
    """log2 of the number of documents that hold each n-gram asked for; 0 for one."""
    asked = parts["grams"].to_pylist()
    distinct, place = np.unique(np.frombuffer(b"".join(asked), np.uint32), return_inverse=True)
    held = np.bincount(place, np.frombuffer(b"".join(parts["held"].to_pylist()), np.uint8), len(distinct))
    level = np.log2(np.maximum(held, 1)).astype(np.uint8)[place]
    cuts = np.cumsum([len(a) // 4 for a in asked])[:-1]
    return pa.table({"block": parts["block"], "shard": parts["shard"], "level": pa.array([x.tobytes() for x in np.split(level, cuts)], pa.binary())})


def _select(shards: int, n: int, percent: int):
    """Set sizes of a block's documents; for those that can have links also the
    shared n-grams and the part of them to index."""
    def select(block: pa.Table, answers: pa.Table) -> pa.Table:
        # A block of texts without words asked for nothing.
        told = answers if answers.num_columns else pa.table({"shard": pa.array([], pa.int64()), "level": [], "copy": []})
        answers = told.filter(pc.is_valid(told["shard"]))
        block, sets = _sets(block, told.filter(pc.is_null(told["shard"])), n)
        grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]))
        places, level = by_shard(grams, shards), np.zeros(len(grams), np.uint8)
        for shard, data in zip(answers["shard"].to_pylist(), answers["level"].to_pylist()):
            level[places[shard]] = np.frombuffer(data, np.uint8)
        shared, index = [], []
        for s in sets:
            levels = level[np.searchsorted(grams, s)]
            common = s[levels > 0]
            first = len(common) - -(-percent * len(s) // 100) + 1
            linkable = len(s) > 0 and first > 0
            shared.append(common.tobytes() if linkable else None)
            index.append(common[np.lexsort((common, levels[levels > 0]))[:first]].view(np.int64) if linkable else None)
        return pa.table({"doc_id": block["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                         "shared": pa.array(shared, pa.binary()), "index": pa.array(index, pa.list_(pa.int64()))})
    return select


def _similar(percent: int):
    def similar(a: pa.Array, size_a: pa.Array, b: pa.Array, size_b: pa.Array) -> pa.Array:
        found = []
        for x, n, y, m in zip(a, size_a.to_pylist(), b, size_b.to_pylist()):
            both = len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), True))
            found.append(100 * both >= percent * (n + m - both))
        return pa.array(found, pa.bool_())
    return F.arrow_udf(similar, "boolean")


class SetIndex:
    """Inverted lists of the n-grams of a group's sets, which are numbered by size.

    A list is in order of these numbers, and the place where each block of BLOCK
    numbers starts in it is known. So blocks of sets that are too small or too large
    for a threshold are skipped by position."""

    def __init__(self, sets: list[np.ndarray]):
        lengths = [len(s) for s in sets]
        _, gram, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # An n-gram that only one set holds has no list.
        kept, number = held[gram] > 1, np.cumsum(held > 1) - 1
        gram, holder = number[gram[kept]], np.repeat(np.arange(len(sets)), lengths)[kept]
        self.blocks, lists = -(-len(sets) // BLOCK), np.count_nonzero(held > 1)
        self.holders = holder[np.argsort(gram, kind="stable")]
        starts = np.bincount(gram * self.blocks + holder // BLOCK, minlength=lists * self.blocks)
        self.starts = np.concatenate([[0], np.cumsum(starts)])
        self.grams = np.split(gram, np.cumsum(np.bincount(holder, minlength=len(sets)))[:-1])
        self.marked = np.zeros(lists, bool)

    def overlaps(self, grams: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the n-grams each set from number `low` up to `high` holds. Both
        are where a block starts, or the number of sets."""
        first, last = (self.starts[grams * self.blocks + -(-n // BLOCK)] for n in (low, high))
        count = last - first
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        return np.bincount(self.holders[at] - low, minlength=high - low)

    def _missing(self, grams: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The n-grams that the other set doesn't hold."""
        self.marked[other] = True
        missing = grams[~self.marked[grams]]
        self.marked[other] = False
        return missing

    def answers(self, i: int, low: int, high: int, known: tuple[int, int, np.ndarray] | None) -> np.ndarray:
        """Overlaps of set i with the sets from `low` up to `high`.

        `known` is (number, low, overlaps) of a set answered before. If the two are
        similar, only the n-grams that one of them lacks are looked up."""
        own = self.grams[i]
        if known:
            other, start, counts = known
            a, b = max(low, start), min(high, start + len(counts))
            added, gone = self._missing(own, self.grams[other]), self._missing(self.grams[other], own)
            if a < b and len(added) + len(gone) < len(own):
                shared = counts[a - start : b - start] + self.overlaps(added, a, b) - self.overlaps(gone, a, b)
                return np.concatenate([self.overlaps(own, low, a), shared, self.overlaps(own, b, high)])
        return self.overlaps(own, low, high)


def _meet(percent: int):
    """Links between the sets of one group that connect them as all links would."""
    def meet(group: pa.Table) -> pa.Table:
        ids, first = np.unique(group["doc_id"].to_numpy(), return_index=True)
        sizes = group["n_shingles"].to_numpy()[first]
        order = np.argsort(sizes, kind="stable")
        ids, sizes = ids[order], sizes[order]
        index = SetIndex([np.frombuffer(group["shared"][int(i)].as_buffer(), np.uint64) for i in first[order]])
        lows = np.searchsorted(100 * sizes, percent * sizes) // BLOCK * BLOCK
        highs = np.minimum(-(-np.searchsorted(percent * sizes, 100 * sizes, "right") // BLOCK) * BLOCK, len(ids))
        root, waiting, links, known, i = np.arange(len(ids)), np.ones(len(ids), bool), [], None, 0
        for _ in ids:
            if not waiting[i]:
                i = int(np.argmax(waiting))
            waiting[i] = False
            low, high = int(lows[i]), int(highs[i])
            if (root[low:high] == root[i]).all():
                continue
            both = index.answers(i, low, high, known)
            similar = 100 * both >= percent * (sizes[low:high] + sizes[i] - both)
            linked = low + np.flatnonzero(similar & (root[low:high] != root[i]))
            if len(linked):
                for r in np.unique(root[linked], return_index=True)[1]:
                    links.append((ids[i], ids[linked[r]]))
                root[np.isin(root, root[linked])] = root[i]
            # The most similar set that waits comes next, to start from these answers.
            following = int(np.argmax(np.where(waiting[low:high], both, -1)))
            known = (i, low, both) if 2 * both[following] > len(index.grams[i]) else None
            i = low + following
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})
    return meet


def _gather(sides: DataFrame) -> DataFrame:
    """Groups in which each document of side 0 of a pair meets each of side 1.

    Large sides are cut by hash, and each part meets each part of the other side in
    a group of its own, so a group is bounded however many documents a pair has.
    Pairs that need no cut share groups. `sides` is (pair, side, doc_id).
    """
    size = lambda side: F.sum((F.col("side") == side).cast("long"))
    parts = lambda side: F.ceil(F.greatest(size(side), F.lit(1)) / SIDE)
    cuts = stored(sides.groupBy("pair").agg(parts(0).alias("p0"), parts(1).alias("p1"), F.count("*").alias("rows")))
    whole = (F.col("p0") == 1) & (F.col("p1") == 1)
    shared = (cuts.where(whole).agg(F.sum("rows")).first()[0] or 0) // SIDE + 1
    own, other = F.when(F.col("side") == 0, F.col("p0")).otherwise(F.col("p1")), F.when(F.col("side") == 0, F.col("p1")).otherwise(F.col("p0"))
    spread = sides.join(cuts, "pair").select(
        "pair", "side", "doc_id", whole.alias("whole"), F.pmod(F.xxhash64("doc_id"), own).alias("mine"),
        F.explode(F.sequence(F.lit(1).cast("long"), other)).alias("_n"))
    theirs = F.col("_n") - 1
    place = F.xxhash64("pair", F.when(F.col("side") == 0, F.col("mine")).otherwise(theirs), F.when(F.col("side") == 0, theirs).otherwise(F.col("mine")))
    return spread.select(F.when(F.col("whole"), F.pmod(place, F.lit(shared))).otherwise(place).alias("group"), "doc_id").distinct()


def similar_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets at or above the threshold, for sets
    (doc_id, n_shingles, shared, index)."""
    entries = stored(sets.select("doc_id", F.explode("index").alias("gram")))
    leaders = entries.groupBy("gram").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    entries = stored(entries.join(leaders.select("gram", "leader"), "gram"))
    best = F.max(F.struct("times", (-F.col("leader")).alias("_l"), "leader"))
    home = entries.groupBy("doc_id", "leader").agg(F.count("*").alias("times")).where("doc_id != leader").groupBy("doc_id").agg(best.alias("b"))
    home = stored(entries.select("doc_id").distinct().join(home.select("doc_id", "b.leader"), "doc_id", "left"))

    small = sets.select("doc_id", "n_shingles", "shared")
    other = small.toDF("leader", "leader_size", "leader_shared")
    compared = home.where("leader is not null").join(small, "doc_id").join(other, "leader")
    compared = stored(compared.select("doc_id", "leader", _similar(percent)("shared", "n_shingles", "leader_shared", "leader_size").alias("linked")))

    home = home.select("doc_id", F.coalesce("leader", "doc_id").alias("home"))
    missed = compared.where("not linked").select(F.col("leader").alias("home"), "doc_id")
    inside = F.struct(F.col("home").alias("a"), F.col("home").alias("b")).alias("pair")
    within = missed.select(inside, F.lit(0).alias("side"), "doc_id").unionByName(
        home.join(missed.select("home").distinct(), "home").select(inside, F.lit(1).alias("side"), "doc_id"))
    lists = stored(entries.select("gram", "doc_id").join(home, "doc_id"))
    homes = lists.select("gram", "home").distinct()
    pairs = homes.toDF("gram", "a").join(homes.toDF("gram", "b"), "gram").where("a < b")
    across = [pairs.join(lists.withColumnRenamed("home", side), ["gram", side]).select(F.struct("a", "b").alias("pair"), F.lit(k).alias("side"), "doc_id")
              for k, side in enumerate("ab")]
    groups = _gather(stored(within.unionByName(across[0]).unionByName(across[1]).distinct()))
    met = groups.join(small, "doc_id").groupBy("group").applyInArrow(_meet(percent), "a long, b long")
    return compared.where("linked").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).unionByName(met)


def similar_components(docs: DataFrame, percent: int = 75, n: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of docs (doc_id, text).

    Two documents are linked when the Jaccard similarity of their sets of word
    n-grams is at least `percent` hundredths. component_id is the smallest doc_id
    reachable over links, the document's own included. Texts without words and
    null texts have an empty set and no links. Rows that share a doc_id count as
    one document; rows without one get nulls. Sets hold 64-bit hashes.
    """
    text = as_bytes(F.col("text"))
    texts = docs.where("doc_id is not null").select("doc_id", text.alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks, shards = size // BLOCK_BYTES + 1, size // SHARD_BYTES + 1
    block: Column = F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(blocks)).alias("block")
    content = stored(texts.select("doc_id", block, F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")))
    first = content.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"))
    content = stored(content.join(first, ["h1", "h2"]).select("doc_id", "block", "first"))
    copies = content.where("doc_id != first").select(F.col("block").alias("of_block"), F.col("doc_id").alias("copy"))

    rows = texts.select("doc_id", "text", block).groupBy("block")
    asked = rows.cogroup(copies.groupBy("of_block")).applyInArrow(_ask(shards, n), "block long, shard long, grams binary, held binary")
    answers = stored(asked.groupBy("shard").applyInArrow(_answer, "block long, shard long, level binary"))
    told = answers.toDF("of_block", "shard", "level").withColumn("copy", F.lit(None).cast("long")).unionByName(copies, allowMissingColumns=True)
    sets = stored(rows.cogroup(told.groupBy("of_block")).applyInArrow(
        _select(shards, n, percent), "doc_id long, n_shingles long, shared binary, index array<long>"))

    reached = components(similar_links(sets.where("shared is not null").dropDuplicates(["doc_id"]), percent))
    result = sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")).join(reached, F.col("doc_id") == F.col("node"), "left").select(
        F.col("doc_id").alias("first"), "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), (F.col("n_shingles") == 0).alias("empty"))
    found = content.join(result, "first").select(
        "doc_id", "n_shingles", F.when(F.col("empty"), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    lost = docs.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    return found.unionByName(lost)
