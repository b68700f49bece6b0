"""Remove passages that an earlier document already holds, word for word.

Every text is cut into blocks at the smallest hash of sixteen words among the fifty of a window, so
a passage is cut alike wherever it stands. All blocks are indexed with the first
document that holds them, and a block that an earlier document holds is repeated as
a whole. In a block that is new as a whole but shares its cutting point with others,
the windows of fifty words are looked up one by one, which gives the exact ends of
a passage. The words of all repeated blocks and windows are removed. Sixteen words are longer than most stock
phrases, which would otherwise make many blocks look related.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.common import as_bytes, blocks, hash_words, stored

WINDOW, GRAM = 50, 16
BASE = 0x9E3779B97F4A7C15
SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)

_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers 0 to n of BASE and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] <= n:
        steps = np.ones((2, 2 * n + 1), np.uint64)
        steps[:, 1:] = np.array([[BASE], [pow(BASE, -1, 2**64)]], np.uint64)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


class WordRuns:
    """Hashes of any run of words of a list, each in constant time."""

    def __init__(self, words: list[bytes]):
        self.powers = _power_table(len(words))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hash_words(words) * self.powers[0, : len(words)], dtype=np.uint64)])

    def hash(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        mixed = (self.sums[start + length] - self.sums[start]) * self.powers[1, start]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * SPREAD
        return mixed ^ (mixed >> np.uint64(29))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each text: first window, number of windows, cutting point, hash."""
    for batch in blocks(batches):
        docs = [t.as_py().split() for t in batch.column("text")]
        lengths = np.array([len(d) for d in docs], np.int64)
        words = [w for d in docs for w in d]
        if len(words) < WINDOW:
            continue
        runs = WordRuns(words)
        least = _sliding_min(runs.hash(np.arange(len(words) - GRAM + 1), GRAM), WINDOW - GRAM + 1)
        begin = np.cumsum(lengths) - lengths
        of = np.repeat(np.arange(len(docs)), lengths)[: len(least)]
        fits = np.arange(len(least)) + WINDOW <= (begin + lengths)[of]
        new = np.ones(len(least) + 1, bool)
        new[1:-1] = (least[1:] != least[:-1]) | (of[1:] != of[:-1]) | (fits[1:] != fits[:-1])
        edges = np.flatnonzero(new)
        start, count = edges[:-1], np.diff(edges)
        start, count = start[fits[start]], count[fits[start]]
        row = pa.array(of[start])
        yield pa.record_batch({
            "doc_id": batch.column("doc_id").take(row), "key": batch.column("key").take(row),
            "start": start - begin[of[start]], "windows": count, "cut": least[start].view(np.int64),
            "block": runs.hash(start, count + WINDOW - 1).view(np.int64)})


def _windows(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """(start, hash) of each window that starts in the given ranges of a text."""
    found = []
    for text, spans in zip(texts, ranges):
        runs = WordRuns(text.as_py().split())
        starts = np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in spans.as_py()])
        found.append([{"start": s, "hash": h} for s, h in zip(starts.tolist(), runs.hash(starts, WINDOW).view(np.int64).tolist())])
    return pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("hash", pa.int64())])))


def _without_factors(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """The words left of each text, and how many there were and went."""
    rows = []
    for text, spans in zip(texts, ranges):
        words = text.as_py().split()
        total = len(words)
        if spans.is_valid:
            edge = np.zeros(total + 1, np.int64)
            starts = np.array([(s["start"], s["start"] + s["windows"] + WINDOW - 1) for s in spans.as_py()])
            np.add.at(edge, starts[:, 0], 1)
            np.add.at(edge, starts[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
        rows.append({"kept": b" ".join(words), "n_words": total, "n_removed": total - len(words)})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Ranges (doc_id, key, start, windows) of fifty-word windows that also start in
    a document with a smaller doc_id, for texts (doc_id, key, text as bytes)."""
    every = stored(texts.mapInArrow(_cut_blocks, "doc_id long, key long, start long, windows long, cut long, block long"))
    shared = every.groupBy("cut").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), (F.min("block") < F.max("block")).alias("several")).where("a < b")
    known = stored(every.join(shared.select("cut", "several"), "cut"))
    first = known.groupBy("cut", "block").agg(F.min("doc_id").alias("first"))
    parsed = stored(known.join(first, ["cut", "block"]).select("doc_id", "key", "start", "windows", "first", "several"))
    whole = parsed.where("first < doc_id").select("doc_id", "key", "start", "windows")

    broken = parsed.where("first = doc_id and several").groupBy("doc_id", "key").agg(
        F.collect_list(F.struct("start", "windows")).alias("ranges"))
    found = F.arrow_udf(_windows, "array<struct<start: long, hash: long>>")("text", "ranges")
    windows = stored(texts.join(broken, ["doc_id", "key"]).select("doc_id", "key", F.inline(found)))
    earliest = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = windows.join(earliest, "hash").where("first < doc_id").select("doc_id", "key", "start", F.lit(1).cast("long").alias("windows"))
    return whole.unionByName(single)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """`docs` (with doc_id and text) plus `kept`, the bytes of the words that stay,
    joined by single spaces, and the counts `n_words` and `n_removed`.

    Words are cut at ASCII white space. A word goes if it lies in fifty
    consecutive words that also occur in a document with a smaller doc_id,
    judged on the given texts. Null and empty texts have no words; rows without
    doc_id lose nothing. Rows that share a doc_id never shorten each other.
    """
    own = [c for c in docs.columns if c not in ("kept", "n_words", "n_removed")]
    key = F.xxhash64("text")
    texts = docs.where("doc_id is not null").select("doc_id", key.alias("key"), as_bytes(F.col("text")).alias("text"))
    ranges = stored(repeated_ranges(texts)).groupBy("doc_id", "key").agg(F.collect_list(F.struct("start", "windows")).alias("ranges"))
    joined = docs.select("doc_id", key.alias("key"), F.struct(*own).alias("row")).join(ranges, ["doc_id", "key"], "left")
    rest = F.arrow_udf(_without_factors, "struct<kept: binary, n_words: long, n_removed: long>")(
        as_bytes(F.col("row")["text"]), F.col("ranges"))
    return joined.select("row", rest.alias("rest")).select("row.*", "rest.*")
