"""Remove groups of lines that other documents already hold.

Lines are cut into chunks where a hash of the last two lines says so, so equal
passages are cut alike wherever they start. Chunks whose hash occurs more than
once are compared byte by byte with their first occurrence, and equal ones are
removed. A single line never goes on its own, as common short lines are often
wanted; one left at the end of a text goes if the chunk before it is repeated with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.common import as_bytes, hash_words, stored

# A chunk ends after one in BOUNDARY pairs of lines, but not before it has
# MIN_LINES lines that hold words.
BOUNDARY, MIN_LINES = 2, 2
ROLL = np.uint64(0x9E3779B97F4A7C15)


def line_chunks(text: bytes) -> list[list[bytes]]:
    """The lines of a text in content-defined chunks."""
    lines = text.split(b"\n")
    hashes = hash_words(lines)
    rolled = hashes.copy()
    rolled[1:] += hashes[:-1] * ROLL
    ends = np.flatnonzero((rolled * ROLL) >> np.uint64(40) & np.uint64(0xFFFF) < 0x10000 // BOUNDARY)
    worded = np.cumsum([0, *(bool(line.strip()) for line in lines)])
    chunks, start = [], 0
    for end in ends + 1:
        if worded[end] - worded[start] >= MIN_LINES:
            chunks.append(lines[start:end])
            start = end
    return chunks + [lines[start:]] if start < len(lines) else chunks


def _worded(chunk: list[bytes]) -> int:
    return sum(map(bool, map(bytes.strip, chunk)))


def _compared(text: bytes) -> list[list[bytes]]:
    """The lines by which each chunk of a text is compared: its own, but a short last
    chunk is compared together with the one before it."""
    chunks = line_chunks(text)
    if len(chunks) > 1 and _worded(chunks[-1]) < MIN_LINES:
        chunks[-1] = chunks[-2] + chunks[-1]
    return chunks


def _chunk_hash(chunk: list[bytes]) -> int | None:
    """None for a chunk with fewer than MIN_LINES lines that hold words."""
    if _worded(chunk) < MIN_LINES:
        return None
    return int(hash_words([b"\n".join(chunk)]).view(np.int64)[0])


def _hashes(texts: pa.Array) -> pa.Array:
    return pa.array([[_chunk_hash(c) for c in _compared(t.as_py())] for t in texts], pa.list_(pa.int64()))


def _at(texts: pa.Array, places: pa.Array) -> pa.Array:
    found = ((_compared(t.as_py()), p.as_py()) for t, p in zip(texts, places))
    return pa.array([[b"\n".join(chunks[i]) for i in at] for chunks, at in found], pa.list_(pa.binary()))


def _without(texts: pa.Array, places: pa.Array) -> pa.Array:
    def rest(text: str | None, removed: list[int] | None) -> str | None:
        if not removed:
            return text
        gone = set(removed)
        kept = (line for i, c in enumerate(line_chunks(text.encode())) if i not in gone for line in c)
        return b"\n".join(kept).decode()
    return pa.array([rest(t.as_py(), p.as_py()) for t, p in zip(texts, places)], pa.string())


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """`docs` (with doc_id and text) without the repeated chunks in `text`, plus
    `n_chunks_removed`.

    The occurrence with the smallest doc_id, then the earliest, stays. Rows are
    never dropped: a text of which everything is repeated becomes empty. Null and
    empty texts and rows without doc_id stay as they are. Repeated rows, equal
    in doc_id and text, count as one occurrence and stay equal.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("_key"), F.struct(*docs.columns).alias("_row"))
    narrow = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("_key"), as_bytes(F.col("text")).alias("_bytes"))
    chunks = narrow.select("doc_id", "_key", F.posexplode(F.arrow_udf(_hashes, "array<long>")("_bytes")).alias("place", "hash"))
    chunks = stored(chunks.where("hash is not null"))
    first = chunks.groupBy("hash").agg(F.min(F.struct("doc_id", "_key", "place")).alias("first"), F.count("*").alias("times"))
    suspects = chunks.join(first.where("times > 1"), "hash").withColumn(
        "is_first", F.struct("doc_id", "_key", "place") == F.col("first"))
    wanted = suspects.distinct().groupBy("doc_id", "_key").agg(
        F.sort_array(F.collect_list(F.struct("place", "hash", "is_first"))).alias("_at"))
    texts = narrow.join(wanted, ["doc_id", "_key"]).select(
        "doc_id", "_key", F.explode(F.arrays_zip("_at", F.arrow_udf(_at, "array<binary>")("_bytes", "_at.place").alias("chunk"))).alias("_c"))
    texts = stored(texts.select("doc_id", "_key", "_c._at.*", "_c.chunk"))
    repeated = texts.where("not is_first").join(texts.where("is_first").select("hash", "chunk").distinct(), ["hash", "chunk"])
    removed = stored(repeated.select("doc_id", "_key", "place").distinct()).groupBy("doc_id", "_key").agg(
        F.collect_list("place").alias("_removed"))
    joined = keyed.join(removed, ["doc_id", "_key"], "left")
    rest = F.arrow_udf(_without, "string")(F.col("_row")["text"], F.col("_removed"))
    return joined.select(*[rest.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns if c != "n_chunks_removed"],
                         F.coalesce(F.array_size("_removed"), F.lit(0)).alias("n_chunks_removed"))
