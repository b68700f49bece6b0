"""Helpers that several operators share: words, word hashes, stored tables, ranks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_root

# A word is a run of characters other than the six ASCII white-space
# characters, which is also how bytes.split() cuts.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Tables up to this many rows may be broadcast; the row count is checked first.
BROADCAST_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def as_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; no bytes for null."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def stored(df: DataFrame) -> DataFrame:
    """The table written once to the shared checkpoint folder, so that a lost
    executor or a second reader does not compute it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast only if its counted rows allow it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def stratum_key(column: Column) -> Column:
    """A never-null key that keeps null apart from every value."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def rank_in_buckets(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str], name: str) -> DataFrame:
    """Add row numbers from 0 within `keys`, ordered by `bucket`, then `order`.

    Only one bucket is sorted in a task. The rows before it come from the
    bucket counts, so a key with any share of the rows is numbered in parallel.
    `df` is read twice.
    """
    counts = df.groupBy(*keys, bucket).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, bucket, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, bucket).orderBy(*order)
    return (
        df.join(starts, [*keys, bucket])
        .withColumn(name, F.col("_before") + F.row_number().over(within) - 1)
        .drop("_before")
    )


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def by_shard(hashes: np.ndarray, shards: int) -> dict[int, np.ndarray]:
    """The places of the hashes that belong to each shard, for shards that have any."""
    of = hashes % np.uint64(shards)
    order = np.argsort(of, kind="stable")
    found, first = np.unique(of[order], return_index=True)
    return dict(zip(found.tolist(), np.split(order, first[1:])))


def blocks(batches: Iterator[pa.RecordBatch], size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the binary column `text` of each holds about
    `size` bytes, or one row that is longer."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end
