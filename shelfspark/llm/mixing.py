"""Mix sources to target weights with hash thresholds instead of a sort.

Every document gets a fixed hash. The words of each source are summed by the
first 12 bits of the hash. The running sums show in which bucket a source's
budget is spent; only that bucket is summed again by the next 12 bits. The
result is one threshold per source, and a document is taken if its hash lies
below. A larger budget only raises thresholds, so smaller mixes are contained
in larger ones, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.common import small_side, stored, stratum_key, word_count

LEVEL_BITS = 12


def _hash_bits(key: Column, seed: int) -> Column:
    """The first 24 bits of the document's hash."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 64 - 2 * LEVEL_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_repeats: int) -> DataFrame:
    """Words wanted from each source, for one row (source, source_size) a source.

    Sources take the weights in turn, ordered by name with null last. They share
    `budget` times all words by weight, but none gets more than `max_repeats`
    times what it has; the others share the excess. With sources ordered by the
    share at which they are full, the common share per weight is the largest of
    "budget left over weight left".
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(max_repeats)
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("_weight", weight).withColumn("_most", most)
        .withColumn("_share", left / weight_left)
        .withColumn("target", F.least("_most", F.col("_weight") * F.max("_share").over(everything)))
        .select("source", "source_size", "target")
    )


def source_thresholds(docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5,
                      max_repeats: int = 2, seed: int = 10) -> DataFrame:
    """One row a source: its size, target, whole copies of every document, and
    the hash threshold below which a document is taken once more."""
    rows = stored(docs.select("source", size.alias("size"), _hash_bits(F.col("doc_id"), seed).alias("hash")))
    rows = rows.withColumn("key", stratum_key(F.col("source")))
    coarse = stored(rows.groupBy("key", F.shiftrightunsigned("hash", LEVEL_BITS).alias("bucket"))
                    .agg(F.first("source").alias("source"), F.sum("size").alias("size")))
    sizes = coarse.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, budget, max_repeats).select(
        "*", stratum_key(F.col("source")).alias("key"),
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("copies"))
    targets = targets.withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))

    running = Window.partitionBy("key").orderBy("bucket")
    spent = coarse.select("key", "bucket", "size", F.sum("size").over(running).alias("through"))
    boundary = (
        spent.join(targets, "key").where(F.col("through") > F.col("rest"))
        .groupBy("key").agg(F.min(F.struct("bucket", (F.col("rest") - F.col("through") + F.col("size")).alias("rest"))).alias("at"))
        .select("key", "at.bucket", "at.rest")
    )
    boundary = small_side(stored(boundary))
    fine = (
        rows.withColumn("bucket", F.shiftrightunsigned("hash", LEVEL_BITS)).join(boundary, ["key", "bucket"])
        .groupBy("key", "bucket", "hash").agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
    )
    through = F.sum("size").over(Window.partitionBy("key").orderBy("hash"))
    cuts = fine.select("key", (F.col("hash") + 1).alias("cut"), F.abs(through - F.col("rest")).alias("off")).unionByName(
        boundary.select("key", F.shiftleft("bucket", LEVEL_BITS).alias("cut"), F.col("rest").alias("off")))
    nearest = cuts.groupBy("key").agg(F.min(F.struct("off", "cut")).alias("best")).select("key", "best.cut")
    return stored(targets.join(nearest, "key", "left").select(
        "key", "source_size", "target", "copies", F.when(F.col("rest") > 0, F.col("cut")).otherwise(0).alias("cut")))


def with_copies(docs: DataFrame, size: Column, seed: int = 10, **options) -> DataFrame:
    """Each document with source_size, target and `copies`, the number of times
    the mix takes it.

    `docs` needs doc_id and source. A null source is a source of its own, and a
    null or empty text has no words. Rows with the same doc_id share one fate. A
    source's taken words miss its target by at most half the words at one hash
    value. An empty table gives an empty result.
    """
    thresholds = small_side(source_thresholds(docs, size, seed=seed, **options))
    own = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    rows = docs.select(F.struct(*own).alias("row"), stratum_key(F.col("source")).alias("key"), _hash_bits(F.col("doc_id"), seed).alias("hash"))
    return rows.join(thresholds, "key").select(
        "row.*", "source_size", "target", (F.col("copies") + (F.col("hash") < F.col("cut")).cast("long")).alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: the given columns, a row for each time one is taken."""
    taken = with_copies(docs, word_count(F.col("text")), **options)
    rows = taken.where("copies > 0").select(F.struct(*docs.columns).alias("row"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return rows.select("row.*")
