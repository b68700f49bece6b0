"""Cut documents into shards that all match the mixture of sources.

Proportional stratified interleaving: each source is shuffled by a seeded hash
and its rows are ranked. Sorting all rows by rank over source size spreads
every source evenly, so equal cuts of that order hold equal mixtures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.common import rank_in_buckets, stored, stratum_key

BUCKETS = 4096


def interleaved_shards(docs: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id",
                       seed: int = 5) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (from 0 within the shard).

    Shards differ by at most one row, and each holds its part of every stratum.
    A null stratum is one of its own. Rows with equal keys are told apart
    arbitrarily. Select narrow columns first: all of them are shuffled. Columns
    named shard or slot are replaced; an empty table gives an empty result.
    """
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    order = F.xxhash64(F.col(key), F.lit(seed))
    rows = stored(docs.select(F.struct(*own).alias("_row"), stratum_key(F.col(stratum)).alias("_stratum"),
                              order.alias("_hash"), F.shiftrightunsigned(order, 52).alias("_bucket")))
    sizes = rows.groupBy("_stratum").agg(F.count("*").alias("_size"))
    ranked = rank_in_buckets(rows, ["_stratum"], "_bucket", ["_hash"], "_rank").join(sizes, "_stratum")
    spread = stored(
        ranked.withColumn("_part", (F.col("_rank") + 0.5) / F.col("_size"))
        .select("_row", "_part", "_stratum", "_hash", F.floor(F.col("_part") * BUCKETS).alias("_bucket")))
    total = spread.count()
    placed = rank_in_buckets(spread, [], "_bucket", ["_part", "_stratum", "_hash"], "_place")
    shard = F.expr(f"_place * {shards}L div {max(total, 1)}L")
    return placed.withColumn("shard", shard.cast("int")).select(
        "_row.*", "shard", F.expr(f"_place - (shard * {total}L + {shards - 1}L) div {shards}L").alias("slot"))
