"""Apps through time: every state the change feed puts them in.

An app's state after an update holds, for each field, what the last update that
touched it wrote (see `updates`). So states are running maxima of the feed's
writes. They are carried forward in two levels: within buckets of time, and from
bucket to bucket in a small table of each bucket's last writes. An app with a tenth
of the feed is thus spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import MICROS_PER_DAY, utc_day
from shelfspark.operators.catalog import dedupe
from shelfspark.operators.kmeans import LloydModel, nearest
from shelfspark.operators.updates import merge_state, valid_updates
from shelfspark.schema import ID, UPDATE_FIELDS
from shelfspark.session import checkpoint_root

# Sorts before the bucket of any time; holds what an app starts with.
START = -(1 << 62)
WRITES = ("last", *[f"set_{f}" for f in UPDATE_FIELDS])


def _stored(df: DataFrame) -> DataFrame:
    # For rows with several readers: computed once, in the shared checkpoint folder.
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _bucket(at: str, micros: int) -> Column:
    return F.coalesce(F.floor(F.unix_micros(at) / F.lit(micros)), F.lit(START)).cast("bigint")


def start_rows(catalog: DataFrame) -> DataFrame:
    """appID and `_start`, the five fields of the one row each app starts with."""
    return _stored(dedupe(catalog).select(ID, F.struct(*UPDATE_FIELDS).alias("_start")))


def _state(start: Column, writes: dict[str, Column], schema) -> Column:
    """present and the fields, from the start row and the last write of each field."""
    last = writes["last"]
    fields = [F.when(last.isNull(), start.isNotNull()).otherwise(~last["d"]).alias("present")]
    for f in UPDATE_FIELDS:
        w = writes[f"set_{f}"]
        value = F.when(w.isNull(), start[f]).when(~w["d"], w["v"])
        fields.append(value.cast(schema[f].dataType).alias(f))
    return F.struct(*fields)


def _carried(rows: DataFrame, start: DataFrame) -> DataFrame:
    """Add to rows (appID, at, its bucket _b and the writes made there, if any) the app's
    state `before` and `after` each. Of rows at one time, those with writes come first."""
    earlier = Window.partitionBy(ID).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(ID, "_b").agg(*[F.max(w).alias(w) for w in WRITES])
    buckets = buckets.select(ID, "_b", *[F.max(w).over(earlier).alias(f"_old_{w}") for w in WRITES]).join(start, ID, "left")
    inside = Window.partitionBy(ID, "_b").orderBy("at", F.col("last").isNull())
    until = lambda end: {w: F.coalesce(F.last(w, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, end)), f"_old_{w}") for w in WRITES}
    states = {name: _state(F.col("_start"), until(end), start.schema["_start"].dataType).alias(name) for name, end in (("before", -1), ("after", 0))}
    # Both sides lie by app and bucket, and the windows need that order as well.
    return rows.join(buckets.hint("merge"), [ID, "_b"]).select(*[c for c in rows.columns if c not in (*WRITES, "_b")], *states.values())


def _moments(updates: DataFrame, micros: int) -> DataFrame:
    """The writes of each app's valid updates, those of one moment taken together.

    The feed is shuffled once, by app and bucket, which also serves the aggregations
    and windows that follow."""
    rows = updates.withColumn("_b", _bucket("observed_at", micros)).repartition(ID, "_b")
    return merge_state(rows, by=(ID, "_b", "observed_at")).withColumnRenamed("observed_at", "at")


def state_changes(start: DataFrame, updates: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Every moment at which an app came, went or changed in one of its fields.

    `start` comes from `start_rows`. Columns: appID, at, `before` and `after`, both with `present` and the five fields
    that updates report (null while the app is absent). Text is compared exactly.
    Repeated and late rows of the feed change nothing.
    """
    return _carried(_moments(updates, bucket_micros), start).where(~F.col("before").eqNullSafe(F.col("after")))


def versions(catalog: DataFrame, updates: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Every version of each app's record with the time it was valid.

    version_no counts from 1 in time order. valid_from is null for what the catalog
    held at the start, valid_to for versions that still hold.
    """
    start = start_rows(catalog)
    steps = start.select(ID, F.lit(None).cast("timestamp").alias("at"), F.lit(True).alias("present"), "_start.*").unionByName(
        state_changes(start, updates, bucket_micros).select(ID, "at", "after.*"))
    steps = _stored(steps.withColumn("_b", _bucket("at", bucket_micros)))
    across = Window.partitionBy(ID).orderBy("_b")
    buckets = steps.groupBy(ID, "_b").agg(F.min("at").alias("_first"), F.count_if("present").alias("_n"))
    buckets = buckets.select(
        ID, "_b", F.lead("_first").over(across).alias("_next"),
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_versions"))
    inside = Window.partitionBy(ID, "_b").orderBy("at")
    number = F.col("_versions") + F.count_if("present").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return steps.join(buckets, [ID, "_b"]).select(
        ID, "present", number.cast("int").alias("version_no"), *UPDATE_FIELDS, F.col("at").alias("valid_from"),
        F.coalesce(F.lead("at").over(inside), "_next").alias("valid_to")).where("present").drop("present")


def daily_totals(catalog: DataFrame, updates: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Per UTC day of the feed: its valid updates (each update_id once), and how many
    apps the store held at its end, how many were free, and their mean price.

    Each change of state adds to or takes from the totals of its day, so a running sum
    over days gives every day's totals without rebuilding the catalog for it.
    """
    counts = lambda s, sign: [
        (sign * F.col(f"{s}.present").cast("bigint")).alias("apps"),
        (sign * F.coalesce((F.col(f"{s}.price") == 0).cast("bigint"), F.lit(0))).alias("free"),
        (sign * F.col(f"{s}.price").isNotNull().cast("bigint")).alias("priced"),
        (sign * F.coalesce(f"{s}.price", F.lit(0))).alias("cents")]
    kinds = ["apps", "free", "priced", "cents"]
    start = start_rows(catalog)
    changes = state_changes(start, updates, bucket_micros)
    parts = F.explode(F.array(F.struct(*counts("before", F.lit(-1))), F.struct(*counts("after", F.lit(1)))))
    changed = changes.select(utc_day("at").alias("day"), parts.alias("p")).select("day", "p.*", F.lit(0).alias("updates"))
    start = start.select(F.struct(F.lit(True).alias("present"), "_start.price").alias("s")).select(
        F.lit(None).cast("date").alias("day"), *counts("s", F.lit(1)), F.lit(0).alias("updates"))
    seen = valid_updates(updates).select("update_id", utc_day("observed_at").alias("day")).distinct().groupBy("day").agg(F.count("*").alias("updates"))
    seen = _stored(seen)
    days = seen.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    empty = [F.lit(0).alias(k) for k in kinds]
    rows = changed.unionByName(start).unionByName(seen.select("day", *empty, "updates")).unionByName(days.select("day", *empty, F.lit(0).alias("updates")))
    totals = rows.groupBy("day").agg(*[F.sum(c).alias(c) for c in (*kinds, "updates")])
    # One row a day, so the running sum needs no split. The row without a day is the start.
    until = Window.orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, 0)
    running = totals.select("day", "updates", *[F.sum(k).over(until).alias(k) for k in kinds])
    return running.where("day is not null").select(
        "day", "updates", "apps", F.col("free").alias("free_apps"),
        F.when(F.col("priced") > 0, F.col("cents") / F.greatest("priced", F.lit(1)) / 100).alias("avg_price_dollars"))


def states_at(catalog: DataFrame, updates: DataFrame, requests: DataFrame, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """What each request's app looked like at that moment.

    `requests` has appID, at and any other columns. They come back with `state`:
    present and the five fields, after all updates observed at or before `at`,
    whenever they arrived. Only the updates of requested apps are read.
    """
    asked = requests.select(ID).distinct()
    moments = _moments(updates.join(asked, ID, "left_semi"), bucket_micros)
    both = moments.select("*", F.lit(None).cast(requests.schema).alias("_request")).unionByName(
        requests.select(ID, "at", _bucket("at", bucket_micros).alias("_b"), F.struct(*requests.columns).alias("_request")), allowMissingColumns=True)
    found = _carried(both, start_rows(catalog)).where("_request is not null")
    return found.select("_request.*", F.col("after").alias("state"))


def cluster_moves(catalog: DataFrame, updates: DataFrame, model: LloydModel, bucket_micros: int = MICROS_PER_DAY) -> DataFrame:
    """When apps moved from one cluster of a fitted model to another.

    Columns: appID, moved_at, from_cluster and to_cluster. An app has no cluster
    (null) while it is absent or one of the model's features is unknown.
    """
    def cluster(state: str) -> Column:
        names = [f"_{state}_{f}" for f in model.features]
        known = reduce(Column.__and__, [F.col(n).isNotNull() for n in names])
        return F.when(known, nearest(names, model.centres)).cast("int")

    changes = state_changes(start_rows(catalog), updates, bucket_micros).select(
        ID, "at", *[F.col(f"{s}.{f}").alias(f"_{s}_{f}") for s in ("before", "after") for f in model.features])
    moves = changes.select(ID, F.col("at").alias("moved_at"), cluster("before").alias("from_cluster"), cluster("after").alias("to_cluster"))
    return moves.where(~F.col("from_cluster").eqNullSafe(F.col("to_cluster")))
