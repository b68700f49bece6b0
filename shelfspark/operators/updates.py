"""The change feed: cleaning it and merging it into the catalog.

The merge never sorts an app's history. Applying an app's updates in
(observed_at, update_id) order leaves, for every field, the value written by
the last update that touched it, where a delete touches every field (resets
it to null) and an upsert touches the fields it reports. So the merged state
is a set of per-field "last writer" maxima:

    field f  = max over {deletes, upserts with f reported} of (key, is_delete, f)
    presence = max over all valid updates of (key, is_delete)

computed by one aggregation per app and then joined to the deduplicated
catalog. Max is combined map-side, so an app with a tenth of the feed costs
one row per partition in the shuffle; it ignores repeated rows, so
redelivered copies change nothing; and it is order-free, so late rows take
their observed place and a stream can fold batches into the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import MICROS_PER_DAY, is_valid_op, normalized_op, utc_day
from shelfspark.operators.catalog import dedupe
from shelfspark.schema import ID, UPDATE_FIELDS
from shelfspark.session import checkpoint_root



def _key() -> Column:
    """Application order of an update: observed_at, then update_id."""
    return F.struct(F.col("observed_at").alias("at"), F.col("update_id").alias("id"))


def valid_updates(updates: DataFrame) -> DataFrame:
    """Rows whose op, trimmed and case-folded, is 'upsert' or 'delete'."""
    return updates.where(is_valid_op("op"))


def upserts(updates: DataFrame) -> DataFrame:
    return updates.where(normalized_op("op") == "upsert")


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id (rows sharing an update_id are copies)."""
    return updates.dropDuplicates(["update_id"])


def quarantine(updates: DataFrame) -> DataFrame:
    """Rows with a missing or unknown op, once per update_id, with the reason."""
    bad = updates.where(~is_valid_op("op")).select("update_id", ID, "op").distinct()
    reason = F.when(F.col("op").isNull(), F.lit("missing_op")).otherwise(F.lit("unknown_op"))
    return bad.select("update_id", ID, "op", reason.alias("reason"))


def merge_state(updates: DataFrame, fields=UPDATE_FIELDS, by=(ID,)) -> DataFrame:
    """Per app, the last-writer state of its valid updates.

    Columns: appID, `last` = (key, is_delete) of the last valid update, and for
    each field `set_<field>` = (key, is_delete, value) of its last writer. With
    more columns in `by`, each combination of them has its own state.
    """
    valid = valid_updates(updates).withColumn("_del", normalized_op("op") == "delete")
    aggs = [F.max(F.struct(_key().alias("k"), F.col("_del").alias("d"))).alias("last")]
    for f in fields:
        writer = F.when(
            F.col("_del") | F.col(f).isNotNull(),
            F.struct(_key().alias("k"), F.col("_del").alias("d"), F.col(f).alias("v")),
        )
        aggs.append(F.max(writer).alias(f"set_{f}"))
    return valid.groupBy(*by).agg(*aggs)


def apply_state(base: DataFrame, state: DataFrame, fields=UPDATE_FIELDS,
                keep_removed: bool = False) -> DataFrame:
    """Apply a merge state to a catalog with one row per app.

    Output: appID, the fields, last_observed_at. Apps whose last valid update
    is a delete are dropped. With keep_removed they stay, with `_present` false,
    and every row has its former values in `_before` (null for a new app).
    """
    b = base.select(ID, F.struct(*fields).alias("_before"))
    joined = b.join(state, ID, "full_outer")
    updated = F.col("last").isNotNull()
    present = ~updated | ~F.col("last.d")
    cols = [F.col(ID)]
    for f in fields:
        w = F.col(f"set_{f}")
        value = F.when(w.isNull(), F.col("_before")[f]).when(w["d"], F.lit(None)).otherwise(w["v"])
        cols.append(value.cast(base.schema[f].dataType).alias(f))
    cols.append(F.when(updated, F.col("last.k.at")).alias("last_observed_at"))
    out = joined.select(*cols, present.alias("_present"), "_before")
    if keep_removed:
        return out
    return out.where("_present").drop("_present", "_before")


def apply_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalog after merging the feed: one row per app still present."""
    return apply_state(dedupe(catalog).select(ID, *UPDATE_FIELDS), merge_state(updates))


def apply_to_records(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalog after merging the feed, with all columns of `catalog`.

    `catalog` has one row per app. What the feed doesn't report keeps its value,
    but is null for apps that the feed adds, or adds again after a delete.
    """
    merged = apply_state(catalog, merge_state(updates)).drop("last_observed_at")
    deleted = updates.where(normalized_op("op") == "delete").select(ID).distinct()
    rest = catalog.drop(*UPDATE_FIELDS).join(deleted, ID, "left_anti")
    return merged.join(rest, ID, "left").select(*catalog.columns)


def as_of(catalog: DataFrame, updates: DataFrame, moment) -> DataFrame:
    """The merged catalog as known at `moment`: only rows ingested by then count."""
    known = updates.where(F.col("ingested_at") <= F.lit(moment).cast("timestamp"))
    return apply_updates(catalog, known)


def change_summary(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Apps the feed added, removed or changed (any of the five fields differs)."""
    before = dedupe(catalog).select(ID, *UPDATE_FIELDS)
    after = apply_state(before, merge_state(updates), keep_removed=True)
    differs = F.lit(False)
    for f in UPDATE_FIELDS:
        differs = differs | ~F.col(f).eqNullSafe(F.col("_before")[f])
    was = F.col("_before").isNotNull()
    kind = (
        F.when(~was & F.col("_present"), F.lit("added"))
        .when(was & ~F.col("_present"), F.lit("removed"))
        .when(was & F.col("_present") & differs, F.lit("changed"))
    )
    return after.select(ID, kind.alias("kind")).where(F.col("kind").isNotNull())


def new_apps(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Apps the feed upserts that the catalog lacks, with first sighting and name.

    Aggregated per app before the anti join, so the join sees one row per app.
    """
    ups = upserts(valid_updates(updates)).select("update_id", ID, "observed_at", "name").distinct()
    per_app = ups.groupBy(ID).agg(
        F.min("observed_at").alias("first_observed_at"),
        F.count("*").alias("upserts"),
        F.max(F.when(F.col("name").isNotNull(), F.struct(_key().alias("k"), F.col("name").alias("v")))).alias("_n"),
    )
    known = catalog.select(ID).distinct()
    return per_app.join(known, ID, "left_anti").select(
        ID, "first_observed_at", "upserts", F.col("_n.v").alias("name")
    )


def daily_ccu_peaks(updates: DataFrame) -> DataFrame:
    """Per app and UTC day: the largest reported ccu and how many rows reported one."""
    rows = (
        upserts(valid_updates(updates))
        .where(F.col("ccu").isNotNull())
        .select("update_id", ID, "observed_at", "ccu")
        .distinct()
    )
    return rows.groupBy(ID, utc_day("observed_at").alias("day")).agg(
        F.max("ccu").alias("peak_ccu"), F.count("*").alias("samples")
    )


def top_updated_apps(updates: DataFrame, top: int = 20) -> DataFrame:
    """The apps with the most distinct updates, with their share of the feed."""
    per_app = updates.select(ID, "update_id").distinct().groupBy(ID).agg(F.count("*").alias("updates"))
    total = per_app.agg(F.sum("updates").alias("_total"))
    order = [F.col("updates").desc(), F.col(ID).asc()]
    best = per_app.orderBy(*order).limit(top)
    ranked = best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), ID, "updates")
    return ranked.select("rank", ID, "updates", (F.col("updates") / total.scalar()).alias("share"))


def review_growth(updates: DataFrame) -> DataFrame:
    """Per app: its observations of positive reviews, the first and last time, and
    the slope of the least-squares line through them in reviews a day.

    Observations are upserts that report the count, once per update_id. The slope
    is null when all were made at one moment. It needs only sums per app, so a
    busy app is combined before the shuffle.
    """
    seen = updates.where((normalized_op("op") == "upsert") & F.col("positive_reviews").isNotNull()).dropDuplicates(["update_id"])
    days = F.unix_micros("observed_at") / MICROS_PER_DAY
    return seen.groupBy(ID).agg(
        F.count("*").alias("observations"), F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
        F.regr_slope(F.col("positive_reviews").cast("double"), days).alias("reviews_per_day"))


def approx_daily_distinct_apps(updates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct apps per UTC day of observed_at (HyperLogLog++, fixed memory)."""
    return updates.groupBy(utc_day("observed_at").alias("day")).agg(
        F.approx_count_distinct(ID, rsd).cast("double").alias("apps_estimate")
    )


def _bucket_prefix(buckets: DataFrame, key: str, bucket: str, value: str, fn, out: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return buckets.withColumn(out, fn(value).over(w))


def _materialized(rows: DataFrame) -> DataFrame:
    # A reliable checkpoint: the rows are computed once for both of their
    # readers, and the lineage is cut.
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def late_updates(updates: DataFrame, bucket_width: int = 1 << 16, materialize: bool = False) -> DataFrame:
    """Rows observed before an earlier-arrived row of the same app.

    A row is late when some row of its app has a smaller update_id (arrived
    earlier) and a larger observed_at. That is a running maximum of observed_at
    in update_id order per app, computed in two levels so no single task holds
    a busy app's whole history: update_ids are cut into fixed-width buckets;
    each (app, bucket) takes the maximum of earlier buckets from a small
    per-bucket table and the running maximum inside the bucket from a window
    over at most bucket_width rows.

    The deduplicated rows are read twice (per-bucket table and row windows).
    With `materialize` they are checkpointed once instead of computed twice,
    which pays off when the feed is large.
    """
    rows = updates.select("update_id", ID, "observed_at", "ingested_at").distinct()
    rows = rows.withColumn("_b", F.floor(F.col("update_id") / F.lit(bucket_width)).cast("bigint"))
    if materialize:
        rows = _materialized(rows)
    per_bucket = rows.groupBy(ID, "_b").agg(F.max("observed_at").alias("_mx"))
    per_bucket = _bucket_prefix(per_bucket, ID, "_b", "_mx", F.max, "_before").select(ID, "_b", "_before")
    inside = Window.partitionBy(ID, "_b").orderBy("update_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.max("observed_at").over(inside))
    joined = rows.join(per_bucket, [ID, "_b"], "left")
    newest_before = F.greatest(F.col("_inside"), F.col("_before"))
    lag = (F.unix_micros("ingested_at") - F.unix_micros("observed_at")).cast("double") / 1e6
    return joined.where(newest_before > F.col("observed_at")).select(
        "update_id", ID, "observed_at", "ingested_at", lag.alias("lag_seconds")
    )


def constant_runs(rows: DataFrame, value: str, bucket_seconds: int = 3600,
                  materialize: bool = False) -> DataFrame:
    """Per app, runs of consecutive rows with an equal `value`, in observed order.

    rows: update_id, appID, observed_at and the value column, once per
    update_id, ordered by (observed_at, update_id). Run boundaries need each
    row's predecessor and run numbers a running count, both per app. They are
    computed in two levels so a busy app is spread over many tasks: rows are
    bucketed by observed time; inside a bucket, windows see only that bucket's
    rows; across buckets a small table of per-bucket first/last values and run
    counts carries the state forward. The end of a run is the start of the
    next one, found by an equi-join on (app, run number + 1).

    Output: appID, run_no (1-based), the value, valid_from, valid_to (null for
    the last run) and updates (rows in the run).

    The windowed rows are read twice (per-bucket table and numbering); with
    `materialize` they are checkpointed once instead of computed twice.
    """
    rows = rows.withColumn(
        "_b", F.floor(F.unix_seconds("observed_at") / F.lit(bucket_seconds)).cast("bigint")
    )
    inside = Window.partitionBy(ID, "_b").orderBy("observed_at", "update_id")
    rows = rows.withColumn("_prev", F.lag(value).over(inside))
    rows = rows.withColumn(
        "_start_in", F.coalesce(F.col("_prev") != F.col(value), F.lit(False)).cast("int")
    )
    rows = rows.withColumn(
        "_runs_in", F.sum("_start_in").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    )
    if materialize:
        rows = _materialized(rows)
    per_bucket = rows.groupBy(ID, "_b").agg(
        F.min(F.struct(_key().alias("k"), F.col(value).alias("p"))).alias("_first"),
        F.max(F.struct(_key().alias("k"), F.col(value).alias("p"))).alias("_last"),
        F.sum("_start_in").alias("_starts_in"),
    )
    across = Window.partitionBy(ID).orderBy("_b")
    per_bucket = per_bucket.withColumn("_prev_last", F.lag(F.col("_last.p")).over(across))
    first_starts = (
        F.col("_prev_last").isNull() | (F.col("_prev_last") != F.col("_first.p"))
    ).cast("int")
    per_bucket = per_bucket.withColumn("_first_starts", first_starts)
    per_bucket = per_bucket.withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_starts_in") + F.col("_first_starts")).over(
                across.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(ID, "_b", "_offset", "_first_starts")
    numbered = rows.join(per_bucket, [ID, "_b"]).withColumn(
        "run_no", (F.col("_offset") + F.col("_first_starts") + F.col("_runs_in")).cast("int")
    )
    runs = numbered.groupBy(ID, "run_no").agg(
        F.max(value).alias(value),
        F.min("observed_at").alias("valid_from"),
        F.count("*").alias("updates"),
    )
    nxt = runs.select(ID, (F.col("run_no") - 1).alias("run_no"), F.col("valid_from").alias("valid_to"))
    return runs.join(nxt, [ID, "run_no"], "left").select(
        ID, "run_no", value, "valid_from", "valid_to", "updates"
    )


def _reported(updates: DataFrame, value: str) -> DataFrame:
    return (
        upserts(valid_updates(updates))
        .where(F.col(value).isNotNull())
        .select("update_id", ID, "observed_at", value)
        .distinct()
    )


def price_history(updates: DataFrame, bucket_seconds: int = 3600, materialize: bool = False) -> DataFrame:
    """Per app, runs of constant price in observed order, with start and end times.

    Valid upserts with a price, once per update_id; see `constant_runs`.
    """
    return constant_runs(_reported(updates, "price"), "price", bucket_seconds, materialize)


def sale_periods(updates: DataFrame, bucket_seconds: int = 3600, materialize: bool = False) -> DataFrame:
    """Per app, the periods its price was discounted, with the percent off.

    Runs of constant discount over valid upserts reporting one (see
    `constant_runs`); runs with a discount above 0 are sale periods. valid_to
    is when the next discount level was first seen, null while still running.
    """
    runs = constant_runs(_reported(updates, "discount"), "discount", bucket_seconds, materialize)
    return runs.where(F.col("discount") > 0).select(
        ID, F.col("run_no").alias("period_no"), "discount", "valid_from", "valid_to", "updates"
    )
