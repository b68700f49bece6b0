"""Streaming jobs that survive stops, restarts and redelivered rows.

* `merge_updates_stream` folds the change feed into the per-app last-writer
  state (see `operators.updates`) with a streaming aggregation. Spark keeps
  that state in its checkpointed state store, so a restart resumes at the
  last committed batch; because the state is a maximum, a replayed or
  redelivered row changes nothing and a late row takes its observed place.
  Apps lie in a fixed number of parts by a hash of their id, and a batch only
  rewrites the parts of the apps that it touches.
* `daily_update_counts_stream` drops redelivered update_ids (stateful, no
  watermark, so no row is ever dropped for lateness) and keeps per-(app, day)
  counts in the state store. A batch only rewrites the days that it touches.
* `hover_drilldown_stream` builds the catalog's point table and row texts once,
  answers each micro-batch of requests against them, and writes the answers
  to a folder per batch id, so a replayed batch overwrites its own answers
  instead of repeating them.
* `hover_visits_stream` groups requests into visits that end with a pause. There
  is no watermark, so a late request still extends a visit or joins two.

Each job runs until the source is drained (trigger availableNow) or, with
`available_now=False`, until stopped. All folders are arguments.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.columns import utc_day
from shelfspark.operators.catalog import dedupe
from shelfspark.operators.hover import answer, point_table, resolve, row_texts
from shelfspark.operators.trend import release_trend
from shelfspark.operators.updates import apply_state, merge_state
from shelfspark.schema import ID, UPDATE_FIELDS


def _run(writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _source(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def _write_parts(rows: DataFrame, path: str, part: str, keep_others: bool = True) -> None:
    """Replace the parts (values of column `part`) that rows lie in; others stay or go."""
    mode = "dynamic" if keep_others else "static"
    rows.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(part).parquet(path)


def _put(changed: DataFrame, path: str, keys: list[str], part: str) -> list:
    """Put rows into a table in place of those with equal keys; returns the parts touched.

    Putting the same rows again changes nothing, so a batch can be repeated.
    """
    touched = [r[0] for r in changed.select(part).distinct().collect()]
    try:
        old = changed.sparkSession.read.schema(changed.schema).parquet(path).where(F.col(part).isin(touched))
        changed = old.join(changed, keys, "left_anti").unionByName(changed)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    _write_parts(changed, path, part)
    return touched


def _written(batch: DataFrame, path: str) -> DataFrame:
    # A batch has several readers, but its state may only be updated once.
    batch.write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


def merge_updates_stream(spark: SparkSession, catalog: DataFrame, updates_path: str, updates_schema,
                         out: str, checkpoint: str, with_trend: bool = False,
                         files_per_batch: int | None = None, available_now: bool = True,
                         processing_time: str | None = None, parts: int = 64):
    """Keep the merged catalog (and `<out>/trend`) current while the feed streams in.

    `merged_catalog` reads it. Every start writes the deduplicated catalog to
    `<out>/base` and publishes it with what is known of the feed, so a changed
    catalog shows even when no new feed file arrives. Then each batch puts the
    merge state of its apps into `<out>/state` and rewrites only their parts of
    `<out>/catalog`. `parts` can't change while `out` is in use.
    """
    part = F.pmod(F.xxhash64(ID), F.lit(parts)).cast("int").alias("part")
    base = dedupe(catalog).select(ID, *UPDATE_FIELDS, part)
    _write_parts(base, f"{out}/base", "part", keep_others=False)
    base = spark.read.schema(base.schema).parquet(f"{out}/base")
    state = merge_state(_source(spark, updates_path, updates_schema, files_per_batch)).select("*", part)

    def publish(known: DataFrame, rows: DataFrame, keep_others: bool) -> None:
        # Removed apps stay as rows, so that a part never loses its last one and keeps an old file.
        current = apply_state(rows, known.drop("part"), keep_removed=True)
        _write_parts(current.drop("_before").select("*", part), f"{out}/catalog", "part", keep_others)
        if with_trend:
            release_trend(merged_catalog(spark, out)).write.mode("overwrite").parquet(f"{out}/trend")

    def keep(batch: DataFrame, batch_id: int) -> None:
        touched = F.col("part").isin(_put(_written(batch, f"{out}/batch"), f"{out}/state", [ID], "part"))
        publish(spark.read.schema(state.schema).parquet(f"{out}/state").where(touched), base.where(touched), True)

    try:
        known = spark.read.schema(state.schema).parquet(f"{out}/state")
    except AnalysisException as error:  # the first start
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], state.schema)
    publish(known, base, False)
    writer = state.writeStream.outputMode("update").foreachBatch(keep)
    return _run(writer, checkpoint, available_now, processing_time)


def merged_catalog(spark: SparkSession, out: str) -> DataFrame:
    """The catalog that `merge_updates_stream` keeps under `out`: one row per app still present."""
    return spark.read.parquet(f"{out}/catalog").where("_present").drop("_present", "part")


def daily_update_counts_stream(spark: SparkSession, updates_path: str, updates_schema, out: str,
                               checkpoint: str, files_per_batch: int | None = None,
                               available_now: bool = True, processing_time: str | None = None):
    """Keep `<out>/daily` = distinct updates and last observation per (app, UTC day),
    one folder per day."""
    feed = _source(spark, updates_path, updates_schema, files_per_batch)
    counts = (
        feed.dropDuplicates(["update_id"])
        .groupBy(ID, utc_day("observed_at").alias("day"))
        .agg(F.count("*").alias("updates"), F.max("observed_at").alias("last_observed_at"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        _put(_written(batch, f"{out}/batch"), f"{out}/daily", [ID, "day"], "day")

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return _run(writer, checkpoint, available_now, processing_time)


def hover_drilldown_stream(spark: SparkSession, catalog: DataFrame, labels: DataFrame, events_path: str,
                           events_schema, out: str, checkpoint: str, files_per_batch: int | None = None,
                           available_now: bool = True, processing_time: str | None = None):
    """Append the answer of every hover request to `<out>/answers`, once each.

    The catalog side (point table and row texts) is built once and written to
    `<out>/index`; every batch of requests only joins against it.
    """
    point_table(catalog).write.mode("overwrite").parquet(f"{out}/index/points")
    row_texts(catalog).write.mode("overwrite").parquet(f"{out}/index/rows")
    points = spark.read.parquet(f"{out}/index/points")
    rows = spark.read.parquet(f"{out}/index/rows")
    events = _source(spark, events_path, events_schema, files_per_batch)

    def reply(batch: DataFrame, batch_id: int) -> None:
        answer(resolve(points, batch), rows, labels).write.mode("overwrite").parquet(
            f"{out}/answers/batch_id={batch_id}"
        )

    writer = events.writeStream.foreachBatch(reply)
    return _run(writer, checkpoint, available_now, processing_time)


def hover_visits_stream(spark: SparkSession, events_path: str, events_schema, out: str, checkpoint: str,
                        pause_seconds: float = 300, files_per_batch: int | None = None,
                        available_now: bool = True, processing_time: str | None = None):
    """Keep `<out>/visits`: per visit its session, first and last request and their number.

    A visit goes on while each request comes at most `pause_seconds` after the one before.
    """
    events = _source(spark, events_path, events_schema, files_per_batch)
    # Spark joins windows that touch, so a pause of exactly this length doesn't end a visit.
    gap = F.session_window("at", f"{round(pause_seconds * 1e6)} microseconds")
    visits = events.groupBy("session_id", gap).agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("requests"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.drop("session_window").write.mode("overwrite").parquet(f"{out}/visits")

    writer = visits.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, checkpoint, available_now, processing_time)
