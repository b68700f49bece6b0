"""Jobs over a folder of catalog tables.

Every function takes (spark, folder), where folder holds apps, app_updates,
export_files, hover_events and column_labels as `<name>.parquet`, and returns
a DataFrame. Parameters default to the settings the catalog tools use (k = 4,
20 iterations, price and positive reviews on the axes, and so on). Jobs that
write tables put them under the session's shared work folder (see
`session.work_folder`) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfspark.functions import cluster_label
from shelfspark.operators import browse, catalog, history, hover, kmeans, names, points, trend, updates
from shelfspark.plans import refresh
from shelfspark.schema import FEATURES, ID
from shelfspark.session import checkpoint_root, work_folder
from shelfspark.sources import exports
from shelfspark.sources.tables import read_catalog, read_table, stream_path
from shelfspark import streaming

K = 4
CLUSTER_COUNTS = range(2, 8)
ITERATIONS = 20
X_AXIS, Y_AXIS = "price", "positive_reviews"
REPORT_COLUMNS = ("appID", "name", "price", "release_date")
AS_OF = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)


def _apps(spark, folder):
    return read_table(spark, folder, "apps")


def _updates(spark, folder):
    return read_table(spark, folder, "app_updates")


def _files(spark, folder):
    return read_table(spark, folder, "export_files")


def _events(spark, folder):
    return read_table(spark, folder, "hover_events")


def _labels(spark, folder):
    return read_table(spark, folder, "column_labels")


# ---------------------------------------------------------------- browsing

def column_report(spark: SparkSession, folder: str, columns=REPORT_COLUMNS) -> DataFrame:
    """The chosen catalog columns of every catalog row."""
    return browse.column_report(_apps(spark, folder), columns)


def lookup_by_id(spark: SparkSession, folder: str, columns=REPORT_COLUMNS) -> DataFrame:
    """The chosen columns of every catalog app the change feed mentions."""
    return browse.lookup(_apps(spark, folder), _updates(spark, folder), columns)


def preview(spark: SparkSession, folder: str, n: int = 20, width: int = 20,
            columns=("appID", "name", "short_description", "price")) -> DataFrame:
    """First catalog rows by appID with long text cut."""
    return browse.preview(_apps(spark, folder), n, width, columns)


def select_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog row with all 22 columns under their display labels."""
    return browse.labelled(browse.column_report(_apps(spark, folder), ["*"]))


def record_label(spark: SparkSession, folder: str) -> DataFrame:
    """The default details text ('AppID: ...', 'Name: ...') of every catalog row."""
    apps = _apps(spark, folder)
    values = hover.value_map([ID, "name"])
    empty = F.array().cast("array<string>")
    no_labels = F.array().cast("array<struct<position:int,column_name:string,label:string>>")
    return apps.select(ID, hover.record_label(empty, values, no_labels).alias("label"))


# ------------------------------------------------------------------ trend

def release_year(spark: SparkSession, folder: str) -> DataFrame:
    """appID, release_date and the derived integer year of every catalog row."""
    return trend.with_year(_apps(spark, folder)).select(ID, "release_date", "year")


def year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return trend.year_bounds(_apps(spark, folder))


def count_in_year(spark: SparkSession, folder: str, year: int = 2020) -> DataFrame:
    return trend.count_in_year(_apps(spark, folder), year)


def release_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trend.release_trend(_apps(spark, folder))


def yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per release year from the first to the last year, empty years as 0."""
    return trend.series(trend.yearly_counts(trend.dated_years(_apps(spark, folder)))).select("year", "n")


def linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Slope and intercept of the yearly counts (one point per year, zeros included)."""
    return trend.trend_fit(_apps(spark, folder)).select("slope", "intercept")


def cents_to_dollars(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog price in dollars as displayed (2 decimals, half to even)."""
    from shelfspark.functions.columns import cents_to_dollars as to_dollars

    return _apps(spark, folder).select(ID, "price", to_dollars("price").alias("price_dollars"))


def dollars_to_cents(spark: SparkSession, folder: str) -> DataFrame:
    """The pointed dollar amounts of hover requests on a price axis, in whole cents."""
    from shelfspark.functions.columns import dollars_to_cents as to_cents

    events = _events(spark, folder)
    return events.where(F.col("x_axis") == "price").select("event_id", "x", to_cents("x").alias("x_cents"))


def trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    return trend.trend_fit(_apps(spark, folder))


def trend_line(spark: SparkSession, folder: str) -> DataFrame:
    return trend.trend_line(trend.trend_fit(_apps(spark, folder)))


def trend_residuals(spark: SparkSession, folder: str) -> DataFrame:
    return trend.trend_residuals(_apps(spark, folder))


def trend_point_labels(spark: SparkSession, folder: str) -> DataFrame:
    return trend.trend_point_labels(_apps(spark, folder))


def trend_break(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly series cut where two straight lines fit it best."""
    return trend.trend_break(_apps(spark, folder))


def yearly_distinct_apps(spark: SparkSession, folder: str) -> DataFrame:
    return trend.yearly_distinct_apps(_apps(spark, folder))


def trend_by_developer(spark: SparkSession, folder: str) -> DataFrame:
    return trend.trend_by_developer(_apps(spark, folder))


def trend_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return trend.trend_by_genre(_apps(spark, folder))


def trend_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Release trend per normalised app type (game, dlc, demo, ...)."""
    return trend.trend_by_type(_apps(spark, folder))


def undated_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    return trend.undated_release_dates(_apps(spark, folder))


def approx_distinct_developers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return trend.approx_distinct_developers_by_year(_apps(spark, folder))


# -------------------------------------------------------------- clustering

def cluster_input(spark: SparkSession, folder: str, features=FEATURES) -> DataFrame:
    return kmeans.cluster_input(_apps(spark, folder), features)


def feature_vector(spark: SparkSession, folder: str, features=FEATURES) -> DataFrame:
    """The ML feature vector of every clusterable row, unpacked as f0, f1, f2."""
    from pyspark.ml.functions import vector_to_array

    rows = kmeans.with_feature_vector(kmeans.complete_rows(_apps(spark, folder), features), features)
    arr = vector_to_array("features_vec")
    return rows.select(ID, *[arr[i].alias(f"f{i}") for i in range(len(features))])


def _lloyd(apps: DataFrame, features=FEATURES, k: int = K, iterations: int = ITERATIONS):
    model = kmeans.fit_lloyd(apps, features, k, iterations)
    return model, model.assign(apps)


def kmeans_clusters_lloyd(spark: SparkSession, folder: str, k: int = K,
                          iterations: int = ITERATIONS) -> DataFrame:
    """Deterministic k-means on price and review counts: every row labelled."""
    _, assigned = _lloyd(_apps(spark, folder), FEATURES, k, iterations)
    return assigned.select(ID, *FEATURES, "prediction")


def kmeans_reviews_only(spark: SparkSession, folder: str, k: int = K,
                        iterations: int = ITERATIONS) -> DataFrame:
    features = ("positive_reviews", "negative_reviews")
    _, assigned = _lloyd(_apps(spark, folder), features, k, iterations)
    return assigned.select(ID, *features, "prediction")


def kmeans_centres(spark: SparkSession, folder: str, k: int = K, iterations: int = ITERATIONS) -> DataFrame:
    apps = _apps(spark, folder)
    model, _ = _lloyd(apps, FEATURES, k, iterations)
    return kmeans.centre_summary(model, apps, spark).select(
        "prediction",
        F.col("price").alias("c_price"),
        F.col("positive_reviews").alias("c_positive"),
        F.col("negative_reviews").alias("c_negative"),
        "size",
        "cost",
    )


def kmeans_k_sweep(spark: SparkSession, folder: str, ks=CLUSTER_COUNTS, iterations: int = ITERATIONS) -> DataFrame:
    """Total cost of the deterministic clustering for each k, all k fitted together."""
    return kmeans.sweep_costs(_apps(spark, folder), FEATURES, ks, iterations)


def kmeans_silhouette(spark: SparkSession, folder: str, ks=CLUSTER_COUNTS, iterations: int = ITERATIONS) -> DataFrame:
    """How well the catalog's clusters are separated for each k, to help choose one."""
    return kmeans.silhouettes(_apps(spark, folder), FEATURES, ks, iterations)


def kmeans_clusters(spark: SparkSession, folder: str, k: int = K, seed: int = 1,
                    max_iter: int = ITERATIONS) -> DataFrame:
    """MLlib k-means (seed 1): every row with its cluster and that cluster's centre."""
    apps = _apps(spark, folder)
    model, rows = kmeans.fit_mllib(apps, FEATURES, k, seed, max_iter)
    rows.unpersist()
    labelled = kmeans.mllib_assign(model, apps)
    centre = kmeans.mllib_centre_columns(model, F.col("prediction"), ["c_price", "c_positive", "c_negative"])
    return labelled.select(ID, F.col("prediction").cast("int"), *centre)


def kmeans_model_save(spark: SparkSession, folder: str, k: int = K, seed: int = 1,
                      max_iter: int = ITERATIONS) -> DataFrame:
    """Fit MLlib k-means once, save the model, and label the catalog with the loaded copy."""
    apps = _apps(spark, folder)
    model, rows = kmeans.fit_mllib(apps, FEATURES, k, seed, max_iter)
    rows.unpersist()
    if model:
        path = f"{work_folder(spark, 'kmeans_model_save', folder)}/model"
        model.write().overwrite().save(path)
        model = kmeans.KMeansModel.load(path)
    return kmeans.mllib_assign(model, apps).select(ID, F.col("prediction").cast("int"))


def cluster_members(spark: SparkSession, folder: str, cluster: int = 0) -> DataFrame:
    _, assigned = _lloyd(_apps(spark, folder))
    return points.cluster_members(assigned, cluster)


def cluster_report(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    _, assigned = _lloyd(_apps(spark, folder))
    return points.cluster_report(assigned, n)


def cluster_scatter(spark: SparkSession, folder: str, x_axis: str = X_AXIS, y_axis: str = Y_AXIS) -> DataFrame:
    _, assigned = _lloyd(_apps(spark, folder))
    return points.cluster_scatter(points.cluster_sample(assigned), x_axis, y_axis)


def point_index(spark: SparkSession, folder: str, x_axis: str = X_AXIS, y_axis: str = Y_AXIS) -> DataFrame:
    _, assigned = _lloyd(_apps(spark, folder))
    return points.point_index(points.cluster_sample(assigned), x_axis, y_axis)


def point_index_1d(spark: SparkSession, folder: str, feature: str = "price") -> DataFrame:
    """Point index of a one-feature clustering, keyed by the value on both axes."""
    _, assigned = _lloyd(_apps(spark, folder), (feature,))
    sample = points.cluster_sample(assigned, order=points.sample_order((feature,)))
    return points.point_index(sample, feature)


def point_representative(spark: SparkSession, folder: str, x_axis: str = X_AXIS,
                         y_axis: str = Y_AXIS) -> DataFrame:
    return points.point_representative(point_index(spark, folder, x_axis, y_axis))


def crowded_points(spark: SparkSession, folder: str) -> DataFrame:
    return points.crowded_points(_apps(spark, folder))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    _, assigned = _lloyd(_apps(spark, folder))
    return points.cluster_profiles(assigned)


def cluster_legend(spark: SparkSession, folder: str) -> DataFrame:
    """Legend of the cluster scatter: label, size and items drawn per cluster."""
    _, assigned = _lloyd(_apps(spark, folder))
    return points.cluster_legend(assigned)


def cluster_year_mix(spark: SparkSession, folder: str) -> DataFrame:
    _, assigned = _lloyd(_apps(spark, folder))
    return points.cluster_year_mix(assigned)


def approx_price_quantiles_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    _, assigned = _lloyd(_apps(spark, folder))
    return points.price_quantiles(assigned)


# --------------------------------------------------------------- catalog

def catalog_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.dedupe(_apps(spark, folder))


def duplicate_apps(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.duplicate_apps(_apps(spark, folder))


def catalog_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Apps whose name another app has, exactly or but for one typing slip."""
    return names.name_matches(_apps(spark, folder))


def catalog_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.quality_report(_apps(spark, folder))


def catalog_write_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog split by release year; rows written per year, read back."""
    out = f"{work_folder(spark, 'catalog_write_by_year', folder)}/catalog_by_year"
    apps = _apps(spark, folder)
    catalog.write_by_year(apps, out)
    written = spark.read.schema(StructType([*apps.schema, StructField("year", IntegerType())])).parquet(out)
    return written.groupBy(F.col("year").cast("int").alias("year")).agg(F.count("*").alias("rows"))


# --------------------------------------------------------------- exports

def ingest_files(files: DataFrame, out: str) -> None:
    """Write the typed rows of export files to `<out>/catalog` and the rejected
    records to `<out>/rejects`, replacing earlier contents.

    The files are parsed once, into `<out>/records`, from which both are written."""
    exports.export_records(files).write.mode("overwrite").parquet(f"{out}/records")
    records = files.sparkSession.read.parquet(f"{out}/records")
    exports.accepted_rows(records).write.mode("overwrite").parquet(f"{out}/catalog")
    exports.rejected_rows(records).write.mode("overwrite").parquet(f"{out}/rejects")


def catalog_ingest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every export file into typed catalog rows and write them as a table.

    Malformed records go to their own rejects table beside it.
    """
    out = work_folder(spark, "catalog_ingest_csv", folder)
    ingest_files(_files(spark, folder), out)
    return spark.read.parquet(f"{out}/catalog")


def export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return exports.rejected_records(_files(spark, folder))


def export_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_file_summary(_files(spark, folder))


def export_duplicates_across_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted export records repeated across different export files."""
    return exports.duplicates_across_files(_files(spark, folder))


def release_trend_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    return trend.release_trend(exports.ingest_exports(_files(spark, folder)))


def catalog_upsert_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Replace catalog rows of apps a fresh export holds, and write the result."""
    new = exports.ingest_exports(_files(spark, folder)).drop("file_id")
    out = f"{work_folder(spark, 'catalog_upsert_exports', folder)}/catalog"
    catalog.upsert(_apps(spark, folder), new).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def catalog_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports, merge the feed, rebuild trend and clusters, and publish it all."""
    out = work_folder(spark, "catalog_refresh_run", folder)
    run = refresh.refresh(_apps(spark, folder), _files(spark, folder), _updates(spark, folder), out, K, ITERATIONS)
    return refresh.labelled_catalog(spark, run)


def catalog_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged catalog as CSV files with header lines; each app's record."""
    out = work_folder(spark, "catalog_export_csv", folder)  # also sets the checkpoint folder
    base = catalog.dedupe(_apps(spark, folder)).checkpoint()
    merged = updates.apply_to_records(base, _updates(spark, folder))
    merged.select(ID, exports.csv_record().alias("record")).write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    exports.write_export_files(records.select("record"), f"{out}/files")
    return records


# ------------------------------------------------------------ change feed

def updates_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return updates.dedupe_updates(_updates(spark, folder))


def updates_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a missing or unknown op, written as their own table."""
    out = f"{work_folder(spark, 'updates_quarantine', folder)}/quarantine"
    updates.quarantine(_updates(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def catalog_apply_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the catalog and write the current state."""
    out = f"{work_folder(spark, 'catalog_apply_updates', folder)}/catalog"
    updates.apply_updates(_apps(spark, folder), _updates(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each app's record with the time it was valid."""
    out = f"{work_folder(spark, 'catalog_history', folder)}/versions"
    history.versions(_apps(spark, folder), _updates(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def catalog_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Apps, free apps and the mean price in the store at the end of each day of the feed."""
    return history.daily_totals(_apps(spark, folder), _updates(spark, folder))


def catalog_as_of(spark: SparkSession, folder: str, moment=AS_OF) -> DataFrame:
    return updates.as_of(_apps(spark, folder), _updates(spark, folder), moment)


def catalog_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    return updates.change_summary(_apps(spark, folder), _updates(spark, folder))


def catalog_trend_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    return trend.release_trend(updates.apply_updates(_apps(spark, folder), _updates(spark, folder)))


def _merged_complete(spark, folder):
    """The merged catalog's clusterable rows, computed once for fit and labels."""
    checkpoint_root(spark)
    merged = updates.apply_updates(_apps(spark, folder), _updates(spark, folder))
    return kmeans.complete_rows(merged, FEATURES).select(ID, *FEATURES).checkpoint()


def kmeans_refit_after_updates(spark: SparkSession, folder: str, k: int = K,
                               iterations: int = ITERATIONS) -> DataFrame:
    merged = _merged_complete(spark, folder)
    _, assigned = _lloyd(merged, FEATURES, k, iterations)
    return assigned.select(ID, *FEATURES, "prediction")


def kmeans_assign_updates(spark: SparkSession, folder: str, k: int = K,
                          iterations: int = ITERATIONS) -> DataFrame:
    """Place merged-catalog apps into the clusters fitted on the original catalog."""
    model = kmeans.fit_lloyd(_apps(spark, folder), FEATURES, k, iterations)
    merged = _merged_complete(spark, folder)
    labelled = merged.withColumn("prediction", model.predict())
    distance = F.sqrt(model.squared_distance(F.col("prediction")))
    return labelled.select(ID, "prediction", distance.alias("distance"))


def cluster_moves(spark: SparkSession, folder: str, k: int = K, iterations: int = ITERATIONS) -> DataFrame:
    """Write when the feed moved apps between the catalog's clusters, and the centres."""
    out = work_folder(spark, "cluster_moves", folder)
    apps = _apps(spark, folder)
    model = kmeans.fit_lloyd(apps, FEATURES, k, iterations)
    model.centres_frame(spark).write.mode("overwrite").parquet(f"{out}/centres")
    history.cluster_moves(apps, _updates(spark, folder), model).write.mode("overwrite").parquet(f"{out}/moves")
    return spark.read.parquet(f"{out}/moves")


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    return updates.price_history(_updates(spark, folder))


def sale_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Per app, the periods of constant non-zero discount seen in the change feed."""
    return updates.sale_periods(_updates(spark, folder))


def late_updates(spark: SparkSession, folder: str) -> DataFrame:
    return updates.late_updates(_updates(spark, folder))


def review_growth_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """How many positive reviews each app gains a day, from a line through its counts."""
    return updates.review_growth(_updates(spark, folder))


def top_updated_apps(spark: SparkSession, folder: str) -> DataFrame:
    return updates.top_updated_apps(_updates(spark, folder))


def new_apps_from_updates(spark: SparkSession, folder: str) -> DataFrame:
    return updates.new_apps(_apps(spark, folder), _updates(spark, folder))


def daily_ccu_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return updates.daily_ccu_peaks(_updates(spark, folder))


def approx_daily_distinct_apps(spark: SparkSession, folder: str) -> DataFrame:
    return updates.approx_daily_distinct_apps(_updates(spark, folder))


# ------------------------------------------------------------------ hover

def hover_point_items(spark: SparkSession, folder: str) -> DataFrame:
    return hover.point_items(_apps(spark, folder), _events(spark, folder))


def point_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each hover request resolved against the plotted cluster sample (k 4, 20 iterations)."""
    apps = _apps(spark, folder)
    _, assigned = _lloyd(apps)
    return hover.sample_lookup(points.cluster_sample(assigned), _events(spark, folder))


def hover_requested_points(spark: SparkSession, folder: str) -> DataFrame:
    """How often each plotted point is asked for, and how many apps share it."""
    return hover.requested_points(_apps(spark, folder), _events(spark, folder))


def hover_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's requests in order, with their items and the time between them."""
    return hover.sessions(_apps(spark, folder), _events(spark, folder))


def hover_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    return hover.drilldown(_apps(spark, folder), _events(spark, folder), _labels(spark, folder))


def hover_nearest_point(spark: SparkSession, folder: str, reach: float = 100.0) -> DataFrame:
    """The item nearest to each request, within the radius of a marker."""
    return hover.nearest_points(_apps(spark, folder), _events(spark, folder), reach)


def hover_price_at_request(spark: SparkSession, folder: str) -> DataFrame:
    """What the item behind each request cost when it was asked for."""
    return hover.prices_at_requests(_apps(spark, folder), _updates(spark, folder), _events(spark, folder))


def hover_bad_selections(spark: SparkSession, folder: str) -> DataFrame:
    return hover.bad_selections(_events(spark, folder))


# -------------------------------------------------------------- streaming

def _stream_work(spark: SparkSession, job: str, folder: str, state: DataFrame) -> str:
    # The state layout is part of the folder key: a stream whose state changes
    # shape or whose tables change their layout starts afresh instead of failing on old ones.
    return work_folder(spark, job, folder, state.schema.simpleString(), "in parts")


def catalog_updates_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge the change feed as a stream; the merged catalog once the feed is read."""
    feed = _updates(spark, folder)
    work = _stream_work(spark, "catalog_updates_stream", folder, updates.merge_state(feed))
    streaming.merge_updates_stream(
        spark, _apps(spark, folder), stream_path(folder, "app_updates"), feed.schema,
        f"{work}/out", f"{work}/checkpoint", files_per_batch=files_per_batch,
    )
    return streaming.merged_catalog(spark, f"{work}/out")


def stream_release_trend(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Yearly counts and trend kept current while the change feed streams in."""
    feed = _updates(spark, folder)
    work = _stream_work(spark, "stream_release_trend", folder, updates.merge_state(feed))
    streaming.merge_updates_stream(
        spark, _apps(spark, folder), stream_path(folder, "app_updates"), feed.schema,
        f"{work}/out", f"{work}/checkpoint", with_trend=True, files_per_batch=files_per_batch,
    )
    return spark.read.parquet(f"{work}/out/trend")


def stream_daily_update_counts(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    feed = _updates(spark, folder)
    work = _stream_work(spark, "stream_daily_update_counts", folder, feed)
    streaming.daily_update_counts_stream(
        spark, stream_path(folder, "app_updates"), feed.schema, f"{work}/out", f"{work}/checkpoint",
        files_per_batch=files_per_batch,
    )
    return spark.read.parquet(f"{work}/out/daily").select(ID, "day", "updates", "last_observed_at")


def stream_hover_drilldown(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    events = _events(spark, folder)
    work = _stream_work(spark, "stream_hover_drilldown", folder, events)
    streaming.hover_drilldown_stream(
        spark, _apps(spark, folder), _labels(spark, folder), stream_path(folder, "hover_events"), events.schema,
        f"{work}/out", f"{work}/checkpoint", files_per_batch=files_per_batch,
    )
    return spark.read.parquet(f"{work}/out/answers").drop("batch_id")


def stream_hover_visits(spark: SparkSession, folder: str, pause_seconds: float = 300, files_per_batch: int | None = None) -> DataFrame:
    """Requests grouped into visits while they stream in; all visits once the stream is read."""
    events = _events(spark, folder)
    work = _stream_work(spark, f"stream_hover_visits-{pause_seconds}", folder, events)
    streaming.hover_visits_stream(
        spark, stream_path(folder, "hover_events"), events.schema, f"{work}/out", f"{work}/checkpoint",
        pause_seconds, files_per_batch=files_per_batch,
    )
    return spark.read.parquet(f"{work}/out/visits")


# ------------------------------------------------------------ entry point

ENTRY_OUTPUTS = ("release_trend", "trend_line", "kmeans_clusters_lloyd", "cluster_scatter", "point_index")


def _checked_session(features, k: int, x_axis: str, y_axis: str) -> list[str]:
    features = kmeans.check_features(features)
    if k not in CLUSTER_COUNTS or not {x_axis, y_axis} <= set(features):
        raise ValueError(f"k must be from {CLUSTER_COUNTS[0]} to {CLUSTER_COUNTS[-1]} and the axes among {features}")
    return features


def _write_session(apps: DataFrame, out: str, features, k: int, x_axis: str, y_axis: str, iterations: int) -> DataFrame:
    """Cluster the catalog; write every labelled row, the plot points and their
    hover index under `out`. Returns the labelled rows as written."""
    model = kmeans.fit_lloyd(apps, features, k, iterations)
    model.assign(apps).select(ID, "name", *features, "prediction").write.mode("overwrite").parquet(f"{out}/_assigned")
    assigned = apps.sparkSession.read.parquet(f"{out}/_assigned")
    sample = points.cluster_sample(assigned, order=points.sample_order(features))
    points.cluster_scatter(sample, x_axis, y_axis).write.mode("overwrite").parquet(f"{out}/cluster_scatter")
    points.point_index(sample, x_axis, y_axis).write.mode("overwrite").parquet(f"{out}/point_index")
    return assigned


def cluster_session_run(spark: SparkSession, folder: str, features=("positive_reviews", "price"), k: int = 5,
                        x_axis: str = "positive_reviews", y_axis: str = "price", iterations: int = ITERATIONS) -> DataFrame:
    """A clustering session with the user's features, cluster count and axes:
    the plot coordinates of every clustered row."""
    features = _checked_session(features, k, x_axis, y_axis)
    out = work_folder(spark, "cluster_session_run", folder)
    assigned = _write_session(_apps(spark, folder), out, features, k, x_axis, y_axis, iterations)
    return assigned.select(ID, "name", "prediction", cluster_label("prediction").alias("cluster_label"),
                           points.axis_value(x_axis).alias("x"), points.axis_value(y_axis).alias("y"))


def run_catalog(spark: SparkSession, catalog_path: str, out: str, k: int = K,
                x_axis: str = X_AXIS, y_axis: str = Y_AXIS, iterations: int = ITERATIONS,
                fmt: str | None = None, features=FEATURES) -> DataFrame:
    """Run the trend and clustering jobs on a catalog and write their outputs.

    `features` are those to cluster on; both axes must be among them. All
    settings are checked before anything is written.

    Writes release_trend, trend_line, kmeans_clusters_lloyd, cluster_scatter
    and point_index under `out` (replacing earlier outputs) and returns one row
    per output with its row count, counted from what was written.
    """
    features = _checked_session(features, k, x_axis, y_axis)
    fmt = fmt or ("csv" if catalog_path.lower().endswith(".csv") else "parquet")
    apps = read_catalog(spark, catalog_path, fmt)
    trend.release_trend(apps).write.mode("overwrite").parquet(f"{out}/release_trend")
    trend.trend_line(trend.trend_fit(apps)).write.mode("overwrite").parquet(f"{out}/trend_line")
    assigned = _write_session(apps, out, features, k, x_axis, y_axis, iterations)
    assigned.select(ID, *features, "prediction").write.mode("overwrite").parquet(f"{out}/kmeans_clusters_lloyd")
    counts = [
        spark.read.parquet(f"{out}/{name}").agg(F.lit(name).alias("output"), F.count("*").alias("rows"))
        for name in ENTRY_OUTPUTS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def catalog_entry_run(spark: SparkSession, folder: str) -> DataFrame:
    """The entry point run on the folder's catalog with the default settings."""
    out = f"{work_folder(spark, 'catalog_entry_run', folder)}/outputs"
    return run_catalog(spark, f"{folder.rstrip('/')}/apps.parquet", out)
