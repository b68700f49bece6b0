"""Refresh the whole catalog in one run, without readers ever seeing half of it.

Each run writes its tables to a new folder and then adds one row to a small table
of published runs. Readers follow the latest row, so a run that stops half-way
leaves the former tables in place.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.columns import release_year
from shelfspark.operators import catalog, kmeans, trend, updates
from shelfspark.schema import CATALOG_COLUMNS, FEATURES
from shelfspark.sources import exports

PUBLISHED = "number bigint, folder string"


def published_folder(spark: SparkSession, out: str) -> str | None:
    """The folder with the tables of the latest finished run; None before the first."""
    row = _published(spark, out)
    return row and row["folder"]


def _published(spark: SparkSession, out: str):
    try:
        return spark.read.schema(PUBLISHED).parquet(f"{out}/published").orderBy(F.desc("number"), "folder").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish(spark: SparkSession, out: str, folder: str) -> None:
    """Make a folder of finished tables the one that readers see."""
    last = _published(spark, out)
    row = spark.createDataFrame([((last["number"] if last else 0) + 1, folder)], PUBLISHED)
    row.coalesce(1).write.mode("append").parquet(f"{out}/published")


def write_refreshed(apps: DataFrame, files: DataFrame, feed: DataFrame, folder: str, k: int, iterations: int) -> None:
    """Write the refreshed tables to a new folder.

    catalog: `apps` with the records of export files put in and the change feed
    merged, one row per app. rejects: export records that can't become rows.
    quarantine: changes with an invalid operation. release_trend and centres: the
    yearly counts with their line, and the clusters' centres, of the new catalog.
    """
    spark = apps.sparkSession
    exports.export_records(files).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    exports.rejected_rows(records).write.parquet(f"{folder}/rejects")
    updates.quarantine(feed).write.parquet(f"{folder}/quarantine")
    catalog.upsert(apps, exports.accepted_rows(records).drop("file_id")).write.parquet(f"{folder}/upserted")
    merged = updates.apply_to_records(spark.read.parquet(f"{folder}/upserted"), feed)
    merged.select(*CATALOG_COLUMNS).write.parquet(f"{folder}/catalog")
    current = spark.read.parquet(f"{folder}/catalog")
    trend.release_trend(current).write.parquet(f"{folder}/release_trend")
    model = kmeans.fit_lloyd(current, FEATURES, k, iterations)
    model.centres_frame(spark).write.parquet(f"{folder}/centres")


def labelled_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """A run's catalog with each app's release year and cluster (null without all features)."""
    rows = spark.read.parquet(f"{folder}/centres").orderBy("prediction").collect()
    model = kmeans.LloydModel(tuple(FEATURES), tuple(tuple(r[f] for f in FEATURES) for r in rows))
    known = F.lit(True)
    for f in FEATURES:
        known = known & F.col(f).isNotNull()
    return spark.read.parquet(f"{folder}/catalog").select(
        "*", release_year("release_date").alias("year"), F.when(known, model.predict()).alias("prediction"))


def refresh(apps: DataFrame, files: DataFrame, feed: DataFrame, out: str, k: int = 4, iterations: int = 20) -> str:
    """Write and publish all tables of `write_refreshed` under `out`; returns their folder.

    A second run on the same input publishes equal tables. Folders of former runs
    stay, for readers that still use them, until their owner deletes them.
    """
    folder = f"{out}/runs/{uuid.uuid4().hex}"
    write_refreshed(apps, files, feed, folder, k, iterations)
    publish(apps.sparkSession, out, folder)
    return folder
