"""The entry job writes its five outputs and reads CSV catalogs too."""

import os

from shelfspark.operators import trend
from shelfspark.plans import jobs
from shelfspark.schema import CATALOG_COLUMNS


def test_run_catalog_from_csv_equals_parquet(spark, data_dir, scratch):
    apps = spark.read.parquet(f"{data_dir}/sf0.01/apps.parquet")
    csv_dir = os.path.join(scratch, "catalog_csv")
    apps.select(*CATALOG_COLUMNS).write.option("header", "true").option("escape", '"').csv(csv_dir)
    from_csv = {r.output: r.rows for r in jobs.run_catalog(spark, csv_dir, os.path.join(scratch, "a"), fmt="csv").collect()}
    from_parquet = {r.output: r.rows for r in jobs.run_catalog(
        spark, f"{data_dir}/sf0.01/apps.parquet", os.path.join(scratch, "b")).collect()}
    assert from_csv == from_parquet
    assert set(from_csv) == set(jobs.ENTRY_OUTPUTS)
    assert from_csv["trend_line"] == 100


def test_rerun_replaces_outputs(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    first = sorted(jobs.run_catalog(spark, f"{data_dir}/sf0.001/apps.parquet", out).collect())
    second = sorted(jobs.run_catalog(spark, f"{data_dir}/sf0.001/apps.parquet", out).collect())
    assert first == second
    written = spark.read.parquet(os.path.join(out, "release_trend"))
    expected = trend.release_trend(spark.read.parquet(f"{data_dir}/sf0.001/apps.parquet"))
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
