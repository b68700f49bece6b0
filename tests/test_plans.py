"""Plan checks: jobs stay in the JVM, scans read only what they need."""

import inspect

import pytest

from shelfspark.operators import updates
from shelfspark.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOB_NAMES = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_in_job_plans(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_merge_shuffles_once_per_side(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    apps = spark.read.parquet(f"{folder}/apps.parquet")
    feed = spark.read.parquet(f"{folder}/app_updates.parquet")
    plan = _plan(updates.apply_updates(apps, feed))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_max" in plan and "partial_min" in plan


def test_feed_scan_is_pruned(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.01/app_updates.parquet")
    apps = spark.read.parquet(f"{data_dir}/sf0.01/apps.parquet")
    plan = _plan(updates.apply_updates(apps, feed))
    scan = [line for line in plan.splitlines() if "app_updates.parquet" in line][0]
    assert "ccu" not in scan and "ingested_at" not in scan and "discount" not in scan
