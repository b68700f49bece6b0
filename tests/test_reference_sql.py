"""Each job matches its DuckDB reference SQL on the given tables."""

import os

import pytest

from compare import duckdb_views, rows_match
from shelfspark.plans import jobs
from shelfspark.plans.reference_sql import JOB_SQL

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(n for n in JOB_SQL if hasattr(jobs, n)))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    got = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    expected = duckdb_views(path).execute(JOB_SQL[name]).fetchall()
    ok, message = rows_match(got, expected)
    assert ok, message
