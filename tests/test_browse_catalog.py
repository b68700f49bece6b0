import os

import pytest

from fixtures import catalog_rows, small_catalog
from shelfspark.operators import browse, catalog
from shelfspark.schema import CATALOG_COLUMNS, CATALOG_SCHEMA


def test_column_choice(spark):
    cat = small_catalog(spark)
    assert browse.column_report(cat, ["price", "name", "price"]).columns == ["price", "name"]
    assert browse.column_report(cat, ["*", "name"]).columns == CATALOG_COLUMNS
    with pytest.raises(ValueError):
        browse.column_report(cat, ["price", "Price"])


def test_lookup_many_and_one(spark):
    cat = small_catalog(spark)
    ids = spark.createDataFrame([(10,), (10,), (30,), (12345,)], "appID long")
    assert sorted(r.appID for r in browse.lookup(cat, ids, ["appID", "name"]).collect()) == [10, 30]
    assert browse.lookup_one(cat, 777, ["name"]).count() == 0


def test_lookup_filter_reaches_the_scan(spark, data_dir):
    apps = spark.read.parquet(f"{data_dir}/sf0.01/apps.parquet")
    plan = browse.lookup_one(apps, 10, ["appID", "name"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(appID), EqualTo(appID,10)]" in plan
    assert "ReadSchema: struct<appID:bigint,name:string>" in plan


def test_preview_cuts_long_text(spark):
    rows = browse.preview(small_catalog(spark), n=5, width=20, columns=["appID", "name"]).collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    assert rows[3].name == "A Very Long Title..."
    uncut = browse.preview(small_catalog(spark), n=5, width=0, columns=["name"]).collect()
    assert uncut[3].name == "A Very Long Title Indeed"


def test_dedupe_preference(spark):
    rows = catalog_rows([
        (1, "b", 100, 5, 1, None), (1, "a", 100, 5, 1, None), (1, "z", 999, 4, 0, None),
        (2, "x", None, None, 3, None), (2, "y", None, None, None, None),
        (3, "c", 10, 1, 1, "2020"), (3, "c", 10, 1, 1, "2020"),
    ])
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    got = {r.appID: r.name for r in catalog.dedupe(df).collect()}
    assert got == {1: "a", 2: "y", 3: "c"}
    dups = {r.appID: (r.rows, r.distinct_rows) for r in catalog.duplicate_apps(df).collect()}
    assert dups == {1: (3, 3), 2: (2, 2), 3: (2, 1)}


def test_upsert_prefers_new_rows(spark):
    old = small_catalog(spark, [(1, "old", 1, 1, 1, None), (2, "keep", 1, 1, 1, None)])
    new = small_catalog(spark, [(1, "new", 0, 0, 0, None), (3, "added", 1, 1, 1, None)])
    got = {r.appID: r.name for r in catalog.upsert(old, new).collect()}
    assert got == {1: "new", 2: "keep", 3: "added"}


def test_quality_report(spark):
    rows = catalog_rows([(1, "", 1, None, 1, " "), (2, None, 2, 3, 1, "2020")])
    report = {r.column_name: r for r in catalog.quality_report(spark.createDataFrame(rows, CATALOG_SCHEMA)).collect()}
    assert len(report) == 22 and report["appID"].position == 1
    assert (report["name"].nulls, report["name"].blanks) == (1, 1)
    assert (report["release_date"].nulls, report["release_date"].blanks) == (0, 1)
    assert (report["positive_reviews"].nulls, report["positive_reviews"].blanks) == (1, 0)
    assert report["website"].nulls == 2


def test_write_by_year_round_trip_and_pruning(spark, data_dir, scratch):
    apps = spark.read.parquet(f"{data_dir}/sf0.01/apps.parquet")
    out = os.path.join(scratch, "by_year")
    catalog.write_by_year(apps, out)
    catalog.write_by_year(apps, out)
    back = spark.read.parquet(out)
    assert back.count() == apps.count()
    assert back.drop("year").exceptAll(apps).count() == 0
    assert os.path.isdir(os.path.join(out, "year=__HIVE_DEFAULT_PARTITION__"))
    plan = back.where("year = 2020")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_dedupe_handles_extreme_counts(spark):
    low = -(2 ** 63)
    rows = catalog_rows([(1, "min", 5, low, 1, None), (1, "max", 5, 2 ** 63 - 1, 1, None), (1, "none", 5, None, 1, None)])
    got = catalog.dedupe(spark.createDataFrame(rows, CATALOG_SCHEMA)).collect()
    assert [r.name for r in got] == ["max"]


def test_yearly_write_makes_few_files_and_takes_an_empty_catalog(spark, data_dir, scratch):
    import os

    from shelfspark.plans import jobs

    apps = spark.read.parquet(f"{data_dir}/sf0.01/apps.parquet")
    catalog.write_by_year(apps.repartition(40), f"{scratch}/by_year")
    files = [f for _, _, names in os.walk(f"{scratch}/by_year") for f in names if f.endswith(".parquet")]
    assert len(files) < 60 and spark.read.parquet(f"{scratch}/by_year").count() == apps.count()
    apps.where("false").write.parquet(f"{scratch}/apps.parquet")
    assert jobs.catalog_write_by_year(spark, scratch).count() == 0
