import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fixtures import small_catalog
from shelfspark.functions.columns import release_year
from shelfspark.operators import trend


def test_release_year_examples(spark):
    texts = ["2020/11/1", "Nov 1, 2020", "1 Nov, 2020", "2020-11-01", "2020", "2020/13/45",
             "Q3 2025", "coming soon", "", "20201", None, "x1999-2000", "12345 2011"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.y for r in df.select(release_year("d").alias("y")).collect()]
    assert got == [2020, 2020, 2020, 2020, 2020, 2020, 2025, None, None, None, None, 1999, 2011]


def test_zero_year_counts_and_fit(spark):
    out = {r.year: r for r in trend.release_trend(small_catalog(spark)).collect()}
    assert {y: r.n for y, r in out.items()} == {2018: 1, 2019: 0, 2020: 2, 2021: 3, 2022: 4}
    fit = trend.trend_fit(small_catalog(spark)).first()
    assert fit.slope == pytest.approx(0.9)
    assert fit.intercept == pytest.approx(-1816)
    assert fit.years == 5
    m, b = np.polyfit([2018, 2019, 2020, 2021, 2022], [1, 0, 2, 3, 4], 1)
    assert out[2021].fitted == pytest.approx(m * 2021 + b)


def test_trend_line_runs_past_the_data(spark):
    line = trend.trend_line(trend.trend_fit(small_catalog(spark))).orderBy("i").collect()
    assert len(line) == 100
    xs = np.linspace(1997, 2023, 100)
    assert [r.x for r in line] == pytest.approx(list(xs))
    assert line[0].y == pytest.approx(-18.7)
    assert line[-1].y == pytest.approx(4.7)


def test_degenerate_series(spark):
    empty = small_catalog(spark, [(1, "a", 1, 1, 1, "soon")])
    assert trend.release_trend(empty).count() == 0
    fit = trend.trend_fit(empty).first()
    assert fit.slope is None and fit.intercept is None and fit.years == 0
    one = small_catalog(spark, [(1, "a", 1, 1, 1, "2020"), (2, "b", 1, 1, 1, "2020")])
    assert [(r.year, r.n, r.fitted) for r in trend.release_trend(one).collect()] == [(2020, 2, None)]
    flat = small_catalog(spark, [(i, "a", 1, 1, 1, str(2000 + i % 3)) for i in range(9)])
    assert trend.trend_fit(flat).first().slope == pytest.approx(0.0)


def test_bounds_and_count_in_year(spark):
    cat = small_catalog(spark)
    b = trend.year_bounds(cat).first()
    assert (b.min_year, b.max_year) == (2018, 2022)
    assert trend.count_in_year(cat, 2021).first().n == 3
    assert trend.count_in_year(cat, 1990).first().n == 0


def test_group_slope_matches_polyfit(spark):
    rows = [(1, "D", "2001"), (2, "D", "2001"), (3, "D", "2004"), (4, "E", "2010"), (5, " D ", "2003")]
    df = spark.createDataFrame(rows, "appID long, developer string, release_date string")
    got = {r.developer: r for r in trend.trend_by_developer(df).collect()}
    m, _ = np.polyfit([2001, 2002, 2003, 2004], [2, 0, 1, 1], 1)
    assert got["D"].slope == pytest.approx(m)
    assert (got["D"].first_year, got["D"].last_year, got["D"].releases) == (2001, 2004, 4)
    assert got["E"].slope is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=1990, max_value=2030), min_size=1, max_size=40))
def test_series_is_contiguous_and_sums_to_dated_rows(spark, years):
    df = spark.createDataFrame([(str(y),) for y in years], "release_date string")
    out = trend.release_trend(df).orderBy("year").collect()
    assert [r.year for r in out] == list(range(min(years), max(years) + 1))
    assert sum(r.n for r in out) == len(years)
    if len(set(years)) >= 1 and max(years) > min(years):
        xs = list(range(min(years), max(years) + 1))
        ns = [years.count(x) for x in xs]
        m, b = np.polyfit(xs, ns, 1)
        assert out[0].fitted == pytest.approx(m * xs[0] + b, abs=1e-6)


def test_point_labels(spark):
    labels = {r.year: r.label for r in trend.trend_point_labels(small_catalog(spark)).collect()}
    assert labels[2019] == "Year: 2019\nGames Published: 0"


def test_utc_day_ignores_session_zone(spark):
    from shelfspark.functions.columns import utc_day

    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(utc_day("t").alias("d")).first().d == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_approx_developers_within_five_percent(spark, data_dir):
    from pyspark.sql import functions as F

    apps = spark.read.parquet(f"{data_dir}/sf0.1/apps.parquet")
    dev = F.trim(F.col("developer"))
    exact = {r.year: r.n for r in apps.select(release_year("release_date").alias("year"), dev.alias("d"))
             .where("year IS NOT NULL AND d IS NOT NULL AND d <> ''")
             .groupBy("year").agg(F.countDistinct("d").alias("n")).collect()}
    est = {r.year: r.developers_estimate for r in trend.approx_distinct_developers_by_year(apps).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
