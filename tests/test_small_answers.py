"""Jobs against answers worked out in plain Python on small made-up tables."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from shelfspark.operators import trend, updates
from shelfspark.plans import jobs

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
FEED = """update_id long, appID long, op string, observed_at timestamp, ingested_at timestamp, price long, discount int,
positive_reviews long, negative_reviews long, ccu long, name string, release_date string"""


@pytest.fixture(scope="module")
def feed():
    """Updates of a few apps in arrival order, some late, some delivered twice."""
    pick, rows = random.Random(3), []
    for i in range(400):
        seen = START + dt.timedelta(hours=i // 4) - dt.timedelta(hours=pick.choice([0, 0, 0, 30]))
        rows.append((i, pick.choice([10, 10, 20, 30]), pick.choice(["upsert", " UPSERT ", "delete", None]), seen, seen,
                     500, pick.choice([0, 0, 50, None]), pick.choice([None, i, 2 * i]), 1, pick.choice([None, i % 37]), "n", None))
    return rows + rows[::9]


def upserts(feed):
    return [r for r in sorted(set(feed), key=lambda r: r[0]) if (r[2] or "").strip().lower() == "upsert"]


def test_daily_ccu_peaks(spark, feed):
    expected = defaultdict(list)
    for r in upserts(feed):
        if r[9] is not None:
            expected[r[1], r[3].date()].append(r[9])
    found = {(r.appID, r.day): (r.peak_ccu, r.samples) for r in updates.daily_ccu_peaks(spark.createDataFrame(feed, FEED)).collect()}
    assert found == {k: (max(v), len(v)) for k, v in expected.items()}


def test_late_updates(spark, feed):
    distinct = sorted(set(feed), key=lambda r: r[0])
    late = {r[0] for r in distinct if any(e[1] == r[1] and e[0] < r[0] and e[3] > r[3] for e in distinct)}
    found = [r.update_id for r in updates.late_updates(spark.createDataFrame(feed, FEED), bucket_width=16).collect()]
    assert sorted(found) == sorted(late) and late


def test_sale_periods(spark, feed):
    expected = set()
    for app in (10, 20, 30):
        runs = []
        for r in sorted((r for r in upserts(feed) if r[1] == app and r[6] is not None), key=lambda r: (r[3], r[0])):
            if not runs or runs[-1][0] != r[6]:
                runs.append([r[6], r[3], 0])
            runs[-1][2] += 1
        for run, after in zip(runs, [*runs[1:], None]):
            if run[0] > 0:
                expected.add((app, run[0], run[1].timestamp(), after and after[1].timestamp(), run[2]))
    found = updates.sale_periods(spark.createDataFrame(feed, FEED)).collect()
    assert {(r.appID, r.discount, r.valid_from.timestamp(), r.valid_to and r.valid_to.timestamp(), r.updates) for r in found} == expected


def test_review_growth(spark, feed):
    seen = defaultdict(list)
    for r in upserts(feed):
        if r[7] is not None:
            seen[r[1]].append(((r[3] - START).total_seconds() / 86_400, r[7]))
    found = {r.appID: r for r in updates.review_growth(spark.createDataFrame(feed, FEED)).collect()}
    assert set(found) == set(seen)
    for app, points in seen.items():
        assert found[app].observations == len(points)
        assert found[app].reviews_per_day == pytest.approx(np.polyfit(*zip(*points), 1)[0], rel=1e-6)
    one = updates.review_growth(spark.createDataFrame([r for r in feed if r[0] == upserts(feed)[1][0]], FEED)).collect()
    assert all(r.reviews_per_day is None for r in one)


def test_trends_by_genre_and_distinct_apps(spark):
    rows = [(1, "A, B,A", "2000/1/1"), (1, "A", "Jan 2, 2000"), (2, "A,", "2003"), (3, "B", "soon"), (4, None, "2001"), (5, "a", "2001")]
    apps = spark.createDataFrame(rows, "appID long, genre string, release_date string")
    found = {r.genre: (r.first_year, r.last_year, r.releases, r.slope) for r in trend.trend_by_genre(apps).collect()}
    assert found["A"][:3] == (2000, 2003, 3) and found["A"][3] == pytest.approx(np.polyfit(range(4), [2, 0, 0, 1], 1)[0])
    assert found["B"] == (2000, 2000, 1, None) and found["a"] == (2001, 2001, 1, None) and len(found) == 3
    years = {tuple(r) for r in trend.yearly_distinct_apps(apps).collect()}
    assert years == {(2000, 1, 2), (2001, 2, 2), (2002, 0, 0), (2003, 1, 1)}


def test_cluster_session(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.cluster_session_run(spark, folder).collect()
    apps = spark.read.parquet(f"{folder}/apps.parquet").where("price is not null and positive_reviews is not null")
    assert len(rows) == apps.count() and {r.cluster_label for r in rows} == {f"Cluster {i}" for i in range(1, 6)}
    assert {(r.appID, r.x, r.y) for r in rows} == {(a.appID, float(a.positive_reviews), a.price / 100) for a in apps.collect()}
    with pytest.raises(ValueError):
        jobs.cluster_session_run(spark, folder, features=("price",), x_axis="price", y_axis="positive_reviews")
