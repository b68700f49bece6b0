"""Change-feed merge against a brute-force replay, on a made-up feed with odd rows."""

import datetime as dt

import pytest

from compare import duckdb_views, rows_match
from fixtures import small_catalog
from shelfspark.operators import updates as U
from shelfspark.plans.reference_sql import LATE_UPDATES_SQL, PRICE_HISTORY_SQL

SCHEMA = ("update_id long, appID long, op string, observed_at timestamp, ingested_at timestamp, "
          "name string, price long, discount int, positive_reviews long, negative_reviews long, "
          "ccu long, release_date string")
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _t(hours):
    return T0 + dt.timedelta(hours=hours)


# Made-up feed: late rows, a redelivered copy, delete then re-add, null fields,
# invalid ops, an app not in the catalog and ties on observed_at.
FEED = [
    (1, 10, "upsert", _t(5), _t(5), "Alpha 2", None, None, None, None, 7, None),
    (2, 10, " UPSERT ", _t(1), _t(6), "Alpha old", 50, None, None, None, 9, None),
    (3, 20, "delete", _t(2), _t(2), None, None, None, None, None, None, None),
    (4, 20, "Upsert", _t(3), _t(3), None, 10, None, None, None, None, None),
    (5, 30, "delete", _t(4), _t(4), None, None, None, None, None, None, None),
    (6, 40, "refresh", _t(1), _t(1), "X", 1, None, 1, 1, None, None),
    (7, 40, None, _t(1), _t(1), "Y", 1, None, 1, 1, None, None),
    (8, 999, "upsert", _t(2), _t(2), None, 5, None, None, None, None, "2023"),
    (9, 999, "upsert", _t(2), _t(3), "New", None, None, None, None, None, None),
    (9, 999, "upsert", _t(2), _t(3), "New", None, None, None, None, None, None),
    (10, 50, "upsert", _t(7), _t(8), None, 1500, None, None, None, None, None),
    (11, 50, "upsert", _t(7), _t(8), None, 1500, None, None, None, None, None),
    (12, 50, "upsert", _t(9), _t(9), None, 1400, None, None, None, None, None),
    (13, 50, "upsert", _t(6), _t(10), None, 1500, None, None, None, None, None),
]

FIELDS = ["name", "price", "positive_reviews", "negative_reviews", "release_date"]


def replay(catalog_rows, feed):
    """Apply valid updates one at a time in (observed_at, update_id) order."""
    state = {r["appID"]: dict(r, last_observed_at=None) for r in catalog_rows}
    seen, valid = set(), []
    for u in feed:
        if u["update_id"] in seen:
            continue
        seen.add(u["update_id"])
        if u["op"] is not None and u["op"].strip().lower() in ("upsert", "delete"):
            valid.append(u)
    for u in sorted(valid, key=lambda u: (u["observed_at"], u["update_id"])):
        app = u["appID"]
        if u["op"].strip().lower() == "delete":
            state.pop(app, None)
            continue
        row = state.setdefault(app, dict(dict.fromkeys(FIELDS), appID=app, last_observed_at=None))
        for f in FIELDS:
            if u[f] is not None:
                row[f] = u[f]
        row["last_observed_at"] = u["observed_at"]
    return state


def _feed(spark):
    return spark.createDataFrame(FEED, SCHEMA)


def test_merge_matches_replay(spark):
    cat = small_catalog(spark)
    got = {r.appID: r.asDict() for r in U.apply_updates(cat, _feed(spark)).collect()}
    base = [r.asDict() for r in cat.select("appID", *FIELDS).collect()]
    expected = replay(base, [r.asDict() for r in _feed(spark).collect()])
    assert set(got) == set(expected)
    for app, row in expected.items():
        for f in FIELDS + ["last_observed_at"]:
            g, e = got[app][f], row[f]
            if isinstance(e, dt.datetime):
                assert g.timestamp() == e.timestamp()
            else:
                assert g == e, (app, f)
    assert got[20]["name"] is None and got[20]["price"] == 10
    assert got[10]["name"] == "Alpha 2" and got[10]["price"] == 50
    assert 30 not in got and got[999]["name"] == "New"


def test_merge_on_real_feed_matches_replay(spark, data_dir):
    from shelfspark.operators.catalog import dedupe

    apps = spark.read.parquet(f"{data_dir}/sf0.001/apps.parquet")
    feed = spark.read.parquet(f"{data_dir}/sf0.001/app_updates.parquet")
    got = {r.appID: r for r in U.apply_updates(apps, feed).collect()}
    base = [r.asDict() for r in dedupe(apps).select("appID", *FIELDS).collect()]
    expected = replay(base, [r.asDict() for r in feed.collect()])
    assert set(got) == set(expected)
    for app, row in expected.items():
        assert [getattr(got[app], f) for f in FIELDS] == [row[f] for f in FIELDS]


def test_as_of_before_any_arrival_is_the_catalog(spark):
    cat = small_catalog(spark)
    out = U.as_of(cat, _feed(spark), T0 - dt.timedelta(days=1)).collect()
    assert len(out) == 12 and all(r.last_observed_at is None for r in out)


def test_change_summary(spark):
    kinds = {r.appID: r.kind for r in U.change_summary(small_catalog(spark), _feed(spark)).collect()}
    assert kinds == {10: "changed", 20: "changed", 30: "removed", 50: "changed", 999: "added"}


def test_quarantine_and_dedupe(spark):
    q = {r.update_id: r.reason for r in U.quarantine(_feed(spark)).collect()}
    assert q == {6: "unknown_op", 7: "missing_op"}
    assert U.dedupe_updates(_feed(spark)).count() == 13


def test_price_history_runs(spark):
    runs = [(r.run_no, r.price, r.updates, r.valid_to is None)
            for r in U.price_history(_feed(spark), bucket_seconds=3600).where("appID = 50").orderBy("run_no").collect()]
    assert runs == [(1, 1500, 3, False), (2, 1400, 1, True)]


def test_new_apps(spark):
    rows = U.new_apps(small_catalog(spark), _feed(spark)).collect()
    assert [(r.appID, r.upserts, r.name) for r in rows] == [(999, 2, "New")]


@pytest.mark.parametrize("width", [1, 7, 4096])
def test_late_updates_bucketing_is_exact(spark, data_dir, width):
    folder = f"{data_dir}/sf0.01"
    got = [tuple(r) for r in U.late_updates(spark.read.parquet(f"{folder}/app_updates.parquet"), width).collect()]
    ok, msg = rows_match(got, duckdb_views(folder).execute(LATE_UPDATES_SQL).fetchall())
    assert ok, msg


@pytest.mark.parametrize("seconds", [1, 600, 86400 * 30])
def test_price_history_bucketing_is_exact(spark, data_dir, seconds):
    folder = f"{data_dir}/sf0.01"
    feed = spark.read.parquet(f"{folder}/app_updates.parquet")
    got = [tuple(r) for r in U.price_history(feed, seconds).collect()]
    ok, msg = rows_match(got, duckdb_views(folder).execute(PRICE_HISTORY_SQL).fetchall())
    assert ok, msg


def test_approx_daily_distinct_within_five_percent(spark, data_dir):
    from pyspark.sql import functions as F
    from shelfspark.functions.columns import utc_day

    feed = spark.read.parquet(f"{data_dir}/sf0.1/app_updates.parquet")
    exact = {r.day: r.n for r in feed.groupBy(utc_day("observed_at").alias("day")).agg(
        F.countDistinct("appID").alias("n")).collect()}
    est = {r.day: r.apps_estimate for r in U.approx_daily_distinct_apps(feed).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_top_updated_apps_share(spark):
    rows = U.top_updated_apps(_feed(spark)).orderBy("rank").collect()
    assert rows[0].appID == 50 and rows[0].updates == 4
    assert rows[0].share == pytest.approx(4 / 13)


@pytest.mark.parametrize("seconds", [1, 86400 * 400])
def test_sale_periods_bucketing_is_exact(spark, data_dir, seconds):
    from shelfspark.plans.reference_sql import SALE_PERIODS_SQL

    folder = f"{data_dir}/sf0.01"
    feed = spark.read.parquet(f"{folder}/app_updates.parquet")
    got = [tuple(r) for r in U.sale_periods(feed, seconds).collect()]
    ok, msg = rows_match(got, duckdb_views(folder).execute(SALE_PERIODS_SQL).fetchall())
    assert ok, msg


def test_materialized_runs_equal_recomputed(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/app_updates.parquet")
    a = sorted(tuple(r) for r in U.price_history(feed).collect())
    b = sorted(tuple(r) for r in U.price_history(feed, materialize=True).collect())
    assert a == b
    c = sorted(tuple(r) for r in U.late_updates(feed).collect())
    d = sorted(tuple(r) for r in U.late_updates(feed, materialize=True).collect())
    assert c == d
