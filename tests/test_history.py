"""Apps through time against a replay of the feed in plain Python, on made-up updates."""

import datetime as dt
import random

import pytest

from fixtures import small_catalog
from shelfspark.operators import history, updates
from shelfspark.operators.catalog import dedupe
from shelfspark.plans import jobs
from shelfspark.schema import UPDATE_FIELDS

SCHEMA = """update_id long, appID long, op string, observed_at timestamp, ingested_at timestamp, name string, price long,
discount int, positive_reviews long, negative_reviews long, ccu long, release_date string"""
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
ABSENT = (False, None, None, None, None, None)


def made_up_feed(seed, count=500):
    """Updates of busy and quiet apps: late, repeated, several at one moment, invalid ones."""
    pick, rows = random.Random(seed), []
    for i in range(count):
        seen = START + dt.timedelta(hours=i // 3 - pick.choice([0, 0, 0, 40]), days=3 * (i > 300))
        rows.append((i, pick.choice([10, 10, 10, 20, 40, 100, 777, 888]), pick.choice(["upsert", "upsert", " UPSERT ", "delete", None, "refresh"]), seen,
                     seen, pick.choice([None, "A", "a"]), pick.choice([None, 0, 500]), None, pick.choice([None, None, i // 50]), None, None,
                     pick.choice([None, None, "2020"])))
    pick.shuffle(rows)
    return rows + rows[::7]


def replay(start, feed):
    """Per app, (time, state) at the start and after each moment with a valid update."""
    states = {r.appID: [(None, (True, *[r[f] for f in UPDATE_FIELDS]))] for r in start}
    at = {f: SCHEMA.replace(",", "").split()[::2].index(f) for f in UPDATE_FIELDS}
    for u in sorted({r[0]: r for r in feed}.values(), key=lambda r: (r[3], r[0])):
        op, own = (u[2] or "").strip().lower(), states.setdefault(u[1], [(None, ABSENT)])
        if op not in ("upsert", "delete"):
            continue
        old = own[-1][1]
        new = ABSENT if op == "delete" else (True, *[old[i] if u[at[f]] is None else u[at[f]] for i, f in enumerate(UPDATE_FIELDS, 1)])
        if own[-1][0] == u[3]:
            own[-1] = (u[3], new)
        else:
            own.append((u[3], new))
    return states


@pytest.fixture(scope="module", params=[1, 2])
def case(spark, request):
    feed = made_up_feed(request.param)
    catalog = small_catalog(spark).unionByName(small_catalog(spark).limit(3))
    return catalog, spark.createDataFrame(feed, SCHEMA).repartition(5), replay(dedupe(catalog).collect(), feed)


def test_versions(case):
    catalog, feed, states = case
    expected = []
    for app, own in states.items():
        runs = []
        for at, state in own:
            if not runs or runs[-1][1] != state:
                runs.append((at, state))
        ends = [at for at, _ in runs[1:]] + [None]
        present = [(app, *state[1:], at, end) for (at, state), end in zip(runs, ends) if state[0]]
        expected += [(app, n, *version[1:]) for n, version in enumerate(present, 1)]
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    for width in (history.MICROS_PER_DAY, 3_600_000_000 * 7):
        found = history.versions(catalog, feed, width).collect()
        assert sorted([(*r[:-2], utc(r[-2]), utc(r[-1])) for r in found], key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    now = {tuple(r)[:-1] for r in updates.apply_updates(catalog, feed).collect()}
    assert {(r.appID, *[r[f] for f in UPDATE_FIELDS]) for r in found if r.valid_to is None} == now


def test_daily_totals(case):
    catalog, feed, states = case
    valid = {r.update_id: r.observed_at.astimezone(dt.timezone.utc).date() for r in updates.valid_updates(feed).collect()}
    rows = history.daily_totals(catalog, feed).orderBy("day").collect()
    first, last = min(valid.values()), max(valid.values())
    assert [r.day for r in rows] == [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for r in rows:
        now = [[s for at, s in own if at is None or at.date() <= r.day][-1] for own in states.values()]
        prices = [s[1 + UPDATE_FIELDS.index("price")] for s in now if s[0]]
        known = [p for p in prices if p is not None]
        assert (r.updates, r.apps, r.free_apps) == (list(valid.values()).count(r.day), len(prices), known.count(0))
        assert r.avg_price_dollars == pytest.approx(sum(known) / len(known) / 100)
    assert history.daily_totals(catalog, feed.where("op is null")).count() == 0


def test_jobs_agree_with_the_merge(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    merged = jobs.catalog_apply_updates(spark, folder).drop("last_observed_at")
    versions = jobs.catalog_history(spark, folder)
    current = versions.where("valid_to is null").select(*merged.columns)
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()
    last = jobs.catalog_daily_totals(spark, folder).orderBy("day").tail(1)[0]
    assert last.apps == merged.count() and last.free_apps == merged.where("price = 0").count()
    assert jobs.hover_price_at_request(spark, folder).count() == spark.read.parquet(f"{folder}/hover_events.parquet").count()
