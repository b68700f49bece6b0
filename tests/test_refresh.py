"""Published runs, CSV exports, cluster moves and visits, on the given tables and made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import rows_match
from fixtures import small_catalog
from shelfspark import streaming
from shelfspark.operators import updates
from shelfspark.plans import jobs, refresh
from shelfspark.schema import CATALOG_COLUMNS, UPDATE_FIELDS
from shelfspark.session import work_folder
from shelfspark.sources import exports


def tables(spark, folder):
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("apps", "export_files", "app_updates")]


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_refresh_equals_its_steps(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.catalog_refresh_run(spark, folder)
    upserted = jobs.catalog_upsert_exports(spark, folder)
    _, _, feed = tables(spark, folder)
    assert same(rows.select("appID", *UPDATE_FIELDS), updates.apply_updates(upserted, feed).drop("last_observed_at"))
    gone = feed.where("lower(trim(op)) = 'delete'").select("appID")
    rest = [c for c in CATALOG_COLUMNS if c not in UPDATE_FIELDS]
    kept, fresh = (rows.select(*rest).join(upserted.select("appID").join(gone, "appID", "left_anti"), "appID", how) for how in ("left_semi", "left_anti"))
    assert kept.exceptAll(upserted.select(*rest)).isEmpty() and fresh.count() > 0
    assert fresh.where(" or ".join(f"{c} is not null" for c in rest[1:])).isEmpty()
    complete = rows.where("price is not null and positive_reviews is not null and negative_reviews is not null")
    assert complete.where("prediction is null").isEmpty() and complete.count() == rows.where("prediction is not null").count()


def test_second_refresh_changes_nothing_and_a_stopped_one_stays_hidden(spark, data_dir, scratch, monkeypatch):
    apps, files, feed = tables(spark, f"{data_dir}/sf0.001")
    assert refresh.published_folder(spark, scratch) is None
    first = refresh.refresh(apps, files, feed, scratch, iterations=3)
    again = spark.read.parquet(f"{first}/catalog")
    second = refresh.refresh(again, files, feed, scratch, iterations=3)
    assert first != second == refresh.published_folder(spark, scratch)
    for table in ("catalog", "rejects", "quarantine", "release_trend", "centres"):
        assert same(spark.read.parquet(f"{first}/{table}"), spark.read.parquet(f"{second}/{table}")), table
    monkeypatch.setattr(refresh.trend, "release_trend", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.refresh(apps.limit(5), files, feed, scratch, iterations=3)
    assert refresh.published_folder(spark, scratch) == second


def test_exported_csv_reads_back(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = jobs.catalog_export_csv(spark, folder)
    written = f"{work_folder(spark, 'catalog_export_csv', folder)}/files"
    bodies = spark.read.text(written, wholetext=True).select(F.lit(1).cast("long").alias("file_id"), F.lit("f").alias("file_name"), F.col("value").alias("body"))
    back = exports.ingest_exports(bodies).drop("file_id")
    assert exports.rejected_records(bodies).isEmpty() and back.count() == rows.count()
    merged = updates.apply_updates(spark.read.parquet(f"{folder}/apps.parquet"), spark.read.parquet(f"{folder}/app_updates.parquet"))
    blank = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in UPDATE_FIELDS]
    assert same(back.select("appID", *blank), merged.select("appID", *blank))


def test_csv_record_quotes_only_where_needed(spark):
    rows = small_catalog(spark, [(1, ' a "b", c\r', None, -5, 1, "x\ny"), (2, "", 7, 0, 0, " é ")])
    found = [r[0] for r in rows.orderBy("appID").select(exports.csv_record()).collect()]
    assert found == ['1," a ""b"", c\r"' + "," * 9 + "-5,1," + "," * 6 + '"x\ny",,,', "2" + "," * 10 + "0,0,7" + "," * 6 + " é ,,,"]


def test_moves_lead_to_the_current_clusters(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    last = {}
    for r in jobs.cluster_moves(spark, folder).orderBy("appID", "moved_at").collect():
        assert r.from_cluster != r.to_cluster and (r.appID not in last or last[r.appID] == r.from_cluster)
        last[r.appID] = r.to_cluster
    now = {r.appID: r.prediction for r in jobs.kmeans_assign_updates(spark, folder).collect()}
    assert last and all(now.get(app) == cluster for app, cluster in last.items())


def visits(rows, pause):
    found = []
    for session, at in sorted(rows):
        if found and found[-1][0] == session and at - found[-1][2] <= pause:
            found[-1][2:] = [at, found[-1][3] + 1]
        else:
            found.append([session, at, at, 1])
    return found


def test_visits_with_late_requests_and_a_restart(spark, scratch):
    pick, start = random.Random(6), dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(pick.choice("aab"), start + dt.timedelta(seconds=pick.choice([60, 300]) * pick.randrange(400))) for _ in range(150)]
    rows += [("c", start), ("c", start + dt.timedelta(seconds=300)), ("c", start + dt.timedelta(seconds=600, microseconds=1))]
    schema = "session_id string, at timestamp"
    for part in (rows[::2], rows[1::2]):
        spark.createDataFrame(part, schema).repartition(2).write.mode("append").parquet(f"{scratch}/events")
        streaming.hover_visits_stream(spark, f"{scratch}/events", schema, f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=1)
    ok, message = rows_match(spark.read.parquet(f"{scratch}/out/visits").collect(), visits(rows, dt.timedelta(seconds=300)))
    assert ok, message


def test_visits_of_the_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    events = spark.read.parquet(f"{folder}/hover_events.parquet").select("session_id", "at").collect()
    expected = visits([(r.session_id, r.at.astimezone(dt.timezone.utc)) for r in events], dt.timedelta(minutes=5))
    ok, message = rows_match(jobs.stream_hover_visits(spark, folder).collect(), expected)
    assert ok, message
