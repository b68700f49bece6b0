"""Streams equal their batch jobs however the input is split and restarted."""

import os
import shutil

from compare import rows_match
from shelfspark import streaming
from shelfspark.operators import updates
from shelfspark.operators.trend import release_trend
from shelfspark.plans import jobs


def _split(spark, src, dest, parts):
    """Copy a table into `parts` Parquet files, in stored order (one file each)."""
    df = spark.read.parquet(src)
    os.makedirs(dest, exist_ok=True)
    files = []
    n = df.count()
    rows = df.collect()
    step = (n + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        if not chunk:
            continue
        path = os.path.join(dest, f"part-{i:03d}")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        files.append(path)
    return df.schema, files


def _stage(files, feed_dir, upto):
    """Make the first `upto` part files visible to the stream source folder."""
    os.makedirs(feed_dir, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                target = os.path.join(feed_dir, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    shutil.copy(os.path.join(f, name), target)


def test_merge_stream_with_restart_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    apps = spark.read.parquet(f"{folder}/apps.parquet")
    schema, files = _split(spark, f"{folder}/app_updates.parquet", f"{scratch}/parts", 5)
    feed_dir, out, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    _stage(files, feed_dir, 2)
    streaming.merge_updates_stream(spark, apps, feed_dir, schema, out, ckpt, with_trend=True, files_per_batch=1)
    _stage(files, feed_dir, 5)
    streaming.merge_updates_stream(spark, apps, feed_dir, schema, out, ckpt, with_trend=True, files_per_batch=2)
    feed = spark.read.parquet(f"{folder}/app_updates.parquet")
    batch = updates.apply_updates(apps, feed)
    ok, msg = rows_match(streaming.merged_catalog(spark, out).collect(), batch.collect())
    assert ok, msg
    ok, msg = rows_match(spark.read.parquet(f"{out}/trend").collect(), release_trend(batch).collect())
    assert ok, msg


def test_daily_counts_stream_with_restart_equals_batch(spark, data_dir, scratch):
    from pyspark.sql import functions as F
    from shelfspark.functions.columns import utc_day

    folder = f"{data_dir}/sf0.01"
    schema, files = _split(spark, f"{folder}/app_updates.parquet", f"{scratch}/parts", 4)
    feed_dir, out, ckpt = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ckpt"
    _stage(files, feed_dir, 1)
    streaming.daily_update_counts_stream(spark, feed_dir, schema, out, ckpt, files_per_batch=1)
    _stage(files, feed_dir, 4)
    streaming.daily_update_counts_stream(spark, feed_dir, schema, out, ckpt, files_per_batch=1)
    feed = spark.read.parquet(f"{folder}/app_updates.parquet")
    expected = feed.groupBy("appID", utc_day("observed_at").alias("day")).agg(
        F.countDistinct("update_id").alias("updates"), F.max("observed_at").alias("last_observed_at"))
    ok, msg = rows_match(spark.read.parquet(f"{out}/daily").select(*expected.columns).collect(), expected.collect())
    assert ok, msg


def test_stream_jobs_on_table_folder(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = jobs.catalog_updates_stream(spark, folder).collect()
    ok, msg = rows_match(got, jobs.catalog_apply_updates(spark, folder).collect())
    assert ok, msg


def test_merge_stream_shows_a_changed_catalog_without_new_feed_files(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    apps = spark.read.parquet(f"{folder}/apps.parquet")
    schema, files = _split(spark, f"{folder}/app_updates.parquet", f"{scratch}/parts", 1)
    _stage(files, f"{scratch}/feed", 1)
    feed = spark.read.parquet(f"{folder}/app_updates.parquet")
    for catalog in (apps.where("appID % 20 = 0"), apps, apps.limit(3)):
        streaming.merge_updates_stream(spark, catalog, f"{scratch}/feed", schema, f"{scratch}/out", f"{scratch}/ckpt", with_trend=True)
        expected = updates.apply_updates(catalog, feed)
        ok, msg = rows_match(streaming.merged_catalog(spark, f"{scratch}/out").collect(), expected.collect())
        assert ok, msg
        ok, msg = rows_match(spark.read.parquet(f"{scratch}/out/trend").collect(), release_trend(expected).collect())
        assert ok, msg


def _files(folder):
    """Data files below a folder with their times, by part."""
    found = {}
    for path, _, names in os.walk(folder):
        for name in (n for n in names if n.endswith(".parquet")):
            found.setdefault(os.path.basename(path), set()).add((name, os.path.getmtime(os.path.join(path, name))))
    return found


def test_a_batch_rewrites_only_its_own_parts(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    apps, feed = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("apps", "app_updates"))
    one = apps.select("appID").first()[0]
    feed.where(f"appID = {one}").limit(1).unionByName(feed.where(f"appID != {one}").limit(50)).coalesce(1).write.parquet(f"{scratch}/feed")
    seen = []

    def run():
        streaming.merge_updates_stream(spark, apps, f"{scratch}/feed", feed.schema, f"{scratch}/out", f"{scratch}/ckpt")
        streaming.daily_update_counts_stream(spark, f"{scratch}/feed", feed.schema, f"{scratch}/days", f"{scratch}/ckpt2")
        seen.append((_files(f"{scratch}/out/state"), _files(f"{scratch}/days/daily")))

    run()
    # A delete of one app, made up for the test.
    late = feed.limit(1).selectExpr(*[{"appID": f"{one}L appID", "op": "'delete' op", "update_id": "-1L update_id"}.get(c, c) for c in feed.columns])
    late.write.mode("append").parquet(f"{scratch}/feed")
    run()
    for before, after in zip(*seen):
        assert sum(before.get(part) != files for part, files in after.items()) == 1 and set(before) <= set(after)
