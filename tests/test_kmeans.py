import random

import numpy as np
import pytest

from fixtures import small_catalog
from shelfspark.operators import kmeans
from shelfspark.plans import jobs
from shelfspark.schema import FEATURES


def _groups(assigned):
    by = {}
    for r in assigned.collect():
        by.setdefault(r.prediction, set()).add(r.appID)
    return sorted(map(sorted, by.values()))


def test_lloyd_finds_the_three_groups(spark):
    cat = small_catalog(spark)
    model = kmeans.fit_lloyd(cat, FEATURES, 3, 20)
    assert _groups(model.assign(cat)) == [[10, 20, 30], [40, 50, 60], [70, 80, 90]]
    centres = sorted(model.centres)
    assert centres[0] == pytest.approx((33, 12, 3))
    assert centres[1] == pytest.approx((2032.3333333, 500, 50))
    assert centres[2] == pytest.approx((6032, 9000, 800))
    summary = kmeans.centre_summary(model, cat, spark).collect()
    assert sum(r.cost for r in summary) == pytest.approx(60764.6667, rel=1e-6)
    assert sum(r.size for r in summary) == 9


def test_mllib_finds_the_three_groups(spark):
    model, rows = kmeans.fit_mllib(small_catalog(spark), FEATURES, 3)
    assert _groups(model.transform(rows)) == [[10, 20, 30], [40, 50, 60], [70, 80, 90]]
    rows.unpersist()


def test_lloyd_is_independent_of_partitioning(spark, data_dir):
    apps = spark.read.parquet(f"{data_dir}/sf0.01/apps.parquet")
    one = kmeans.fit_lloyd(apps.coalesce(1), FEATURES, 4, 20)
    seven = kmeans.fit_lloyd(apps.repartition(7), FEATURES, 4, 20)
    assert one.centres == seven.centres


def test_fewer_points_than_k(spark):
    cat = small_catalog(spark, [(1, "a", 1, 1, 1, None), (2, "b", 1, 1, 1, None), (3, "c", 9, 9, 9, None)])
    model = kmeans.fit_lloyd(cat, FEATURES, 4, 5)
    assert len(model.centres) == 2


def test_jobs_without_clusterable_rows(spark, scratch):
    cat = small_catalog(spark, [(1, "a", None, 1, 1, None)])
    assert kmeans.fit_lloyd(cat, FEATURES, 2, 5).centres == ()
    cat.write.parquet(f"{scratch}/apps.parquet")
    clusters = jobs.kmeans_clusters(spark, scratch)
    assert clusters.columns == ["appID", "prediction", "c_price", "c_positive", "c_negative"] and clusters.count() == 0
    assert jobs.kmeans_model_save(spark, scratch).count() == 0
    assert [tuple(r) for r in jobs.kmeans_k_sweep(spark, scratch).collect()] == [(k, 0, 0.0) for k in range(2, 8)]
    assert [tuple(r) for r in jobs.kmeans_silhouette(spark, scratch).collect()] == [(k, 0, None, False) for k in range(2, 8)]


def test_silhouette_compares_all_pairs(spark):
    """Against distances between all pairs of rows, with repeated rows and one far away."""
    pick = random.Random(4)
    rows = [(i, "n", pick.choice([0, 99, 1999, 2099]), pick.randrange(40), pick.randrange(5), None) for i in range(60)] + [(99, "n", 900_000, 1, 1, None)]
    cat = small_catalog(spark, rows + rows[:7])
    found = {r.k: r for r in kmeans.silhouettes(cat, FEATURES, range(2, 8), 20).collect()}
    points = {}
    for k in found:
        assigned = kmeans.fit_lloyd(cat, FEATURES, k, 20).assign(cat).collect()
        points = [(np.array([r[f] for f in FEATURES], float), r.prediction) for r in assigned]
        total = 0
        for i, (x, own) in enumerate(points):
            away = {}
            for j, (y, c) in enumerate(points):
                if i != j:
                    away.setdefault(c, []).append(((x - y) ** 2).sum())
            a, b = np.mean(away.pop(own, [np.nan])), min(map(np.mean, away.values()))
            total += 0 if np.isnan(a) or max(a, b) == 0 else (b - a) / max(a, b)
        assert found[k].silhouette == pytest.approx(total / len(points), rel=1e-9) and found[k].clusters == len({c for _, c in points})
    top = max(r.silhouette for r in found.values())
    assert [k for k, r in found.items() if r.best] == [min(k for k, r in found.items() if r.silhouette >= top - 1e-9)]


def test_feature_checks(spark):
    with pytest.raises(ValueError):
        kmeans.cluster_input(small_catalog(spark), [])
    with pytest.raises(ValueError):
        kmeans.cluster_input(small_catalog(spark), ["price", "ccu"])
    out = kmeans.cluster_input(small_catalog(spark), ["positive_reviews"])
    assert out.columns == ["appID", "name", "f0"] and out.count() == 11


def test_mllib_job_laws(spark, data_dir):
    rows = jobs.kmeans_clusters(spark, f"{data_dir}/sf0.01").collect()
    apps = {r.appID: r for r in spark.read.parquet(f"{data_dir}/sf0.01/apps.parquet").collect()}
    centres = {r.prediction: (r.c_price, r.c_positive, r.c_negative) for r in rows}
    assert len(centres) <= 4 and len(set(centres.values())) == len(centres)
    for r in rows:
        a = apps[r.appID]
        f = (a.price, a.positive_reviews, a.negative_reviews)
        own = sum((x - c) ** 2 for x, c in zip(f, centres[r.prediction]))
        for c in centres.values():
            assert own <= sum((x - y) ** 2 for x, y in zip(f, c)) * (1 + 1e-9) + 1e-6


def test_k_sweep_costs_fall(spark, data_dir):
    rows = sorted(jobs.kmeans_k_sweep(spark, f"{data_dir}/sf0.01").collect())
    assert [r.k for r in rows] == [2, 3, 4, 5, 6, 7]
    single = {k: jobs.kmeans_centres(spark, f"{data_dir}/sf0.01", k=k).agg({"cost": "sum"}).first()[0]
              for k in (2, 5)}
    by_k = {r.k: r.cost for r in rows}
    assert by_k[2] == pytest.approx(single[2]) and by_k[5] == pytest.approx(single[5])


def test_model_save_round_trip(spark, data_dir):
    saved = jobs.kmeans_model_save(spark, f"{data_dir}/sf0.001")
    direct, rows = kmeans.fit_mllib(spark.read.parquet(f"{data_dir}/sf0.001/apps.parquet"))
    expected = {r.appID: r.prediction for r in direct.transform(rows).collect()}
    assert {r.appID: r.prediction for r in saved.collect()} == expected


def test_feature_vector_round_trip(spark):
    from pyspark.ml.functions import vector_to_array

    cat = kmeans.complete_rows(small_catalog(spark), FEATURES)
    vec = kmeans.with_feature_vector(cat, ["negative_reviews", "price"])
    rows = vec.select("appID", "negative_reviews", "price", vector_to_array("features_vec").alias("a")).collect()
    assert all(list(r.a) == [float(r.negative_reviews), float(r.price)] for r in rows)


def test_catalog_without_clusterable_rows_gives_no_clusters(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    apps = spark.read.parquet(f"{data_dir}/sf0.001/apps.parquet").withColumn("price", F.lit(None).cast("long"))
    model = kmeans.fit_lloyd(apps, k=3)
    assert model.centres == () and model.assign(apps).count() == 0
    assert kmeans.centre_summary(model, apps, spark).count() == 0
    apps.write.parquet(f"{scratch}/apps.parquet")
    rows = {r.output: r.rows for r in jobs.run_catalog(spark, f"{scratch}/apps.parquet", f"{scratch}/out").collect()}
    assert rows["kmeans_clusters_lloyd"] == rows["cluster_scatter"] == 0 < rows["release_trend"]
    two = ("positive_reviews", "negative_reviews")
    jobs.run_catalog(spark, f"{scratch}/apps.parquet", f"{scratch}/two", 2, *two, features=two)
    assert "price" not in spark.read.parquet(f"{scratch}/two/kmeans_clusters_lloyd").columns
