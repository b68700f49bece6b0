from fixtures import small_catalog
from shelfspark.operators import kmeans, points
from shelfspark.schema import FEATURES


def _assigned(spark):
    cat = small_catalog(spark)
    return kmeans.fit_lloyd(cat, FEATURES, 3, 20).assign(cat)


def test_sample_takes_first_n_by_id(spark):
    sample = points.cluster_sample(_assigned(spark), 2)
    assert sorted(r.appID for r in sample.collect()) == [10, 20, 40, 50, 70, 80]


def test_sample_plan_limits_groups_before_the_shuffle(spark):
    plan = points.cluster_sample(_assigned(spark), 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_point_index_and_representative(spark):
    sample = points.cluster_sample(_assigned(spark), 20)
    index = {(r.x, r.y): r for r in points.point_index(sample, "price", "positive_reviews").collect()}
    shared = index[(0.0, 10.0)]
    assert [m.appID for m in shared.members] == [10, 20] and shared.n == 2
    reps = {(r.x, r.y): r.appID for r in points.point_representative(
        points.point_index(sample, "price", "positive_reviews")).collect()}
    assert reps[(0.0, 10.0)] == 10
    one = points.point_index(sample, "price").collect()
    assert all(r.x == r.y for r in one)


def test_scatter_shows_dollars(spark):
    sample = points.cluster_sample(_assigned(spark), 20)
    xy = {r.appID: (r.x, r.y) for r in points.cluster_scatter(sample, "price", "positive_reviews").collect()}
    assert xy[30] == (0.99, 16.0)
    labels = {r.cluster_label for r in points.cluster_scatter(sample, "price", "price").collect()}
    assert labels == {"Cluster 1", "Cluster 2", "Cluster 3"}


def test_members_and_profiles(spark):
    assigned = _assigned(spark)
    members = points.cluster_members(assigned, 0).collect()
    assert sorted(r.appID for r in members) == [10, 20, 30]
    prof = {r.prediction: r for r in points.cluster_profiles(assigned).collect()}
    assert prof[0].free_items == 2 and prof[0].avg_price_dollars == 0.33
    assert points.cluster_members(assigned, 9).count() == 0


def test_crowded_points(spark):
    top = points.crowded_points(small_catalog(spark)).orderBy("rank").first()
    assert (top.price, top.positive_reviews, top.items) == (0, 10, 2)


def test_price_quantiles_within_one_percent(spark, data_dir):
    apps = spark.read.parquet(f"{data_dir}/sf0.1/apps.parquet")
    assigned = kmeans.fit_lloyd(apps, FEATURES, 4, 20).assign(apps)
    exact = {}
    for r in assigned.select("prediction", "price").collect():
        exact.setdefault(r.prediction, []).append(r.price)
    import math
    for r in points.price_quantiles(assigned).collect():
        prices = sorted(exact[r.prediction])
        size = len(prices)
        slack = max(1, size // 100)
        for q, got in ((0.5, r.p50_price), (0.9, r.p90_price)):
            pos = math.ceil(q * size)
            window = prices[max(0, pos - 1 - slack): pos + slack]
            assert got in window


def test_point_lookup_in_dollars(spark):
    cat = small_catalog(spark, [(1, "a", 50, 1, 1, None), (2, "b", 5000, 1, 1, None), (3, "c", 99, 16, 1, None)])
    assigned = kmeans.fit_lloyd(cat, FEATURES, 2, 5).assign(cat)
    index = points.point_index(points.cluster_sample(assigned), "price", "positive_reviews")
    hit = points.point_lookup(index, 50.00, 1, x_money=True).collect()
    assert [m.appID for r in hit for m in r.members] == [2]
    hit = points.point_lookup(index, 0.99, 16, x_money=True).collect()
    assert [m.appID for r in hit for m in r.members] == [3]


def test_labelled_view(spark):
    from shelfspark.operators.browse import labelled

    cols = labelled(small_catalog(spark)).columns
    assert cols[:3] == ["App ID", "App Name", "Description"] and len(cols) == 22


def test_cluster_legend(spark):
    legend = {r.prediction: r for r in points.cluster_legend(_assigned(spark), 2).collect()}
    assert {r.cluster_label for r in legend.values()} == {"Cluster 1", "Cluster 2", "Cluster 3"}
    assert all(r.size == 3 and r.drawn == 2 for r in legend.values())
