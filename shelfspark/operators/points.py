"""Views of a clustering: members, the per-cluster sample, plot points and profiles.

The plotted sample is the first n rows of each cluster. It is computed with a
ranking window limited to n per cluster, which Spark runs as a group limit on
both sides of the shuffle, so only n rows per cluster and partition move no
matter how large a cluster is. Point indexes are built from that bounded
sample; only `crowded_points` looks at the whole table, by aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import cents_to_dollars, cluster_label, release_year
from shelfspark.schema import FEATURES, ID

MONEY = ("price",)


def cluster_members(assigned: DataFrame, cluster: int,
                    columns: Sequence[str] = (ID, "price", "positive_reviews", "negative_reviews")) -> DataFrame:
    """All assigned rows of one cluster."""
    return assigned.where(F.col("prediction") == F.lit(int(cluster))).select(*columns)


def sample_order(features: Sequence[str] = FEATURES, id_col: str = ID) -> list[Column]:
    """Row order within a cluster: id, then the features, then name (null first)."""
    return [F.col(id_col).asc(), *[F.col(f).asc() for f in features], F.col("name").asc_nulls_first()]


def cluster_sample(assigned: DataFrame, n: int = 20, order: Sequence[Column] | None = None) -> DataFrame:
    """The first n rows of each cluster with their 1-based rank."""
    order = list(order) if order is not None else sample_order()
    rank = F.row_number().over(Window.partitionBy("prediction").orderBy(*order))
    return assigned.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)


def cluster_report(assigned: DataFrame, n: int = 20) -> DataFrame:
    """The first n items of each cluster by id, with name and features."""
    return cluster_sample(assigned, n).select(
        "prediction", "rank", ID, "name", "price", "positive_reviews", "negative_reviews"
    )


def axis_value(name: str, money: Sequence[str] = MONEY) -> Column:
    """A feature as plotted: money in dollars (2 decimals), counts as they are."""
    return cents_to_dollars(name) if name in money else F.col(name).cast("double")


def cluster_scatter(sample: DataFrame, x_axis: str, y_axis: str) -> DataFrame:
    """Plot coordinates of the sample on two feature axes (which may be equal)."""
    for a in (x_axis, y_axis):
        if a not in FEATURES:
            raise ValueError(f"unknown axis feature: {a}")
    return sample.select(
        "prediction",
        "rank",
        cluster_label("prediction").alias("cluster_label"),
        ID,
        axis_value(x_axis).alias("x"),
        axis_value(y_axis).alias("y"),
    )


def point_index(sample: DataFrame, x_axis: str, y_axis: str | None = None) -> DataFrame:
    """Every sample item drawn at each raw (x, y) point, across clusters.

    x and y are the raw feature values (price in cents). Members are sorted by
    cluster, then id, then name with null first. With one axis, y equals x.
    """
    y_axis = y_axis or x_axis
    member = F.struct(
        F.col("prediction").cast("int").alias("prediction"),
        F.col(ID).alias(ID),
        F.col("name").alias("name"),
    )
    grouped = sample.groupBy(
        F.col(x_axis).cast("double").alias("x"), F.col(y_axis).cast("double").alias("y")
    ).agg(F.sort_array(F.collect_list(member)).alias("members"))
    return grouped.select("x", "y", "members", F.size("members").cast("int").alias("n"))


def point_representative(index: DataFrame) -> DataFrame:
    """The first member of each indexed point."""
    first = F.col("members")[0]
    return index.select(
        "x", "y",
        first["prediction"].alias("prediction"),
        first[ID].alias(ID),
        first["name"].alias("name"),
    )


def crowded_points(df: DataFrame, x_axis: str = "price", y_axis: str = "positive_reviews",
                   top: int = 20, id_col: str = ID) -> DataFrame:
    """The points shared by the most distinct ids, ranked (a top-n report)."""
    pts = df.where(F.col(x_axis).isNotNull() & F.col(y_axis).isNotNull())
    per_point = (
        pts.select(x_axis, y_axis, id_col).distinct()
        .groupBy(x_axis, y_axis)
        .agg(F.count("*").alias("items"))
    )
    order = [F.col("items").desc(), F.col(x_axis).asc(), F.col(y_axis).asc()]
    best = per_point.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        x_axis, y_axis, "items",
    )


def cluster_profiles(assigned: DataFrame) -> DataFrame:
    """Per cluster: size, free items, price range and mean price and review counts."""
    return assigned.groupBy("prediction").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("price") == 0).alias("free_items"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.avg("price") / 100.0).alias("avg_price_dollars"),
        F.avg("positive_reviews").alias("avg_positive"),
        F.avg("negative_reviews").alias("avg_negative"),
    ).select(
        "prediction", cluster_label("prediction").alias("cluster_label"), "size", "free_items",
        "min_price", "max_price", "avg_price_dollars", "avg_positive", "avg_negative",
    )


def cluster_year_mix(assigned: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Rows per (cluster, release year), rows without a year left out."""
    return (
        assigned.select("prediction", release_year(date_col).alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("prediction", "year")
        .agg(F.count("*").alias("n"))
    )


def price_quantiles(assigned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cluster: size and approximate median and 90th-percentile price.

    percentile_approx keeps a bounded sketch per cluster and partition; with
    this accuracy the rank error is at most size / accuracy positions.
    """
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return assigned.groupBy("prediction").agg(F.count("*").alias("size"), q.alias("_q")).select(
        "prediction", "size",
        F.col("_q")[0].cast("bigint").alias("p50_price"),
        F.col("_q")[1].cast("bigint").alias("p90_price"),
    )


def point_lookup(index: DataFrame, x: float, y: float, x_money: bool = False,
                 y_money: bool = False) -> DataFrame:
    """Index entries at a displayed point; money axes are given in dollars.

    The caller says which axes are money, so a 50-cent item never answers a
    pointer at $50.00. Keys are compared as numbers.
    """
    from shelfspark.functions.columns import dollars_to_cents

    px = dollars_to_cents(F.lit(float(x))).cast("double") if x_money else F.lit(float(x))
    py = dollars_to_cents(F.lit(float(y))).cast("double") if y_money else F.lit(float(y))
    return index.where((F.col("x") == px) & (F.col("y") == py))


def cluster_legend(assigned: DataFrame, n: int = 20) -> DataFrame:
    """Per cluster: its legend label, its size and how many items the plot draws."""
    return assigned.groupBy("prediction").agg(F.count("*").alias("size")).select(
        "prediction",
        cluster_label("prediction").alias("cluster_label"),
        "size",
        F.least(F.col("size"), F.lit(n).cast("bigint")).alias("drawn"),
    )
