"""K-means segmentation of catalog items on unscaled numeric features.

Two fitters:

* `fit_lloyd` is fully determined, so every run and partitioning gives the
  same assignment. Rows are first compacted to distinct feature vectors with
  a weight (one aggregation, checkpointed so the loop never recomputes the
  scan). The starting centres are the first k distinct vectors ordered by
  (smallest id holding the vector, features). Each iteration is one small
  aggregate job: every vector is assigned to its nearest centre (ties to the
  lower number) by a generated expression, and the per-centre sums are
  combined map-side, so only k rows per partition are shuffled and k rows
  come back to the driver. Integer features are summed exactly in 64 bits.
  Several k can share each pass (a sweep over k costs one job per iteration).

* `fit_mllib` is Spark MLlib's KMeans (k-means|| start, seed 1, Euclidean).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.schema import FEATURES, ID
from shelfspark.session import checkpoint_root


def check_features(features: Sequence[str], allowed: Sequence[str] = FEATURES) -> list[str]:
    """A non-empty list of distinct known feature names, in the order given."""
    features = list(features)
    if not features:
        raise ValueError("at least one feature is needed")
    unknown = [f for f in features if f not in allowed]
    if unknown:
        raise ValueError(f"unknown features: {unknown}")
    if len(set(features)) != len(features):
        raise ValueError(f"features repeat: {features}")
    return features


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows whose chosen features are all present (null and NaN rows dropped)."""
    cond = F.lit(True)
    for f in features:
        c = F.col(f)
        cond = cond & c.isNotNull() & ~F.isnan(c.cast("double"))
    return df.where(cond)


def cluster_input(df: DataFrame, features: Sequence[str] = FEATURES,
                  keep: Sequence[str] = (ID, "name")) -> DataFrame:
    """id, name and the chosen features as f0, f1, ... (doubles, unscaled)."""
    features = check_features(features)
    rows = complete_rows(df, features)
    return rows.select(*keep, *[F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)])


def feature_array(features: Sequence[str]) -> Column:
    """The chosen features packed as array<double>, in the order given."""
    return F.array(*[F.col(f).cast("double") for f in features])


def with_feature_vector(df: DataFrame, features: Sequence[str], out: str = "features_vec") -> DataFrame:
    """Add a dense ML vector of the chosen features."""
    return df.withColumn(out, array_to_vector(feature_array(features)))


def _double(v: float) -> str:
    # A Spark SQL double literal that parses back to exactly this value.
    return f"{float(v)!r}D"


def _distance_sql(features: Sequence[str], centre: Sequence[float]) -> str:
    terms = []
    for f, c in zip(features, centre):
        d = f"(CAST(`{f}` AS DOUBLE) - {_double(c)})"
        terms.append(f"{d} * {d}")
    return " + ".join(terms)


def squared_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance to a centre, summed in feature order."""
    return F.expr(_distance_sql(features, centre))


def _nearest_sql(features: Sequence[str], centres: Sequence[Sequence[float]]) -> str:
    if len(centres) < 2:
        return "0" if centres else "CAST(NULL AS INT)"
    parts = ", ".join(
        f"named_struct('d', {_distance_sql(features, c)}, 'i', {i})" for i, c in enumerate(centres)
    )
    return f"least({parts}).i"


def nearest(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Number of the nearest centre (ties to the lower number) as int.

    The expression is generated as SQL text: one call builds it, however many
    centres and features there are.
    """
    return F.expr(_nearest_sql(features, centres))


def distance_to(features: Sequence[str], centres: Sequence[Sequence[float]], which: Column) -> Column:
    """Squared distance from the row to centre number `which`."""
    expr = None
    for i, c in enumerate(centres):
        d = squared_distance(features, c)
        expr = F.when(which == i, d) if expr is None else expr.when(which == i, d)
    return F.lit(None).cast("double") if expr is None else expr


@dataclass(frozen=True)
class LloydModel:
    """Fitted centres of a deterministic k-means run."""

    features: tuple[str, ...]
    centres: tuple[tuple[float, ...], ...]

    def predict(self) -> Column:
        return nearest(self.features, self.centres).cast("int")

    def assign(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Label every row whose features are all present with its nearest centre."""
        return complete_rows(df, self.features).withColumn(out, self.predict())

    def squared_distance(self, prediction: Column) -> Column:
        return distance_to(self.features, self.centres, prediction)

    def centres_frame(self, spark) -> DataFrame:
        """The k centres as rows: prediction, then one column per feature."""
        schema = T.StructType(
            [T.StructField("prediction", T.IntegerType(), False)]
            + [T.StructField(f, T.DoubleType(), False) for f in self.features]
        )
        return spark.createDataFrame([(i, *c) for i, c in enumerate(self.centres)], schema)


def weighted_vectors(df: DataFrame, features: Sequence[str], id_col: str = ID) -> DataFrame:
    """Distinct feature vectors with their row count and the first id holding them."""
    rows = complete_rows(df, features)
    return rows.groupBy(*features).agg(
        F.count("*").alias("_w"), F.min(id_col).alias("_first")
    )


def fit_lloyd_many(df: DataFrame, features: Sequence[str], ks: Sequence[int],
                   iterations: int, id_col: str = ID) -> dict[int, LloydModel]:
    """Deterministic k-means for each k in ks, all runs sharing every pass."""
    return _fit_vectors(_stored_vectors(df, features, id_col), features, ks, iterations)


def _stored_vectors(df: DataFrame, features: Sequence[str], id_col: str = ID) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return weighted_vectors(df, features, id_col).checkpoint(eager=True)


def _fit_vectors(vectors: DataFrame, features: Sequence[str], ks: Sequence[int], iterations: int) -> dict[int, LloydModel]:
    features = list(features)
    ks = sorted(set(int(k) for k in ks))
    if not ks or ks[0] < 1:
        raise ValueError("k must be at least 1")
    start = (
        vectors.orderBy(F.col("_first").asc(), *[F.col(f).asc() for f in features])
        .limit(ks[-1])
        .select(*features)
        .collect()
    )
    integral = all(
        isinstance(vectors.schema[f].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
        for f in features
    )
    centres = {k: [tuple(float(v) for v in row) for row in start[:k]] for k in ks}
    for _ in range(iterations):
        runs = F.array(*[
            F.struct(F.lit(k).alias("k"), nearest(features, centres[k]).alias("c")) for k in ks
        ])
        labelled = vectors.select("_w", *features, F.explode(runs).alias("run"))
        sums = [
            F.sum((F.col(f) * F.col("_w")) if integral else (F.col(f).cast("double") * F.col("_w"))).alias(f)
            for f in features
        ]
        stats = labelled.groupBy("run.k", "run.c").agg(F.sum("_w").alias("_n"), *sums).collect()
        moved = {k: list(centres[k]) for k in ks}
        for r in stats:
            moved[r["k"]][r["c"]] = tuple(r[f] / r["_n"] for f in features)
        if moved == centres:
            break
        centres = moved
    return {k: LloydModel(tuple(features), tuple(tuple(c) for c in centres[k])) for k in ks}


def fit_lloyd(df: DataFrame, features: Sequence[str] = FEATURES, k: int = 4,
              iterations: int = 20, id_col: str = ID) -> LloydModel:
    """Deterministic k-means with k centres and a fixed number of iterations.

    Stopping early once centres stop moving gives the same result as running
    every iteration, since a fixed point stays fixed. Without a row that has all
    features, the model has no centres and labels nothing.
    """
    return fit_lloyd_many(df, features, [k], iterations, id_col)[k]


def _labelled(vectors: DataFrame, models: dict[int, LloydModel]) -> tuple[DataFrame, dict[int, Column]]:
    """The vectors with their cluster in each run, so that it is computed once a run."""
    names = {k: f"_c{k}" for k in models}
    return vectors.withColumns({names[k]: m.predict() for k, m in models.items()}), {k: F.col(n) for k, n in names.items()}


def sweep_costs(df: DataFrame, features: Sequence[str], ks: Sequence[int], iterations: int) -> DataFrame:
    """Per k: how many centres its clustering has and its total cost, the sum of
    squared distances from all rows to their centres (0 without rows)."""
    vectors = _stored_vectors(df, features)
    models = _fit_vectors(vectors, features, ks, iterations)
    vectors, label = _labelled(vectors, models)
    costs = vectors.agg(*[F.sum(F.col("_w") * m.squared_distance(label[k])).alias(str(k)) for k, m in models.items()]).first()
    return df.sparkSession.createDataFrame(
        [(k, len(m.centres), costs[str(k)] or 0.0) for k, m in models.items()], "k int, clusters int, cost double")


def _runs(vectors: DataFrame, values: dict[int, dict[str, Column]]) -> DataFrame:
    """The vectors once for each k, with that run's values beside them."""
    runs = [F.struct(F.lit(k).alias("k"), *[v.alias(name) for name, v in own.items()]) for k, own in values.items()]
    return vectors.withColumn("_run", F.explode(F.array(*runs))).select(*vectors.columns, "_run.*")


def silhouettes(df: DataFrame, features: Sequence[str], ks: Sequence[int], iterations: int) -> DataFrame:
    """Per k: how many clusters have rows, and how well they are separated.

    A row's silhouette is (b - a) / max(a, b), where a is its mean squared distance to
    the other rows of its cluster and b that to the rows of the nearest other cluster;
    0 for a row alone in its cluster or when both are 0. `silhouette` is the mean over
    all rows, null with fewer than two clusters. `best` marks the largest (the
    smallest k among those within 1e-9 of it).

    The mean squared distance from x to n rows with mean m, which are v away from it on
    average, is |x - m|^2 + v. So three passes over the distinct vectors give the
    exact figure, and no two rows are compared.
    """
    vectors = _stored_vectors(df, features)
    models = _fit_vectors(vectors, features, ks, iterations)
    vectors, label = _labelled(vectors, {k: m for k, m in models.items() if m.centres})
    sizes: dict[int, dict[int, int]] = {k: {} for k in models}
    means = {k: list(m.centres) for k, m in models.items()}
    scores = {}
    if label:
        sums = [F.sum(F.col(f).cast("double") * F.col("_w")).alias(f) for f in features]
        for r in _runs(vectors, {k: {"c": c} for k, c in label.items()}).groupBy("k", "c").agg(F.sum("_w").alias("_n"), *sums).collect():
            sizes[r["k"]][r["c"]] = r["_n"]
            means[r["k"]][r["c"]] = tuple(r[f] / r["_n"] for f in features)
        off = {k: {"c": c, "d": distance_to(features, means[k], c)} for k, c in label.items()}
        spread = {(r["k"], r["c"]): r["d"] for r in _runs(vectors, off).groupBy("k", "c").agg(F.sum(F.col("d") * F.col("_w")).alias("d")).collect()}
        rated = {}
        for k, own in sizes.items():
            if len(own) < 2:
                continue
            away = {c: squared_distance(features, means[k][c]) + F.lit(spread[k, c] / n) for c, n in own.items()}
            inside = F.coalesce(*[F.when(label[k] == c, away[c] * (n / (n - 1))) for c, n in own.items() if n > 1], F.lit(None).cast("double"))
            rated[k] = {"a": inside, "b": F.least(*[F.when(label[k] != c, d) for c, d in away.items()])}
        if rated:
            worse = F.greatest("a", "b")
            score = F.when(F.col("a").isNull() | (worse == 0), 0.0).otherwise((F.col("b") - F.col("a")) / worse)
            scores = {r["k"]: r["s"] for r in _runs(vectors, rated).groupBy("k").agg(
                (F.sum(score * F.col("_w")) / F.sum("_w")).alias("s")).collect()}
    top = max(scores.values(), default=0.0)
    best = min((k for k, s in scores.items() if s >= top - 1e-9), default=None)
    return df.sparkSession.createDataFrame(
        [(k, len(own), scores.get(k), k == best) for k, own in sizes.items()], "k int, clusters int, silhouette double, best boolean")


def centre_summary(model: LloydModel, df: DataFrame, spark) -> DataFrame:
    """Per centre: coordinates, rows assigned and their total squared distance."""
    assigned = model.assign(df)
    pred = F.col("prediction")
    stats = assigned.groupBy("prediction").agg(
        F.count("*").alias("size"), F.sum(model.squared_distance(pred)).alias("cost")
    )
    return (
        model.centres_frame(spark)
        .join(stats, "prediction", "left")
        .select(
            "prediction",
            *model.features,
            F.coalesce("size", F.lit(0).cast("bigint")).alias("size"),
            F.coalesce("cost", F.lit(0.0)).alias("cost"),
        )
    )


def fit_mllib(df: DataFrame, features: Sequence[str] = FEATURES, k: int = 4,
              seed: int = 1, max_iter: int = 20) -> tuple[KMeansModel | None, DataFrame]:
    """MLlib k-means on the rows with every feature present.

    Returns the model and the vectorised training rows (persisted for the fit;
    the caller unpersists when done). Without such a row there is no model.
    """
    features = check_features(features)
    if complete_rows(df, features).isEmpty():
        return None, with_feature_vector(complete_rows(df, features), features)
    rows = with_feature_vector(complete_rows(df, features), features).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features_vec",
                   predictionCol="prediction").fit(rows)
    return model, rows


def mllib_assign(model: KMeansModel | None, df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Label every row whose features are all present; without a model there is none."""
    rows = with_feature_vector(complete_rows(df, features), features)
    if model is None:
        return rows.where(F.lit(False)).withColumn("prediction", F.lit(0))
    return model.transform(rows)


def mllib_centre_columns(model: KMeansModel | None, prediction: Column, names: Sequence[str]) -> list[Column]:
    """Columns giving each coordinate of the row's centre, by prediction."""
    if model is None:
        return [F.lit(None).cast("double").alias(n) for n in names]
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    table = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres])
    centre = F.element_at(table, prediction + 1)
    return [centre[i].alias(n) for i, n in enumerate(names)]
