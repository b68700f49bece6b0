"""Catalog maintenance: one row per app, duplicates, quality and partitioned writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.columns import release_year
from shelfspark.schema import BIGINT_COLUMNS, CATALOG_COLUMNS, ID


def _missing_last_desc(c: Column) -> Column:
    # Sorts ascending as: largest value first, null last. Bitwise NOT reverses
    # the order of 64-bit integers and, unlike negation, cannot overflow.
    return F.struct(c.isNull().alias("missing"), F.bitwise_not(c).alias("rev"))


def _missing_first_asc(c: Column) -> Column:
    # Sorts ascending as: null first, then smallest value.
    return F.struct(c.isNotNull().alias("present"), c.alias("value"))


def preference_key(columns: list[str]) -> Column:
    """Sort key (ascending = preferred) choosing among rows of one app.

    Most positive reviews, then highest price, then fewest negative reviews,
    a null counting as lower than any number; then the remaining columns in
    catalog order, compared as strings by code point with null first.
    """
    rest = [c for c in columns if c not in (ID, "positive_reviews", "price", "negative_reviews")]
    return F.struct(
        _missing_last_desc(F.col("positive_reviews")).alias("k1"),
        _missing_last_desc(F.col("price")).alias("k2"),
        _missing_first_asc(F.col("negative_reviews")).alias("k3"),
        F.struct(*[F.col(c).cast("string").alias(c) for c in rest]).alias("k4"),
    )


def _chosen(df: DataFrame, id_col: str, key: str) -> list[Column]:
    """The columns of the preferred row, read back from its `preference_key`.

    The grouping key is kept as it is, so the result stays partitioned by it
    and a later join or aggregation on the id needs no further shuffle.
    """
    own = {
        id_col: F.col(id_col),
        "positive_reviews": F.bitwise_not(F.col(f"{key}.k1.rev")),
        "price": F.bitwise_not(F.col(f"{key}.k2.rev")),
        "negative_reviews": F.col(f"{key}.k3.value"),
    }
    return [own.get(c, F.col(f"{key}.k4")[c]).cast(t).alias(c) if c != id_col else own[c] for c, t in df.dtypes]


def dedupe(df: DataFrame, id_col: str = ID) -> DataFrame:
    """Exactly one row per id, chosen by `preference_key`, values unchanged.

    A min aggregate over the key per id: it is combined map-side, so exact
    copies and re-scrapes of a hot id collapse before the shuffle. The key holds
    every value of the row, so the row itself isn't shuffled beside it.
    """
    best = df.groupBy(id_col).agg(F.min(preference_key(df.columns)).alias("k"))
    return best.select(*_chosen(df, id_col, "k"))


def duplicate_apps(df: DataFrame, id_col: str = ID) -> DataFrame:
    """Ids held by two or more rows: rows, and how many of those rows differ."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return (
        distinct_rows.groupBy(id_col)
        .agg(F.sum("_copies").alias("rows"), F.count("*").alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def quality_report(df: DataFrame, columns: list[str] = CATALOG_COLUMNS) -> DataFrame:
    """Per column: position, rows, nulls, and blank strings (empty or white space).

    One scan computes every count; the one-row result is then unpivoted.
    """
    aggs = [F.count("*").alias("_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if c in BIGINT_COLUMNS:
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__blanks"))
        else:
            aggs.append(F.count_if(F.col(c).rlike(r"^[ \t\n\x0B\f\r]*$")).alias(f"{c}__blanks"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__blanks").alias("blanks"),
        )
        for i, c in enumerate(columns)
    ])
    return wide.select("_rows", F.explode(entries).alias("e")).select(
        F.col("e.column_name").alias("column_name"),
        F.col("e.position").cast("int").alias("position"),
        F.col("_rows").alias("rows"),
        F.col("e.nulls").alias("nulls"),
        F.col("e.blanks").alias("blanks"),
    )


def write_by_year(df: DataFrame, path: str, date_col: str = "release_date") -> None:
    """Write every row under `path`, one folder per release year (year=...).

    Rows without a year go to the null-year folder. Rows are brought together by
    year first, so a year is a few files however many tasks read the catalog;
    Spark splits large years over several tasks. Readers that filter on year only
    list those folders. Earlier contents are replaced.
    """
    (
        df.withColumn("year", release_year(date_col))
        .hint("rebalance", "year")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(path)
    )


def upsert(old: DataFrame, new: DataFrame, id_col: str = ID) -> DataFrame:
    """Each id's row from `new` when new holds it, else from `old`.

    Within the chosen side the row is picked as `dedupe` picks it. One min
    aggregate per id over (side, key) does both steps in a single shuffle.
    """
    columns = old.columns
    both = new.select(*columns).withColumn("_side", F.lit(0)).unionByName(
        old.select(*columns).withColumn("_side", F.lit(1))
    )
    best = both.groupBy(id_col).agg(F.min(F.struct("_side", preference_key(columns).alias("k"))).alias("b"))
    return best.select(*_chosen(old, id_col, "b.k"))
