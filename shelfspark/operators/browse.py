"""Browsing the catalog: chosen columns, batch lookup and a quick preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import truncate_text
from shelfspark.schema import CATALOG_COLUMNS, ID

WILDCARD = "*"


def resolve_columns(columns: Sequence[str], known: Sequence[str] = CATALOG_COLUMNS) -> list[str]:
    """Chosen column names in first-chosen order; '*' means every known column.

    A name chosen twice appears once. An unknown name raises ValueError.
    """
    unknown = [c for c in columns if c != WILDCARD and c not in known]
    if unknown:
        raise ValueError(f"unknown catalog columns: {unknown}")
    if WILDCARD in columns:
        return list(known)
    return list(dict.fromkeys(columns))


def column_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row with exactly the chosen columns, in the chosen order."""
    return df.select(*resolve_columns(columns, df.columns))


def lookup(df: DataFrame, ids: DataFrame, columns: Sequence[str], id_col: str = ID) -> DataFrame:
    """The chosen columns of every row whose id is among `ids`.

    The ids are reduced to distinct values first (combined map-side, so an id
    repeated millions of times costs one row), then matched with a left semi
    join: catalog rows are never duplicated, and the planner may broadcast the
    id list when its runtime size is small.
    """
    keys = ids.select(F.col(id_col).alias(id_col)).where(F.col(id_col).isNotNull()).distinct()
    return df.join(keys, id_col, "left_semi").select(*resolve_columns(columns, df.columns))


def lookup_one(df: DataFrame, app_id: int, columns: Sequence[str], id_col: str = ID) -> DataFrame:
    """The chosen columns of one item; the filter reaches the Parquet scan."""
    return df.where(F.col(id_col) == F.lit(app_id)).select(*resolve_columns(columns, df.columns))


def preview(df: DataFrame, n: int = 20, width: int = 20,
            columns: Sequence[str] = ("appID", "name", "short_description", "price")) -> DataFrame:
    """The first n rows by id (then every column in catalog order), long text cut.

    Ordering uses every catalog column, nulls first, so the result is fully
    determined; Spark runs it as a distributed top-n (no global sort).
    """
    chosen = resolve_columns(columns, df.columns)
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    top = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    types = dict(df.dtypes)
    out = [
        truncate_text(c, width).alias(c) if types[c] == "string" else F.col(c)
        for c in chosen
    ]
    return top.select(rank.cast("int").alias("rank"), *df.columns).select("rank", *out)


def labelled(df: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """All columns renamed to their display labels (the wildcard view)."""
    from shelfspark.schema import DISPLAY_LABELS

    labels = labels or DISPLAY_LABELS
    return df.withColumnsRenamed({c: labels[c] for c in df.columns if c in labels})
