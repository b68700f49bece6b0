"""Scalar column expressions.

Each function maps Columns to a Column using only built-in Spark functions,
so every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A year is the first run of exactly four digits that touches no other digit.
# The pattern avoids lookaround so the same text works in other SQL engines.
YEAR_PATTERN = r"(^|[^0-9])([0-9]{4})([^0-9]|$)"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(c: Column | str) -> Column:
    """Integer release year of a free-form date text, or null when it has none."""
    return F.regexp_extract(_col(c), YEAR_PATTERN, 2).try_cast("int")


def cents_to_dollars(c: Column | str) -> Column:
    """Cents as dollars, rounded to 2 decimals half to even, for display."""
    return F.bround(_col(c).cast("double") / 100.0, 2)


def dollars_to_cents(c: Column | str) -> Column:
    """A displayed dollar amount back to whole cents; null if they don't fit 64 bits."""
    return F.bround(_col(c).cast("double") * 100.0, 0).try_cast("bigint")


def strict_bigint(c: Column | str) -> Column:
    """Text as bigint when it is an optional minus sign and digits that fit.

    Outer spaces are ignored; '+5', '9.99', '1,234' and 'free' give null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))


def normalized_op(c: Column | str = "op") -> Column:
    """A change-feed operation with outer spaces removed, lower case."""
    return F.lower(F.trim(_col(c)))


def is_valid_op(c: Column | str = "op") -> Column:
    """True when the operation is an upsert or a delete, in any spelling."""
    return F.coalesce(normalized_op(c).isin("upsert", "delete"), F.lit(False))


def cluster_label(prediction: Column | str) -> Column:
    """'Cluster N' with N the 1-based cluster number."""
    return F.concat(F.lit("Cluster "), (_col(prediction) + 1).cast("string"))


def truncate_text(c: Column | str, width: int) -> Column:
    """Cut a string longer than width code points to width - 3 plus '...'."""
    c = _col(c)
    if width <= 0:
        return c
    return F.when(
        F.length(c) > width,
        F.concat(F.substring(c, 1, max(width - 3, 0)), F.lit("...")),
    ).otherwise(c)


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    )
