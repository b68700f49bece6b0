"""Column expressions shared by the jobs; all are built-in Spark functions."""

from shelfspark.functions.columns import (
    cents_to_dollars,
    cluster_label,
    dollars_to_cents,
    is_valid_op,
    normalized_op,
    release_year,
    strict_bigint,
    truncate_text,
    utc_day,
)

__all__ = [
    "cents_to_dollars",
    "cluster_label",
    "dollars_to_cents",
    "is_valid_op",
    "normalized_op",
    "release_year",
    "strict_bigint",
    "truncate_text",
    "utc_day",
]
