"""Readers for the catalog, its change feed and raw CSV exports."""

from shelfspark.sources.exports import (
    export_file_summary,
    export_records,
    ingest_exports,
    rejected_records,
)
from shelfspark.sources.tables import read_catalog, read_table, stream_path

__all__ = [
    "export_file_summary",
    "export_records",
    "ingest_exports",
    "read_catalog",
    "read_table",
    "rejected_records",
    "stream_path",
]
