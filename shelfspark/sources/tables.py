"""Table readers."""

from __future__ import annotations

import glob as _glob
import os

from pyspark.sql import DataFrame, SparkSession

from shelfspark.schema import CATALOG_SCHEMA

# CSV dialect of catalog files: a header line, commas, fields quoted with '"'
# and inner quotes doubled; quoted fields may span lines.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, read as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema=CATALOG_SCHEMA, **options: str) -> DataFrame:
    """Load the catalog from Parquet or CSV with the fixed 22-column schema.

    CSV is read with the declared schema, never an inferred one; a number that
    does not parse becomes null. Multi-line CSV cannot be split inside a file,
    so large single-line inputs should pass multiLine="false".
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return spark.read.schema(schema).options(**{**CSV_OPTIONS, **options}).csv(path)
    raise ValueError(f"unsupported catalog format: {fmt!r}")


def stream_path(folder: str, name: str) -> str:
    """A path the file stream source accepts for one table of a folder.

    A folder of Parquet files is used as it is; a single Parquet file is
    addressed by a glob that matches only that file.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if os.path.isdir(path):
        return path
    return f"{folder.rstrip('/')}/{_glob.escape(name)}.parque[t]"
