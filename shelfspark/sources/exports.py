"""Raw catalog exports: CSV file texts stored one file per row.

Each export row holds a whole CSV file in `body`. Records and fields are cut
with JVM regular expressions inside the scan stage, so parsing scales with the
number of files and never leaves Spark's generated code:

* a field wrapped in quotes may hold commas, line breaks and doubled quotes;
* any other field is the text up to the next comma or line end, and a quote in
  it (an inch mark, an unclosed quote) is an ordinary character;
* a record is a run of fields up to a line end.

A leading byte order mark is dropped, a carriage return before the line feed
is part of the line end, empty lines are skipped, and the first line and any
later copy of it are header lines. A record becomes a catalog row only when it
has exactly 22 fields and an integer appID; every other record is listed with
its reason, so each record lands in exactly one of the two outputs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.columns import strict_bigint
from shelfspark.schema import CATALOG_COLUMNS, CATALOG_TYPES

# A wrapped field must close right before a comma or line end. Possessive
# quantifiers keep the regex engine from backtracking.
QUOTED = r'"(?:[^"]++|"")*+"'
FIELD = rf'(?:{QUOTED}(?=,|\r?\n|\r?\z)|[^,\n]*+)'
RECORD_PATTERN = rf'({FIELD}(?:,{FIELD})*+)(?:\r?\n|\z)'
# One field, read from the record with a comma put in front.
FIELD_PATTERN = rf',({QUOTED}(?=,|\z)|[^,]*+)'

N_FIELDS = len(CATALOG_COLUMNS)


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)\A"(.*)"\z', 1), '""', '"')
    return F.nullif(F.when(field.rlike(rf"\A{QUOTED}\z"), inner).otherwise(field), F.lit(""))


def export_files_parsed(files: DataFrame) -> DataFrame:
    """Per file: file_id, file_name, header_repeats and its records as raw text."""
    body = F.regexp_replace(F.col("body"), r"^\uFEFF", "")
    lines = F.transform(
        F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 1),
        lambda r: F.regexp_replace(r, r"\r\z", ""),
    )
    parsed = files.select("file_id", "file_name", F.array_remove(lines, "").alias("_lines"))
    parsed = parsed.withColumn("_header", F.try_element_at(F.col("_lines"), F.lit(1)))
    records = F.coalesce(F.array_remove("_lines", F.col("_header")), F.array().cast("array<string>"))
    parsed = parsed.select("file_id", "file_name", "_lines", records.alias("records"))
    repeats = F.greatest(F.size("_lines") - F.size("records") - 1, F.lit(0))
    return parsed.select("file_id", "file_name", repeats.alias("header_repeats"), "records")


def _fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1), _unquote)


def export_records(files: DataFrame, spread: int | None = None) -> DataFrame:
    """Every record of every file: file_id, record_no, n_fields, fields, status.

    record_no is the 1-based position among the file's records (headers and
    empty lines not counted). fields holds the unquoted values, empty as null.
    status is 'ok', 'field_count' or 'app_id'.

    Cutting a file into records happens in the task that holds the file. With
    `spread`, the records are then hash-partitioned by (file, record) into that
    many partitions before fields are parsed, so one very large export is
    parsed by many tasks; without it, parsing stays in the scan stage.
    """
    recs = export_files_parsed(files).select(
        "file_id", F.posexplode("records").alias("pos", "record")
    )
    if spread:
        recs = recs.repartition(int(spread), "file_id", "pos")
    out = recs.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        _fields(F.col("record")).alias("fields"),
    ).withColumn("n_fields", F.size("fields").cast("int"))
    status = (
        F.when(F.col("n_fields") != N_FIELDS, F.lit("field_count"))
        .when(strict_bigint(F.col("fields")[0]).isNull(), F.lit("app_id"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("status", status)


def _typed(fields: Column) -> list[Column]:
    cols = []
    for i, (name, kind) in enumerate(CATALOG_TYPES):
        value = fields[i]
        cols.append((strict_bigint(value) if kind == "bigint" else value).alias(name))
    return cols


def ingest_exports(files: DataFrame, spread: int | None = None) -> DataFrame:
    """Typed catalog rows of every accepted record: file_id then the 22 columns."""
    return accepted_rows(export_records(files, spread))


def accepted_rows(records: DataFrame) -> DataFrame:
    """The typed catalog rows of parsed records."""
    return records.where(F.col("status") == "ok").select("file_id", *_typed(F.col("fields")))


def rejected_records(files: DataFrame, spread: int | None = None) -> DataFrame:
    """Records that cannot become catalog rows: file_id, record_no, fields, reason."""
    return rejected_rows(export_records(files, spread))


def rejected_rows(records: DataFrame) -> DataFrame:
    """Where and why parsed records were rejected."""
    return records.where(F.col("status") != "ok").select(
        "file_id", "record_no", F.col("n_fields").alias("fields"), F.col("status").alias("reason")
    )


def export_file_summary(files: DataFrame) -> DataFrame:
    """Per file: records read, accepted, rejected, repeated and stray header lines.

    repeated counts accepted records equal in all 22 fields (null equals null)
    to an earlier accepted record of the same file.
    """
    parsed = export_files_parsed(files).withColumn("_fields", F.transform("records", _fields))
    ok = F.filter("_fields", lambda f: (F.size(f) == N_FIELDS) & strict_bigint(f[0]).isNotNull())
    # As text, equal records are found by hash instead of one by one.
    texts = parsed.withColumn("_ok", F.transform(ok, lambda f: F.to_json(f, {"ignoreNullFields": "false"})))
    counts = {
        "records": F.size("records"),
        "accepted": F.size("_ok"),
        "rejected": F.size("records") - F.size("_ok"),
        "repeated": F.size("_ok") - F.size(F.array_distinct("_ok")),
        "header_repeats": F.col("header_repeats"),
    }
    return texts.select("file_id", "file_name", *[c.cast("bigint").alias(name) for name, c in counts.items()])


def duplicates_across_files(files: DataFrame) -> DataFrame:
    """Accepted records whose 22 fields (null equals null) appear in 2+ files.

    One row per such record content: appID, files (distinct files holding it)
    and records (occurrences in all files). Grouping by the field list is
    combined map-side, so a record repeated very often costs one row per
    partition in the shuffle.
    """
    recs = export_records(files).where(F.col("status") == "ok")
    grouped = recs.groupBy("fields").agg(
        F.count_distinct("file_id").alias("files"), F.count("*").alias("records")
    )
    return grouped.where(F.col("files") >= 2).select(
        strict_bigint(F.col("fields")[0]).alias("appID"), "files", "records"
    )


def csv_record(columns=CATALOG_COLUMNS) -> Column:
    """A row as a CSV record without line end, as the functions above read it.

    Null and empty text give an empty field. Only fields that hold a comma, a quote
    or a line break are quoted, with inner quotes doubled.
    """
    def field(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike(r'[,"\n\r]'), quoted).otherwise(text)

    return F.array_join(F.array(*[field(c) for c in columns]), ",")


def _with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"value": [",".join(CATALOG_COLUMNS)]})
    yield from batches


def write_export_files(records: DataFrame, path: str) -> None:
    """Write records (one text column) as CSV files of moderate size, each starting
    with a header line. Files of an earlier run are replaced."""
    rows = records.toDF("value").hint("rebalance")
    rows.mapInArrow(_with_header, "value string").write.mode("overwrite").text(path)
