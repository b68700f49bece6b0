"""Export parsing against Python's csv module, on made-up dirty files."""

import csv
import io
import os

from shelfspark.schema import CATALOG_COLUMNS
from shelfspark.sources import exports
from shelfspark.sources.tables import read_catalog

HEADER = ",".join(CATALOG_COLUMNS)


def _record(app_id, name="n", price="5", extra=None):
    fields = [""] * 22
    fields[0], fields[1], fields[12] = app_id, name, price
    if extra is not None:
        fields = extra
    return ",".join(fields)


def _files(spark, bodies):
    rows = [(i + 1, f"f{i + 1}.csv", None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id long, file_name string, exported_at timestamp, body string")


# Made-up export texts with the kinds of dirt raw exports carry.
DIRTY = "﻿" + "\r\n".join([
    HEADER,
    _record("10", '"a, ""b"""', "free"),
    _record("20", '"x\r\ny"', " 12 "),
    "",
    _record(" 30 ", "plain", "9.99"),
    HEADER,
    _record("", "no id"),
    _record("abc", "bad id"),
    ",".join(["40"] + [""] * 20),
    ",".join(["50"] + [""] * 22),
    _record("60", '"q ""quoted"" text, with comma"', '"1,234"'),
    _record("10", '"a, ""b"""', "free"),
    _record("-7", "neg", "-5"),
]) + "\r\n"


def _brute(body):
    text = body[1:] if body.startswith("﻿") else body
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    header, out = rows[0], []
    for r in rows[1:]:
        if r != header:
            out.append([v if v != "" else None for v in r])
    return out


def test_records_match_python_csv(spark):
    got = exports.export_records(_files(spark, [DIRTY])).orderBy("record_no").collect()
    assert [list(r.fields) for r in got] == _brute(DIRTY)
    assert [r.record_no for r in got] == list(range(1, len(got) + 1))


def test_typed_rows_and_rejects(spark):
    files = _files(spark, [DIRTY])
    rows = exports.ingest_exports(files).orderBy("appID").collect()
    ids = [r.appID for r in rows]
    assert ids == [-7, 10, 10, 20, 30, 60]
    by_id = {r.appID: r for r in rows}
    assert by_id[10].name == 'a, "b"' and by_id[10].price is None
    assert by_id[20].name == "x\r\ny" and by_id[20].price == 12
    assert by_id[30].price is None
    assert by_id[60].name == 'q "quoted" text, with comma' and by_id[60].price is None
    assert by_id[-7].price == -5
    rejects = {(r.record_no, r.fields, r.reason) for r in exports.rejected_records(files).collect()}
    assert rejects == {(4, 22, "app_id"), (5, 22, "app_id"), (6, 21, "field_count"), (7, 23, "field_count")}
    summary = exports.export_file_summary(files).first()
    assert (summary.records, summary.accepted, summary.rejected) == (10, 6, 4)
    assert (summary.repeated, summary.header_repeats) == (1, 1)


def test_every_record_lands_in_one_output(spark, data_dir):
    files = spark.read.parquet(os.path.join(data_dir, "sf0.1", "export_files.parquet"))
    bodies = {r.file_id: r.body for r in files.collect()}
    expected = sum(len(_brute(b)) for b in bodies.values())
    accepted = exports.ingest_exports(files).count()
    rejected = exports.rejected_records(files).count()
    assert accepted + rejected == expected
    got = {(r.file_id, r.record_no): list(r.fields) for r in exports.export_records(files).collect()}
    for fid, body in bodies.items():
        for i, rec in enumerate(_brute(body), start=1):
            assert got[(fid, i)] == rec


def test_file_without_records(spark):
    summary = exports.export_file_summary(_files(spark, [HEADER + "\n"])).first()
    assert (summary.records, summary.accepted, summary.header_repeats) == (0, 0, 0)


def test_read_catalog_csv_round_trip(spark, scratch):
    path = os.path.join(scratch, "catalog.csv")
    with open(path, "w", newline="") as f:
        f.write(HEADER + "\n")
        f.write(_record("1", '"a, ""b"""', "5") + "\n")
        f.write(_record("2", '"x\ny"', "6") + "\n")
        f.write(_record("3", "z", "free") + "\n")
    rows = read_catalog(spark, path, "csv").orderBy("appID").collect()
    assert [r.name for r in rows] == ['a, "b"', "x\ny", "z"]
    assert [r.price for r in rows] == [5, 6, None]


def test_strict_numbers(spark):
    from shelfspark.functions.columns import strict_bigint

    values = [" 12 ", "-7", "+5", "9.99", "1,234", "free", "12\n", "", "99999999999999999999", "0012"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.n for r in df.select(strict_bigint("v").alias("n")).collect()]
    assert got == [12, -7, None, None, None, None, None, None, None, 12]


def test_ingest_writes_rows_and_rejects(spark, scratch):
    from shelfspark.plans.jobs import ingest_files

    files = _files(spark, [DIRTY])
    ingest_files(files, scratch)
    assert spark.read.parquet(f"{scratch}/catalog").count() == 6
    assert spark.read.parquet(f"{scratch}/rejects").count() == 4


def test_spread_parsing_gives_the_same_records(spark):
    files = _files(spark, [DIRTY, DIRTY.replace("plain", "other")])
    plain = sorted(tuple(r) for r in exports.ingest_exports(files).collect())
    spread = sorted(tuple(r) for r in exports.ingest_exports(files, spread=7).collect())
    assert plain == spread


def test_duplicates_across_files(spark, data_dir):
    import collections

    # Made-up second export repeating two records of the first, once with other spacing.
    other = "\n".join([HEADER, _record("10", '"a, ""b"""', "free"), _record("20", "x", "7"), _record("-7", "neg", "-5")])
    files = _files(spark, [DIRTY, other])
    got = sorted(tuple(r) for r in exports.duplicates_across_files(files).collect())
    assert got == [(-7, 2, 2), (10, 2, 3)]
    real = spark.read.parquet(os.path.join(data_dir, "sf0.1", "export_files.parquet"))
    seen = collections.defaultdict(list)
    for r in real.collect():
        for rec in _brute(r.body):
            if len(rec) == 22:
                key = rec[0].strip() if rec[0] else ""
                if key.lstrip("-").isdigit() and key.count("-") <= 1 and (key[0] == "-" or key[0].isdigit()):
                    seen[tuple(rec)].append(r.file_id)
    expected = sorted((int(k[0].strip()), len(set(v)), len(v)) for k, v in seen.items() if len(set(v)) >= 2)
    assert sorted(tuple(r) for r in exports.duplicates_across_files(real).collect()) == expected


def test_stray_quotes_are_ordinary_characters(spark):
    # Made-up records: inch marks, an unclosed quote and a quote after a wrapped part.
    names = ['5" disk', '"two\r\nlines, ""quoted"""', '7" disk', '"unclosed', '"a" b "c"', "plain"]
    body = "\r\n".join([HEADER, *(_record(str(10 * i), n) for i, n in enumerate(names, 1))])
    files = _files(spark, [body, body.replace("\r\n1", "\n1")])
    rows = exports.ingest_exports(files).orderBy("file_id", "appID").collect()
    expected = ['5" disk', 'two\r\nlines, "quoted"', '7" disk', '"unclosed', '"a" b "c"', "plain"]
    assert [r.name for r in rows] == expected * 2
    assert exports.rejected_records(files).count() == 0


def test_summary_counts_each_record_once(spark):
    row = exports.export_file_summary(_files(spark, [DIRTY])).first()
    records = _brute(DIRTY)
    good = [tuple(r) for r in records if len(r) == 22 and r[0] and r[0].strip().lstrip("-").isdigit()]
    assert (row.records, row.accepted, row.rejected) == (len(records), len(good), len(records) - len(good))
    assert (row.repeated, row.header_repeats) == (len(good) - len(set(good)), 1)
