"""Export parsing checked against a plain-Python reading of the same records."""

from __future__ import annotations

import datetime
import decimal
import os
import re

import pytest

from salesmart.schemas import STAGING_COLUMNS
from salesmart.sources import export_csv as ex
from salesmart.sources.tables import read_export_records

from pyspark.sql import types as T

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def split_record(record: str):
    """Fields of one CSV record as (text, quoted) pairs, or None when malformed."""
    fields, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if record[j] == '"':
                    if j + 1 < n and record[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(record[j])
                j += 1
            fields.append(("".join(buf), True))
            i = j + 1
            if i < n and record[i] != ",":
                return None
        else:
            j = i
            while j < n and record[j] != ",":
                if record[j] == '"':
                    return None
                j += 1
            fields.append((record[i:j], False))
            i = j
        if i >= n:
            return fields
        i += 1  # the comma
        if i == n:
            fields.append(("", False))
            return fields


def convert(text, dtype):
    """(value, problem) for one field text (None for NULL)."""
    if text is None or isinstance(dtype, T.StringType):
        return text, None
    if isinstance(dtype, T.IntegerType):
        if re.fullmatch(r"[+-]?[0-9]+", text) and INT_MIN <= int(text) <= INT_MAX:
            return int(text), None
        return None, "integer"
    if isinstance(dtype, T.DecimalType):
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
            return None, "decimal"
        value = decimal.Decimal(text).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        if abs(value) >= decimal.Decimal(10) ** (dtype.precision - dtype.scale):
            return None, "decimal"
        return value, None
    for pattern, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")):
        if re.fullmatch(pattern, text):
            try:
                return datetime.datetime.strptime(text, fmt).date(), None
            except ValueError:
                return None, "date"
    return None, "date"


def expected(records):
    """(loaded rows, findings) computed record by record."""
    by_file = {}
    for file_name, record_no, record in records:
        by_file.setdefault(file_name, []).append((record_no, record))
    rows, findings = [], []
    for file_name, recs in by_file.items():
        recs.sort()
        file_rows, bad = [], False
        for record_no, record in recs[1:]:
            fields = split_record(record)
            if fields is None or len(fields) != len(STAGING_COLUMNS):
                findings.append((file_name, record_no, None, None, "field_count"))
                bad = True
                continue
            values = []
            for (text, quoted), (name, dtype) in zip(fields, STAGING_COLUMNS):
                raw = text if (quoted or text != "") else None
                value, problem = convert(raw, dtype)
                if problem:
                    findings.append((file_name, record_no, name, raw, problem))
                    bad = True
                values.append(value)
            file_rows.append(tuple(values) + (file_name, record_no))
        if not bad:
            rows.extend(file_rows)
    return rows, findings


# Made-up records exercising quoting, NULL versus empty text and bad values.
HEADER = ",".join(n for n, _ in STAGING_COLUMNS)
GOOD = ('7,"Ana, ""Jo""",Lee,30,a@x.example,Land,00123,cat,"",tabby,S,T,s@x.example,Land,1,"Bowl\nBig",Toys,'
        '1.005,3,5/4/2021,1,2,3,-1,-1.00,Shop,Loc,City,,Land,555,shop@x.example,Cats,0.50,Red,Small,B,Wood,'
        '"says ""hi"", ok",4.50,10,2021-05-04,,Sup,Con,u@x.example,555,Road,City,Land')
BAD_VALUES = GOOD.replace(",30,", ",abc,").replace(",4.50,", ",10.00,").replace("5/4/2021", "2/30/2021")
SHORT = "1,2,3"
MALFORMED = GOOD.replace('"Ana, ""Jo"""', 'Ana"Jo')


@pytest.fixture(scope="module")
def handmade(spark):
    records = [
        ("good.csv", 1, HEADER), ("good.csv", 2, GOOD), ("good.csv", 3, GOOD),
        ("bad values.csv", 1, HEADER), ("bad values.csv", 2, GOOD), ("bad values.csv", 3, BAD_VALUES),
        ("short (1).csv", 1, HEADER), ("short (1).csv", 2, SHORT),
        ("malformed.csv", 1, HEADER), ("malformed.csv", 2, MALFORMED),
        ("header only.csv", 5, HEADER),
        ("long fraction.csv", 1, HEADER), ("long fraction.csv", 2, GOOD.replace("1.005", "0.00499999999999999999996")),
    ]
    return records, spark.createDataFrame(records, "file_name string, record_no bigint, record string")


def _check(records, df):
    rows, findings = expected(records)
    got_rows = sorted(map(tuple, ex.load_export_files(df).collect()), key=repr)
    assert got_rows == sorted(rows, key=repr)
    got_findings = sorted(map(tuple, ex.export_value_errors(df).collect()), key=repr)
    assert got_findings == sorted(findings, key=repr)
    summary = {r.file_name: (r.data_records, r.bad_records, r.loaded) for r in ex.export_file_summary(df).collect()}
    for file_name in {r[0] for r in records}:
        n = sum(1 for r in records if r[0] == file_name) - 1
        bad = len({f[1] for f in findings if f[0] == file_name})
        assert summary[file_name] == (n, bad, bad == 0)


def test_handmade_records(handmade):
    records, df = handmade
    _check(records, df)
    rows, findings = expected(records)
    assert {f[4] for f in findings} == {"integer", "decimal", "date", "field_count"}
    good = [r for r in rows if r[-2] == "good.csv"][0]
    assert good[1] == 'Ana, "Jo"' and good[8] == "" and good[28] is None
    assert good[17] == decimal.Decimal("1.01") and good[19] == datetime.date(2021, 5, 4)


def test_value_errors_parse_each_record_once(handmade):
    plan = ex.export_value_errors(handmade[1])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_value_errors_of_odd_records(spark):
    # Made-up records: one without text, one without a number, one that comes twice, files without a name or records.
    records = [("a.csv", 1, HEADER), ("a.csv", 2, None), ("a.csv", None, SHORT), ("a.csv", 3, BAD_VALUES), ("a.csv", 3, BAD_VALUES),
               (None, 1, HEADER), (None, 2, SHORT)]
    schema = "file_name string, record_no bigint, record string"
    found = [tuple(r) for r in ex.export_value_errors(spark.createDataFrame(records, schema)).collect()]
    bad_fields = [("a.csv", 3, *f[2:]) for f in expected([("a.csv", 1, HEADER), ("a.csv", 3, BAD_VALUES)])[1]]
    shapes = [("a.csv", 2, None, None, "field_count"), (None, 2, None, None, "field_count")]
    assert len(bad_fields) == 3 and sorted(found, key=repr) == sorted(2 * bad_fields + shapes, key=repr)
    assert ex.export_value_errors(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_tables(spark, data_root, folder):
    df = read_export_records(spark, os.path.join(data_root, folder))
    records = [tuple(r) for r in df.collect()]
    _check(records, df)


def test_reading_csv_files_matches_records(spark, tmp_path):
    text = HEADER + "\r\n" + GOOD + "\r\n" + GOOD + "\n"
    path = tmp_path / "pet export (2).csv"
    path.write_text(text)
    records = ex.read_export_files(spark, [str(path)])
    got = [(r.record_no, r.record) for r in records.orderBy("record_no").collect()]
    assert got == [(1, HEADER), (2, GOOD), (3, GOOD)]
    assert ex.load_export_files(records).count() == 2


def test_records_of_files_read_in_many_blocks(spark, tmp_path):
    """Made-up records, many of them spanning lines, in files cut into blocks of a few bytes."""
    records = {
        "a (1)+b.csv": ["x,y"] + [f'{i},"first ""{i}""\n\nthird, line"' if i % 3 else f"{i},plain" for i in range(60)],
        "no final newline.csv": ["x,y", '1,"é\n"', "", "2,"],
        "empty.csv": [],
    }
    for name, rows in records.items():
        text = "\n".join(rows) + ("\n" if name.startswith("a") else "")
        (tmp_path / name).write_text(text, encoding="utf-8", newline="\r\n" if name.startswith("a") else "\n")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        for size in ("64", before):
            spark.conf.set(setting, size)
            read = ex.read_export_files(spark, [str(tmp_path)])
            got = {(r.file_name.rsplit("/", 1)[1], r.record_no): r.record for r in read.collect()}
            assert got == {(name, i): row for name, rows in records.items() for i, row in enumerate(rows, 1)}
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize("block", ["20000", "128m"])
def test_a_stray_quote_rejects_its_own_file_only(spark, tmp_path, block):
    """Made-up files, one of them with a quote that is never closed and one with two that lie far apart."""
    rows = [GOOD.replace("\n", " ")] * 300
    stray = rows[0].replace("Road", '"Road')
    for name, own in {"good": [*rows, GOOD], "open": [*rows[:50], stray, *rows], "two": [*rows[:9], stray, *rows, stray, GOOD]}.items():
        (tmp_path / f"{name}.csv").write_text("\n".join([HEADER, *own]) + "\n")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, block)
        records = ex.read_export_files(spark, [str(tmp_path)], most_lines=100).cache()
        assert max(len(r.record) for r in records.collect()) < 2 * len(HEADER)
        found = {(r.file_name.rsplit("/", 1)[1], r.record_no, r.problem) for r in ex.export_value_errors(records).collect()}
        assert {("open.csv", 52, "field_count"), ("two.csv", 11, "field_count")} <= found
        assert {r.file_name.rsplit("/", 1)[1] for r in ex.load_export_files(records).collect()} == {"good.csv"}
        records.unpersist()
    finally:
        spark.conf.set(setting, before)
