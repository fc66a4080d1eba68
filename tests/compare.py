"""Helpers to compare query results as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("pet_sales_flat", "sales_export_records", "pos_events", "pet_sales_batches")


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_multiset(rows) -> list:
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
