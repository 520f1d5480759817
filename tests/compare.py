"""Normalising query results so Spark and DuckDB rows can be compared as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

VIEWS = (
    "cdc_events",
    "wal_messages",
    "dim_customer_prior",
    "dim_product_prior",
    "schema_contract",
    "enum_contract",
    "status_workflow",
)


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows(records) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return rows(con.execute(sql).fetchall())
