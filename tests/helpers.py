"""Comparison helpers: Spark results against DuckDB SQL or plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("payment_messages", "payments", "tps_metrics", "consumer_offsets")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6) if math.isfinite(value) else str(value)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows(values) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in values]


def spark_rows(df) -> list[tuple]:
    return rows(tuple(r) for r in df.collect())


def sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    return rows(duck(tables_dir).execute(sql).fetchall())


def _order_key(row: tuple) -> tuple:
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as multisets of rows."""
    return sorted(a, key=_order_key) == sorted(b, key=_order_key)
