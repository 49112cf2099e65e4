"""Comparing a DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import Row


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``{root}/{name}.parquet`` table as a view ``name``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(v, digits: int = 9):
    """A hashable, engine-independent form of a value."""
    if isinstance(v, Row):
        return tuple(normalize(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, digits) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df) -> list[tuple]:
    return [normalize(tuple(r)) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [normalize(tuple(r)) for r in con.execute(sql).fetchall()]


def difference(left: list[tuple], right: list[tuple], show: int = 5) -> str:
    """'' when the row multisets are equal, else a short description of the difference."""
    a, b = Counter(left), Counter(right)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return f"{len(left)} vs {len(right)} rows; only in first: {only_a}; only in second: {only_b}"
