"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = ["app_logs", "issue_catalog", "trip_feeds", "ticket_feeds", "key_registry"]


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    if isinstance(v, dict):
        return tuple((k, _canon(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _canon(x, digits)) for k, x in v.asDict().items())
    if hasattr(v, "item"):
        return _canon(v.item(), digits)
    return v


def spark_rows(df, digits: int = 6) -> list[tuple]:
    """Rows of a Spark DataFrame; timestamps are read as UTC instants."""
    out = []
    for r in df.collect():
        row = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                # collect() renders instants in the local zone of the Python process.
                v = v.astimezone(dt.timezone.utc)
            row.append(_canon(v, digits))
        out.append(tuple(row))
    return out


def duck_rows(con, sql: str, digits: int = 6) -> list[tuple]:
    return [tuple(_canon(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only spark: {only_a}\nonly oracle: {only_b}"
