"""Compare a Spark job's result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list, list]:
    """Rows only the Spark job returned, and rows only the SQL returned (both sorted)."""
    got = _rows([tuple(r) for r in spark_df.collect()])
    rel = con.sql(sql)
    want = _rows(rel.fetchall())
    cols = list(spark_df.columns)
    if list(rel.columns) != cols:
        raise AssertionError(f"columns differ: spark {cols} vs sql {list(rel.columns)}")
    from collections import Counter

    g, w = Counter(got), Counter(want)
    return sorted((g - w).elements(), key=str), sorted((w - g).elements(), key=str)
