"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("company_scopes", "calendar_days", "instructional_days", "location_codes",
          "target_columns", "run_log", "roster_entries", "leave_entries", "time_off_entries")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def sql_rows(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"SQL lacks columns {missing}")
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str:
    """Empty when equal as multisets; else a short report of the differences."""
    cols, got = spark_rows(df)
    want = sql_rows(con, sql, cols)
    if got == want:
        return ""
    extra = list((got - want).items())[:limit]
    lost = list((want - got).items())[:limit]
    return (f"columns {cols}\nspark {sum(got.values())} rows, sql {sum(want.values())} rows\n"
            f"only spark: {extra}\nonly sql: {lost}")
