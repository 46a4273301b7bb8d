"""Helpers to run reference SQL in DuckDB and compare it with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "terminal_events", "ais_pings", "lease_contracts", "voyage_state", "container_history", "alert_log",
    "completed_voyages", "api_payloads", "port_reports", "port_codes", "rate_card", "owner_routes",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) and math.isnan(b):
                return True
            return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) if not hasattr(r[c], "asDict") else _norm(tuple(r[c])) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(spark_df, con, sql, tol=1e-6, ordered=False):
    """Return a list of mismatches between a Spark frame and a DuckDB query (empty when equal)."""
    columns = spark_df.columns
    a = spark_rows(spark_df, columns)
    b = duck_rows(con, sql, columns)
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} duckdb={len(b)}")
    for x, y in zip(a, b):
        if not all(_close(p, q, tol) for p, q in zip(x, y)):
            problems.append(f"spark={x}\n duck={y}")
            if len(problems) > 5:
                break
    return problems
