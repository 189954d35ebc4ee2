"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("installments", "monthly_spend", "spend_statements", "borrowers", "loan_terms", "landing_lines", "month_calendar",
          "orders", "lineitem", "customer")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, dt.date)):
        try:
            return int(v)
        except (TypeError, ValueError):
            return v
    return v


def rows(df_rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df_rows)


def assert_same(spark_df, sql: str, data_dir: str, ordered: bool = False):
    got_rows = spark_df.collect()
    con = duck(data_dir)
    want_rows = con.execute(sql).fetchall()
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    want = [tuple(_norm(v) for v in r) for r in want_rows]
    if ordered:
        assert got == want, _diff(Counter(got), Counter(want), cols)
    else:
        assert Counter(got) == Counter(want), _diff(Counter(got), Counter(want), cols)
    return len(got)


def _diff(got: Counter, want: Counter, cols) -> str:
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    return f"columns {cols}: {sum(got.values())} rows vs {sum(want.values())}; extra {extra}; missing {missing}"
