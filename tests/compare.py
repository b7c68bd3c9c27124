"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["http_dump_records", "login_csv_lines", "click_log", "order_log", "app_payments",
          "provider_payments", "product_sales", "word_lines"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def multiset(rows, digits: int = 6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, con, sql: str, digits: int = 6, limit: int = 5):
    """Return a list of differences (empty when equal as multisets)."""
    cols = spark_df.columns
    expected_rel = con.execute(sql)
    exp_cols = [d[0] for d in expected_rel.description]
    exp = expected_rel.fetchall()
    idx = [exp_cols.index(c) for c in cols]
    expected = multiset([tuple(r[i] for i in idx) for r in exp], digits)
    got = multiset(rows_of_spark(spark_df, cols), digits)
    missing = expected - got
    extra = got - expected
    problems = []
    for r, n in list(missing.items())[:limit]:
        problems.append(f"missing x{n}: {r}")
    for r, n in list(extra.items())[:limit]:
        problems.append(f"extra x{n}: {r}")
    if problems:
        problems.insert(0, f"expected {sum(expected.values())} rows, got {sum(got.values())}; "
                           f"{sum(missing.values())} missing, {sum(extra.values())} extra")
    return problems
