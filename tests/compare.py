"""Multiset comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("patients", "doctors", "appointments", "treatments", "billing", "payment_history", "documents")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalize(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalize(s_rows), normalize(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} spark rows vs {sum(b.values())} reference rows; "
            f"only in spark: {only_s}; only in reference: {only_d}"
        )
