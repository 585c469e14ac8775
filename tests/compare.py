"""Comparing a Spark result with a DuckDB result as multisets of rows."""

import datetime as dt
import decimal
from collections import Counter

import duckdb


def duck(sql: str, folder: str, tables) -> list:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return round(v, 2)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def assert_same_rows(spark_df, duck_rows, columns=None):
    columns = columns or spark_df.columns
    left = as_bag([r.asDict() for r in spark_df.collect()], columns)
    right = as_bag(duck_rows, columns)
    missing, extra = right - left, left - right
    assert not missing and not extra, (
        f"only in duckdb: {list(missing.items())[:5]}\nonly in spark: {list(extra.items())[:5]}")
