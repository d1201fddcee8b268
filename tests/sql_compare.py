"""Compare a Spark result with a DuckDB statement over the same feed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = ("txn_feed", "account_feed", "customer_feed", "trade_feed")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in FEEDS:
        con.execute(f"CREATE VIEW {f} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(spark_df, con, sql: str) -> tuple[list[str], list[str], list, list]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = normalized(res.fetchall())
    got = normalized([tuple(r) for r in spark_df.collect()])
    return list(spark_df.columns), cols, got, expected
