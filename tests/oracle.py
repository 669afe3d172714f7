"""Compare a Spark DataFrame with a SQL statement of the same result run in DuckDB."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

TABLES = ("customers", "products", "shop_orders", "order_items", "csv_drops")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False):
    """Same multiset of rows (or the same sequence when ``ordered``)."""
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if ordered:
        assert got == want, f"\nspark:  {got[:10]}\nduckdb: {want[:10]}"
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:10]
    extra = list((g - w).elements())[:10]
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)}\nmissing from spark: {missing}\nextra in spark: {extra}"
    )
