"""Distributed global positions and NTILE equal Spark's built-in window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.operators.ranking import with_global_position, with_ntile


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 7, 59, 250])
@pytest.mark.parametrize("buckets", [4, 5])
def test_ntile_matches_builtin(spark, n, buckets):
    rnd = random.Random(n * 10 + buckets)
    rows = [(i, rnd.choice([None, 1, 1, 1, 2, 3, 5])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, v int")
    order = [F.desc_nulls_last("v"), F.asc("id")]
    want = {r.id: r.t for r in df.select("id", F.ntile(buckets).over(Window.orderBy(*order)).alias("t")).collect()}
    got = {r.id: r.t for r in with_ntile(df, buckets, order, "t", num_partitions=3).collect()}
    assert got == want


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    ranked = with_global_position(df, [F.asc("k")], "pos", "total", num_partitions=7)
    rows = ranked.collect()
    assert sorted(r.pos for r in rows) == list(range(1, 1001))
    assert all(r.pos == r.k + 1 for r in rows)
    assert {r.total for r in rows} == {1000}
