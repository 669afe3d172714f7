"""Exact rounding helpers against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from storelens.functions import div_round, row_ratio


def _exact(n: Decimal, d: Decimal, places: int):
    if d == 0:
        return None
    return (n / d).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _cases(seed: int, count: int = 400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(count):
        d = Decimal(rnd.randint(-10**9, 10**9)).scaleb(-2)
        if rnd.random() < 0.3:
            # A quotient that is exactly a rounding tie at one place.
            q = Decimal(rnd.randint(-10**5, 10**5) * 10 + 5).scaleb(-2)
            n = (q * d).quantize(Decimal("0.01"))
        else:
            n = Decimal(rnd.randint(-10**11, 10**11)).scaleb(-2)
        rows.append((n, d))
    rows += [(Decimal("1.00"), Decimal("0.00")), (Decimal("-2.50"), Decimal("2.00")), (Decimal("0.00"), Decimal("3.00"))]
    return rows


def test_div_round_and_row_ratio_are_exact(spark):
    rows = _cases(7)
    df = spark.createDataFrame(rows, "n decimal(22,2), d decimal(12,2)")
    for places in (0, 1, 2):
        got = df.select(
            "n",
            "d",
            div_round("n", "d", places, "decimal(38,4)").alias("a"),
            row_ratio("n", "d", places, "decimal(38,4)").alias("b"),
        ).collect()
        for r in got:
            want = _exact(r.n, r.d, places)
            assert r.a == want, (r.n, r.d, places, r.a, want)
            assert r.b == want, (r.n, r.d, places, r.b, want)


def test_div_round_on_wide_sums(spark):
    big = Decimal("123456789012345678.91")
    df = spark.createDataFrame([(big, 7), (-big, 3), (Decimal("0.05"), 1)], "s decimal(38,2), c long")
    for r in df.select("s", "c", div_round("s", "c", 2, "decimal(38,2)").alias("m")).collect():
        assert r.m == _exact(r.s, Decimal(r.c), 2)
    assert df.select(div_round(F.lit(1), F.lit(0), 1)).first()[0] is None
