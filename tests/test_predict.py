"""Predictions against what buyers and products did afterwards, and against simple rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from storelens.plans.predict import churn_scores, demand_forecast

AS_OF = dt.date(2023, 10, 1)


def _live(store):
    return [o for o in store.orders.collect() if o.status not in (None, "Cancelled", "Returned") and o.order_date]


def _without_future(store):
    """The same store with all later orders gone and one made up in their place."""
    later = store.orders.where(F.col("order_date") >= F.lit(AS_OF)).limit(1).withColumn("customer_id", F.lit(2).cast("long"))
    return store.with_tables(orders=store.orders.where(F.col("order_date") < F.lit(AS_OF)).unionByName(later))


def _chance_to_rank_higher(scores, lost):
    """Share of (lost, kept) pairs in which the lost one scores higher; ties count half."""
    lost_at, kept_at = Counter(), Counter()
    for score, gone in zip(scores, lost):
        (lost_at if gone else kept_at)[score] += 1
    below = wins = 0
    for score in sorted(lost_at | kept_at):
        wins += lost_at[score] * (below + kept_at[score] / 2)
        below += kept_at[score]
    return wins / lost_at.total() / kept_at.total()


@pytest.mark.parametrize("name", ["store01", "store_odd"])
def test_churn(request, name):
    store = request.getfixturevalue(name)
    known, back = defaultdict(list), set()
    for o in _live(store):
        if o.order_date < AS_OF:
            known[o.customer_id].append(o)
        elif o.order_date < AS_OF + dt.timedelta(90):
            back.add(o.customer_id)
    rows = churn_scores(store, AS_OF).collect()
    assert {r.customer_id for r in rows} == known.keys() and len(rows) == len(known)
    for r in rows:
        orders = known[r.customer_id]
        amounts = [o.total_amount for o in orders if o.total_amount is not None]
        spent = sum(amounts).quantize(Decimal(1), ROUND_HALF_UP) if amounts else None
        expected = (AS_OF - max(o.order_date for o in orders)).days, len({o.order_id for o in orders}), spent
        assert (r.recency_days, r.frequency, r.monetary) == expected and 0 <= r.churn_probability <= 1
    lost = [r.customer_id not in back for r in rows]
    learned = _chance_to_rank_higher([r.churn_probability for r in rows], lost)
    assert learned > _chance_to_rank_higher([r.recency_days for r in rows], lost) + 0.03
    assert set(churn_scores(_without_future(store), AS_OF).collect()) == set(rows)


def test_churn_without_a_past(store01):
    first = store01.orders.select(F.min("order_date")).first()[0]
    rows = churn_scores(store01, first + dt.timedelta(5)).collect()
    assert rows and all(0 <= r.churn_probability <= 1 for r in rows)
    assert churn_scores(store01, first).count() == 0


@pytest.mark.parametrize("name", ["store01", "store_odd"])
def test_forecast(request, name):
    store = request.getfixturevalue(name)
    days = defaultdict(list)
    for o in _live(store):
        days[o.order_id].append(o.order_date)
    sold, seen = Counter(), set()
    for line in store.order_items.collect():
        for day in days[line.order_id]:
            sold[line.product_id, day.strftime("%Y-%m")] += line.quantity or 0
            seen |= {line.product_id} if day < AS_OF else set()
    rows = demand_forecast(store, AS_OF).collect()
    months = ["2023-10", "2023-11", "2023-12"]
    assert sorted((r.product_id, r.month) for r in rows) == sorted((p, m) for p in seen for m in months)
    assert all(r.expected_units >= 0 for r in rows)
    recent = {p: sum(sold[p, f"2023-0{m}"] for m in (7, 8, 9)) / 3 for p in seen}
    error = sum(abs(r.expected_units - sold[r.product_id, r.month]) for r in rows)
    assert error < 0.8 * sum(abs(recent[r.product_id] - sold[r.product_id, r.month]) for r in rows)
    again = {(r.product_id, r.month): r.expected_units for r in demand_forecast(_without_future(store), AS_OF).collect()}
    assert again == {(r.product_id, r.month): r.expected_units for r in rows}


def test_forecast_without_a_past(store01):
    first = store01.orders.select(F.min("order_date")).first()[0]
    assert demand_forecast(store01, first).count() == 0
    early = demand_forecast(store01, first + dt.timedelta(45), months=14).collect()
    assert len({r.month for r in early}) == 14 and all(r.expected_units >= 0 for r in early)
