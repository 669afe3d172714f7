"""Frequent product sets against counting every subset of every order."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import isclose, prod

import pytest

from storelens.plans.bundles import product_bundles
from storelens.sources import schemas
from storelens.sources.tables import Store


def _check(store, min_orders):
    live = {o.order_id for o in store.orders.collect() if o.status not in (None, "Cancelled", "Returned")}
    baskets = {}
    for line in store.order_items.select("order_id", "product_id").collect():
        if line.order_id in live:
            baskets.setdefault(line.order_id, set()).add(line.product_id)
    counts = Counter(s for b in baskets.values() for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    want = {s: n for s, n in counts.items() if n >= min_orders and len(s) > 1}
    rows = product_bundles(store, min_orders).collect()
    assert len(rows) == len(want) and {tuple(r.products): r.orders for r in rows} == want
    for row in rows:
        independent = prod(counts[p,] / len(baskets) for p in row.products)
        assert isclose(row.lift, row.orders / len(baskets) / independent, rel_tol=1e-9)
    return want


@pytest.mark.parametrize("name", ["store01", "store_odd"])
def test_sample_stores(request, name):
    _check(request.getfixturevalue(name), 5)


def test_large_sets_and_repeats(spark, store01):
    """Made up: seven orders share eight products; lines and orders repeat; one order is cancelled."""
    orders = [(n, 1, None, "Delivered") for n in range(9)] + [(0, 1, None, "Delivered"), (9, 1, None, "Cancelled"), (8, 1, None, None)]
    lines = [(n, p) for n in range(7) for p in [*range(10, 18), 20 + n]] + [(0, 10)] * 3 + [(9, 10), (9, 11), (8, 30), (77, 10)]
    store = Store(
        store01.customers,
        store01.products,
        spark.createDataFrame([(*o, None, None, None, None) for o in orders], schemas.ORDERS),
        spark.createDataFrame([(i, *line, 1, None, None, None, None) for i, line in enumerate(lines)], schemas.ORDER_ITEMS),
    )
    found = _check(store, 5)
    assert tuple(range(10, 18)) in found and len(found) == 2**8 - 1 - 8
    assert product_bundles(store.with_tables(orders=store.orders.limit(0))).count() == 0
