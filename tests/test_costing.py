"""Profit at the cost of the day, line by line in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from storelens.plans.costing import monthly_profit_at_cost_of_day
from storelens.sources import schemas
from storelens.sources.tables import Store

DELIVERED = "file_name string, line_no int, arrived_at timestamp_ntz, product_id bigint, cost_price decimal(10,2)"


def _plain(store, deliveries):
    history = defaultdict(list)
    for d in deliveries.collect():
        if d.cost_price is not None:
            history[d.product_id].append((d.arrived_at, d.file_name, d.line_no, d.cost_price))
    listed = {p.product_id: p.cost_price for p in store.products.collect()}
    days = defaultdict(list)
    for o in store.orders.collect():
        if o.status not in (None, "Cancelled", "Returned"):
            days[o.order_id].append(o.order_date)
    out = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for line in store.order_items.collect():
        for day in days[line.order_id]:
            known = [h for h in history[line.product_id] if day and h[0].date() <= day]
            cost = max(known)[3] if known else listed.get(line.product_id)
            if cost is not None:
                total = out[day and day.strftime("%Y-%m")]
                total[0] += line.line_total or 0
                total[1] += (line.quantity or 0) * cost
    return {(m, revenue, cost, revenue - cost) for m, (revenue, cost) in out.items()}


def test_later_prices_leave_earlier_months_alone(spark, store01):
    """Made up: one product sold on three days and once without a date; its price changes twice on one day."""
    day = [dt.date(2023, 1, 31), dt.date(2023, 2, 1), dt.date(2023, 3, 1), None]
    orders = [(n, 1, d, "Delivered", None, None, None, None) for n, d in enumerate(day)]
    lines = [(n, n, 5, 2, None, None, None, Decimal(100)) for n in range(4)] + [(9, 0, 6, 1, None, None, None, Decimal(7))]
    store = Store(
        store01.customers,
        spark.createDataFrame([(5, "Lamp", "Home", Decimal(50), Decimal(10))], schemas.PRODUCTS),
        spark.createDataFrame(orders, schemas.ORDERS),
        spark.createDataFrame(lines, schemas.ORDER_ITEMS),
    )
    prices = [
        ("a.csv", 2, dt.datetime(2023, 2, 1, 9), 5, Decimal(20)),
        ("b.csv", 2, dt.datetime(2023, 2, 1, 9), 5, Decimal(30)),
        ("b.csv", 3, dt.datetime(2023, 2, 1, 9), 5, None),
        ("c.csv", 2, dt.datetime(2023, 2, 20), 5, Decimal(40)),
    ]
    found = {r.month: r.cost for r in monthly_profit_at_cost_of_day(store, spark.createDataFrame(prices, DELIVERED)).collect()}
    assert found == {"2023-01": 20, "2023-02": 60, "2023-03": 80, None: 20}
    before = {r.month: r.cost for r in monthly_profit_at_cost_of_day(store, spark.createDataFrame(prices[:2], DELIVERED)).collect()}
    assert before == {"2023-01": 20, "2023-02": 60, "2023-03": 60, None: 20}
