"""A small made-up store whose report answers were worked out by hand.

Products: Atlas (Books, 100, cost 50), Radio (Electronics, 200, cost 150,
sold at 20% off), Kite (Toys, 50, cost 20).  Customers 1-6 are aged 24, 25,
17, unknown, 55 and 44.  Orders 1-9 below; order 8 has no lines and order 9
is cancelled.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from storelens.plans import explore, quality, revenue
from storelens.sources import schemas
from storelens.sources.tables import Store

D = Decimal
PRODUCTS = [(1, "Atlas", "Books", D("100.00"), D("50.00")), (2, "Radio", "Electronics", D("200.00"), D("150.00")),
            (3, "Kite", "Toys", D("50.00"), D("20.00"))]
SALE = {1: (D("100.00"), 0, D("100.00")), 2: (D("200.00"), 20, D("160.00")), 3: (D("50.00"), 0, D("50.00"))}
ORDERS = [  # order_id, customer_id, date, status, total, lines (product, quantity)
    (1, 1, "2023-01-10", "Delivered", "260", [(1, 1), (2, 1)]),
    (2, 1, "2023-02-05", "Shipped", "100", [(1, 1)]),
    (3, 1, "2023-12-31", "Processing", "320", [(2, 2)]),
    (4, 2, "2023-01-20", "Delivered", "250", [(1, 1), (1, 1), (3, 1)]),
    (5, 2, "2023-04-01", "Delivered", "100", [(3, 2)]),
    (6, 3, "2023-02-15", "Delivered", "200", [(1, 2)]),
    (7, 4, "2023-02-10", "Delivered", "150", [(3, 3)]),
    (8, 5, "2023-01-05", "Delivered", "50", []),
    (9, 5, "2023-02-06", "Cancelled", "260", [(1, 1), (2, 1)]),
]
AGES = [24, 25, 17, None, 55, 44]


@pytest.fixture(scope="module")
def store(spark):
    customers_rows = [
        (i + 1, f"Customer {i + 1}", f"c{i + 1}@shop.test", None, "Town", "State", dt.date(2022, 1, 1), age, "Female")
        for i, age in enumerate(AGES)
    ]
    order_rows, line_rows = [], []
    for oid, cid, day, status, total, lines in ORDERS:
        order_rows.append((oid, cid, dt.date.fromisoformat(day), status, "UPI", D(total), "Town", "State"))
        for pid, qty in lines:
            unit, disc, sale = SALE[pid]
            line_rows.append((len(line_rows) + 1, oid, pid, qty, unit, disc, sale, sale * qty))
    return Store(
        customers=spark.createDataFrame(customers_rows, schemas.CUSTOMERS),
        products=spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
        orders=spark.createDataFrame(order_rows, schemas.ORDERS),
        order_items=spark.createDataFrame(line_rows, schemas.ORDER_ITEMS),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_duplicate_order_lines(store):
    assert rows(quality.duplicate_order_lines(store)) == [(4, 1, 2)]


def test_last_age_band_takes_null_and_under_18_and_sorts_first(store):
    first = rows(explore.age_groups(store))[0]
    assert first == ("55+ (Boomers)", 3, D("36.0"))


def test_sales_overview_weighs_orders_by_lines(store):
    assert rows(explore.sales_overview(store)) == [(7, 4, D("1380.00"), D("214.00"), 15)]


def test_profit_summary(store):
    assert rows(revenue.profit_summary(store)) == [(D("1380.00"), D("870.00"), D("510.00"), D("37.0"))]


def test_growth_steps_over_rows_not_calendar_months(store):
    got = rows(revenue.monthly_revenue_growth(store))
    assert [(m, r, g) for m, r, _, g in got] == [
        ("2023-01", 560, None), ("2023-02", 450, D("-19.6")), ("2023-04", 100, D("-77.8")), ("2023-12", 320, D("220.0"))
    ]


def test_cumulative_revenue_uses_order_totals(store):
    assert [r[2] for r in rows(revenue.cumulative_revenue(store))] == [560, 1010, 1110, 1430]


def test_pivot_zero_cells_and_total_over_all_categories(store):
    assert rows(revenue.monthly_category_pivot(store))[0] == ("2023-01", 160, 0, 0, 300, 0, 510)
