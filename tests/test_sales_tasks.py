"""Sales reports use more tasks where the store is larger, with the same results."""

from __future__ import annotations

from storelens.plans import explore, revenue, sales


def _tasks(store):
    return sales.live_order_weights(store).rdd.getNumPartitions()


def test_tasks_follow_the_number_of_lines(store01, monkeypatch):
    lines = store01.order_items.count()
    monkeypatch.setattr(sales, "ROWS_PER_TASK", lines // 20)
    assert 20 <= _tasks(store01) <= 21
    derived = store01.with_tables(order_items=store01.order_items.limit(10))
    assert 20 <= _tasks(derived) <= 21


def test_top_products_are_the_same_with_more_tasks(store01, monkeypatch):
    before = explore.top_products_by_units(store01).collect()
    monkeypatch.setattr(sales, "ROWS_PER_TASK", 1000)
    assert explore.top_products_by_units(store01).collect() == before


def test_change_drivers_are_the_same_with_more_tasks(store01, monkeypatch):
    before = revenue.revenue_change_drivers(store01).collect()
    monkeypatch.setattr(sales, "ROWS_PER_TASK", 1000)
    more = revenue.revenue_change_drivers(store01)
    assert sorted(map(str, more.collect())) == sorted(map(str, before))


def test_overview_deals_orders_to_more_tasks_with_the_same_figures(store01, monkeypatch, capsys):
    before = explore.sales_overview(store01).collect()
    monkeypatch.setattr(sales, "ROWS_PER_TASK", 1000)
    more = explore.sales_overview(store01)
    more.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert more.collect() == before
