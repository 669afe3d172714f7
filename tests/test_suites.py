"""Whole-store jobs, approximate reports and row-level rewrites."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from storelens.plans import quality, revenue, suites, views
from storelens.sources import schemas


def test_quality_audit_counts_match_each_audit(spark, store01, tmp_path):
    out = str(tmp_path / "audit")
    summary = {r.check_name: r.flagged_rows for r in suites.quality_audit_run(store01, out, today="2024-04-01").collect()}
    assert summary["duplicate_emails"] == quality.duplicate_emails(store01).count()
    assert summary["future_orders"] == quality.future_orders(store01, "2024-04-01").count()
    assert summary["order_total_reconciliation"] == quality.order_total_reconciliation(store01).count()
    assert len(summary) == 13
    assert spark.read.parquet(f"{out}/quality_scorecard").count() == 4


def test_report_suite_counts_match_written_reports(spark, store01, tmp_path):
    out = str(tmp_path / "reports")
    summary = {r.report_name: r.row_count for r in suites.report_suite_run(store01, out).collect()}
    assert len(summary) == 33
    for name in ("category_revenue_share", "cohort_retention", "rfm_scores"):
        assert summary[name] == spark.read.parquet(f"{out}/{name}").count()


def test_publish_is_rerunnable_and_accounts_for_every_row(spark, store_odd, tmp_path):
    out = str(tmp_path / "clean")
    first = {r.table_name: tuple(r) for r in suites.publish_clean_store(store_odd, out, database="clean_test").collect()}
    snapshot = {t: sorted(map(str, spark.read.parquet(f"{out}/{t}").collect())) for t in ("customers", "orders")}
    second = {r.table_name: tuple(r) for r in suites.publish_clean_store(store_odd, out, database="clean_test").collect()}
    assert first == second
    for t in ("customers", "orders"):
        assert sorted(map(str, spark.read.parquet(f"{out}/{t}").collect())) == snapshot[t]
    for name, (_, given, published, rejected) in first.items():
        assert given == published + rejected
    clean = spark.read.parquet(f"{out}/orders")
    assert "order_month" in clean.columns
    assert clean.where(F.col("customer_id") < 0).count() == 0
    tables = {r.table_name for r in suites.published_tables(spark, "clean_test").collect()}
    assert {"customers", "products", "orders", "order_items", "rejected"} <= tables
    day = suites.published_orders_on_date(spark, out, "2023-06-15")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan and "2023-06" in plan
    assert day.count() == clean.where(F.col("order_date") == "2023-06-15").count() > 0


def test_approximate_counts_within_five_percent(store01):
    exact = {r.state: r.customer_count for r in revenue_exact_states(store01)}
    for r in revenue.approx_customers_by_state(store01).collect():
        assert abs(r.approx_customers - exact[r.state]) <= 0.05 * exact[r.state]
    assert set(exact) == {r.state for r in revenue.approx_customers_by_state(store01).collect()}
    buyers = (
        store01.orders.where(~F.col("status").isin("Cancelled", "Returned") & F.col("order_date").isNotNull())
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
    )
    exact_months = {r.month: r.n for r in buyers.collect()}
    for r in revenue.approx_distinct_buyers_by_month(store01).collect():
        assert abs(r.approx_buyers - exact_months[r.month]) <= 0.05 * exact_months[r.month]


def revenue_exact_states(store):
    from storelens.plans import explore

    return explore.customers_by_state(store).collect()


def test_quantiles_within_rank_error(store01):
    live = store01.orders.where(~F.col("status").isin("Cancelled", "Returned") & F.col("total_amount").isNotNull())
    amounts = {}
    for r in live.select("payment_method", "total_amount").collect():
        amounts.setdefault(r.payment_method, []).append(float(r.total_amount))
    for r in revenue.approx_order_value_quantiles(store01).collect():
        values = sorted(amounts[r.payment_method])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.payment_method, q, v)
            gap = 0 if ranks[0] <= q * n <= ranks[-1] else min(abs(ranks[0] - q * n), abs(ranks[-1] - q * n))
            # No single value can be closer than the nearest rank, half a rank
            # at most; for large groups the 1% rank bound is the binding one.
            assert gap <= max(0.01 * n, 0.5)


def test_standardize_cities(spark):
    # Made-up customer rows for the test.
    rows = [(1, "A", None, None, city, None, None, None, None) for city in ["new DELHI", " pune", "", None, "ÉCOLE", "x"]]
    df = spark.createDataFrame(rows, schemas.CUSTOMERS)
    from storelens.sources.tables import Store

    store = Store(df, spark.createDataFrame([], schemas.PRODUCTS), spark.createDataFrame([], schemas.ORDERS),
                  spark.createDataFrame([], schemas.ORDER_ITEMS))
    once = [r.city for r in quality.standardize_cities(store).collect()]
    assert once == ["New delhi", " pune", "", None, "École", "X"]
    twice = [r.city for r in quality.standardize_cities(store.with_tables(customers=quality.standardize_cities(store))).collect()]
    assert twice == once


def test_order_summary_sample_rows_come_from_the_view(store01):
    sample = views.order_summary_sample(store01, "Delivered", 10).collect()
    assert len(sample) == 10
    full = {tuple(r) for r in views.order_summary(store01, None).where(F.col("status") == "Delivered").collect()}
    assert all(tuple(r) in full for r in sample)
