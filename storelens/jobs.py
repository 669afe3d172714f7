"""Job entry points: each runs one report over a store folder.

Every function here takes ``(spark, root)`` where ``root`` is a folder with
the raw tables as ``<table>.parquet`` files (customers, products,
shop_orders, order_items, csv_drops), and returns the report as a lazy
DataFrame.  Parameters are the report defaults; dates that would otherwise
read the clock are pinned to the store's data (orders run to the end of
2023, deliveries to early April 2024).

Jobs that also write tables (publishing, ingestion, suites) write below
:func:`output_root`.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import constraints
from storelens.operators.ranking import cut_lineage, ensure_checkpoint_dir
from storelens.plans import (
    accounts,
    bundles,
    cities,
    costing,
    customers,
    explore,
    ingest,
    nightly,
    predict,
    products,
    quality,
    revenue,
    suites,
    views,
)
from storelens.sources import csv_drops
from storelens.sources.tables import load_store, read_csv_drops
from storelens.streaming import daily_revenue, drops_stream

# The day the store's data is audited as of, and the RFM as-of date.
AUDIT_DAY = "2024-04-01"
RFM_AS_OF = "2024-01-01"

# The day predictions are made: the start of the last festive quarter.
PREDICT_AS_OF = "2023-10-01"

# Database whose tables always show the latest upsert.
CURRENT_STORE = "current_store"


def output_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write.

    ``storelens.output.dir`` if the session sets it, otherwise a folder in
    the session's warehouse.  Spark's default warehouse is a folder of the
    machine itself, so a cluster that names no other gets its tables beside
    the checkpoints, which are shared already.
    """
    configured = spark.conf.get("storelens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    is_default = warehouse.startswith("file:") and warehouse.endswith(f"{os.getcwd()}/spark-warehouse")
    if is_default and not re.match(r"local(\[|$)", spark.sparkContext.master):
        ensure_checkpoint_dir(spark)
        # Spark gives each session a folder of its own in the one that was named; outputs outlive the session.
        return f"{spark.sparkContext.getCheckpointDir().rpartition('/')[0]}/storelens"
    return f"{warehouse}/storelens"


def output_dir(spark: SparkSession, root: str, job: str) -> str:
    """Output folder of one job over one store folder (stable across runs)."""
    source = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{source}"


def _store(spark: SparkSession, root: str):
    return load_store(spark, root)


# ---- quality audits -------------------------------------------------------


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_emails(_store(spark, root))


def duplicate_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_order_ids(_store(spark, root))


def duplicate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_order_lines(_store(spark, root))


def customer_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_null_profile(_store(spark, root))


def order_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_null_profile(_store(spark, root))


def nonpositive_orders(spark: SparkSession, root: str) -> DataFrame:
    return quality.nonpositive_orders(_store(spark, root))


def invalid_ages(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_ages(_store(spark, root))


def future_orders(spark: SparkSession, root: str) -> DataFrame:
    return quality.future_orders(_store(spark, root), today=AUDIT_DAY)


def invalid_line_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_line_values(_store(spark, root))


def invalid_discounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_discounts(_store(spark, root))


def line_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.line_total_mismatches(_store(spark, root))


def lines_without_order(spark: SparkSession, root: str) -> DataFrame:
    return quality.lines_without_order(_store(spark, root))


def orders_without_customer(spark: SparkSession, root: str) -> DataFrame:
    return quality.orders_without_customer(_store(spark, root))


def lines_without_product(spark: SparkSession, root: str) -> DataFrame:
    return quality.lines_without_product(_store(spark, root))


def distinct_cities(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_cities(_store(spark, root))


def standardize_cities(spark: SparkSession, root: str) -> DataFrame:
    return quality.standardize_cities(_store(spark, root))


def distinct_statuses(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_statuses(_store(spark, root))


def distinct_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_payment_methods(_store(spark, root))


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_scorecard(_store(spark, root))


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_total_reconciliation(_store(spark, root))


def orders_before_registration(spark: SparkSession, root: str) -> DataFrame:
    return quality.orders_before_registration(_store(spark, root))


# ---- exploration ----------------------------------------------------------


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    return explore.row_counts(_store(spark, root))


def order_date_range(spark: SparkSession, root: str) -> DataFrame:
    return explore.order_date_range(_store(spark, root))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return explore.status_distribution(_store(spark, root))


def customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return explore.customers_by_state(_store(spark, root))


def gender_distribution(spark: SparkSession, root: str) -> DataFrame:
    return explore.gender_distribution(_store(spark, root))


def age_groups(spark: SparkSession, root: str) -> DataFrame:
    return explore.age_groups(_store(spark, root))


def monthly_registrations(spark: SparkSession, root: str) -> DataFrame:
    return explore.monthly_registrations(_store(spark, root))


def category_price_profile(spark: SparkSession, root: str) -> DataFrame:
    return explore.category_price_profile(_store(spark, root))


def category_list_margin(spark: SparkSession, root: str) -> DataFrame:
    return explore.category_list_margin(_store(spark, root))


def sales_overview(spark: SparkSession, root: str) -> DataFrame:
    return explore.sales_overview(_store(spark, root))


def monthly_order_volume(spark: SparkSession, root: str) -> DataFrame:
    return explore.monthly_order_volume(_store(spark, root))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return explore.payment_method_mix(_store(spark, root))


def top_customers_by_orders(spark: SparkSession, root: str) -> DataFrame:
    return explore.top_customers_by_orders(_store(spark, root))


def top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    return explore.top_products_by_units(_store(spark, root))


# ---- business and advanced reports ----------------------------------------


def profit_summary(spark: SparkSession, root: str) -> DataFrame:
    return revenue.profit_summary(_store(spark, root))


def yearly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.yearly_revenue(_store(spark, root))


def monthly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue_growth(_store(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return products.top_products_by_revenue(_store(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return products.category_revenue_share(_store(spark, root))


def discount_problem_products(spark: SparkSession, root: str) -> DataFrame:
    return products.discount_problem_products(_store(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_scores(_store(spark, root), as_of=RFM_AS_OF)


def rfm_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_segment_summary(_store(spark, root), as_of=RFM_AS_OF)


def segment_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return customers.segment_revenue_share(_store(spark, root), as_of=RFM_AS_OF)


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_state(_store(spark, root))


def cancellation_by_state(spark: SparkSession, root: str) -> DataFrame:
    return revenue.cancellation_by_state(_store(spark, root))


def cancellation_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    return revenue.cancellation_by_payment_method(_store(spark, root))


def buyer_types(spark: SparkSession, root: str) -> DataFrame:
    return customers.buyer_types(_store(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(_store(spark, root))


def cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.cumulative_revenue(_store(spark, root))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_lifetime_value(_store(spark, root))


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    return products.basket_pairs(_store(spark, root))


def revenue_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_moving_averages(_store(spark, root))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.order_summary(_store(spark, root))


def order_summary_sample(spark: SparkSession, root: str) -> DataFrame:
    return views.order_summary_sample(_store(spark, root))


def category_revenue_from_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.category_revenue_from_summary(_store(spark, root))


def category_report(spark: SparkSession, root: str) -> DataFrame:
    return products.category_report(_store(spark, root), "Electronics")


def product_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    return products.product_rank_in_category(_store(spark, root))


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    return customers.customers_without_orders(_store(spark, root))


def monthly_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_category_pivot(_store(spark, root))


def high_value_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.high_value_customers(_store(spark, root))


def high_value_customers_distinct(spark: SparkSession, root: str) -> DataFrame:
    return customers.high_value_customers_distinct(_store(spark, root))


def orders_on_date(spark: SparkSession, root: str) -> DataFrame:
    return revenue.orders_on_date(_store(spark, root))


def returns_by_category(spark: SparkSession, root: str) -> DataFrame:
    return products.returns_by_category(_store(spark, root))


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    return customers.revenue_concentration(_store(spark, root))


def month_of_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.month_of_year_revenue(_store(spark, root))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_360(_store(spark, root))


def order_value_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    return revenue.order_value_by_payment_method(_store(spark, root))


def approx_customers_by_state(spark: SparkSession, root: str) -> DataFrame:
    return revenue.approx_customers_by_state(_store(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return revenue.approx_order_value_quantiles(_store(spark, root))


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.approx_distinct_buyers_by_month(_store(spark, root))


# ---- ingestion of CSV deliveries ------------------------------------------


def load_csv_drops(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, root, "load_csv_drops")
    return ingest.load_csv_drops(read_csv_drops(spark, root), out)


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    keyed = ingest.assign_surrogate_keys(_store(spark, root), read_csv_drops(spark, root))
    out = output_dir(spark, root, "assign_surrogate_keys")
    for entity, rows in keyed.rows.items():
        rows.write.mode("overwrite").parquet(f"{out}/{entity}")
    return keyed.assignments


def upsert_customers_from_drops(spark: SparkSession, root: str) -> DataFrame:
    merged = ingest.upsert_customers(_store(spark, root), read_csv_drops(spark, root))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CURRENT_STORE}")
    path = ingest.publish_version(merged, output_dir(spark, root, "customers"), f"{CURRENT_STORE}.customers")
    return spark.read.parquet(path)


def upsert_products_from_drops(spark: SparkSession, root: str) -> DataFrame:
    merged = ingest.upsert_products(_store(spark, root), read_csv_drops(spark, root))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {CURRENT_STORE}")
    path = ingest.publish_version(merged, output_dir(spark, root, "products"), f"{CURRENT_STORE}.products")
    return spark.read.parquet(path)


def append_orders_from_drops(spark: SparkSession, root: str) -> DataFrame:
    appended = ingest.append_orders(_store(spark, root), read_csv_drops(spark, root))
    ingest.write_appended(appended, output_dir(spark, root, "append_orders_from_drops"))
    return appended.orders


def incremental_monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the monthly order volume of the stored orders, then refresh it after appending."""
    store = _store(spark, root)
    results = output_dir(spark, root, "monthly_order_volume")
    if not ingest.is_written(spark, results):  # later runs write only the months that gain orders
        explore.monthly_order_volume(store).write.mode("overwrite").partitionBy("month").parquet(results)
    orders, _ = ingest.append_order_headers(store, read_csv_drops(spark, root))
    return ingest.incremental_monthly_refresh(spark, orders, results)


def stream_csv_drops(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, root, "stream_csv_drops")
    source = f"{root.rstrip('/')}/csv_drops*.parquet"
    return drops_stream.stream_csv_drops(spark, source, out, f"{out}/_checkpoint")


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, root, "stream_daily_revenue")
    source = f"{root.rstrip('/')}/shop_orders*.parquet"
    return daily_revenue.stream_daily_revenue(spark, source, out, f"{out}/_checkpoint")


# ---- table maintenance ----------------------------------------------------


def enforce_column_constraints(spark: SparkSession, root: str) -> DataFrame:
    return constraints.enforce_column_constraints(_store(spark, root)).rejected


def enforce_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return constraints.enforce_unique_keys(_store(spark, root)).summary()


def enforce_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return constraints.enforce_foreign_keys(_store(spark, root)).rejected


def cascade_delete_customers(spark: SparkSession, root: str) -> DataFrame:
    deleted = constraints.cascade_delete_customers(_store(spark, root))
    out = output_dir(spark, root, "cascade_delete_customers")
    for entity in ("customers", "orders", "order_items"):
        deleted.store.table(entity).write.mode("overwrite").parquet(f"{out}/{entity}")
    return deleted.report


def restricted_delete_products(spark: SparkSession, root: str) -> DataFrame:
    deleted = constraints.restricted_delete_products(_store(spark, root))
    out = output_dir(spark, root, "restricted_delete_products")
    deleted.store.products.write.mode("overwrite").parquet(f"{out}/products")
    return deleted.report


def publish_clean_store(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, root, "clean_store")
    return suites.publish_clean_store(_store(spark, root), out, database="clean_store")


def quality_audit_run(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, root, "quality_audit")
    return suites.quality_audit_run(_store(spark, root), out, today=AUDIT_DAY)


def report_suite_run(spark: SparkSession, root: str) -> DataFrame:
    out = output_dir(spark, root, "reports")
    return suites.report_suite_run(_store(spark, root), out)


# ---- further reports --------------------------------------------------------


def purchase_interval_by_buyer_type(spark: SparkSession, root: str) -> DataFrame:
    return customers.purchase_interval_by_buyer_type(_store(spark, root))


def basket_size_by_month(spark: SparkSession, root: str) -> DataFrame:
    return explore.basket_size_by_month(_store(spark, root))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_change_drivers(_store(spark, root))


def repeat_purchase_gap(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_purchase_gap(_store(spark, root))


def category_report_by_month(spark: SparkSession, root: str) -> DataFrame:
    return products.category_report_by_month(_store(spark, root))


def published_orders_on_date(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean store, then read one day's orders from it."""
    publish_clean_store(spark, root)
    return suites.published_orders_on_date(spark, output_dir(spark, root, "clean_store"), "2023-06-15")


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every account; all orders are written under one account per person."""
    merged = accounts.merge_duplicate_customers(_store(spark, root))
    out = output_dir(spark, root, "merge_duplicate_customers")
    merged.orders.write.mode("overwrite").parquet(f"{out}/orders")
    return merged.accounts


def product_bundles(spark: SparkSession, root: str) -> DataFrame:
    return bundles.product_bundles(_store(spark, root))


def monthly_profit_at_cost_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Profit per month over stored and delivered orders, at the product costs of their days."""
    store, drops = _store(spark, root), read_csv_drops(spark, root)
    parsed = cut_lineage(csv_drops.parse_drops(drops))
    grown = ingest.append_orders(store, drops, parsed)
    sold = store.with_tables(orders=grown.orders.drop("source"), order_items=grown.order_items.drop("source"))
    return costing.monthly_profit_at_cost_of_day(sold, csv_drops.typed_rows(parsed, "products", keep_source=True))


def churn_scores(spark: SparkSession, root: str) -> DataFrame:
    return predict.churn_scores(_store(spark, root), PREDICT_AS_OF)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return predict.demand_forecast(_store(spark, root), PREDICT_AS_OF)


def nightly_store_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Take in all new deliveries and publish the clean store with its reports."""
    out = output_dir(spark, root, "nightly_store")
    return nightly.nightly_refresh(_store(spark, root), read_csv_drops(spark, root), out, database="nightly_store")


def canonical_cities(spark: SparkSession, root: str) -> DataFrame:
    """One canonical city per spelling; customers and orders are written with the canonical cities."""
    found = cities.canonical_cities(_store(spark, root))
    out = output_dir(spark, root, "canonical_cities")
    found.store.customers.write.mode("overwrite").parquet(f"{out}/customers")
    found.store.orders.write.mode("overwrite").parquet(f"{out}/orders")
    return found.spellings
