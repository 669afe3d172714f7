"""Whole-store jobs: publish the clean store, run every audit, run every report.

Each job writes its outputs below a folder it is given (replacing an earlier
run, so re-running is safe) and returns a small summary DataFrame counted
from what was written.  Independent outputs are written concurrently from a
few driver threads; Spark runs those jobs side by side on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import month_key
from storelens.operators import constraints
from storelens.plans import customers, explore, products, quality, revenue
from storelens.sources.tables import Store

# Driver threads used to submit independent writes at the same time.
PARALLEL_WRITES = 4


def _write_all(outputs: dict[str, Callable[[], DataFrame]], out: str) -> None:
    def write(item):
        name, build = item
        build().write.mode("overwrite").parquet(f"{out}/{name}")

    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        list(pool.map(write, outputs.items()))


def _row_counts(spark: SparkSession, out: str, names, name_col: str, count_col: str) -> DataFrame:
    parts = [
        spark.read.parquet(f"{out}/{n}").agg(F.count(F.lit(1)).alias(count_col)).select(
            F.lit(n).alias(name_col), count_col
        )
        for n in names
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def quality_audit_run(store: Store, out: str, today: str | None = None) -> DataFrame:
    """Run every row-level audit, write each one's rows, and count what each flags.

    The null profiles and the key scorecard are written alongside.  Returns
    check_name and flagged_rows per audit.
    """
    audits = {
        "duplicate_emails": lambda: quality.duplicate_emails(store),
        "duplicate_order_ids": lambda: quality.duplicate_order_ids(store),
        "duplicate_order_lines": lambda: quality.duplicate_order_lines(store),
        "nonpositive_orders": lambda: quality.nonpositive_orders(store),
        "invalid_ages": lambda: quality.invalid_ages(store),
        "future_orders": lambda: quality.future_orders(store, today),
        "invalid_line_values": lambda: quality.invalid_line_values(store),
        "invalid_discounts": lambda: quality.invalid_discounts(store),
        "line_total_mismatches": lambda: quality.line_total_mismatches(store),
        "lines_without_order": lambda: quality.lines_without_order(store),
        "orders_without_customer": lambda: quality.orders_without_customer(store),
        "lines_without_product": lambda: quality.lines_without_product(store),
        "order_total_reconciliation": lambda: quality.order_total_reconciliation(store),
    }
    profiles = {
        "customer_null_profile": lambda: quality.customer_null_profile(store),
        "order_null_profile": lambda: quality.order_null_profile(store),
        "quality_scorecard": lambda: quality.quality_scorecard(store),
    }
    _write_all({**audits, **profiles}, out)
    return _row_counts(store.orders.sparkSession, out, audits, "check_name", "flagged_rows")


def report_suite(store: Store) -> dict[str, Callable[[], DataFrame]]:
    """Every exploration, business and advanced report with its defaults."""
    return {
        "row_counts": lambda: explore.row_counts(store),
        "order_date_range": lambda: explore.order_date_range(store),
        "status_distribution": lambda: explore.status_distribution(store),
        "customers_by_state": lambda: explore.customers_by_state(store),
        "gender_distribution": lambda: explore.gender_distribution(store),
        "age_groups": lambda: explore.age_groups(store),
        "monthly_registrations": lambda: explore.monthly_registrations(store),
        "category_price_profile": lambda: explore.category_price_profile(store),
        "category_list_margin": lambda: explore.category_list_margin(store),
        "sales_overview": lambda: explore.sales_overview(store),
        "monthly_order_volume": lambda: explore.monthly_order_volume(store),
        "payment_method_mix": lambda: explore.payment_method_mix(store),
        "top_customers_by_orders": lambda: explore.top_customers_by_orders(store),
        "top_products_by_units": lambda: explore.top_products_by_units(store),
        "profit_summary": lambda: revenue.profit_summary(store),
        "yearly_revenue": lambda: revenue.yearly_revenue(store),
        "monthly_revenue_growth": lambda: revenue.monthly_revenue_growth(store),
        "top_products_by_revenue": lambda: products.top_products_by_revenue(store),
        "category_revenue_share": lambda: products.category_revenue_share(store),
        "discount_problem_products": lambda: products.discount_problem_products(store),
        "rfm_scores": lambda: customers.rfm_scores(store),
        "rfm_segment_summary": lambda: customers.rfm_segment_summary(store),
        "revenue_by_state": lambda: revenue.revenue_by_state(store),
        "cancellation_by_state": lambda: revenue.cancellation_by_state(store),
        "buyer_types": lambda: customers.buyer_types(store),
        "cohort_retention": lambda: customers.cohort_retention(store),
        "cumulative_revenue": lambda: revenue.cumulative_revenue(store),
        "customer_lifetime_value": lambda: customers.customer_lifetime_value(store),
        "basket_pairs": lambda: products.basket_pairs(store),
        "revenue_moving_averages": lambda: revenue.revenue_moving_averages(store),
        "product_rank_in_category": lambda: products.product_rank_in_category(store),
        "customers_without_orders": lambda: customers.customers_without_orders(store),
        "monthly_category_pivot": lambda: revenue.monthly_category_pivot(store),
    }


def report_suite_run(store: Store, out: str) -> DataFrame:
    """Run every report, write each to ``out/<report>``, and count each one's rows."""
    reports = report_suite(store)
    _write_all(reports, out)
    return _row_counts(store.orders.sparkSession, out, reports, "report_name", "row_count")


def publish_clean_store(store: Store, out: str, database: str | None = None) -> DataFrame:
    """Enforce column rules, then unique keys, then foreign keys, and publish the result.

    Writes the four clean tables to ``out/<table>`` (orders partitioned by
    ``order_month`` and sorted by date and status inside each file, so a
    date lookup reads one month's files and skips row groups by date), and
    every rejected row with its table and reasons to ``out/rejected``.  Earlier runs are replaced, so a second run
    over the same input publishes the same tables.  With ``database`` the
    namespace is created if absent and the tables registered in it.
    Returns table_name, input_rows, published_rows, rejected_rows.
    """
    spark = store.orders.sparkSession
    columns = constraints.enforce_column_constraints(store)
    unique = constraints.enforce_unique_keys(columns.accepted)
    foreign = constraints.enforce_foreign_keys(unique.accepted)
    clean = foreign.accepted

    rejected = (
        columns.rejected.unionByName(
            unique.rejected().select("table_name", "row_key", F.array("reason").alias("reasons"))
        ).unionByName(
            foreign.rejected.select("table_name", "row_key", F.array("reason").alias("reasons"))
        )
    )
    writes = {
        "customers": lambda: clean.customers,
        "products": lambda: clean.products,
        "order_items": lambda: clean.order_items,
        "rejected": lambda: rejected,
    }
    _write_all(writes, out)
    # Range-partition on (month, date, status, order id): files stay
    # clustered by month and day, and a month holding a large share of all
    # orders is split over several tasks instead of one.
    (
        clean.orders.withColumn("order_month", month_key("order_date"))
        .repartitionByRange("order_month", "order_date", "status", "order_id")
        .sortWithinPartitions("order_date", "status")
        .write.mode("overwrite")
        .partitionBy("order_month")
        .parquet(f"{out}/orders")
    )
    if database:
        register_published(spark, out, database)

    parts = []
    for entity in constraints.ENTITIES:
        published = spark.read.parquet(f"{out}/{entity}").select(F.count(F.lit(1))).scalar()
        parts.append(
            store.table(entity)
            .agg(F.count(F.lit(1)).alias("input_rows"))
            .select(
                F.lit(entity).alias("table_name"),
                "input_rows",
                published.alias("published_rows"),
                (F.col("input_rows") - published).alias("rejected_rows"),
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def register_published(spark: SparkSession, out: str, database: str) -> None:
    """Point the tables of ``database`` at a store published to ``out``, creating what is missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in ("customers", "products", "orders", "order_items", "rejected"):
        name = f"{database}.{table}"
        if spark.catalog.tableExists(name):
            if table == "orders":  # partitions remember where they lie; this forgets them, not their files
                for (part,) in spark.sql(f"SHOW PARTITIONS {name}").collect():
                    month = part.partition("=")[2]
                    value = "null" if month == "__HIVE_DEFAULT_PARTITION__" else f"'{month}'"
                    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (order_month = {value})")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{out}/{table}'")
            spark.sql(f"REFRESH TABLE {name}")
        else:
            spark.catalog.createTable(name, path=f"{out}/{table}", source="parquet")
        if table == "orders":
            spark.catalog.recoverPartitions(name)


def published_tables(spark: SparkSession, database: str) -> DataFrame:
    """The tables of a published namespace with their row counts."""
    names = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]
    parts = [
        spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def published_orders_on_date(spark: SparkSession, out: str, day: str) -> DataFrame:
    """Orders of one day read from a published store, pruned to that day's month.

    The month predicate on the partition column lets Spark list and read only
    that month's folder; the date predicate is pushed into the Parquet scan,
    where row-group statistics of the date-sorted files skip the rest.
    """
    month = day[:7]
    return (
        spark.read.parquet(f"{out}/orders")
        .where((F.col("order_month") == month) & (F.col("order_date") == F.lit(day).cast("date")))
        .drop("order_month")
    )
