"""Revenue reports: profit, growth over time, regions and payment methods.

Revenue has two bases and they are never substituted for each other: order
totals (``total_amount`` of live orders) and line totals (``line_total`` of
sold lines).  Time series group by day, month or year first; windows then run
over those few grouped rows (days or months), never over raw orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import div_round, month_key, pct
from storelens.functions import sqltext as sq
from storelens.operators.ranking import cut_lineage
from storelens.plans.sales import dealt_by_order, live_orders, sold_products
from storelens.sources.tables import Store


def _all() -> Window:
    return Window.partitionBy()


def profit_summary(store: Store) -> DataFrame:
    """Revenue, cost, profit and margin percent over all sold lines (one row)."""
    totals = sold_products(store).agg(F.sum("revenue").alias("rev"), F.sum("cost").alias("cost"))
    profit = F.col("rev") - F.col("cost")
    return totals.select(
        F.round("rev", 2).cast("decimal(22,2)").alias("gross_revenue"),
        F.round("cost", 2).cast("decimal(22,2)").alias("total_cost"),
        F.round(profit, 2).cast("decimal(22,2)").alias("gross_profit"),
        div_round(profit * F.lit(100), "rev", 1, "decimal(10,1)").alias("profit_margin_pct"),
    )


_SOLD = f"""order_items i JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id WHERE o.{sq.LIVE}"""

PROFIT_SUMMARY_SQL = f"""
WITH s AS (SELECT sum(i.line_total) AS rev, sum(i.quantity * p.cost_price) AS cost FROM {_SOLD})
SELECT CAST(round(rev, 2) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(round(cost, 2) AS DECIMAL(22,2)) AS total_cost,
       CAST(round(rev - cost, 2) AS DECIMAL(22,2)) AS gross_profit,
       {sq.div_round('(rev - cost) * 100', 'rev', 1, 'DECIMAL(10,1)')} AS profit_margin_pct
FROM s
"""


def yearly_revenue(store: Store) -> DataFrame:
    """Live order revenue, distinct orders and mean order value per year."""
    return (
        live_orders(store)
        .groupBy(F.year("order_date").alias("year"))
        .agg(
            F.round(F.sum("total_amount"), 0).cast("decimal(22,0)").alias("annual_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
            div_round(F.sum("total_amount"), F.count("total_amount"), 0, "decimal(16,0)").alias(
                "avg_order_value"
            ),
        )
        .orderBy(F.asc_nulls_first("year"))
    )


YEARLY_REVENUE_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(round(sum(total_amount), 0) AS DECIMAL(22,0)) AS annual_revenue,
       count(DISTINCT order_id) AS total_orders,
       {sq.div_round('sum(total_amount)', 'count(total_amount)', 0, 'DECIMAL(16,0)')} AS avg_order_value
FROM shop_orders WHERE {sq.LIVE} GROUP BY 1
"""


def _monthly_live_sums(store: Store) -> DataFrame:
    return (
        live_orders(store)
        .groupBy(month_key("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("_sum"))
    )


def monthly_revenue_growth(store: Store) -> DataFrame:
    """Monthly live revenue, the previous row's revenue and the percent change.

    Months are rows, not calendar months: an empty month is skipped.  Growth
    is computed from the rounded revenues and is null when the previous
    revenue is null or zero.
    """
    by_month = Window.orderBy(F.asc_nulls_first("month"))
    return (
        _monthly_live_sums(store)
        .select("month", F.round("_sum", 0).cast("decimal(22,0)").alias("revenue"))
        .withColumn("prev_month_revenue", F.lag("revenue").over(by_month))
        .withColumn(
            "mom_growth_pct",
            div_round(
                (F.col("revenue") - F.col("prev_month_revenue")) * F.lit(100),
                "prev_month_revenue",
                1,
                "decimal(12,1)",
            ),
        )
        .orderBy(F.asc_nulls_first("month"))
    )


MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (SELECT {sq.month()} AS month, CAST(round(sum(total_amount), 0) AS DECIMAL(22,0)) AS revenue
           FROM shop_orders WHERE {sq.LIVE} GROUP BY 1),
l AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month NULLS FIRST) AS prev FROM m)
SELECT month, revenue, prev AS prev_month_revenue,
       {sq.div_round('(revenue - prev) * 100', 'prev', 1, 'DECIMAL(12,1)')} AS mom_growth_pct
FROM l
"""


def revenue_by_state(store: Store) -> DataFrame:
    """Live orders, buyers and revenue per shipping state (not the home state)."""
    return (
        live_orders(store)
        .groupBy(F.col("shipping_state").alias("state"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.round(F.sum("total_amount"), 0).cast("decimal(22,0)").alias("revenue"),
            div_round(F.sum("total_amount"), F.count("total_amount"), 0, "decimal(16,0)").alias(
                "avg_order_value"
            ),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("state"))
    )


REVENUE_BY_STATE_SQL = f"""
SELECT shipping_state AS state, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(round(sum(total_amount), 0) AS DECIMAL(22,0)) AS revenue,
       {sq.div_round('sum(total_amount)', 'count(total_amount)', 0, 'DECIMAL(16,0)')} AS avg_order_value
FROM shop_orders WHERE {sq.LIVE} GROUP BY shipping_state
"""


def _cancellation_by(store: Store, key: str) -> DataFrame:
    return (
        store.orders.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
        )
        .withColumn("cancel_rate_pct", pct("cancelled", "total_orders"))
        .orderBy(F.desc("cancel_rate_pct"), F.asc_nulls_first(key))
    )


def cancellation_by_state(store: Store) -> DataFrame:
    """Share of all orders cancelled, per shipping state (Returned is not cancelled)."""
    return _cancellation_by(store, "shipping_state")


CANCELLATION_BY_STATE_SQL = f"""
SELECT shipping_state, count(*) AS total_orders, count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       {sq.pct("count(*) FILTER (WHERE status = 'Cancelled')", 'count(*)')} AS cancel_rate_pct
FROM shop_orders GROUP BY shipping_state
"""


def cancellation_by_payment_method(store: Store) -> DataFrame:
    """Share of all orders cancelled, per payment method (e.g. is COD cancelled more?)."""
    return _cancellation_by(store, "payment_method")


CANCELLATION_BY_PAYMENT_METHOD_SQL = CANCELLATION_BY_STATE_SQL.replace(
    "shipping_state", "payment_method"
)


def cumulative_revenue(store: Store) -> DataFrame:
    """Monthly live revenue and its running total over the unrounded months."""
    running = Window.orderBy(F.asc_nulls_first("month")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _monthly_live_sums(store)
        .select(
            "month",
            F.round("_sum", 0).cast("decimal(22,0)").alias("monthly_revenue"),
            F.round(F.sum("_sum").over(running), 0).cast("decimal(24,0)").alias("cumulative_revenue"),
        )
        .orderBy(F.asc_nulls_first("month"))
    )


CUMULATIVE_REVENUE_SQL = f"""
WITH m AS (SELECT {sq.month()} AS month, sum(total_amount) AS s FROM shop_orders WHERE {sq.LIVE} GROUP BY 1)
SELECT month, CAST(round(s, 0) AS DECIMAL(22,0)) AS monthly_revenue,
       CAST(round(sum(s) OVER (ORDER BY month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
            AS DECIMAL(24,0)) AS cumulative_revenue
FROM m
"""


def revenue_moving_averages(store: Store, windows: tuple[int, int] = (7, 30)) -> DataFrame:
    """Daily live revenue with trailing moving averages over 7 and 30 rows.

    Rows are days that have live orders (null date first); the early rows use
    the rows available.  Means are exact over the unrounded daily sums.
    """
    daily = live_orders(store).groupBy("order_date").agg(F.sum("total_amount").alias("_day"))
    by_day = Window.orderBy(F.asc_nulls_first("order_date"))
    cols = [
        "order_date",
        F.round("_day", 0).cast("decimal(22,0)").alias("daily_revenue"),
    ]
    for size in windows:
        frame = by_day.rowsBetween(-(size - 1), Window.currentRow)
        cols.append(
            div_round(F.sum("_day").over(frame), F.count("_day").over(frame), 0, "decimal(22,0)").alias(
                f"moving_avg_{size}d"
            )
        )
    return daily.select(*cols).orderBy(F.asc_nulls_first("order_date"))


REVENUE_MOVING_AVERAGES_SQL = f"""
WITH d AS (SELECT order_date, sum(total_amount) AS s FROM shop_orders WHERE {sq.LIVE} GROUP BY 1),
w AS (SELECT order_date, s,
        sum(s) OVER (ORDER BY order_date NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
        count(s) OVER (ORDER BY order_date NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS c7,
        sum(s) OVER (ORDER BY order_date NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
        count(s) OVER (ORDER BY order_date NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS c30
      FROM d)
SELECT order_date, CAST(round(s, 0) AS DECIMAL(22,0)) AS daily_revenue,
       {sq.div_round('s7', 'c7', 0, 'DECIMAL(22,0)')} AS moving_avg_7d,
       {sq.div_round('s30', 'c30', 0, 'DECIMAL(22,0)')} AS moving_avg_30d
FROM w
"""

# Pivot columns of the monthly category report: output column -> exact
# category text.  Other categories count only in total_revenue.
PIVOT_CATEGORIES = {
    "Electronics": "Electronics",
    "Clothing": "Clothing",
    "Home_Kitchen": "Home & Kitchen",
    "Books": "Books",
    "Sports": "Sports",
}


def monthly_category_pivot(store: Store, categories: dict[str, str] | None = None) -> DataFrame:
    """Live line revenue per month spread over the main categories, plus a total.

    Empty cells are 0 (not null), and the total covers every category.
    """
    categories = PIVOT_CATEGORIES if categories is None else categories
    sold = sold_products(store, month=month_key("order_date"))
    cells = [
        F.round(F.sum(F.when(F.col("category") == text, F.col("revenue")).otherwise(F.lit(0))), 0)
        .cast("decimal(22,0)")
        .alias(name)
        for name, text in categories.items()
    ]
    total = F.round(F.sum("revenue"), 0).cast("decimal(22,0)").alias("total_revenue")
    return sold.groupBy("month").agg(*cells, total).orderBy(F.asc_nulls_first("month"))


_PIVOT_CELLS = ",\n".join(
    f"CAST(round(sum(CASE WHEN p.category = '{text}' THEN i.line_total ELSE 0 END), 0) AS DECIMAL(22,0)) AS {name}"
    for name, text in PIVOT_CATEGORIES.items()
)
MONTHLY_CATEGORY_PIVOT_SQL = f"""
SELECT {sq.month('o.order_date')} AS month, {_PIVOT_CELLS},
       CAST(round(sum(i.line_total), 0) AS DECIMAL(22,0)) AS total_revenue
FROM {_SOLD} GROUP BY 1
"""


def orders_on_date(store: Store, day: str = "2023-06-15") -> DataFrame:
    """All orders placed on one day, any status, with every order column."""
    return store.orders.where(F.col("order_date") == F.lit(day).cast("date"))


ORDERS_ON_DATE_SQL = "SELECT * FROM shop_orders WHERE order_date = DATE '2023-06-15'"


def month_of_year_revenue(store: Store) -> DataFrame:
    """Live revenue by calendar month (1-12) across years, with its share of the year."""
    grouped = (
        live_orders(store)
        .where(F.col("order_date").isNotNull())
        .groupBy(F.month("order_date").alias("month_of_year"))
        .agg(
            F.count(F.lit(1)).alias("live_orders"),
            F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        )
    )
    return grouped.withColumn(
        "share_pct",
        div_round(F.col("revenue") * F.lit(100), F.sum("revenue").over(_all()), 1, "decimal(5,1)"),
    ).orderBy("month_of_year")


MONTH_OF_YEAR_REVENUE_SQL = f"""
SELECT CAST(month(order_date) AS INTEGER) AS month_of_year, count(*) AS live_orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       {sq.div_round('sum(total_amount) * 100', 'sum(sum(total_amount)) OVER ()', 1, 'DECIMAL(5,1)')} AS share_pct
FROM shop_orders WHERE {sq.LIVE} AND order_date IS NOT NULL GROUP BY 1
"""


def order_value_by_payment_method(store: Store) -> DataFrame:
    """Live orders, revenue and exact mean order value per payment method."""
    return (
        live_orders(store)
        .groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("live_orders"),
            F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
            div_round(F.sum("total_amount"), F.count("total_amount"), 2, "decimal(16,2)").alias(
                "avg_order_value"
            ),
        )
        .orderBy(F.desc_nulls_last("avg_order_value"), F.asc_nulls_first("payment_method"))
    )


ORDER_VALUE_BY_PAYMENT_METHOD_SQL = f"""
SELECT payment_method, count(*) AS live_orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       {sq.div_round('sum(total_amount)', 'count(total_amount)', 2, 'DECIMAL(16,2)')} AS avg_order_value
FROM shop_orders WHERE {sq.LIVE} GROUP BY payment_method
"""

# Relative standard deviation asked of the distinct-count sketches; estimates
# then stay well within 5% of the exact count.
APPROX_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_month(store: Store) -> DataFrame:
    """Live orders (exact) and estimated distinct buyers per month (HyperLogLog++)."""
    return (
        live_orders(store)
        .where(F.col("order_date").isNotNull())
        .groupBy(month_key("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("live_orders"),
            F.approx_count_distinct("customer_id", APPROX_RSD).cast("double").alias("approx_buyers"),
        )
        .orderBy("month")
    )


# Percentages asked for below each quantile, in steps; see approx_order_value_quantiles.
QUANTILE_STEP = 0.0005
QUANTILE_STEPS = 1000


def approx_order_value_quantiles(store: Store, quantiles: tuple[float, float] = (0.5, 0.9)) -> DataFrame:
    """Live order count and estimated median / 90th percentile order value per method.

    One pass of Spark's quantile sketch.  The sketch answers with the value at
    the next rank upwards, which is up to a whole rank off; asking half a rank
    lower gives the nearest one.  Half a rank depends on the group's size, so
    the sketch is asked for a range of percentages and the right one is taken
    once the size is known.
    """
    asked = [max(0.0, q - j * QUANTILE_STEP) for q in quantiles for j in range(QUANTILE_STEPS + 1)]
    stats = (
        live_orders(store)
        .where(F.col("total_amount").isNotNull())
        .groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx("total_amount", asked, QUANTILE_ACCURACY).alias("_q"),
        )
    )
    lower = F.floor(F.lit(0.5) / F.col("orders") / QUANTILE_STEP).cast("int")
    return stats.select(
        "payment_method",
        "orders",
        F.get("_q", lower).cast("double").alias("p50"),
        F.get("_q", lower + QUANTILE_STEPS + 1).cast("double").alias("p90"),
    ).orderBy(F.asc_nulls_first("payment_method"))


def approx_customers_by_state(store: Store) -> DataFrame:
    """Estimated distinct customers per home state (HyperLogLog++)."""
    return (
        store.customers.groupBy("state")
        .agg(F.approx_count_distinct("customer_id", APPROX_RSD).cast("double").alias("approx_customers"))
        .orderBy(F.asc_nulls_first("state"))
    )


def revenue_change_drivers(store: Store) -> DataFrame:
    """What each month's revenue owes its rise or dip to, against the last earlier month with sales.

    One row per month, dimension and value sold in either month; the dimensions are
    category, shipping_state, payment_method and buyer (new in the month of the
    first live order, else returning).  ``order_effect`` is the part of the change
    that the number of orders explains at the earlier month's revenue per order.
    Orders without a date are left out; a missing value is a value of its own.
    """
    dated = live_orders(store).where("order_date is not null").withColumn("month", month_key("order_date"))
    # Checkpointed, the sums are a plain side of the join, in which Spark can split a buyer of very many orders.
    first = cut_lineage(
        dated.groupBy("customer_id")
        .agg(F.min("order_date").alias("first_date"))  # a date is summed up in place, a text would have to be sorted
        .select("customer_id", month_key("first_date").alias("first_month"))
    )
    buyer = F.when(F.col("month") == F.col("first_month"), "new").otherwise("returning")
    orders = dated.join(first, "customer_id", "left").select(
        "order_id", "month", "shipping_state", "payment_method", buyer.alias("buyer")
    )
    orders = dealt_by_order(orders, store)
    dimensions = ["category", "shipping_state", "payment_method", "buyer"]
    per_order = (
        store.order_items.select("order_id", "product_id", "line_total")
        .join(store.products.select("product_id", "category"), "product_id")
        .join(orders, "order_id")
        .groupBy("order_id", "month", *dimensions)
        .agg(F.sum("line_total").alias("revenue"))
    )
    values = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions)))
    cells = cut_lineage(
        per_order.select("order_id", "month", "revenue", values.alias("of"))
        .groupBy("month", "of.dimension", "of.value", "order_id")  # one row per order: counting them is exact
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("month", "dimension", "value")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )
    in_order = Window.orderBy("month")  # one row per month
    months = cells.select("month").distinct()
    months = months.select("month", F.lag("month").over(in_order).alias("earlier"), F.lead("month").over(in_order).alias("later"))
    placed = cells.join(F.broadcast(months), "month")
    nothing = F.lit(0)
    key = ["month", "dimension", "value"]
    now = placed.where("earlier is not null").select(
        *key, "revenue", "orders", nothing.alias("prev_revenue"), nothing.alias("prev_orders")
    )
    before = placed.where("later is not null").select(
        F.col("later").alias("month"), "dimension", "value", nothing, nothing, "revenue", "orders"
    )
    sums = now.union(before).groupBy(*key).agg(
        *(F.sum(c).cast("decimal(22,2)").alias(c) for c in ("revenue", "prev_revenue")),
        *(F.sum(c).cast("bigint").alias(c) for c in ("orders", "prev_orders")),
    )
    change = (F.col("revenue") - F.col("prev_revenue")).cast("decimal(22,2)")
    per_earlier_order = F.col("prev_revenue").cast("double") / F.nullif("prev_orders", F.lit(0))
    effect = F.coalesce((F.col("orders") - F.col("prev_orders")) * per_earlier_order, change.cast("double"))
    return sums.select(
        *key, "revenue", "prev_revenue", change.alias("change"), "orders", "prev_orders", effect.alias("order_effect")
    )


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH live AS (SELECT *, {sq.month('order_date')} AS month FROM shop_orders WHERE {sq.LIVE} AND order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS first_month FROM live GROUP BY 1),
sold AS (
  SELECT o.month, o.order_id, i.line_total, p.category, o.shipping_state, o.payment_method,
         CASE WHEN f.first_month = o.month THEN 'new' ELSE 'returning' END AS buyer
  FROM order_items i JOIN live o ON i.order_id = o.order_id JOIN products p ON i.product_id = p.product_id
  LEFT JOIN firsts f ON o.customer_id = f.customer_id),
named AS (
  SELECT month, order_id, line_total, 'category' AS dimension, category AS value FROM sold
  UNION ALL SELECT month, order_id, line_total, 'shipping_state', shipping_state FROM sold
  UNION ALL SELECT month, order_id, line_total, 'payment_method', payment_method FROM sold
  UNION ALL SELECT month, order_id, line_total, 'buyer', buyer FROM sold),
cells AS (SELECT month, dimension, value, sum(line_total) AS revenue, count(DISTINCT order_id) AS orders
  FROM named GROUP BY 1, 2, 3),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS earlier FROM (SELECT DISTINCT month FROM sold)),
wanted AS (SELECT DISTINCT m.month, m.earlier, c.dimension, c.value
  FROM months m JOIN cells c ON c.month = m.month OR c.month = m.earlier WHERE m.earlier IS NOT NULL),
both_months AS (
  SELECT w.month, w.dimension, w.value, coalesce(a.revenue, 0) AS revenue, coalesce(b.revenue, 0) AS prev_revenue,
         coalesce(a.orders, 0) AS orders, coalesce(b.orders, 0) AS prev_orders
  FROM wanted w
  LEFT JOIN cells a ON a.month = w.month AND a.dimension = w.dimension AND a.value IS NOT DISTINCT FROM w.value
  LEFT JOIN cells b ON b.month = w.earlier AND b.dimension = w.dimension AND b.value IS NOT DISTINCT FROM w.value)
SELECT month, dimension, value, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(prev_revenue AS DECIMAL(22,2)) AS prev_revenue,
       CAST(revenue - prev_revenue AS DECIMAL(22,2)) AS change, orders, prev_orders,
       CASE WHEN prev_orders = 0 THEN CAST(revenue - prev_revenue AS DOUBLE)
            ELSE (orders - prev_orders) * (CAST(prev_revenue AS DOUBLE) / prev_orders) END AS order_effect
FROM both_months
"""
