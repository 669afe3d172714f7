"""The order summary view and the reports defined on it.

``order_summary`` is the store's one wide row per order line: the order, its
customer, its product and the line, with line profit and margin.  It is a
lazy DataFrame (and, on request, a named temp view), so Catalyst inlines it
into whatever queries it and prunes the columns they do not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import is_live, row_ratio
from storelens.functions import sqltext as sq
from storelens.plans.sales import weighted
from storelens.sources.tables import Store

SUMMARY_COLUMNS = (
    "order_id",
    "order_date",
    "status",
    "payment_method",
    "customer_name",
    "city",
    "state",
    "gender",
    "age",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount_percent",
    "sale_price",
    "line_total",
    "line_profit",
    "margin_pct",
)


def order_summary(store: Store, view_name: str | None = "order_summary") -> DataFrame:
    """Inner join of orders, customers, order lines and products, any status.

    Adds ``line_profit`` = line_total - quantity * cost_price (2 places) and
    ``margin_pct`` = that unrounded profit as a percent of line_total (1
    place, null for a zero total).  ``unit_price`` is the line's own price.
    Registers the result as a temp view named ``view_name`` unless None.
    """
    o = store.orders.select("order_id", "customer_id", "order_date", "status", "payment_method")
    c = store.customers.select("customer_id", "customer_name", "city", "state", "gender", "age")
    i = store.order_items.select(
        "order_id", "product_id", "quantity", "unit_price", "discount_percent", "sale_price", "line_total"
    )
    p = store.products.select("product_id", "product_name", "category", "cost_price")
    profit = F.col("line_total") - F.col("quantity") * F.col("cost_price")
    summary = (
        i.join(o.join(c, "customer_id"), "order_id")  # customers meet orders, not the many more lines
        .join(p, "product_id")
        .withColumn("line_profit", F.round(profit, 2).cast("decimal(22,2)"))
        .withColumn("margin_pct", row_ratio(profit * F.lit(100), "line_total", 1, "decimal(12,1)"))
        .select(*SUMMARY_COLUMNS)
    )
    if view_name:
        summary.createOrReplaceTempView(view_name)
    return summary


ORDER_SUMMARY_SQL = f"""
SELECT o.order_id, o.order_date, o.status, o.payment_method, c.customer_name, c.city, c.state, c.gender, c.age,
       p.product_name, p.category, i.quantity, i.unit_price, i.discount_percent, i.sale_price, i.line_total,
       CAST(round(i.line_total - i.quantity * p.cost_price, 2) AS DECIMAL(22,2)) AS line_profit,
       {sq.div_round('(i.line_total - i.quantity * p.cost_price) * 100', 'i.line_total', 1, 'DECIMAL(12,1)')} AS margin_pct
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
JOIN order_items i ON o.order_id = i.order_id JOIN products p ON i.product_id = p.product_id
"""


def order_summary_sample(store: Store, status: str = "Delivered", n: int = 10) -> DataFrame:
    """Any ``n`` order_summary rows with exactly this status (all if fewer).

    Which rows is left open, so Spark may stop as soon as it has ``n``.
    """
    return order_summary(store, None).where(F.col("status") == F.lit(status)).limit(n)


def category_revenue_from_summary(store: Store) -> DataFrame:
    """Live line revenue per exact category, as grouped from the order summary.

    Equal to summing ``line_total`` of the view's live rows per category:
    orders whose customer is missing drop out and a repeated customers row
    multiplies.  Instead of building the wide view at line grain, each live
    order id is weighted by its pairs of order and customers rows, lines are
    summed per product with those weights, and products are joined last.
    Customers are joined as they are, so a busy buyer's orders can be split.
    """
    weights = (
        store.orders.where(is_live("status"))
        .select("order_id", "customer_id")
        .join(store.customers.select("customer_id"), "customer_id")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    per_product = (
        store.order_items.select("order_id", "product_id", "line_total")
        .join(weights, "order_id")
        .groupBy("product_id")
        .agg(F.sum(weighted("line_total", F.col("weight"))).alias("rev"))
    )
    return (
        per_product.join(store.products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(F.round(F.sum("rev"), 0).cast("decimal(22,0)").alias("revenue"))
        .orderBy(F.desc("revenue"), "category")
    )


CATEGORY_REVENUE_FROM_SUMMARY_SQL = f"""
WITH v AS ({ORDER_SUMMARY_SQL})
SELECT category, CAST(round(sum(line_total), 0) AS DECIMAL(22,0)) AS revenue
FROM v WHERE {sq.LIVE} GROUP BY category
"""
