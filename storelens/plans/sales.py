"""Building blocks shared by the sales reports.

"Sold lines" are order lines inner-joined to live orders on ``order_id`` and
to products on ``product_id``; every matching combination counts, so repeated
order rows or product rows multiply a line.

Rather than joining each line to each repeated order row and each product row,
the reports below

1. reduce live orders to one row per ``order_id`` (and any order attribute a
   report groups by) with ``weight`` = the number of matching order rows;
2. join lines to those weights (a shuffle on ``order_id`` that the line table
   needs anyway) and pre-aggregate per ``product_id`` with weighted sums;
3. join the now small per-product result to products.

Weighted sums equal the sums over the multiplied rows exactly, the product
join no longer sees the fact table, and a best-selling product that carries a
large share of all lines is combined map-side before it is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import is_live
from storelens.sources.tables import Store

#: Order lines that one task joins and sums up.
ROWS_PER_TASK = 500_000


def live_orders(store: Store) -> DataFrame:
    """Orders that count as revenue (status neither Cancelled nor Returned)."""
    return store.orders.where(is_live("status"))


def more_tasks(store: Store) -> int | None:
    """How many tasks the store's order lines ask for, if the session's shuffles have fewer.

    The session's number of shuffle partitions stays the same while tables grow, so a
    task's sorts and sums would grow with them.  No task is to get over ROWS_PER_TASK lines.
    """
    lines = store.order_items if store.stored_items is None else store.stored_items
    tasks = math.ceil(lines.count() / ROWS_PER_TASK)
    return tasks if tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt_by_order(table: DataFrame, store: Store) -> DataFrame:
    """Deal ``table`` out by order_id to as many tasks as the store's order lines ask for.

    A join on order_id deals its other side alike.
    """
    tasks = more_tasks(store)
    return table.repartition(tasks, "order_id") if tasks else table


def live_order_weights(store: Store, **by: Column) -> DataFrame:
    """One row per (order_id, *by) of live orders with ``weight`` = row count.

    ``by`` names order-level expressions to keep, e.g. ``month=month_key()``.
    """
    keys = [c.alias(name) for name, c in by.items()]
    orders = live_orders(store).select("order_id", *keys)
    return dealt_by_order(orders, store).groupBy("order_id", *by).agg(F.count(F.lit(1)).alias("weight"))


def sold_by_product(
    store: Store, product_ids: DataFrame | None = None, **by: Column
) -> DataFrame:
    """Per (product_id, *by): weighted totals of the lines of live orders.

    Columns: product_id, *by, revenue (sum of line_total), units (sum of
    quantity), discount_sum and discount_rows (sum and count of non-null
    discount_percent), lines (joined line rows).  Products are not joined yet.
    ``product_ids`` (a frame with a product_id column) restricts the lines
    before anything is shuffled.
    """
    weights = live_order_weights(store, **by)
    lines = store.order_items.select(
        "order_id", "product_id", "quantity", "line_total", "discount_percent"
    )
    if product_ids is not None:
        lines = lines.join(product_ids.select("product_id"), "product_id", "left_semi")  # plain: a hot product can be split
    w = F.col("weight")
    return (
        lines.join(weights, "order_id")
        .groupBy("product_id", *by.keys())
        .agg(
            F.sum(weighted("line_total", w)).alias("revenue"),
            F.sum(F.col("quantity") * w).alias("units"),
            F.sum(F.col("discount_percent") * w).alias("discount_sum"),
            F.sum(F.when(F.col("discount_percent").isNotNull(), w)).alias("discount_rows"),
            F.sum(w).alias("lines"),
        )
    )


def weighted(value: str, weight: Column) -> Column:
    """``value * weight`` for a decimal value, multiplying only when weight is not 1.

    Almost every weight is 1; skipping the multiplication keeps the common
    row on Spark's fast (long-backed) decimal path.
    """
    v = F.col(value)
    return F.when(weight == 1, v).otherwise(v * weight)


def sold_products(store: Store, products: DataFrame | None = None, **by: Column) -> DataFrame:
    """:func:`sold_by_product` joined to every matching products row.

    Adds product_name, category, cost_price and ``cost`` = units * cost_price.
    A repeated products row repeats the per-product totals, exactly as it
    would repeat each sold line.  ``products`` may be a filtered catalogue;
    lines of other products are then dropped before the shuffle.
    """
    subset = products
    products = (store.products if products is None else products).select(
        "product_id", "product_name", "category", "cost_price"
    )
    return sold_by_product(store, subset, **by).join(products, "product_id").withColumn(
        "cost", F.col("units") * F.col("cost_price")
    )
