"""Profit at the cost that was valid on the day of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import month_key
from storelens.plans.sales import sold_by_product
from storelens.sources.tables import Store


def monthly_profit_at_cost_of_day(store: Store, deliveries: DataFrame) -> DataFrame:
    """Revenue, cost and profit per order month, each line at the unit cost of its day.

    ``deliveries`` are product rows with their source (file_name, line_no,
    arrived_at).  A product's cost changes on the day such a row arrives; the last
    row of a day counts.  Before the first one, and for orders without a date, the
    cost in ``store.products`` holds; lines of products with no cost at all are left
    out.  Orders without a date form one row with a null month.

    Lines are first summed per product and day, so that a product's history is at most
    one row per day, however often it sells.
    """
    sold = sold_by_product(store, day=F.col("order_date")).select(
        "product_id",
        "day",
        F.coalesce("revenue", F.lit(0)).alias("revenue"),
        F.coalesce("units", F.lit(0)).alias("units"),
    )
    order = ("arrived_at", "file_name", "line_no", "cost_price")
    prices = (
        deliveries.where(F.col("cost_price").isNotNull())
        .groupBy("product_id", F.to_date("arrived_at").alias("day"))
        .agg(F.max(F.struct(*order)).alias("latest"))
        .select("product_id", "day", F.col("latest.cost_price").alias("cost_price"))
    )
    so_far = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    listed = store.products.groupBy("product_id").agg(F.max("cost_price").alias("listed_cost"))
    costed = (
        sold.unionByName(prices, allowMissingColumns=True)
        .withColumn("of_day", F.last("cost_price", ignorenulls=True).over(so_far))
        .where(F.col("units").isNotNull())
        .join(listed, "product_id", "left")
        .withColumn("unit_cost", F.coalesce(F.when(F.col("day").isNotNull(), F.col("of_day")), "listed_cost"))
        .where(F.col("unit_cost").isNotNull())
    )
    return (
        costed.groupBy(month_key("day").alias("month"))
        .agg(F.sum("revenue").alias("revenue"), F.sum(F.col("units") * F.col("unit_cost")).alias("cost"))
        .select(
            "month",
            F.col("revenue").cast("decimal(22,2)").alias("revenue"),
            F.col("cost").cast("decimal(22,2)").alias("cost"),
            (F.col("revenue") - F.col("cost")).cast("decimal(22,2)").alias("profit"),
        )
        .orderBy("month")
    )
