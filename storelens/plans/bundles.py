"""Sets of products that customers buy together often.

Sets grow by one product at a time.  What is kept between steps are occurrences: the
orders that hold a frequent set.  Two occurrences in one order that differ only in
their last product make an occurrence of the larger set; sets found in too few orders
go before the next step, and with them everything that could have grown out of them.
Each step is a join and an aggregation over all orders at once, so the counts are
exact and no order, product or table of candidates has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.ranking import cut_lineage
from storelens.plans.sales import live_orders
from storelens.sources.tables import Store


def product_bundles(store: Store, min_orders: int = 5) -> DataFrame:
    """Every set of two or more products on at least ``min_orders`` live orders.

    Returns products (ids, ascending), orders (those holding all of them) and lift:
    how much more often the set is bought than if its products were bought
    independently.  Order ids count once, whatever their repeated rows and lines.
    """
    sold = cut_lineage(
        store.order_items.select("order_id", "product_id")
        .distinct()
        .join(live_orders(store).select("order_id"), "order_id", "left_semi")
    )
    n_orders = F.lit(sold.select("order_id").distinct().count()).cast("double")
    common = sold.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    common = cut_lineage(common)  # a plain side, so that a best-selling product can be split in the join
    # chance: of an order to hold all products if they were independent
    held = cut_lineage(
        sold.join(common, "product_id").select(
            "order_id",
            F.array().cast("array<bigint>").alias("stem"),
            F.col("product_id").alias("last"),
            (F.col("orders") / n_orders).alias("chance"),
            (F.col("orders") / n_orders).alias("last_chance"),
        )
    )
    found = []
    while True:
        other = held.select(
            "order_id", "stem", F.col("last").alias("next"), F.col("last_chance").alias("next_chance")
        )
        grown = (
            held.join(other, ["order_id", "stem"])
            .where(F.col("last") < F.col("next"))
            .select(
                "order_id",
                F.array_append("stem", F.col("last")).alias("stem"),
                F.col("next").alias("last"),
                (F.col("chance") * F.col("next_chance")).alias("chance"),
                F.col("next_chance").alias("last_chance"),
            )
        )
        grown = cut_lineage(grown)
        frequent = cut_lineage(
            grown.groupBy("stem", "last")
            .agg(F.count(F.lit(1)).alias("orders"), F.max("chance").alias("chance"))
            .where(F.col("orders") >= min_orders)
        )
        found.append(
            frequent.select(
                F.array_append("stem", F.col("last")).alias("products"),
                "orders",
                (F.col("orders") / n_orders / F.col("chance")).alias("lift"),
            )
        )
        if frequent.isEmpty():
            break
        held = grown.join(frequent.select("stem", "last"), ["stem", "last"], "left_semi")
    bundles = found[0]
    for larger in found[1:]:
        bundles = bundles.unionByName(larger)
    return bundles
