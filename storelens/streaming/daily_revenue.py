"""Daily live revenue maintained from the order table read as a stream.

The order rows stream in from a folder or glob of Parquet files.  A
stateful streaming aggregation keeps, per order day, the live order count
and revenue; with no watermark a late order still updates its own (old) day.
The query runs in update mode: each micro-batch emits the days it changed,
and ``foreachBatch`` writes them to a ``batch_id=n`` folder with overwrite,
so a replayed batch after a restart rewrites the same folder.  The current
value of a day is its row from the highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions import is_live
from storelens.sources import schemas


def start_daily_revenue_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start maintaining daily live revenue from order rows landing in ``source``."""
    orders = spark.readStream.schema(schemas.ORDERS).parquet(source)
    daily = (
        orders.where(is_live("status") & F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("live_orders"),
            F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    writer = (
        daily.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_daily_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Latest value of every day: order_date, live_orders, revenue."""
    updates = spark.read.parquet(f"{out}/updates")
    latest = updates.groupBy("order_date").agg(
        F.max(F.struct("batch_id", "live_orders", "revenue")).alias("_latest")
    )
    return latest.select(
        "order_date",
        F.col("_latest.live_orders").alias("live_orders"),
        F.col("_latest.revenue").alias("revenue"),
    )


def stream_daily_revenue(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Process every order row that has landed in ``source`` and return daily live revenue."""
    start_daily_revenue_stream(spark, source, out, checkpoint).awaitTermination()
    return current_daily_revenue(spark, out)
