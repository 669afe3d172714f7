"""Distributed global row numbers and NTILE.

Spark's ``ntile()`` / ``row_number()`` over a window with no PARTITION BY
moves every row into one task.  Over all customers of a large store that is a
single-task sort of the whole table.  The operators here compute the same
numbers with the work spread over all tasks:

1. range-partition the rows on the (total) sort order and sort each
   partition: every row of partition ``i`` sorts before every row of
   partition ``i + 1``;
2. number the rows inside each partition (``monotonically_increasing_id``
   counts rows in the partition's iteration order, which is the sorted
   order);
3. cut the lineage (reliable checkpoint) so the sampled range boundaries
   cannot change if a lost task is recomputed;
4. count rows per partition, turn the counts into start offsets with a
   window over at most ``spark.sql.shuffle.partitions`` rows, and broadcast
   those offsets (their size is bounded by the partition count, not by the
   data).

A row's global position is its partition's offset plus its index inside the
partition.  NTILE follows from the position and the total row count.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark) -> None:
    """Make sure reliable checkpoints have a folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; use it.  Only
    a local-mode session without that setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="storelens-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_global_position(
    df: DataFrame,
    order: list[Column],
    position: str = "_position",
    total: str = "_total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` and the row count.

    ``order`` must be a total order (end it with unique key columns) for the
    positions to be deterministic; ties are otherwise numbered arbitrarily.
    The numbered rows are always checkpointed: range boundaries come from a
    sample whose seed changes with every execution, so even a fixed input
    could be split differently if it were numbered twice.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered)
    per_part = numbered.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        "_first_id",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias(total),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(position, F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1)
        .drop("_part", "_row_id", "_first_id", "_offset")
    )


def ntile_of(position, total, buckets: int) -> Column:
    """NTILE bucket (1-based) of a 1-based position among ``total`` rows.

    Like SQL NTILE: the first ``total mod buckets`` buckets hold one row more
    than the others.
    """
    r = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    k = F.lit(buckets).cast("long")
    q = F.floor(n / k).cast("long")  # rows per small bucket
    m = (n - q * k).cast("long")  # number of large buckets
    big = m * (q + 1)
    in_big = F.floor((r - 1) / (q + 1)) + 1
    in_small = m + F.floor((r - big - 1) / F.greatest(q, F.lit(1))) + 1
    return F.when(r <= big, in_big).otherwise(in_small).cast("int")


def with_ntile(
    df: DataFrame,
    buckets: int,
    order: list[Column],
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add NTILE(``buckets``) over ``order`` as column ``out``, computed distributedly."""
    ranked = with_global_position(df, order, "_ntile_pos", "_ntile_total", num_partitions)
    return ranked.withColumn(out, ntile_of("_ntile_pos", "_ntile_total", buckets)).drop(
        "_ntile_pos", "_ntile_total"
    )
