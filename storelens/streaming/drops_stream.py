"""Continuous ingestion of CSV deliveries with Structured Streaming.

Delivered lines are read as a file stream (a landing folder or a glob of
Parquet files with the delivery line columns).  Every micro-batch is
processed in ``foreachBatch``, and the result does not depend on the order in
which files, or parts of one file, land:

* lines are parsed as in :func:`storelens.sources.csv_drops.parse_drops`;
  accepted rows are appended to one table per entity, rejected lines to a
  quarantine table.  The header of a delivery that landed earlier comes from
  the delivery log.  Lines that land before their header wait for it;
* a file may be delivered again.  Its first delivery is the one with the
  smallest ``arrived_at``, which may land last, so all deliveries are stored
  and :func:`delivered_rows` reads those of first deliveries;
* every output of batch ``n`` is written to a ``batch_id=n`` folder with
  overwrite.  If the query stops after writing but before committing the
  batch, the restart replays batch ``n`` with the same data and overwrites
  the same folders, so nothing is lost or written twice.  Batch ``n`` only
  reads what batches before ``n`` have left.

Lines are never dropped for arriving late; there is no watermark, and the
only state is the delivery log and the waiting lines.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.sources import csv_drops as cd
from storelens.sources.tables import CSV_DROPS

CSV_DROPS_SCHEMA = CSV_DROPS

_LOG = "_deliveries"
_WAITING = "_waiting"
_DELIVERY = ["file_name", "arrived_at"]


def _earlier_headers(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """Header lines that batches before ``batch_id`` have seen, as delivered lines."""
    log = spark.read.parquet(f"{out}/{_LOG}")
    return (
        log.where((F.col("batch_id") < batch_id) & F.col("header_line").isNotNull())
        .select("file_name", F.lit(1).alias("line_no"), F.col("header_line").alias("line"), "arrived_at")
        .dropDuplicates(_DELIVERY)
    )


def _write_batch(lines: DataFrame, batch_id: int, out: str) -> None:
    headers = lines.where(F.col("line_no") == 1)
    if batch_id > 0:
        earlier = _earlier_headers(lines.sparkSession, out, batch_id)
        earlier = earlier.join(headers, _DELIVERY, "left_anti").join(lines, _DELIVERY, "left_semi")
        headers = headers.unionByName(earlier)
        lines_and_headers = lines.unionByName(earlier)
    else:
        lines_and_headers = lines
    known = headers.select(*_DELIVERY).distinct()
    parsed = cd.parse_drops(lines_and_headers.join(known, _DELIVERY, "left_semi")).persist()
    try:
        counts = parsed.groupBy(*_DELIVERY).agg(
            F.count_if(F.col("outcome") == "accepted").alias("accepted_lines"),
            F.count_if(F.col("outcome") == "rejected").alias("rejected_lines"),
        )
        outputs = {e: cd.typed_rows(parsed, e, keep_source=True) for e in cd.ENTITIES}
        outputs["quarantine"] = cd.quarantine(parsed)
        outputs[_WAITING] = lines.join(known, _DELIVERY, "left_anti").select("file_name", "line_no", "line", "arrived_at")
        outputs[_LOG] = (
            lines.groupBy(*_DELIVERY)
            .agg(F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header_line"))
            .join(counts, _DELIVERY, "left")
            .na.fill(0, ["accepted_lines", "rejected_lines"])
        )
        with ThreadPoolExecutor(len(outputs)) as pool:
            list(
                pool.map(
                    lambda kv: kv[1].write.mode("overwrite").parquet(f"{out}/{kv[0]}/batch_id={batch_id}"),
                    outputs.items(),
                )
            )
    finally:
        parsed.unpersist()


def _ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    if batch_id > 0:
        waiting = batch.sparkSession.read.schema(CSV_DROPS_SCHEMA).parquet(f"{out}/{_WAITING}/batch_id={batch_id - 1}")
        batch = batch.unionByName(waiting)
    batch = batch.persist()
    try:
        _write_batch(batch, batch_id, out)
    finally:
        batch.unpersist()


def start_drops_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 200,
) -> StreamingQuery:
    """Start ingesting delivered lines from ``source`` (folder or glob) into ``out``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running.  A backlog is taken in batches of
    ``max_files_per_trigger`` files.  Progress lives in ``checkpoint``, so a
    restarted query resumes after the last committed batch.
    """
    writer = (
        spark.readStream.schema(CSV_DROPS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
        .writeStream.foreachBatch(lambda df, batch_id: _ingest_batch(df, batch_id, out))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def delivered_rows(spark: SparkSession, out: str, table: str) -> DataFrame:
    """Rows of one output table (an entity or ``quarantine``) that came with the first delivery of their file."""
    firsts = cd.first_deliveries(spark.read.parquet(f"{out}/{_LOG}"))
    return spark.read.parquet(f"{out}/{table}").drop("batch_id").join(firsts, _DELIVERY, "left_semi")


def delivery_summary(spark: SparkSession, out: str) -> DataFrame:
    """Per delivered file: entity, first arrival, deliveries and its first delivery's line outcomes.

    Lines whose header has not landed yet count as rejected.
    """
    log = spark.read.parquet(f"{out}/{_LOG}")
    latest = log.select(F.max("batch_id")).scalar()
    waiting = spark.read.parquet(f"{out}/{_WAITING}").where(F.col("batch_id") == latest)
    outcomes = log.select(*_DELIVERY, "accepted_lines", "rejected_lines").unionByName(
        waiting.select(*_DELIVERY, F.lit(0).alias("accepted_lines"), F.lit(1).alias("rejected_lines"))
    )
    per_delivery = outcomes.groupBy(*_DELIVERY).agg(
        F.sum("accepted_lines").alias("accepted_lines"), F.sum("rejected_lines").alias("rejected_lines")
    )
    first = F.min(F.struct("arrived_at", "accepted_lines", "rejected_lines")).alias("first")
    return (
        per_delivery.groupBy("file_name")
        .agg(first, F.count("arrived_at").alias("deliveries"))
        .select(
            "file_name",
            cd.entity_of(F.col("file_name")).alias("entity"),
            F.col("first.arrived_at").alias("first_arrived_at"),
            "deliveries",
            F.col("first.accepted_lines").alias("accepted_lines"),
            F.col("first.rejected_lines").alias("rejected_lines"),
        )
    )


def stream_csv_drops(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Ingest everything that has landed in ``source`` and return the delivery summary."""
    start_drops_stream(spark, source, out, checkpoint).awaitTermination()
    return delivery_summary(spark, out)
