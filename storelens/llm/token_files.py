"""Count the tokens of every document in flat token files without an index.

A flat file is one long run of token ids in which a separator id ends each
document.  It is read in blocks that are cut anywhere.  Every block is searched
for separators on its own; a prefix scan over the blocks of a file then tells how
many tokens and documents lie before each block and where the open document
began.  The scan has two levels, so a file of any size is never scanned by one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.ranking import cut_lineage

SCAN_GROUP = 1024


def _find_ends(end_token: int, dtype: str):
    def run(batches):
        for batch in batches:
            sizes, ends = [], []
            for data in batch.column("tokens"):
                tokens = np.frombuffer(data.as_buffer() if data.is_valid else b"", dtype)
                sizes.append(len(tokens))
                ends.append(np.flatnonzero(tokens == end_token))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                names=["file", "block", "size", "ends"],
            )

    return run


def _before(blocks: DataFrame, value: Column, combine, name: str) -> DataFrame:
    """Add ``combine`` of ``value`` over all earlier blocks of the same file; 0 for the first."""
    group = F.floor(F.col("block") / SCAN_GROUP)
    blocks = blocks.withColumn("_group", group).withColumn("_value", value)
    earlier = Window.partitionBy("file").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = blocks.groupBy("file", "_group").agg(combine("_value").alias("_value"))
    groups = groups.select("file", "_group", combine("_value").over(earlier).alias("_groups"))
    within = Window.partitionBy("file", "_group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    both = F.array(F.coalesce("_groups", F.lit(0)), F.coalesce(combine("_value").over(within), F.lit(0)))
    total = F.array_max(both) if combine is F.max else both[0] + both[1]
    return blocks.join(groups, ["file", "_group"]).withColumn(name, total).drop("_group", "_groups", "_value")


def document_lengths(blocks: DataFrame, end_token: int = 0, dtype: str = "<u4") -> DataFrame:
    """One row per document: file, document (from 0), first_token, n_tokens, ended.

    ``blocks`` has file, block (from 0, in file order) and tokens (binary, whole
    tokens of ``dtype``).  The separator is not counted; two in a row enclose an
    empty document.  Tokens after a file's last separator are a document that is
    not ``ended``.  Null and empty blocks hold no tokens.
    """
    found = cut_lineage(
        blocks.select("file", "block", "tokens").mapInArrow(
            _find_ends(end_token, dtype), "file bigint, block bigint, size bigint, ends array<bigint>"
        )
    )
    placed = _before(found, F.col("size"), F.sum, "offset")
    placed = _before(placed, F.size("ends").cast("long"), F.sum, "documents")
    last_end = F.when(F.size("ends") > 0, F.col("offset") + F.element_at("ends", -1) + 1).otherwise(0)
    placed = cut_lineage(_before(placed, last_end, F.max, "opened"))
    ended = placed.select("file", "offset", "documents", "opened", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("opened")).otherwise(F.col("offset") + F.get("ends", F.col("i") - 1) + 1)
    ended = ended.select(
        "file",
        (F.col("documents") + F.col("i")).alias("document"),
        start.alias("first_token"),
        (F.col("offset") + F.col("end") - start).alias("n_tokens"),
        F.lit(True).alias("ended"),
    )
    rest = placed.groupBy("file").agg(
        F.sum(F.size("ends")).cast("long").alias("document"),
        F.max(F.greatest("opened", last_end)).alias("first_token"),
        F.sum("size").alias("size"),
    )
    rest = rest.where("size > first_token").select(
        "file", "document", "first_token", (F.col("size") - F.col("first_token")).alias("n_tokens"), F.lit(False)
    )
    return ended.union(rest)
