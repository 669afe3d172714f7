"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes all documents that its predecessor kept, in ``docs``, and the
folder of the other tables (``labels``, ``benchmark``) in ``sf_dir``.  The result
of a stage is written as Parquet and read back before the next one starts, so a
lost executor never sends the work back to the first stage.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/mixed")
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import decontaminate, mixing, repeated_passages, shingle_join, toxicity
from storelens.operators.ranking import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the severity model finds toxic; it learns from the labelled ones."""
    grades = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    scored = toxicity.score_severity(docs, toxicity.fit_severity(docs, grades))
    return scored.where(~F.col("toxic")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return shingle_join.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents made of nothing else go."""
    return repeated_passages.cut_repeats(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold passages of benchmark items."""
    return decontaminate.remove_contaminated_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that every source reaches its share of words."""
    return mixing.mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_sources),
]


@contextlib.contextmanager
def shuffles_removed_after_use(spark: SparkSession):
    """Let Spark remove the shuffle files of each job as soon as it ends.

    By default they stay until the driver happens to collect garbage, so the files of
    several stages pile up.  Stages pass on checkpoints and written tables only, which
    need no shuffle files.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their results go to a new folder beside the checkpoints."""
    ensure_checkpoint_dir(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    with shuffles_removed_after_use(spark):
        docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    return spark.read.parquet(f"{folder}/{len(STAGES) - 1}")
