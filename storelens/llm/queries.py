"""Corpus jobs: each runs one operator over a folder of corpus tables.

Every function takes ``(spark, root)`` where ``root`` holds ``documents.parquet``
(doc_id, text, lang, source, n_chars) and, where a job needs them,
``labels.parquet``, ``benchmark.parquet`` or ``pages.parquet``.  Tokenizer files lie
in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (
    decontaminate,
    document_scores,
    edited_texts,
    host_reputation,
    language_id,
    mixing,
    quality_trees,
    repeated_passages,
    shingle_join,
    token_alignment,
    toxicity,
)
from storelens.operators.ranking import cut_lineage

#: Hosts and paths that are always allowed or blocked, whatever their reputation.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def toxicity_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language of every document.

    The toxic label (0 or 1) is the grade, so severity lies between 0 and 1.
    """
    docs = table(spark, root, "documents")
    grades = table(spark, root, "labels").select("doc_id", F.col("toxic").alias("grade"))
    model = toxicity.fit_severity(docs, grades)
    return toxicity.score_severity(docs, model).select("doc_id", "severity", "toxic")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items found."""
    found = decontaminate.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by rule or, where none fits, by the reputation of its host.

    A page's outcome is good when its label has quality 1 and is not toxic.
    """
    labels = table(spark, root, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    outcomes = labels.select(F.col("doc_id").alias("page_id"), good.alias("good"))
    return host_reputation.judge_pages(table(spark, root, "pages"), outcomes, URL_RULES)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document."""
    docs = table(spark, root, "documents")
    rows = cut_lineage(docs.select("doc_id", "source", mixing.size_in_words(F.col("text")).alias("size")))
    taken = mixing.copies_to_take(rows, mixing.source_targets(rows))
    return taken.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document, named by its smallest id."""
    found = shingle_join.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What cutting all repeated 200-byte strings removes from every document."""
    return repeated_passages.removal_report(table(spark, root, "documents"))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = table(spark, root, "documents").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out")
    )
    model = language_id.fit_languages(docs.where(~F.col("held_out")))
    return language_id.predict_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document before and after a large edit, with their likeness."""
    return edited_texts.fingerprint_edits(table(spark, root, "documents"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return document_scores.score_documents(docs)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether it is worth keeping, learned from quality labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    judged = quality_trees.judge_quality(docs, quality_trees.fit_quality(docs, labels))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "quality")


def tokenizer_links(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how usual the links between their tokens are."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(
        table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = token_alignment.link_agreement(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
