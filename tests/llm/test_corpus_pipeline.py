"""The whole pipeline on a small corpus made up for the test, whose extra columns have awkward names."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm import decontaminate, language_id

CLEAN, TOXIC = 300, 150  # enough to learn from
AWKWARD = ("_id", "_key", "_hits", "_text_key", "_readable", "_copy", "_rows", "others", "copies", "size")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(900)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    clean = [text(120) for _ in range(CLEAN)]
    toxic = [f"{text(50)} vilegrunt {text(50)} vilegrunt" for _ in range(TOXIC)]
    question = text(14)
    leaked = [f"{text(40)} {question} {text(40)}" for _ in range(3)]
    near = [clean[0], clean[0] + " end", clean[1]]
    texts = clean + toxic + leaked + near + ["", None]
    kinds = ["clean"] * CLEAN + ["toxic"] * TOXIC + ["leaked"] * 3 + ["near"] * 3 + ["bare"] * 2
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), k) for i, (t, k) in enumerate(zip(texts, kinds))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, kind string")
    docs = docs.select("*", *(F.lit(f"kept {c}").alias(c) for c in AWKWARD))
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(k == "toxic")) for i, k in enumerate(kinds) if i % 2]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_decides(spark, corpus):
    before = spark.read.parquet(f"{corpus}/documents.parquet")
    out = corpus_pipeline.run(spark, corpus)
    assert out.columns == [*before.columns, "copy"]
    rows = out.collect()
    assert all(r[c] == f"kept {c}" for r in rows for c in AWKWARD)
    left = {r.doc_id for r in rows}
    assert {r.kind for r in rows} <= {"clean", "near"}
    assert len(left & set(range(2, CLEAN))) > 0.9 * CLEAN  # the mix may leave out a few
    near = CLEAN + TOXIC + 3
    assert len(left & {0, near, near + 1}) <= 1 and len(left & {1, near + 2}) <= 1


def test_shuffle_files_go_with_their_job(spark, corpus, monkeypatch):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("spread", lambda spark, docs, sf_dir: docs.repartition(3))])
    before = shuffle_files()
    out = corpus_pipeline.run(spark, corpus)
    until = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert out.count() == spark.read.parquet(f"{corpus}/documents.parquet").count()


def test_other_operators_keep_awkward_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    cut = decontaminate.remove_contaminated_spans(docs, spark.read.parquet(f"{corpus}/benchmark.parquet"))
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert cut.where("kind = 'leaked'").select(F.max(F.size(F.split("text", " ")))).first()[0] <= 81
    told = language_id.predict_language(docs, language_id.fit_languages(docs))
    assert told.columns == [*docs.columns, "lang_pred", "score"]
    assert {r.lang_pred for r in told.where("kind = 'clean'").collect()} == {"en"}
