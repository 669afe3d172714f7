"""Language identification by naive Bayes over hashed character n-grams.

Texts are read as sequences of one, two and three lower-cased letters, with
everything else as a space.  Each sequence falls into one of ``BINS`` bins; a
language is a distribution over the bins, learned from the counts of all
labelled texts.  The log-probabilities (languages x bins) are small and
broadcast; scoring multiplies them with each text's sparse counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.text_arrays import BASE, mix, text_blocks

BINS = 1 << 14
UNKNOWN = "und"
#: Lower-case form of the first code points; what is not a letter becomes a space.
LETTERS = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x250)], np.uint32)
FACTORS = mix(np.arange(1, 4, dtype=np.uint64) * BASE) | np.uint64(1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_chance: np.ndarray  # bins x languages
    log_prior: np.ndarray


def _counts(column: pa.Array):
    """Yield (row number, bins that occur, their counts) for each text."""
    for first, last, data, offsets in text_blocks(column):
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).copy()
        low = codes < len(LETTERS)
        codes[low] = LETTERS[codes[low]]
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets].tolist()
        wide = codes.astype(np.uint64)
        hashed, total = [], np.zeros(len(wide), np.uint64)
        for size in range(3):
            total = total[: len(wide) - size] + wide[size:] * FACTORS[size] if len(wide) > size else total[:0]
            hashed.append(((total * BASE) >> np.uint64(50)).astype(np.int64))
        for row in range(first, last):
            begin, end = starts[row - first], starts[row - first + 1]
            bins = np.concatenate([h[begin : max(begin, end - size)] for size, h in enumerate(hashed)])
            counts = np.bincount(bins, minlength=BINS)
            used = np.flatnonzero(counts)
            yield row, used, counts[used]


def _count_by_language(batches):
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for row, used, counts in _counts(batch.column("text")):
            total = totals.setdefault(languages[row], np.zeros(BINS + 1, np.int64))
            total[used] += counts
            total[BINS] += 1  # texts
    for language, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
            names=["lang", "bin", "n"],
        )


def fit_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang) that have both.

    The model holds one number for each language and bin; so does the result
    that reaches the driver.
    """
    rows = (
        labelled.where("text is not null and lang is not null")
        .select("text", "lang")
        .mapInArrow(_count_by_language, "lang string, bin bigint, n bigint")
        .groupBy("lang", "bin")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BINS + 1, len(languages)))
    counts[rows["bin"].to_numpy(np.int64), np.searchsorted(languages, rows["lang"])] = rows["n"]
    texts, counts = counts[BINS], counts[:BINS] + smoothing
    return LanguageModel(languages, np.log(counts / counts.sum(0)), np.log(texts / max(texts.sum(), 1)))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (its posterior probability) to every row of ``docs``.

    A null text, and one without letters, is ``und`` with score 0; so is every
    text if nothing was learned.  Existing columns of those names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    flag = max(docs.columns, key=len) + "_"  # longer than every name, so no column of docs
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    fields = [*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]

    def predict(batches):
        model = shared.value
        for batch in batches:
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            readable = batch.column(flag).to_pylist()
            for row, used, counts in _counts(batch.column("text")):
                if readable[row] and model.languages:
                    total = counts @ model.log_chance[used] + model.log_prior
                    best = int(np.argmax(total))
                    names[row] = model.languages[best]
                    scores[row] = 1 / np.exp(total - total[best]).sum()
            kept = batch.drop_columns([flag])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(names, pa.string()), pa.array(scores)],
                names=[*kept.schema.names, "lang_pred", "score"],
            )

    return docs.withColumn(flag, readable).mapInArrow(predict, T.StructType(fields))
