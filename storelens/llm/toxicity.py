"""Severity of toxic language by ordinal regression.

Documents carry ordered severity grades 0 (clean), 1, 2, ...  One weight vector
over the words present in a text gives its score; ordered thresholds cut the
score into grades (a cumulative-link model with a logistic link):

    P(grade > k) = sigmoid(score - threshold[k])

The expected severity is the sum of those probabilities.  With two grades the
model has one threshold.

A penalty on the absolute weights leaves a few hundred telling words and stems
and sets every other weight to zero.  Fitting uses at most ``rows_per_grade`` labelled documents of each grade,
chosen by a hash of their id and weighted back to the grade's true share.
Scoring covers every whole text, in Arrow batches, with the weights broadcast
(a fixed ``BUCKETS`` numbers).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.text_arrays import LOWER_VALUES, prefix_hashes, span_hashes, text_blocks, words

BUCKETS = 1 << 20
STEM_BYTES = (4, 5, 6)
ROWS_PER_GRADE = 4000


@dataclass(frozen=True)
class SeverityModel:
    """Word weights by hash bucket and ordered thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold k (columns)."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _present(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and bucket of each distinct feature of each row, in row order.

    Features are the words and their first few bytes, so that an inflected form
    is recognised by its stem.
    """
    starts, ends, rows = words(data, offsets)
    prefix = prefix_hashes(data, LOWER_VALUES)
    row_of = np.repeat(np.arange(len(rows) - 1, dtype=np.int64), np.diff(rows)) * BUCKETS
    found = [row_of + (span_hashes(prefix, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)]
    for size in STEM_BYTES:
        longer = ends - starts > size
        stems = span_hashes(prefix, starts[longer], starts[longer] + size) + np.uint64(size)
        found.append(row_of[longer] + (stems % np.uint64(BUCKETS)).astype(np.int64))
    keys = np.sort(np.concatenate(found))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys // BUCKETS, keys % BUCKETS


def _features(batches):
    for batch in batches:
        out = [np.zeros(0, np.int32)] * batch.num_rows
        for first, last, data, offsets in text_blocks(batch.column("text")):
            row, bucket = _present(data, offsets)
            out[first:last] = np.split(bucket.astype(np.int32), np.searchsorted(row, np.arange(1, last - first)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("grade"), pa.array(out, pa.list_(pa.int32()))], names=["grade", "buckets"]
        )


def fit_severity(
    docs: DataFrame, grades: DataFrame, rows_per_grade: int = ROWS_PER_GRADE, min_rows: int = 5
) -> SeverityModel:
    """Fit the model on documents joined to ``grades`` (doc_id, grade).

    A document graded more than once counts with its highest grade; null ids,
    grades and texts are left out.  Words found in fewer than ``min_rows``
    sampled documents get no weight.  Without any labelled text the model
    predicts grade 0 for everything.
    """
    graded = (
        grades.where(F.col("doc_id").isNotNull() & F.col("grade").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    totals = {r["grade"]: r["count"] for r in graded.groupBy("grade").count().collect()}
    if not totals:
        return SeverityModel(np.zeros(BUCKETS, np.float32), np.full(1, 30.0))
    chosen = [
        graded.where(F.col("grade") == grade).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_grade)
        for grade in sorted(totals)
    ]
    sample = chosen[0]
    for other in chosen[1:]:
        sample = sample.unionByName(other)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    rows = (
        texts.join(F.broadcast(sample), "doc_id")
        .select("text", "grade")
        .mapInArrow(_features, "grade int, buckets array<int>")
        .toArrow()
    )
    return _fit(
        rows.column("grade").to_numpy(),
        rows.column("buckets").combine_chunks(),
        np.array([totals.get(k, 0) for k in range(max(totals) + 1)], float),
        min_rows,
    )


def _fit(
    grade: np.ndarray, buckets: pa.Array, totals: np.ndarray, min_rows: int, steps: int = 150, sparsity: float = 3e-4
) -> SeverityModel:
    """Proximal Adam on the weighted cumulative-link likelihood, over the whole sample at each step."""
    levels = max(len(totals) - 1, 1)
    if not len(grade):
        return SeverityModel(np.zeros(BUCKETS, np.float32), np.full(levels, 30.0))
    if isinstance(buckets, pa.ChunkedArray):
        buckets = pa.concat_arrays(buckets.chunks)
    bucket = buckets.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(grade)), buckets.value_lengths().to_numpy(zero_copy_only=False))
    common = np.bincount(bucket, minlength=BUCKETS) >= min_rows
    keep = common[bucket]
    used, column = np.unique(bucket[keep], return_inverse=True)
    row = row[keep]

    sampled = np.bincount(grade, minlength=levels + 1)
    weight = (totals / np.maximum(sampled, 1))[grade]
    weight /= weight.sum()
    above = (grade[:, None] > np.arange(levels)[None, :]).astype(float)  # the ordered yes/no targets
    share = np.clip((weight[:, None] * above).sum(0), 1e-3, 1 - 1e-3)
    thresholds = np.log((1 - share) / share)

    # parameters: word weights, first threshold, logs of the gaps between thresholds
    start = np.concatenate([[thresholds[0]], np.log(np.maximum(np.diff(thresholds), 1e-2))])
    theta = np.concatenate([np.zeros(len(used)), start])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        cuts = theta[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(theta[len(used) + 1 :]))])
        score = np.bincount(row, theta[column], len(grade)) if len(row) else np.zeros(len(grade))
        error = weight[:, None] * (_sigmoid(score[:, None] - cuts[None, :]) - above)
        by_cut = -error.sum(0)
        gradient = np.concatenate(
            [
                np.bincount(column, error.sum(1)[row], len(used)),
                [by_cut.sum()],
                np.cumsum(by_cut[::-1])[::-1][1:] * np.exp(theta[len(used) + 1 :]),
            ]
        )
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        pace = 0.1 / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        theta -= pace * first / (1 - 0.9**step)
        words_only = theta[: len(used)]
        words_only[:] = np.sign(words_only) * np.maximum(np.abs(words_only) - sparsity * pace[: len(used)], 0)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = theta[: len(used)]
    cuts = theta[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(theta[len(used) + 1 :]))])
    return SeverityModel(weights, cuts)


def score_severity(docs: DataFrame, model: SeverityModel, toxic_at: float = 0.5) -> DataFrame:
    """Add ``severity`` (expected grade) and ``toxic`` to every row of ``docs``.

    ``toxic`` says that a grade above 0 has a probability of ``toxic_at`` or
    more.  A null or wordless text has severity 0 and is not toxic.  Columns of
    ``docs`` that already have those names are replaced; all others are kept.
    """
    docs = docs.drop("severity", "toxic")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType(
        [*docs.schema.fields, T.StructField("severity", T.DoubleType()), T.StructField("toxic", T.BooleanType())]
    )

    def score(batches):
        model = shared.value
        for batch in batches:
            severity, toxic = np.zeros(batch.num_rows), np.zeros(batch.num_rows, bool)
            for first, last, data, offsets in text_blocks(batch.column("text")):
                row, bucket = _present(data, offsets)
                scores = np.bincount(row, model.weights[bucket], last - first)
                exceeds = model.exceeds(scores) * (np.bincount(row, minlength=last - first) > 0)[:, None]
                severity[first:last] = exceeds.sum(1)
                toxic[first:last] = exceeds[:, 0] >= toxic_at
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(severity), pa.array(toxic)], names=[*batch.schema.names, "severity", "toxic"]
            )

    return docs.mapInArrow(score, schema)
