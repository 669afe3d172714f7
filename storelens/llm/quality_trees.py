"""Quality of documents, judged by boosted trees over statistics of their text.

Every whole text is reduced to a dozen counts (words, symbols, repeated lines,
words in repeated passages, ...).  Two plain rules reject texts that are too short
or repeat themselves too much; gradient-boosted trees, fitted on labelled
documents, judge the rest.  All trees have the same depth, so they are kept as
flat arrays of split features, split values and leaf values, and a batch of
documents descends all of them at once.

The trees are monotonic where common sense fixes a direction: more symbols, more
repeated lines or more repeated words never make a text better.

A null or empty text has only zeros and fails the rules.  Repeated rows are judged
alike, each by itself.  Without labels of both kinds every text passes the trees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATISTICS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_dup_lines",  # lines equal to an earlier one
    "n_repeat_words",  # words in windows of three that occur again
    "n_distinct_words",
    "n_lines",  # lines with a word
    "n_capitals",
    "n_digits",
    "n_marks",
)
#: Features of the trees and the direction in which each may move the quality (0: any).
FEATURES = {
    "words": 0,
    "word length": 0,
    "symbols per word": -1,
    "repeated lines": -1,
    "repeated words": -1,
    "distinct words": 0,
    "words per line": 0,
    "capitals": 0,
    "digits": 0,
    "marks per word": 0,
}

_SPACES = b" \t\n\v\f\r"
_CHARACTER_STARTS = np.array([b & 0xC0 != 0x80 and b not in _SPACES for b in range(256)])
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_CAPITALS = slice(ord("A"), ord("Z") + 1)
_DIGITS = slice(ord("0"), ord("9") + 1)
_MARKS = np.frombuffer(b"!?.,;:", np.uint8)

ROWS_PER_LABEL = 5000


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The STATISTICS of one UTF-8 text; words are separated by ASCII white space."""
    words = text.split()
    numbers: dict[bytes, int] = {}
    word = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return (
        len(words),
        int(seen[_CHARACTER_STARTS].sum()),
        int(seen[_SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        _words_in_repeats(word),
        len(numbers),
        len(lines),
        int(seen[_CAPITALS].sum()),
        int(seen[_DIGITS].sum()),
        int(seen[_MARKS].sum()),
    )


def _words_in_repeats(word: np.ndarray) -> int:
    """Number of words that lie in a window of three words found more than once."""
    if len(word) < 4:
        return 0
    base = len(word)  # word numbers, and numbers of distinct pairs, are smaller
    _, pair = np.unique(word[:-1] * base + word[1:], return_inverse=True)
    _, window, times = np.unique(pair[:-1] * base + word[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(word), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def _measure(texts: pa.Array) -> np.ndarray:
    values = texts.fill_null("").cast(pa.large_binary())
    rows = [text_statistics(v.as_buffer().to_pybytes()) for v in values]
    return np.array(rows, np.int64).reshape(-1, len(STATISTICS))


def features(statistics: np.ndarray) -> np.ndarray:
    """The FEATURES of each row of STATISTICS."""
    n, chars, symbols, dup_lines, repeats, distinct, lines, capitals, digits, marks = statistics.T.astype(float)
    per_word, per_line, per_char = (1 / np.maximum(x, 1) for x in (n, lines, chars))
    return np.stack(
        [
            n,
            chars * per_word,
            symbols * per_word,
            dup_lines * per_line,
            repeats * per_word,
            distinct * per_word,
            n * per_line,
            capitals * per_char,
            digits * per_char,
            marks * per_word,
        ],
        axis=1,
    )


@dataclass(frozen=True)
class Trees:
    """Boosted trees of equal depth: ``(trees, inner nodes)`` splits, ``(trees, leaves)`` values.

    Node ``i`` has the children ``2 i + 1`` (value up to the split) and ``2 i + 2``.
    """

    start: float
    feature: np.ndarray
    split: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row of features is of good quality."""
        inner = self.split.shape[1]
        tree = np.arange(len(self.split))[None, :]
        node = np.zeros((len(x), len(self.split)), np.int64)
        row = np.arange(len(x))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.split[tree, node])
        return _sigmoid(self.start + self.leaf[tree, node - inner].sum(1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_trees(
    x: np.ndarray,
    good: np.ndarray,
    weight: np.ndarray | None = None,
    directions: tuple[int, ...] = tuple(FEATURES.values()),
    n_trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    penalty: float = 1.0,
) -> Trees:
    """Fit trees to the logistic loss with second-order steps, on features cut into ``bins``.

    A split on a feature with a direction is taken only if the values of its sides
    keep that order, and all values below them stay on their side of the midpoint.
    """
    weight = np.ones(len(x)) if weight is None or not len(x) else weight / weight.mean()
    inner = 2**depth - 1
    share = np.clip((weight * good).sum() / max(weight.sum(), 1e-9), 1e-6, 1 - 1e-6) if len(x) else 0.5
    start = float(np.log(share / (1 - share)))
    feature = np.zeros((n_trees, inner), np.int64)
    split = np.full((n_trees, inner), np.inf)  # a node that is not split sends all rows to the left
    leaf = np.zeros((n_trees, inner + 1))
    if not len(x) or good.all() or not good.any():
        return Trees(start, feature[:0], split[:0], leaf[:0])

    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
    score = np.full(len(x), start)
    for t in range(n_trees):
        chance = _sigmoid(score)
        slope, bend = weight * (good - chance), weight * chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(inner):
            low, high = bounds.pop(i)
            rows = np.flatnonzero(node == i)
            best = _best_split(binned[rows], slope[rows], bend[rows], directions, cuts, penalty, low, high)
            if best is None:
                bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
                node[rows] = 2 * i + 1
                continue
            f, cut, middle = best
            feature[t, i], split[t, i] = f, cuts[f][cut]
            node[rows] = 2 * i + 1 + (binned[rows, f] > cut)
            sides = {-1: ((middle, high), (low, middle)), 0: ((low, high),) * 2, 1: ((low, middle), (middle, high))}
            bounds[2 * i + 1], bounds[2 * i + 2] = sides[directions[f]]
        at = node - inner
        value = np.bincount(at, slope, inner + 1) / (np.bincount(at, bend, inner + 1) + penalty)
        low, high = np.array([bounds[inner + k] for k in range(inner + 1)]).T
        leaf[t] = rate * np.clip(value, low, high)
        score += leaf[t][at]
    return Trees(start, feature, split, leaf)


def _best_split(binned, slope, bend, directions, cuts, penalty, low, high):
    """Feature, bin and midpoint value of the split that gains most, or None."""
    best, gain = None, 1e-6
    total_slope, total_bend = slope.sum(), bend.sum()
    whole = total_slope**2 / (total_bend + penalty)
    for f, direction in enumerate(directions):
        size = len(cuts[f]) + 1
        left_slope = np.cumsum(np.bincount(binned[:, f], slope, size))[:-1]
        left_bend = np.cumsum(np.bincount(binned[:, f], bend, size))[:-1]
        right_slope, right_bend = total_slope - left_slope, total_bend - left_bend
        left = np.clip(left_slope / (left_bend + penalty), low, high)
        right = np.clip(right_slope / (right_bend + penalty), low, high)
        gains = left_slope**2 / (left_bend + penalty) + right_slope**2 / (right_bend + penalty) - whole
        gains[(left_bend < 1e-3) | (right_bend < 1e-3) | (direction * (right - left) < 0)] = 0
        if len(gains) and gains.max() > gain:
            cut = int(gains.argmax())
            best, gain = (f, cut, (left[cut] + right[cut]) / 2), gains[cut]
    return best


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> Trees:
    """Fit the trees on documents joined to ``labels`` (doc_id, good boolean).

    Learns from at most ``rows_per_label`` documents of each kind, chosen by a hash
    of their id and weighted back to the true share.  A document labelled both ways
    counts as bad; null ids, labels and texts are left out.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("good").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("good").alias("good"))
    )
    totals = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    chosen = [
        known.where(F.col("good") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
        for kind in (False, True)
    ]
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("good", "text")

    def measure(batches):
        for batch in batches:
            counts = _measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("good"), pa.array(list(counts), pa.list_(pa.int64()))], names=["good", "counts"]
            )

    rows = sample.mapInArrow(measure, "good boolean, counts array<bigint>").toArrow()
    good = rows.column("good").to_numpy().astype(bool)
    counts = np.array(rows.column("counts").to_pylist(), np.int64).reshape(-1, len(STATISTICS))
    weight = np.where(good, totals.get(True, 0) / max(good.sum(), 1), totals.get(False, 0) / max((~good).sum(), 1))
    return fit_trees(features(counts), good, weight)


def judge_quality(
    docs: DataFrame, trees: Trees, min_words: int = 50, max_repeat_percent: int = 50, good_at: float = 0.5
) -> DataFrame:
    """Add the STATISTICS, ``base_failed``, ``quality`` and ``kept`` to every row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated windows.  ``quality`` is the
    trees' probability of a good text; ``kept`` rows pass the rules and reach
    ``good_at``.  Columns of ``docs`` with those names are replaced, all others kept.
    """
    added = [*(T.StructField(name, T.LongType()) for name in STATISTICS), T.StructField("quality", T.DoubleType())]
    docs = docs.drop(*(f.name for f in added), "base_failed", "kept")
    schema = T.StructType([*docs.schema.fields, *added])

    def judge(batches):
        for batch in batches:
            counts = _measure(batch.column("text"))
            columns = [*(pa.array(c) for c in counts.T), pa.array(trees.probability(features(counts)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        docs.mapInArrow(judge, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= good_at))
    )
