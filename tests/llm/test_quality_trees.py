"""Statistics against a plain count, and trees on labels that a known rule gives."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from storelens.llm import quality_trees as quality


def _count(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, copies = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(covered)


def _texts():
    """Made up: ordinary, empty and very long texts, repeats, symbols, other white space than ASCII."""
    rng = random.Random(3)
    texts = [
        " ".join("".join(rng.choices("abcdé", k=rng.randint(1, 7))) for _ in range(rng.randint(1, 400))) for _ in range(40)
    ]
    texts += [t.replace(" ", "\n", 30) for t in texts[:5]]
    texts += ["", " \n\t ", "a b c a b c", "a b c a b", "x\n\n x\nx\nx ", "no break\x1fhere\x85", "#*$ %&|<> " * 30]
    return [*texts, "long words without end " * 30_000]  # over 600 KB


def test_statistics_match_a_plain_count():
    for text in _texts():
        assert quality.text_statistics(text.encode())[:5] == _count(text)


def test_trees_learn_a_rule_and_stay_monotonic():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    good = (x[:, 0] < 0.4) | (x[:, 1] > 0.8)
    noisy = np.where(rng.random(4000) < 0.05, ~good, good)
    trees = quality.fit_trees(x[:3000], noisy[:3000], directions=(-1, 0, -1))
    assert ((trees.probability(x[3000:]) > 0.5) == good[3000:]).mean() > 0.95
    for feature in (0, 2):
        row = np.repeat(x[:200, None], 50, axis=1)
        row[:, :, feature] = np.linspace(0, 1, 50)
        along = trees.probability(row.reshape(-1, 3)).reshape(200, 50)
        assert (np.diff(along, axis=1) <= 1e-12).all()


def test_documents_are_judged_with_all_their_columns(spark):
    ordinary = [(i, t, "kept", i) for i, t in enumerate(_texts())]
    rows = [*ordinary, (None, None, "x", 1), ordinary[0], ordinary[0]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string, _id int").repartition(3)
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(40)] + [(None, True), (3, None)], "doc_id bigint, good boolean")
    judged = quality.judge_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert len(judged) == len(rows)
    for row in judged:
        text = dict((r[0], r[1]) for r in rows)[row.doc_id] or ""
        assert tuple(row[name] for name in quality.STATISTICS[:5]) == _count(text)
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert row.kept == (not row.base_failed and row.quality >= 0.5)
        assert row._id is not None
    assert len({(r.quality, r.kept) for r in judged if r.doc_id == 0}) == 1


@pytest.mark.parametrize("labelled", [[], [(1, True)]])
def test_without_both_labels_every_text_passes_the_trees(spark, labelled):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id bigint, text string")
    trees = quality.fit_quality(docs, spark.createDataFrame(labelled, "doc_id bigint, good boolean"))
    assert quality.judge_quality(docs, trees, min_words=1).first().kept
    assert quality.judge_quality(docs.limit(0), trees).count() == 0
