"""Neighbours, forms and roots against a search through all possible edits."""

from __future__ import annotations

import random
import re
from collections import Counter

from storelens.llm import spelling_variants as variants


def _expected(counts):
    letters = set("".join(counts))
    near = {}
    for w in counts:
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))}
        edits |= {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for c in letters for k in (0, 1)}
        near[w] = (edits - {w}) & counts.keys()
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best is not None and counts[best] >= 2 * counts[w]:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_forms_match_all_edits(spark):
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(300)}
    counts = {w: rng.choice([1, 2, 3, 5, 8, 13, 40, 100, 300]) for w in words} | {"": 900, "aaaaaa": 2, "aaaaaaa": 4, "aaaaaaaa": 8}
    found = variants.group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(5))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(counts) and set(rows) == _expected(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße straße STRAßE, x1café", None, "", "naïve-naïve naïve " * 40_000, "ÉCOLE école", "naïve", "naïve"]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string")
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    want = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 5)
    found = dict(variants.word_counts(docs, min_count=2).collect())
    assert found == {w: n for w, n in want.items() if n >= 2}
    assert variants.group_variants(variants.word_counts(docs.limit(0))).count() == 0
