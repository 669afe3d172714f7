"""Alignment of two tokenizers against a plain comparison of all their byte ranges."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import token_alignment as alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
needs_files = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="no tokenizer files")


def test_product_matches_dense_matrices(monkeypatch):
    rng = np.random.default_rng(2)
    monkeypatch.setattr(alignment, "PRODUCT_TERMS", 7)  # many runs of rows
    a, b = rng.random((30, 20)) < 0.2, rng.random((20, 25)) < 0.2
    sparse = [alignment.Csr(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in (a, b)]
    out = np.zeros((30, 25), int)
    rows, columns, values = sparse[0].times(sparse[1])
    out[rows, columns] = values
    assert (out == a.astype(int) @ b.astype(int)).all()


def _spans(ids, spelt):
    end, out = 0, []
    for i in ids:
        out.append((end, end := end + len(spelt[i]), i))
    return out


def _plain(text):
    """Ids of both tokenizers, groups as text and linked id pairs."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(FILES[0])
    model.encode_special_tokens = True
    known = [alignment.load_vocabulary(f) for f in FILES]
    spelt = [v.bytes.to_pylist() for v in known]
    ids = [model.encode(" " + text, add_special_tokens=False).ids, known[1].encode([text])[0]] if text else [[], []]
    if not text or any(b"".join(s[i] for i in x) != f" {text}".encode() for s, x in zip(spelt, ids)):
        return [], [], "", []
    a, b = (_spans(x, s) for x, s in zip(ids, spelt))
    groups, start = [], 0
    for cut in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
        groups.append("|".join(",".join(str(i) for _, e, i in side if start < e <= cut) for side in (a, b)))
        start = cut
    links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
    return ids[0], ids[1], ";".join(groups), links


@needs_files
@pytest.mark.parametrize("common", [1, 4, 1 << 20])
def test_links_and_their_counts(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    rng = random.Random(4)
    words = ["the", "Straße", "unhappiness", "日本語", "42,000", "<|endoftext|>", "<s>", "\n\n", "é" * 5, "▁", "👩‍👧", "tokenization"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(25)] + ["", None, " ", "\x00", "a", "a", "a"]
    rows = [(i if i % 9 else None, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row int, pairs string").repartition(3)
    aligned = alignment.align_tokens(docs, *FILES)
    groups = Counter((r.doc_id, r.groups) for r in aligned.collect())
    found = Counter(tuple(r) for r in alignment.link_agreement(aligned.drop("groups")).collect())

    plain = [_plain(t) for t in texts]
    counts = Counter(pair for *_, links in plain for pair in set(links))
    most = defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    want = Counter()
    for (doc_id, *_), (a, b, text, links) in zip(rows, plain):
        best = sum(counts[link] == most[link[0]] for link in links)
        size = text.count(";") + 1 if text else 0
        want[doc_id, len(a), len(b), size, len(links), sum(counts[link] for link in links), best] += 1
    assert groups == Counter((r[0], p[2]) for r, p in zip(rows, plain))
    assert found == want


@needs_files
def test_long_text_and_empty_table(spark):
    text = "An unusually long sentence, näher betrachtet. " * 15_000  # over 512 KiB
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    row = alignment.link_agreement(alignment.align_tokens(docs, *FILES).drop("groups")).first()
    known = [alignment.load_vocabulary(f) for f in FILES]
    assert (row.n_a, row.n_b) == tuple(len(v.encode([text])[0]) for v in known)
    assert row.n_links == row.n_a + row.n_b - row.n_groups
    assert alignment.link_agreement(alignment.align_tokens(docs.where(F.lit(False)), *FILES)).count() == 0
