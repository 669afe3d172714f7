"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storelens.llm import (
    decontaminate,
    document_scores,
    edited_texts,
    host_reputation,
    language_id,
    mixing,
    repeated_passages,
    shingle_join,
    token_files,
    toxicity,
)
from storelens.llm.fingerprints import Prefixes, likeness

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, n int"


def _sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefgäß") for _ in range(rng.randint(2, 6))) for _ in range(n))


def _rows():
    """Copies, near copies, shared passages, short, empty and null texts, a null id; two columns clash with inner names."""
    rng = random.Random(5)
    texts = [_sentence(rng, rng.randint(1, 300)) for _ in range(30)]
    passage = _sentence(rng, 70)
    texts += [texts[3]] * 4 + [texts[5] + " one more end", texts[5].upper(), f"{texts[7]} {passage}", f"{passage} {texts[8]}"]
    words = texts[9].split()
    texts += [" ".join(words[:-k]) for k in range(1, 12) if len(words) > k]
    texts += ["", None, "   \n", "x", "one two three", "One  two\tthree", "aaaa " * 200, "é" * 700]
    rows = [(i, t, rng.choice(["en", "de"]), rng.choice(["s1", "s2", None]), 1, "x", 2) for i, t in enumerate(texts)]
    return [*rows, (None, texts[2], None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def test_near_duplicate_groups_match_all_pairs(docs, rows, nothing):
    sets = []
    for row in rows:
        words = _words(row[1])
        grams = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}
        sets.append(grams)
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for g, row in zip(group, rows):
        smallest[g] = min(smallest.get(g, 10**9), 10**9 if row[0] is None else row[0])
    want = Counter((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    found = shingle_join.near_duplicates(docs)
    assert Counter(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == want
    kept = shingle_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))
    assert shingle_join.keep_one_per_group(nothing).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    # Texts and ids made up for the test: null and repeated ids on texts that have nothing in common.
    rng = random.Random(11)
    texts = [_sentence(rng, 40) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[4])]
    kept = shingle_join.keep_one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter(rows[:5])


def test_repeated_passages_match_direct_search(docs, rows, nothing):
    size = 200
    data = [(r[1] or "").encode() for r in rows]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    want = Counter()
    for row, d in zip(rows, data):
        cut = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                cut[i : i + size] = True
        kept = bytes(b for b, c in zip(d, cut) if not c)
        places = int((cut[:-1] & ~np.append(False, cut[:-2])).sum()) if len(d) else 0
        want[row[0], len(d), int(cut.sum()), places, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeated_passages.removal_report(docs).collect())) == want
    cut = repeated_passages.cut_repeats(docs)
    assert cut.columns == docs.columns and cut.where("text is null").count() == 1
    assert repeated_passages.cut_repeats(nothing).count() == 0


def test_crowded_passages_match_direct_search(docs, rows, nothing, monkeypatch):
    def gathers_nothing(length):
        def run(batches):
            for batch in batches:
                assert not batch.num_rows, "a crowded anchor's surroundings meet in one task"
            yield from ()

        return run

    monkeypatch.setattr(repeated_passages, "MEMBERS", 1)
    monkeypatch.setattr(repeated_passages, "_repeats_in_buckets", gathers_nothing)
    test_repeated_passages_match_direct_search(docs, rows, nothing)


def test_benchmark_text_is_found_and_removed(spark, nothing):
    item = "the quick brown fox jumps over the lazy dog while nobody is looking"
    docs = spark.createDataFrame(
        [
            (1, f"Before. {item.upper()}, after"),
            (2, "the quick brown fox jumps over the lazy dog"),
            (3, "it says: Short item! twice: short-item"),
            (4, None),
            (None, item),
            (5, ""),
            (5, ""),
        ],
        "doc_id bigint, text string",
    )
    bench = spark.createDataFrame([(10, item), (2, "short item"), (3, None), (4, "..."), (11, item)], "item_id int, text string")
    found = decontaminate.contamination(docs, bench).select("doc_id", "n_words", F.size("hits"), "items").collect()
    assert Counter((r[0], r[1], r[2], tuple(r[3])) for r in found) == Counter(
        [
            (1, 15, 13, ("10", "11")),
            (2, 9, 0, ()),
            (3, 7, 4, ("2",)),
            (4, 0, 0, ()),
            (None, 13, 13, ("10", "11")),
            (5, 0, 0, ()),
            (5, 0, 0, ()),
        ]
    )
    kept = decontaminate.remove_contaminated_documents(docs, bench)
    assert sorted(r[0] for r in kept.collect()) == [2, 4, 5, 5]
    cut = {r[0]: r[1] for r in decontaminate.remove_contaminated_spans(docs, bench).collect()}
    assert cut[1] == "Before. after" and cut[3] == "it says: twice: " and cut[4] is None
    assert decontaminate.remove_contaminated_documents(nothing, bench).count() == 0
    assert decontaminate.remove_contaminated_documents(docs, bench.limit(0)).count() == 7


def test_mix_reaches_its_targets(spark, docs, nothing):
    rows = docs.select("doc_id", "source", mixing.size_in_words(F.col("text")).alias("size"))
    taken = mixing.copies_to_take(rows, mixing.source_targets(rows)).toPandas()
    assert len(taken) == docs.count() and taken["copies"].between(0, 2).all()
    by_source = taken.assign(taken=taken["size"] * taken["copies"]).groupby("source", dropna=False)
    sums = by_source.agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert sums["target"].sum() == pytest.approx(1.5 * sums["size"].sum())
    assert (sums["target"] <= 2 * sums["size"] + 1e-6).all()
    assert ((sums["taken"] - sums["target"]).abs() <= 0.02 * sums["size"]).all()
    mixed = mixing.mix_documents(docs)
    assert mixed.count() == taken["copies"].sum() and set(docs.columns) < set(mixed.columns)
    assert mixing.mix_documents(nothing).count() == 0


def test_balancing_keeps_both_totals():
    rng = np.random.default_rng(1)
    size, chance = rng.integers(1, 500, 400).astype(float), np.full(400, 0.3)
    done = mixing.balance(chance, size, rng)
    assert ((done > 0) & (done < 1)).sum() <= 2
    assert done.sum() == pytest.approx(120) and done @ size == pytest.approx(chance @ size)


def test_language_is_learned_and_predicted(spark, nothing):
    pair = [("en", "the thing and that with"), ("de", "der und nicht über schön")]
    known = spark.createDataFrame([(t, lang) for lang, t in pair * 5] + [(None, "en"), ("abc", None)], "text string, lang string")
    model = language_id.fit_languages(known)
    asked = spark.createDataFrame([(1, "with the thing"), (2, "NICHT SCHÖN"), (3, None), (4, "12 34 !"), (5, "")], "doc_id int, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.predict_language(asked, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    unlearned = language_id.fit_languages(nothing)
    assert {r.lang_pred for r in language_id.predict_language(asked, unlearned).collect()} == {"und"}


def test_prefix_hashes_answer_spans_and_extensions():
    left, right = Prefixes("abcabcabx" * 50), Prefixes("zz" + "abcabcabx" * 49 + "abcabcaby")
    assert left.spans(np.array([0, 3, 4]), 5).tolist().count(int(left.spans(np.array([0]), 5)[0])) == 2
    assert left.common_extension(0, right, 2) == 449
    assert likeness(left.fingerprint(), Prefixes("abcabcabx" * 50).fingerprint()) == 1
    assert Prefixes("").fingerprint() == Prefixes("").fingerprint() != Prefixes("a").fingerprint()


def test_edited_texts_follow_the_order(docs, rows, nothing):
    known = [r for r in rows if r[0] is not None]
    got = {r.doc_id: r for r in edited_texts.fingerprint_edits(docs.where("doc_id is not null")).collect()}
    order = sorted(known, key=lambda r: -r[0])
    for this, following in zip(order, [*order[1:], order[0]]):
        text, other = this[1] or "", following[1] or ""
        edited = text[: len(text) - len(text) // 3] + other[: len(text) // 3]
        assert got[this[0]].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[this[0]].n_chars == len(text)
    assert edited_texts.fingerprint_edits(nothing).count() == 0


def test_edited_texts_of_copies_and_null_ids(spark):
    rows = [(5, "fifth text " * 9)] * 40 + [(4, None), (3, "third " * 7), (None, "no id " * 5), (None, "no id " * 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(7)
    got = Counter((r.doc_id, r.edited_sha256) for r in edited_texts.fingerprint_edits(docs).collect())
    texts = {i: t or "" for i, t in rows}
    want = Counter()
    for this, following in ((5, 4), (4, 3), (3, None), (None, 5)):
        text = texts[this]
        edited = text[: len(text) - len(text) // 3] + texts[following][: len(text) // 3]
        want[this, hashlib.sha256(edited.encode()).hexdigest()] = sum(i == this for i, _ in rows)
    assert got == want


def test_token_files_are_stitched_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_files, "SCAN_GROUP", 4)
    rng = np.random.default_rng(2)
    blocks, want = [], Counter()
    for file in range(3):
        lengths = rng.integers(0, 40, 60).tolist() + [200, 0, 0]
        tokens = np.concatenate([np.append(rng.integers(1, 9, n), 0) for n in lengths]).astype("<u4")
        if file == 1:
            tokens, lengths = np.append(tokens, [5, 5]).astype("<u4"), [*lengths, 2]
        want.update((file, i, n, file != 1 or i < len(lengths) - 1) for i, n in enumerate(lengths))
        blocks += [(file, b, bytearray(tokens[b * 17 : b * 17 + 17].tobytes())) for b in range(-(-len(tokens) // 17))]
    blocks.append((7, 0, None))
    table = spark.createDataFrame(blocks, "file bigint, block bigint, tokens binary").repartition(4)
    found = token_files.document_lengths(table).select("file", "document", "n_tokens", "ended")
    assert Counter(map(tuple, found.collect())) == want


def test_severity_separates_and_keeps_columns(spark, nothing):
    # Insults made up for the test: "grum" is mild, "zork" severe.
    rng = random.Random(3)
    rows = [(i, f"{_sentence(rng, 20)} {['', 'grum', 'zork'][i % 3]}", i % 3, "kept") for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, None, None), (900, "", 0, "")], "doc_id int, text string, grade int, toxic string")
    model = toxicity.fit_severity(docs, docs.select("doc_id", "grade"))
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    scored = toxicity.score_severity(docs, model)
    mean = {r[0]: r[1] for r in scored.where("text <> ''").groupBy("grade").agg(F.avg("severity")).collect()}
    assert mean[0] < 0.3 < mean[1] < mean[2]
    assert {(r.severity, r.toxic) for r in scored.where("coalesce(text, '') = ''").collect()} == {(0.0, False)}
    empty = toxicity.fit_severity(nothing, nothing.selectExpr("doc_id", "n as grade"))
    assert toxicity.score_severity(docs, empty).where("toxic").count() == 0


def test_urls_are_judged_by_rule_then_reputation(spark):
    urls = [
        "https://WWW.a.com/x?y", "http://b.org/no/1#t", "http://sub.b.org/yes", "none", None, "ftp://c.net", "http://good.co.uk/",
    ]
    pages = spark.createDataFrame([*enumerate(urls), *((100 + i, "http://bad.xyz/") for i in range(50))], "page_id int, url string")
    outcomes = spark.createDataFrame([*((100 + i, False) for i in range(50)), (6, True), (6, None)], "page_id int, good boolean")
    rules = [("allow", "org/"), ("block", "b.org/no/"), ("block", "c.net/")]
    got = {r.page_id: r for r in host_reputation.judge_pages(pages, outcomes, rules).collect()}
    assert (got[0].host, got[0].path) == ("www.a.com", "/x")
    assert (got[1].rule, got[1].verdict) == ("b.org/no/", "block") and got[2].verdict == "allow"
    assert (got[3].host, got[4].path, got[5].path, got[5].rule) == ("", "", "", None)
    assert got[100].verdict == "block" and got[6].good_at_least > got[100].good_at_least


def test_document_scores_count_every_word(docs, rows, nothing):
    marked = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False)))
    got = document_scores.score_documents(marked).toPandas()
    counts = Counter()
    for row in rows:
        if row[0] is None or row[0] % 5 != 2:
            counts.update([*_words(row[1]), None])
    total = sum(counts.values())
    base = Counter()
    for row in rows:
        tokens = [*_words(row[1]), None]
        logs = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        base[row[0], len(tokens), sum(counts[w] > 0 for w in tokens), round(logs, 3)] += 1
    found = Counter(
        (None if np.isnan(r.doc_id) else int(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got.itertuples()
    )
    assert found == base and (got["train_tokens"] == total).all() and (got["score"] < 0).all()
    assert document_scores.score_documents(nothing.selectExpr("doc_id", "text", "false as held_out")).count() == 0


def test_scores_learn_from_every_training_document(spark):
    # Two phrases made up for the test; a document's hash decides which of them it holds.
    def third(phrase):
        return F.pmod(F.xxhash64("doc_id", F.lit(phrase)), F.lit(3))

    phrase = F.when(third("up and down") == 0, "up and down").when(third("left or right") != 0, "left or right")
    docs = spark.range(13000).withColumnRenamed("id", "doc_id").withColumn("text", phrase).where("text is not null")
    scored = document_scores.score_documents(docs.withColumn("held_out", F.lit(False))).join(docs, "doc_id")
    mean = {r.text: r.score for r in scored.groupBy("text").agg(F.avg("score").alias("score")).collect()}
    assert mean["up and down"] > -1 and mean["left or right"] > -1


def test_texts_are_packed_and_cut_a_few_at_a_time():
    texts = pa.array([f"text {i}" for i in range(5000)] + [None])
    packed = list(repeated_passages._pack([pa.record_batch({"doc_id": pa.array(range(5001)), "text": texts})]))
    assert max(b.num_rows for b in packed) <= repeated_passages.ROWS_AT_ONCE
    span = pa.array([[{"start": 0, "end": 5}]] * 5001, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
    whole = pa.Table.from_batches(packed).append_column("spans", span).combine_chunks().to_batches()
    cut = list(repeated_passages._cut(["doc_id"], text=True)(whole))
    assert max(b.num_rows for b in cut) <= repeated_passages.ROWS_AT_ONCE
    left = pa.Table.from_batches(cut)
    assert left.column("doc_id").to_pylist() == list(range(5001))
    assert left.column("text").to_pylist() == [str(i) for i in range(5000)] + [None]
