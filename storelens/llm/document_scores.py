"""Score whole documents with a language model learned from the corpus.

Word counts come from all training documents and are kept as a distributed table.
The most frequent words, ``FREQUENT`` at most, are broadcast; the rest of a
document's words, about a tenth, meet their counts in a join.

The recurrent network that predicts frequent words and word classes learns from
all training documents as well, each of them once.  Every partition trains a
network of its own on its documents, and the weights are averaged, in proportion
to the words learned.  That happens a few times, each time with other documents,
and every partition goes on from the last average.

A word outside the network's vocabulary has the chance of its class times its
share of the class's count, where every count is raised by one and each class
has room for one unseen word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm import recurrent_lm as lm
from storelens.llm.text_arrays import LOWER_VALUES, prefix_hashes, span_hashes, text_blocks, words
from storelens.operators.ranking import cut_lineage

FREQUENT = 300_000
SHARES = 16
ROUNDS = [(0, 1, 0.01), (1, 5, 0.01), (5, SHARES, 0.005)]  # first and last share of the documents, pace
STREAM = 1 << 20  # symbols that a partition learns from at a time
SLICES = 64  # of the weights, which are averaged apart
END = 0  # stands for the end of a document
LETTERS = 1 << 16


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts with an END after each, their first letters, and where each text starts."""
    hashes, letters, starts, total = [], [], [np.zeros(1, np.int64)], 0
    for first, last, data, offsets in text_blocks(column):
        begin, close, rows = words(data, offsets)
        lower = data | (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
        second = np.where(close - begin > 1, lower[np.minimum(begin + 1, len(data) - 1)], 0) if len(data) else begin
        hashed = span_hashes(prefix_hashes(data, LOWER_VALUES), begin, close).view(np.int64)
        hashes.append(np.insert(hashed, rows[1:], END))
        letters.append(np.insert(lower[begin].astype(np.int64) << 8 | second, rows[1:], 0))
        starts.append(total + rows[1:] + np.arange(1, last - first + 1))
        total = int(starts[-1][-1])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *hashes]), np.concatenate([none, *letters]), np.concatenate(starts)


def _count_words(batches):
    held: list[np.ndarray] = []

    def out():
        rows = np.concatenate(held, 1)
        found, at, which = np.unique(rows[0], return_index=True, return_inverse=True)
        return np.stack([found, rows[1][at], np.bincount(which, rows[2], len(found)).astype(np.int64)])

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            hashes, letters, _ = _tokens(batch.column("text").slice(at, 1000))
            held.append(np.stack([hashes, letters, np.ones_like(hashes)]))
            held = [out()]
            if held[0].shape[1] > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], names=["word", "letters", "n"])
                held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], names=["word", "letters", "n"])


@dataclass
class Lexicon:
    """The frequent words, sorted by hash, with counts and symbols; symbols by first letters for all others."""

    word: np.ndarray
    count: np.ndarray
    symbol: np.ndarray
    by_letters: np.ndarray
    class_total: np.ndarray  # raised counts of each tail class
    network: lm.Network | None = None

    def look_up(self, hashes: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and count of each word; the count of a word that is not frequent is -1."""
        if not len(self.word):
            return self.by_letters[letters], np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.word, hashes), len(self.word) - 1)
        found = self.word[at] == hashes
        return np.where(found, self.symbol[at], self.by_letters[letters]), np.where(found, self.count[at], -1)


def _lexicon(counts: DataFrame) -> Lexicon:
    by_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    above = Window.orderBy(F.desc("n"))  # over the distinct counts, of which there are few
    enough = by_count.withColumn("total", F.sum("words").over(above)).where(F.col("total") <= FREQUENT)
    least = enough.agg(F.min("n")).first()[0]
    frequent = counts.where(F.col("n") >= least).toArrow() if least else counts.limit(0).toArrow()
    frequent = frequent.to_pandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    n_heads = min(len(frequent), lm.HEADS * lm.CLASS)
    per_letters = counts.groupBy("letters").agg(F.sum(F.col("n") + 1).alias("mass")).toPandas()
    mass = np.zeros(LETTERS)
    mass[per_letters["letters"].to_numpy(np.int64)] = per_letters["mass"]
    heads = frequent.iloc[:n_heads]
    np.subtract.at(mass, heads["letters"].to_numpy(np.int64), heads["n"].to_numpy(float) + 1)
    share = np.cumsum(mass) - mass / 2  # neighbouring initials share a class; all classes weigh about the same
    tail = np.minimum((share / max(mass.sum(), 1) * lm.TAIL).astype(np.int64), lm.TAIL - 1)
    by_letters = tail + lm.HEADS * lm.CLASS
    symbol = by_letters[frequent["letters"].to_numpy(np.int64)]
    symbol[:n_heads] = np.arange(n_heads)
    order = np.argsort(frequent["word"].to_numpy(np.int64))
    return Lexicon(
        frequent["word"].to_numpy(np.int64)[order],
        frequent["n"].to_numpy(np.int64)[order],
        symbol[order],
        by_letters,
        np.bincount(tail, mass, lm.TAIL) + 1,
    )


def _end_symbol(lexicon: Lexicon) -> int:
    return int(lexicon.look_up(np.array([END]), np.array([0]))[0][0])


def _score(shared):
    def run(batches):
        lexicon = shared.value
        end = _end_symbol(lexicon)
        for batch in batches:
            hashes, letters, starts = _tokens(batch.column("text"))
            symbols, counts = lexicon.look_up(hashes, letters)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            known = counts > 0
            logs = np.log10(np.maximum(counts, 0) + 1.0)
            tail = symbols >= lm.HEADS * lm.CLASS
            within = np.where(tail, logs, 0.0)
            within[tail] -= np.log10(lexicon.class_total[symbols[tail] - lm.HEADS * lm.CLASS])
            model = lm.score(lexicon.network, symbols, starts, end) / np.log(10)
            model += np.bincount(owner, within, batch.num_rows)
            rare = hashes[~known]
            edges = np.concatenate([[0], np.cumsum(np.bincount(owner[~known], minlength=batch.num_rows))])
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.drop_columns(["text"]).columns,
                    pa.array(np.diff(starts)),
                    pa.array(np.bincount(owner, known, batch.num_rows).astype(np.int64)),
                    pa.array(np.bincount(owner, logs, batch.num_rows)),
                    pa.array(model),
                    pa.LargeListArray.from_arrays(pa.array(edges, pa.int64()), pa.array(rare)).cast(pa.list_(pa.int64())),
                ],
                names=["row", "doc_id", "held_out", "n_tokens", "known", "logs", "model", "rare"],
            )

    return run


def _learn(shared, network, pace: float):
    """Train a copy of the network on a partition's texts; gives its weights in slices."""

    def streams(batches):
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                hashes, letters, _ = _tokens(batch.column("text").slice(at, 1000))
                held.append(shared.value.look_up(hashes, letters)[0].astype(np.int16))
                size += len(hashes)
                if size >= STREAM:
                    yield np.concatenate(held)
                    held, size = [], 0
        if size:
            yield np.concatenate(held)

    def run(batches):
        own = network.value.with_weights(network.value.flat())
        n = lm.learn(own, streams(batches), _end_symbol(shared.value), pace)
        if n:
            yield _slices({i: (n, x) for i, x in enumerate(np.array_split(own.flat(), SLICES))})

    return run


def _slices(weights: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
    values = [x.astype(np.float32).tobytes() for _, x in weights.values()]
    columns = [pa.array(weights, pa.int64()), pa.array([n for n, _ in weights.values()], pa.int64()), pa.array(values, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["slice", "n", "weights"])


def _average(batches):
    """Average each slice over all rows, by the number of words learned."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for i, n, values in zip(*(c.to_pylist() for c in batch.columns)):
            new = np.frombuffer(values, np.float32).astype(np.float64)
            before, mean = found.get(i, (0, new))
            found[i] = before + n, mean + (new - mean) * (n / (before + n))
    yield _slices(found)


def _train(training: DataFrame, lexicon: Lexicon) -> lm.Network:
    context = training.sparkSession.sparkContext
    heads = lexicon.symbol < lm.HEADS * lm.CLASS
    seen = np.bincount(lexicon.symbol[heads], lexicon.count[heads], lm.HEADS * lm.CLASS) + 1
    network = lm.Network.new(np.concatenate([seen, lexicon.class_total]))
    shared = context.broadcast(lexicon)
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(SHARES))
    schema = "slice bigint, n bigint, weights binary"
    for first, last, pace in ROUNDS:
        texts = training.where((share >= first) & (share < last)).select("text")
        learned = texts.mapInArrow(_learn(shared, context.broadcast(network), pace), schema)
        rows = learned.repartition("slice").mapInArrow(_average, schema).toArrow().sort_by("slice")
        if rows.num_rows:
            network = network.with_weights(np.frombuffer(b"".join(rows.column("weights").to_pylist()), np.float32))
    return network


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    ``docs`` has doc_id, text and held_out; the model learns from the rows that
    are not held out.  Scores are log10 probabilities of the whole text, its end
    included; ``base_score`` is that of raised word counts alone.  A null text is
    empty and consists of its end.
    """
    context = docs.sparkSession.sparkContext
    training = docs.where(~F.col("held_out"))
    counts = cut_lineage(
        training.select("text")
        .mapInArrow(_count_words, "word bigint, letters bigint, n bigint")
        .groupBy("word")
        .agg(F.min("letters").alias("letters"), F.sum("n").alias("n"))
    )
    size = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    total, distinct = size["n"] or 0, size["v"]
    lexicon = _lexicon(counts)
    lexicon.network = _train(training, lexicon)

    scored = cut_lineage(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text").mapInArrow(
            _score(context.broadcast(lexicon)),
            "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, known bigint, logs double, model double, "
            "rare array<bigint>",
        )
    )
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    more, more_logs = F.coalesce("more", F.lit(0)), F.coalesce("more_logs", F.lit(0.0))
    per_token = float(np.log10(total + distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + more).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + more_logs - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("model") + more_logs).alias("score"),
    )
