"""Which tokens of two tokenizers cover the same bytes of a text.

A tokenizer cuts a text into tokens that follow each other without gaps, so a text
and a tokenizer give a sparse 0/1 matrix of tokens by bytes.  With A and B the
matrices of two tokenizers, ``A * B'`` holds for every pair of tokens the number of
bytes they share: its entries are the links between the vocabularies.  Byte offsets
at which tokens of both end cut the text into groups; tokens-by-groups matrices give
the members of each group.

Links are then compared over the whole corpus: an id pair counts once for every
document that links it.

A null or empty text, and one whose tokens do not spell the text (characters that a
tokenizer drops or rewrites), has no tokens.  Repeated rows count each by itself.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.text_arrays import text_blocks
from storelens.operators.ranking import cut_lineage, ensure_checkpoint_dir

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRODUCT_TERMS = 1 << 20
#: Id pairs looked up in a table that every task holds (13 bytes each); rarer ones are joined.
COMMON_PAIRS = 1 << 20


@dataclass(frozen=True)
class Csr:
    """A sparse matrix by rows: row ``i`` has the ``columns`` from ``starts[i]`` to ``starts[i + 1]``, all ones."""

    starts: np.ndarray
    columns: np.ndarray

    def times(self, other: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the product, row by row (Gustavson's method).

        Row ``i`` of the product adds up the rows of ``other`` that row ``i`` of this
        matrix names.  Rows are taken in runs of about PRODUCT_TERMS terms.
        """
        lengths = np.diff(other.starts)
        terms = np.concatenate([[0], np.cumsum(lengths[self.columns])])[self.starts]  # before each row
        width = int(other.columns.max(initial=0)) + 1
        found = []
        first, n_rows = 0, len(self.starts) - 1
        while first < n_rows:
            last = max(int(np.searchsorted(terms, terms[first] + PRODUCT_TERMS, side="right")) - 1, first + 1)
            last = min(last, n_rows)
            named = self.columns[self.starts[first] : self.starts[last]]
            row = np.repeat(np.arange(first, last), np.diff(self.starts[first : last + 1]))
            size = lengths[named]
            ends = np.cumsum(size)
            taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(other.starts[named] - ends + size, size)
            key = np.sort(np.repeat(row, size) * width + other.columns[taken], kind="stable")
            edges = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
            found.append((key[edges] // width, key[edges] % width, np.diff(np.append(edges, len(key)))))
            first = last
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(part) for part in zip(*found))


def token_bytes(ends: np.ndarray) -> Csr:
    """Tokens by bytes, for tokens that end at ``ends`` and follow each other from byte 0."""
    return Csr(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0))


def bytes_tokens(ends: np.ndarray) -> Csr:
    """The transpose of :func:`token_bytes`: every byte lies in one token."""
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    return Csr(np.arange(len(owner) + 1), owner)


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of every token of each side; groups end where tokens of both sides end."""
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)


class Vocabulary:
    """A tokenizer file with the bytes of every token and fast batch encoding.

    ``.json``: byte-level BPE, given each text behind a space; ``.model``: a piece
    model, which puts the space there itself.  Strings of special tokens are plain text.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_file=path)
            spelt = [_piece_bytes(pieces, i) for i in range(pieces.get_piece_size())]
            self.encode = lambda texts: pieces.encode(texts, num_threads=1)
        else:
            from tiktoken import Encoding

            spelt = _ranked_tokens(path)
            ranks = {token: i for i, token in enumerate(spelt)}
            model = Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            self.encode = lambda texts: [model.encode_ordinary(" " + t) for t in texts]
        self.bytes = pa.array(spelt, pa.large_binary())
        self.lengths = np.array([len(s) for s in spelt])

    def __len__(self) -> int:
        return len(self.lengths)


def _ranked_tokens(path: str) -> list[bytes]:
    """The bytes of every mergeable token by id; ids must follow the order of the merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    letters = _byte_letters()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = model["vocab"]
    if [ids[token] for token in merged] != list(range(256, 256 + len(merged))):
        raise ValueError(f"{path}: token ids do not follow the order of the merges")
    spelt = [b""] * (256 + len(merged))
    for token, i in ids.items():
        if i < len(spelt):
            spelt[i] = bytes(letters[c] for c in token)
    return spelt


def _piece_bytes(pieces, i: int) -> bytes:
    if pieces.is_byte(i):
        return bytes([int(pieces.id_to_piece(i)[3:-1], 16)])
    if pieces.is_control(i) or pieces.is_unknown(i):
        return b""
    return pieces.id_to_piece(i).replace("▁", " ").encode()


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, are
    the code points from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """One copy per worker process."""
    return Vocabulary(path)


def _spelt(vocabulary: Vocabulary, ids: np.ndarray) -> memoryview:
    """The bytes of all tokens, one after the other."""
    taken = vocabulary.bytes.take(pa.array(ids))
    return memoryview(taken.buffers()[2] or b"").cast("B")


def _numbers(n: int, mark: str) -> pa.Array:
    return pa.array([f"{i}{mark}" for i in range(n)], pa.large_string())


@lru_cache(maxsize=4)
def _group_texts(n_a: int, n_b: int) -> pa.Array:
    """Every id followed by ',' or, as the last of its side of a group, by '|' (first side) or ';' (second side)."""
    return pa.concat_arrays([_numbers(n_a, ","), _numbers(n_a, "|"), _numbers(n_b, ","), _numbers(n_b, ";")])


def _align_block(texts: list[str], a: Vocabulary, b: Vocabulary) -> dict[str, list]:
    """Tokens, groups and links of some texts, aligned side by side as if they were one."""
    n = len(texts)
    a_lists, b_lists = a.encode(texts), b.encode(texts)
    data = [b" " + t.encode() if t else b"" for t in texts]
    sides = []
    for vocabulary, lists in ((a, a_lists), (b, b_lists)):
        counts = np.fromiter(map(len, lists), np.int64, n)
        ids = np.concatenate([np.asarray(x, np.int64) for x in lists]) if n else np.zeros(0, np.int64)
        offsets = np.concatenate([[0], np.cumsum(vocabulary.lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        sides.append((ids, counts, offsets, _spelt(vocabulary, ids)))
    spells = np.array(
        [bool(d) and all(s[o[i] : o[i + 1]] == d for _, _, o, s in sides) for i, d in enumerate(data)], bool
    )
    (a_ids, a_counts), (b_ids, b_counts) = (
        (ids[np.repeat(spells, counts)], np.where(spells, counts, 0)) for ids, counts, _, _ in sides
    )
    a_ends, b_ends = np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids])
    a_text, b_text = np.repeat(np.arange(n), a_counts), np.repeat(np.arange(n), b_counts)

    a_group, b_group = token_groups(a_ends, b_ends)
    group_text = a_text[np.flatnonzero(np.diff(a_group, prepend=-1))]
    groups = _write_groups(a_ids, a_group, b_ids, b_group, len(a), len(b))
    sizes = np.bincount(group_text, np.bincount(a_group, groups[1][0]) + np.bincount(b_group, groups[1][1]), n)
    ends = np.cumsum(sizes).astype(np.int64)

    a_token, b_token, _ = token_bytes(a_ends).times(bytes_tokens(b_ends))
    pair = (a_text[a_token] * len(a) + a_ids[a_token]) * len(b) + b_ids[b_token]
    pair, times = np.unique(pair, return_counts=True)
    of_text = np.searchsorted(pair, np.arange(n + 1) * (len(a) * len(b)))
    pair = (pair // len(b) % len(a) << 32) + pair % len(b)
    return {
        "n_a": a_counts,
        "n_b": b_counts,
        "n_groups": np.bincount(group_text, minlength=n),
        "n_links": np.bincount(a_text[a_token], minlength=n),
        "groups": [groups[0][e - int(s) : max(e - 1, 0)] if s else b"" for e, s in zip(ends, sizes)],
        "pairs": np.split(pair, of_text[1:-1]),
        "times": np.split(times.astype(np.int32), of_text[1:-1]),
    }


def _write_groups(a_ids, a_group, b_ids, b_group, n_a: int, n_b: int):
    """All groups as text ``a1,a2|b1;a3|b2,b3;`` and the characters of every token in it."""
    last_a, last_b = (np.diff(g, append=g[-1:] + 1) > 0 for g in (a_group, b_group))
    codes = np.concatenate([a_ids + n_a * last_a, 2 * n_a + b_ids + n_b * last_b])
    order = np.lexsort((np.repeat([0, 1], [len(a_ids), len(b_ids)]), np.concatenate([a_group, b_group])))
    written = _group_texts(n_a, n_b).take(pa.array(codes[order]))
    sizes = np.empty(len(codes), np.int64)
    sizes[order] = np.diff(np.frombuffer(written.buffers()[1], np.int64)[: len(codes) + 1])
    return memoryview(written.buffers()[2] or b""), (sizes[: len(a_ids)], sizes[len(a_ids) :])


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align two tokenizers on every document.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links (pairs of tokens that share
    bytes), groups (text ``a1,a2|b1;a3|b2,b3``: the ids of each group), and the
    distinct id pairs linked: pairs (``a * 2^32 + b``) with times (token pairs).
    """

    def align(batches):
        a, b = load_vocabulary(a_path), load_vocabulary(b_path)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for first, last, _, _ in text_blocks(texts):
                found = _align_block(texts[first:last].to_pylist(), a, b)
                found["groups"] = pa.array([bytes(g).decode() for g in found["groups"]], pa.string())
                found["pairs"] = pa.array(found["pairs"], pa.list_(pa.int64()))
                found["times"] = pa.array(found["times"], pa.list_(pa.int32()))
                columns = [batch.column("doc_id")[first:last], *(pa.array(c) for c in found.values())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align,
        f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
        "pairs array<bigint>, times array<int>",
    )


def link_agreement(aligned: DataFrame) -> DataFrame:
    """Add ``count_sum`` and ``n_best`` to documents of :func:`align_tokens` (``groups`` may be missing).

    The count of an id pair is the number of documents that link it.  ``count_sum``
    adds it up over a document's links; ``n_best`` counts the links whose pair is the
    most frequent one of its A id, ties included.

    Pairs found in more than one in COMMON_PAIRS of all cases number fewer than
    COMMON_PAIRS, whatever the corpus: every task holds them.  The links of rarer
    pairs are joined, and no such pair has more than that share of the rows.
    """
    folder = _new_folder(aligned)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = aligned.sparkSession.read.parquet(folder)

    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
    of_a = F.shiftright("pair", 32)
    highest = counts.groupBy(of_a.alias("a")).agg(F.max("docs").alias("most"))
    counts = cut_lineage(
        counts.withColumn("a", of_a).join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    )
    total = counts.agg(F.sum("docs")).first()[0] or 0
    often = F.col("docs") > total // COMMON_PAIRS
    common = counts.where(often).orderBy("pair").toArrow()
    table = tuple(common.column(name).to_numpy() for name in ("pair", "docs", "best"))
    shared = aligned.sparkSession.sparkContext.broadcast(table)

    def look_up(batches):
        known, docs, best = shared.value
        for batch in batches:
            lists = batch.column("pairs")
            size = lists.value_lengths().to_numpy(zero_copy_only=False)
            pair = lists.flatten().to_numpy(zero_copy_only=False)
            times = batch.column("times").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            row = np.repeat(np.arange(len(size)), size)
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            hit = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            sums, bests = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            np.add.at(sums, row[hit], times[hit] * docs[at[hit]])
            np.add.at(bests, row[hit], times[hit] * best[at[hit]])
            ends = np.cumsum(np.bincount(row[~hit], minlength=len(size)))[:-1]
            rest = [pa.array(np.split(x[~hit], ends), pa.list_(pa.int64())) for x in (pair, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sums), pa.array(bests), *rest],
                names=["row", "count_sum", "n_best", "pairs", "times"],
            )

    looked_up = rows.select("row", "pairs", "times").mapInArrow(
        look_up, "row bigint, count_sum bigint, n_best bigint, pairs array<bigint>, times array<bigint>"
    )
    looked_up = cut_lineage(looked_up)
    rare = (
        looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        .select("row", "link.*")
        .withColumnRenamed("pairs", "pair")
        .join(counts.where(~often), "pair")
        .select(
            "row",
            (F.col("times") * F.col("docs")).alias("count_sum"),
            F.when(F.col("best"), F.col("times")).otherwise(F.lit(0)).alias("n_best"),
        )
    )
    sums = (
        looked_up.select("row", "count_sum", "n_best")
        .union(rare)
        .groupBy("row")
        .agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    )
    return rows.drop("pairs", "times").join(sums, "row").drop("row")


def _new_folder(df: DataFrame) -> str:
    """A fresh folder beside the session's checkpoints."""
    ensure_checkpoint_dir(df.sparkSession)
    return f"{df.sparkSession.sparkContext.getCheckpointDir()}/alignment-{uuid.uuid4().hex}"
