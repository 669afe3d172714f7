"""Find and cut every byte that lies in a 200-byte string occurring more than once.

Sorting all suffixes of a large corpus would bring equal strings together, but
also move far more bytes than the corpus has.  Only suffixes that can tie over
``length`` bytes matter, and those are found and sorted bucket by bucket:

1. Every 200-byte window picks its smallest 32-byte string (by hash) as anchor.
   The anchors are a sparse cover of the text: equal windows pick equal anchors
   at equal offsets.  Neighbouring windows with one anchor form a run.
2. Runs whose anchor occurs once hold nothing repeated.  A run that occurs again
   as a whole is repeated as a whole.
3. What is left are anchors with different surroundings.  Each such anchor is a
   bucket of suffixes; a bucket is ordered by the hashes of its windows, where
   equal neighbours are repeats.  A task holds a few buckets at a time.
4. No task could hold the bucket of an anchor with more than ``MEMBERS``
   different surroundings, such as a line that most documents have.  Its windows
   become rows of their own, and those with equal hashes are repeats.

Matches never cross documents.  Texts shorter than ``length`` bytes, empty and
null texts have no repeats of their own.  A text that occurs in two rows is
repeated in both.  Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.text_arrays import SMALL_BLOCK, prefix_hashes, span_hashes, text_blocks
from storelens.operators.ranking import cut_lineage

LENGTH = 200
ANCHOR = 32
MEMBERS = 4096
BUCKET_BYTES = 4 << 20
ROWS_AT_ONCE = 512
PLACE = np.uint64((1 << 30) - 1)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, anchor hash, run hash, first window, number of windows and anchor offset of each run."""
    width = length - ANCHOR + 1
    n = len(data) - length + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none
    prefix = prefix_hashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(prefix, places, places + ANCHOR)
    ranked = np.full(-(-len(places) // width) * width, ~np.uint64(0))
    ranked[: len(places)] = (hashes & ~PLACE) | places.astype(np.uint64)
    ranked = ranked.reshape(-1, width)
    # The minimum over any window is that of a block's end and the next block's beginning.
    onwards = np.minimum.accumulate(ranked, 1).ravel()
    backwards = np.minimum.accumulate(ranked[:, ::-1], 1)[:, ::-1].ravel()
    anchor = (np.minimum(backwards[:n], onwards[width - 1 : width - 1 + n]) & PLACE).astype(np.int64)
    change = np.append(True, anchor[1:] != anchor[:-1])
    change[offsets[(offsets > 0) & (offsets < n)]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], n)
    row = np.searchsorted(offsets, first, side="right") - 1
    last = np.minimum(last, offsets[row + 1] - length + 1)
    real = last > first
    row, first, last = row[real], first[real], last[real]
    at = anchor[first]
    return row, hashes[at], span_hashes(prefix, first, last - 1 + length), first - offsets[row], last - first, at - first


def _find_runs(length: int):
    def run(batches):
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for first, _, data, offsets in text_blocks(batch.column("text"), SMALL_BLOCK):
                row, anchor, span, start, n, offset = _runs(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[first + row]),
                        pa.array(anchor.view(np.int64)),
                        pa.array(span.view(np.int64)),
                        pa.array((start << 32) | (n << 16) | offset),
                    ],
                    names=["text_key", "anchor", "span", "place"],
                )

    return run


def _in_parts(batches):
    """The same rows a few at a time, so that the texts made from them take little memory."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def _cut_out(length: int):
    """Give every wanted run of a text its bytes."""

    def run(batches):
        for batch in _in_parts(batches):
            texts, wanted = batch.column("packed"), batch.column("runs")
            parts = wanted.flatten()
            owner = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy())
            place = parts.field("place").to_numpy()
            pieces, at, text = [], -1, b""
            for i, start, n in zip(owner.tolist(), (place >> 32).tolist(), ((place >> 16) & 0xFFFF).tolist()):
                if i != at:
                    at, text = i, _unpack(texts[i].as_py())
                pieces.append(text[start : start + n - 1 + length])
            columns = [parts.field(c) for c in ("anchor", "span", "place", "times")]
            keys = pa.array(batch.column("text_key").to_numpy()[owner])
            yield pa.RecordBatch.from_arrays(
                [keys, *columns, pa.array(pieces, pa.binary())],
                names=["text_key", "anchor", "span", "place", "times", "piece"],
            )

    return run


def _repeats_in_buckets(length: int):
    """Compare the windows of runs that share an anchor; rows come sorted by anchor."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        column = {c: table.column(c).to_numpy() for c in ("text_key", "anchor", "span", "place", "times")}
        _, single = np.unique(np.stack([column["span"], column["anchor"]]), axis=1, return_index=True)
        column = {c: v[single] for c, v in column.items()}
        pieces = table.column("piece").take(pa.array(single)).to_pylist()
        data = np.frombuffer(b"".join(pieces), np.uint8)
        begin = np.cumsum([0, *map(len, pieces)])[:-1]
        n = (column["place"] >> 16) & 0xFFFF
        owner = np.repeat(np.arange(len(n)), n)
        window = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        starts = begin[owner] + window
        hashes = span_hashes(prefix_hashes(data), starts, starts + length)
        order = np.argsort(hashes, kind="stable")
        equal = hashes[order][1:] == hashes[order][:-1]
        repeated = np.zeros(len(hashes), bool)
        repeated[order] = np.append(equal, False) | np.append(False, equal)
        repeated &= column["times"][owner] == 1  # runs that occur again are repeated as a whole already
        owner, window = owner[repeated], window[repeated]
        new = np.append(True, (owner[1:] != owner[:-1]) | (window[1:] != window[:-1] + 1))[: len(owner)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(owner))[: len(first)] - 1
        base = column["place"][owner[first]] >> 32
        return pa.RecordBatch.from_arrays(
            [
                pa.array(column["text_key"][owner[first]]),
                pa.array(base + window[first]),
                pa.array(base + window[last] + length),
            ],
            names=["text_key", "start", "end"],
        )

    def run(batches):
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.column("piece").nbytes
            if size < BUCKET_BYTES:
                continue
            table = pa.Table.from_batches(held)
            anchor = table.column("anchor").to_numpy()
            ends = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            if len(ends):
                yield compare(table.slice(0, ends[-1]))
                rest = table.slice(ends[-1]).combine_chunks().to_batches()
                held, size = rest, sum(b.column("piece").nbytes for b in rest)
        if held:
            yield compare(pa.Table.from_batches(held))

    return run


def _windows_of(anchors, length: int):
    """Hash and place of every window whose anchor is one of ``anchors`` (sorted)."""

    def run(batches):
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for at, _, data, offsets in text_blocks(batch.column("text"), SMALL_BLOCK):
                row, anchor, _, start, n, _ = _runs(data, offsets, length)
                place = np.searchsorted(anchors.value, anchor.view(np.int64))
                wanted = anchors.value[np.minimum(place, len(anchors.value) - 1)] == anchor.view(np.int64)
                row, start, n = row[wanted], start[wanted], n[wanted]
                start = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                row = np.repeat(row, n)
                begin = offsets[row] + start
                hashes = span_hashes(prefix_hashes(data), begin, begin + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(keys[at + row]), pa.array(start.astype(np.int64))],
                    names=["window", "text_key", "start"],
                )

    return run


def _repeats_by_window(texts: DataFrame, anchors: np.ndarray, length: int) -> DataFrame:
    """Repeated ranges around the given anchors: text_key, start, end.

    Every window is a row, so the work grows with the text and is dealt out
    however often an anchor or a window occurs.
    """
    shared = texts.sparkSession.sparkContext.broadcast(np.sort(anchors))
    windows = cut_lineage(texts.mapInArrow(_windows_of(shared, length), "window bigint, text_key bigint, start bigint"))
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    places = windows.join(repeated, "window").select("text_key", "start").distinct()
    # Neighbouring windows keep their distance to their number within the text.
    number = F.row_number().over(Window.partitionBy("text_key").orderBy("start"))
    ranges = places.withColumn("range", F.col("start") - number).groupBy("text_key", "range")
    return ranges.agg(F.min("start").alias("start"), (F.max("start") + length).alias("end")).drop("range")


def _pack(batches):
    """Compress texts, which then take less room when they are shuffled."""
    for batch in _in_parts(batches):
        packed = [_packed(x.as_buffer()) if x.is_valid else None for x in batch.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["text"]).columns, pa.array(packed, pa.binary())],
            names=[*(c for c in batch.schema.names if c != "text"), "packed"],
        )


def _packed(text: pa.Buffer) -> bytes:
    return text.size.to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True)


def _unpack(packed: bytes | None) -> bytes:
    if packed is None:
        return b""
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)


def packed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with text_key (a hash of the text) and ``packed`` in place of ``text``."""
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    fields = [f for f in docs.schema.fields if f.name != "text"]
    return docs.mapInArrow(_pack, T.StructType([*fields, T.StructField("packed", T.BinaryType())]))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges to cut from each text with repeats: text_key, spans (start, end; they may overlap)."""
    texts = docs.select("text", F.xxhash64("text").alias("text_key"))
    runs = cut_lineage(
        texts.mapInArrow(_find_runs(length), "text_key bigint, anchor bigint, span bigint, place bigint")
    )
    anchors = cut_lineage(runs.groupBy("anchor").count().where("count > 1").select("anchor"))
    runs = cut_lineage(runs.join(anchors, "anchor"))
    spans = cut_lineage(
        runs.groupBy("anchor", "span").agg(
            F.count(F.lit(1)).alias("times"), F.min(F.struct("text_key", "place")).alias("of")
        )
    )
    whole = runs.join(spans.where("times > 1").select("anchor", "span"), ["anchor", "span"], "left_semi")
    start, n = F.shiftright("place", 32), F.shiftright("place", 16).bitwiseAND(F.lit(0xFFFF))
    whole = whole.select("text_key", start.alias("start"), (start + n + (length - 1)).alias("end")).distinct()

    several = cut_lineage(spans.groupBy("anchor").count().where("count > 1"))
    wanted = (
        spans.join(several.where(F.col("count") <= MEMBERS).select("anchor"), "anchor")
        .groupBy("of.text_key")
        .agg(F.collect_list(F.struct("anchor", "span", "of.place", "times")).alias("runs"))
    )
    pieces = (
        packed_texts(docs.select("text"))
        .join(cut_lineage(wanted), "text_key")
        .mapInArrow(
            _cut_out(length), "text_key bigint, anchor bigint, span bigint, place bigint, times bigint, piece binary"
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    partly = pieces.mapInArrow(_repeats_in_buckets(length), "text_key bigint, start bigint, end bigint")
    # At most one in MEMBERS runs has such an anchor of its own, so these are few.
    crowded = several.where(F.col("count") > MEMBERS).select("anchor").toArrow().column("anchor").to_numpy()
    if len(crowded):
        partly = partly.union(_repeats_by_window(texts, crowded, length))
    return cut_lineage(
        whole.union(partly).distinct().groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def _kept(text: bytes, spans) -> tuple[bytes, int, int]:
    """The bytes outside the spans, how many were cut, and in how many separate places."""
    kept, upto, places, cut = [], 0, 0, 0
    for start, end in sorted(spans):
        if start > upto or not places:
            kept.append(text[upto:start])
            places += 1
        cut += max(0, end - max(upto, start))
        upto = max(upto, end)
    kept.append(text[upto:])
    return b"".join(kept), cut, places


def _cut(names: list[str], text: bool):
    def run(batches):
        for batch in _in_parts(batches):
            out = []
            ranges = batch.column("spans")
            for i, packed in enumerate(batch.column("packed")):
                whole = packed.as_py()
                spans = ranges[i].values
                spans = [] if spans is None else zip(spans.field("start").to_pylist(), spans.field("end").to_pylist())
                data = _unpack(whole)
                kept, cut, places = _kept(data, spans)
                if text:
                    shown = None if whole is None else kept.decode("utf-8", "ignore")
                    out.append((shown, cut))
                else:
                    out.append((len(data), cut, places, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out)) if out else [[]] * (2 if text else 4)
            kinds = [pa.string(), pa.int64()] if text else [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[*names, *(["text", "n_removed"] if text else ["n_bytes", "n_removed", "n_spans", "kept_sha256"])],
            )

    return run


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    spans = repeated_spans(docs, length)
    return packed_texts(docs).join(spans, "text_key", "left")


def removal_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the remaining bytes)."""
    return _with_spans(docs.select("doc_id", "text"), length).mapInArrow(
        _cut(["doc_id"], text=False), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with all repeated passages cut from ``text``; rows of which nothing is left are dropped.

    A character that is cut in half goes altogether.  Texts that were null or
    empty before stay.
    """
    others = [f for f in docs.schema.fields if f.name != "text"]
    keep = docs.select(*(F.col(f.name).alias(f"c{i}") for i, f in enumerate(others)), "text")
    names = [f"c{i}" for i in range(len(others))]
    fields = [T.StructField(n, f.dataType) for n, f in zip(names, others)]
    schema = T.StructType([*fields, T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType())])
    cut = _with_spans(keep, length).mapInArrow(_cut(names, text=True), schema)
    cut = cut.where("n_removed = 0 or text <> ''")
    named = {f.name: F.col(n).alias(f.name) for n, f in zip(names, others)}
    return cut.select(*(named.get(c, F.col("text")) for c in docs.columns))
