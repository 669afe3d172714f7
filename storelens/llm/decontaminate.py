"""Find and remove benchmark text in training documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z
lower-cased.  A benchmark item gives every run of ``WINDOW`` consecutive words;
an item with fewer words is one window.  A document word inside any occurrence
of a window is a hit.

Everything is built from DataFrame functions:

1. the first words of all windows set bits in a small array, which every task
   gets with the plan;
2. each document is scanned once; a position whose words set no bit is dropped
   at once, so only few windows are spelled out;
3. those are joined with the exact windows, which are broadcast below
   ``BROADCAST_WINDOWS`` rows and shuffled otherwise.

Null texts and texts without words have no hits.  Repeated rows are all kept,
each with the same result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.columns import put_back, set_aside

WINDOW = 10
USED = ("doc_id", "text")
HEAD = 3
BROADCAST_WINDOWS = 500_000
MAX_BITS = 1 << 22
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CHUNKS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words_of(text: Column) -> Column:
    """The normalised words of a text; none for a null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: ``gram`` (words joined by spaces), ``length`` and ``items`` (ids as text)."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    return (
        items.where(F.size("words") > 0)
        .select(
            "item",
            length.alias("length"),
            F.explode(
                F.transform(
                    F.sequence(F.lit(1), F.size("words") - length + 1),
                    lambda i: F.array_join(F.slice("words", i, length), " "),
                )
            ).alias("gram"),
        )
        .groupBy("gram", "length")
        .agg(F.collect_set("item").alias("items"))
    )


def _bit(words: list[Column], bits: int) -> Column:
    return F.xxhash64(*words).bitwiseAND(F.lit(bits - 1))


def _head_bits(windows: DataFrame, count: int) -> dict[int, tuple[int, Column]]:
    """For each window length, the number of bits and the bit array of the windows' first words."""
    bits = min(MAX_BITS, max(1 << 12, 1 << (32 * count).bit_length()))
    found: dict[int, dict[int, int]] = {}
    for length in [r["length"] for r in windows.select("length").distinct().collect()]:
        parts = F.split("gram", " ")
        bit = _bit([F.xxhash64(F.get(parts, F.lit(j))) for j in range(min(HEAD, length))], bits)
        rows = (
            windows.where(F.col("length") == length)
            .select(F.shiftright(bit, 6).alias("slot"), bit.bitwiseAND(F.lit(63)).cast("int").alias("place"))
            .groupBy("slot")
            .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits"))
            .collect()
        )
        found[length] = {r["slot"]: r["bits"] for r in rows}
    return {
        length: (bits, F.from_json(F.lit(str([slots.get(i, 0) for i in range(bits >> 6)])), "array<bigint>"))
        for length, slots in found.items()
    }


def _candidates(length: int, bits: int, table: Column) -> Column:
    """Spelled-out windows at the positions whose first words begin a benchmark window of this length."""
    starts = F.when(F.size("words") >= length, F.sequence(F.lit(1), F.size("words") - length + 1))

    def begins(i: Column) -> Column:
        bit = _bit([F.get("hashes", i + (j - 1)) for j in range(min(HEAD, length))], bits)
        slot = F.get(table, F.shiftright(bit, 6).cast("int"))
        return F.getbit(slot, bit.bitwiseAND(F.lit(63)).cast("int")) == 1

    def spelled(i: Column) -> Column:
        gram = F.array_join(F.slice("words", i, length), " ")
        return F.struct(i.alias("start"), F.lit(length).alias("length"), gram.alias("gram"))

    return F.transform(F.filter(F.coalesce(starts, F.array().cast("array<int>")), begins), spelled)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, text_key, n_words, hits (word numbers from 1) and items (sorted ids).

    ``text_key`` is a hash of the text; with doc_id it identifies the row in ``docs``.
    """
    windows = benchmark_windows(benchmark, window)
    count = windows.count()
    heads = _head_bits(windows, count)
    if count <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    # A mark that is no window keeps every document, and spreads evenly if the join has to shuffle.
    mark = F.struct(
        F.lit(0).alias("start"), F.lit(0).alias("length"), F.concat(F.lit("\n"), F.col("text_key")).alias("gram")
    )
    scanned = (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .select(
            "doc_id",
            "text_key",
            F.size("words").cast("long").alias("n_words"),
            F.explode(F.concat(F.array(mark), *(_candidates(n, *head) for n, head in heads.items()))).alias("found"),
        )
        .select("doc_id", "text_key", "n_words", "found.start", "found.length", "found.gram")
    )
    hits = (
        scanned.join(windows.select("gram", "items"), "gram", "left")
        .where((F.col("start") == 0) | F.col("items").isNotNull())
        .groupBy("doc_id", "text_key", "n_words")
        .agg(
            F.count_if(F.col("start") == 0).cast("int").alias("copies"),
            F.collect_set(F.when(F.col("start") > 0, F.struct("start", "length"))).alias("spans"),
            F.collect_set("items").alias("items"),
        )
    )
    covered = F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    return hits.select(
        "doc_id",
        "text_key",
        "n_words",
        F.array_sort(F.array_distinct(F.flatten(covered))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"),
    ).drop("_copy")


def _found_in(docs: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, DataFrame, Column]:
    found = contamination(docs, benchmark, window).where(F.size("hits") > 0).dropDuplicates(["doc_id", "text_key"])
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("hits").alias("_hits"))
    same = F.col("_id").eqNullSafe(docs["doc_id"]) & (F.col("_key") == F.xxhash64(docs["text"]))
    return docs, found, same


def remove_contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold benchmark text."""
    names = docs.columns
    docs, found, same = _found_in(set_aside(docs, USED), benchmark, window)
    return put_back(docs.join(found, same, "left_anti"), USED, names)


def remove_contaminated_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the hit words, and the separators after them, cut out of ``text``."""
    names = docs.columns
    docs, found, same = _found_in(set_aside(docs, USED), benchmark, window)
    lead = F.regexp_extract("text", r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    chunks = F.regexp_extract_all("text", F.lit(CHUNKS), F.lit(0))
    kept = F.filter(chunks, lambda _, i: ~F.array_contains("_hits", i + 1))
    text = F.when(F.col("_hits").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(kept, "")))
    return put_back(docs.join(found, same, "left").withColumn("text", text), USED, names)
