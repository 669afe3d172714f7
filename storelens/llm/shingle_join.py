"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.8; links join documents into groups.  The groups are
complete, and they are all that is returned: pairs that are already in one group
are not compared, so there is no list of all similar pairs, nor a count of them.

1. Shingles get one order for the whole corpus: those from crowded hash bins,
   such as boilerplate, come last.  Two sets that are similar enough must share
   one of their first ``n - ceil(0.8 n) + 1`` shingles in that order, so only
   those are compared between documents.
2. Documents with equal sets count as one from here on.
3. Of all documents that share such a shingle, one is compared with every
   other, ``TURNS`` times with another choice, and then left out.  That links
   large groups of copies without comparing all their pairs.
4. Where a shingle still joins documents of different groups, they are dealt
   into tiles by size band and number, and compared pair by pair within tiles.
5. Similar sets meet at the first shingle they share, and what follows it in
   either set must suffice for their overlap.  Where it does not, two sets are
   not paired: if they are similar, an earlier shingle pairs them.
6. A pair is dropped at once if the bitmap signatures of its sets differ in too
   many bits for the overlap to suffice.  The rest is decided by intersecting
   the sorted shingle arrays.

Shingles and sets are identified by 57 and 64 bits of hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.columns import put_back, set_aside
from storelens.llm.text_arrays import BASE, SMALL_BLOCK, mix, text_blocks, word_hashes
from storelens.operators.components import connected_components
from storelens.operators.ranking import cut_lineage

SHINGLE = 5
BINS = 1 << 16
SIGNATURE = 8  # 64-bit words
TILE = 1024
TURNS = 2
BROADCAST_DOCUMENTS = 1_000_000
MULTIPLIERS = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64) * BASE) | np.uint64(1)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Shingle hashes of each row, repeats included; a row of fewer words is one shingle."""
    hashes, rows = word_hashes(data, offsets)
    n = max(len(hashes) - SHINGLE + 1, 0)
    full = np.zeros(n, np.uint64)
    for j in range(SHINGLE):
        full += hashes[j : n + j] * MULTIPLIERS[j]
    full = mix(full)
    out = []
    for first, last in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if last - first >= SHINGLE or last == first:
            out.append(full[first : max(first, last - SHINGLE + 1)])
        else:
            short = (hashes[first:last] * MULTIPLIERS[: last - first]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(short ^ np.uint64(last - first)))
    return out


def _count_bins(batches):
    counts = np.zeros(BINS, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column("text"), SMALL_BLOCK):
            every = np.concatenate(_shingles(data, offsets))
            counts += np.bincount((every >> np.uint64(48)).astype(np.int64), minlength=BINS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bin", "n"])


def crowding(docs: DataFrame) -> np.ndarray:
    """How crowded each hash bin of shingles is, over the whole corpus: 0 (usual) to 63, in steps of about 4 %."""
    rows = (
        docs.select("text")
        .mapInArrow(_count_bins, "bin bigint, n bigint")
        .groupBy("bin")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.zeros(BINS)
    counts[rows["bin"].to_numpy(np.int64)] = rows["n"]
    return np.clip(np.log2(np.maximum(counts / max(counts.mean(), 1.0), 1.0)) * 16, 0, 63).astype(np.uint64)


def _sets(data: np.ndarray, offsets: np.ndarray, levels: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingles of each row, in the order of the whole corpus."""
    return [
        np.unique((row >> np.uint64(7)) | (levels[(row >> np.uint64(48)).astype(np.int64)] << np.uint64(57)))
        for row in _shingles(data, offsets)
    ]


def _set_key(shingles: np.ndarray) -> int:
    total = mix(shingles).sum(dtype=np.uint64, keepdims=True) ^ np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Bitmap in which every shingle flips one bit, so two sets differ in at least as many shingles as bits."""
    flips = np.bincount((mix(shingles) % np.uint64(64 * SIGNATURE)).astype(np.int64), minlength=64 * SIGNATURE)
    return np.packbits(flips & 1).view(np.int64)


def _describe(levels):
    def run(batches):
        for batch in batches:
            for start, end, data, offsets in text_blocks(batch.column("text"), SMALL_BLOCK):
                sizes, keys, first, signatures = [], [], [], []
                for shingles in _sets(data, offsets, levels.value):
                    n = len(shingles)
                    sizes.append(n)
                    keys.append(_set_key(shingles) if n else None)
                    first.append(shingles[: n - -(-4 * n // 5) + 1 if n else 0].view(np.int64))
                    signatures.append(_signature(shingles))
                bits = np.array(signatures, np.int64).reshape(-1, SIGNATURE)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(start, end - start) for c in ("doc_id", "text_key")),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys, pa.int64()),
                        pa.array(first, pa.list_(pa.int64())),
                        *(pa.array(bits[:, i]) for i in range(SIGNATURE)),
                    ],
                    names=["doc_id", "text_key", "n", "node", "first", *(f"b{i}" for i in range(SIGNATURE))],
                )

    return run


def _shared(batches):
    """Of rows sorted by shingle and node, those whose shingle has a neighbour with another node.

    Repeated rows give one row, with the further columns of the first.  The first and
    the last row of a task always stay, as their neighbours may be in another task.
    """
    held, held_stays, names = None, True, []
    for batch in batches:
        rows = np.array([c.to_numpy() for c in batch.columns])
        if held is not None:
            rows = np.concatenate([held, rows], axis=1)
        if not rows.size:
            continue
        names = batch.schema.names
        new = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        rows = rows[:, new]
        same = rows[0, 1:] == rows[0, :-1]
        stays = np.append(held_stays, same) | np.append(same, False)
        held, held_stays = rows[:, -1:], bool(stays[-1])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows[:, :-1][:, stays[:-1]]], names=names)
    if held is not None:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], names=names)


def _wide_signature(shingles: np.ndarray) -> bytes:
    """Set size, then a signature like the above with at least two bits for every shingle."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    flips = np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return len(shingles).to_bytes(8, "little") + np.packbits(flips & 1, bitorder="little").tobytes()


def _wide_signatures_allow(left: bytes, right: bytes) -> bool:
    size = int.from_bytes(left[:8], "little") + int.from_bytes(right[:8], "little")
    a, b = np.frombuffer(left, np.uint64, offset=8), np.frombuffer(right, np.uint64, offset=8)
    while len(a) != len(b):  # halves of the longer one flip each other's bits
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    return size >= 9 * int(np.bitwise_count(a ^ b).sum())


def _sets_are_similar(left: bytes, right: bytes) -> bool:
    """Intersect two sorted arrays: 100 x intersection >= 80 x union."""
    a, b = np.frombuffer(left, np.int64), np.frombuffer(right, np.int64)
    merged = np.sort(np.concatenate([a, b]), kind="stable")
    common = int((merged[1:] == merged[:-1]).sum())
    return 100 * common >= 80 * (len(a) + len(b) - common)


def _by_node(levels, describe):
    def run(batches):
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text"), SMALL_BLOCK):  # one block's sets in memory at a time
                sets = _sets(data, offsets, levels.value)
                keys = [_set_key(shingles) if len(shingles) else None for shingles in sets]
                values = [describe(shingles) for shingles in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(values, pa.binary())], names=["node", "value"]
                )

    return run


def _pairs_that(test):
    def run(batches):
        for batch in batches:
            sides = zip(batch.column("left"), batch.column("right"))  # read in place, one pair at a time
            kept = [test(x.as_buffer(), y.as_buffer()) for x, y in sides]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return run


def _may_be_similar(left: str, right: str) -> Column:
    """Whether sizes and signatures leave room for a similarity of 0.8.

    Sets that differ in d shingles have (n + m - d) / 2 in common, and d is at
    least the number of differing bits.
    """
    n, m = F.col(f"{left}.n"), F.col(f"{right}.n")
    differing = sum(
        (F.bit_count(F.col(f"{left}.b{i}").bitwiseXOR(F.col(f"{right}.b{i}"))) for i in range(1, SIGNATURE)),
        F.bit_count(F.col(f"{left}.b0").bitwiseXOR(F.col(f"{right}.b0"))),
    )
    return (5 * n >= 4 * m) & (5 * m >= 4 * n) & (n + m >= 9 * differing)


def _may_meet_first(n: str, place: str, other_n: str, other_place: str) -> Column:
    """Whether two sets can be similar if the shingles at these places are the first that they share.

    They have at most that one and what follows it in either set in common, and a
    similarity of 0.8 takes 4/9 of the sum of their sizes.
    """
    rest = F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place))
    return 9 * rest >= 4 * (F.col(n) + F.col(other_n))


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, levels) -> DataFrame:
    """The pairs (a, b) of nodes whose whole shingle sets are similar.

    Signatures as wide as the sets go first: they are a thirtieth of the arrays'
    size and leave few pairs that are not similar.
    """
    for describe, test in ((_wide_signature, _wide_signatures_allow), (np.ndarray.tobytes, _sets_are_similar)):
        pairs = cut_lineage(pairs)
        if pairs.isEmpty():
            return pairs
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        wanted = cut_lineage(nodes.join(wanted, "node", "left_semi").select("doc_id", "text_key"))
        if wanted.count() <= BROADCAST_DOCUMENTS:  # two numbers each; spares shuffling all texts
            wanted = F.broadcast(wanted)
        texts = docs.join(wanted.toDF("_id", "_key"), F.expr("doc_id <=> _id and text_key = _key"), "left_semi")
        sides = texts.select("text").mapInArrow(_by_node(levels, describe), "node bigint, value binary")
        pairs = (
            pairs.join(sides.toDF("b", "right"), "b")
            .join(sides.toDF("a", "left"), "a")
            .select("a", "b", "left", "right")
            .mapInArrow(_pairs_that(test), "a bigint, b bigint")
            .distinct()
        )
    return cut_lineage(pairs)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, node, root, component_id.

    ``root`` is equal for all documents of a group and for no others.
    ``component_id`` is the group's smallest doc_id; where ids are null or
    repeated, several groups can have the same.  ``node`` is equal for equal
    shingle sets.  A text without words (or null) has no shingles, a null
    ``node`` and ``root``, and is linked with nothing.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    levels = docs.sparkSession.sparkContext.broadcast(crowding(docs))
    bits = [f"b{i}" for i in range(SIGNATURE)]
    schema = "doc_id bigint, text_key bigint, n bigint, node bigint, first array<bigint>, " + ", ".join(
        f"{b} bigint" for b in bits
    )
    sets = cut_lineage(docs.mapInArrow(_describe(levels), schema))
    nodes = cut_lineage(
        sets.where("node is not null")
        .groupBy("node")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("x"), "doc_id", "text_key")).alias("of"),
            *(F.min(c).alias(c) for c in ("n", *bits)),
        )
        .select("node", "of.doc_id", "of.text_key", "n", *bits)
    )

    # Shingles that lead to more than one node, with every node they lead to, its size and the shingle's place in it.
    # Sorting brings these together in one turn; the last column also spreads the copies of one text over several tasks.
    order = ["shingle", "node", "rest"]
    leads = sets.where("node is not null")
    leads = leads.select("doc_id", "n", "node", F.posexplode("first").alias("place", "shingle"))
    packed = F.expr("shiftleft(n, 36) + shiftleft(cast(place as bigint), 8) + coalesce(pmod(doc_id, 256), 0)")
    leads = leads.select("shingle", "node", packed.alias("rest"))
    leads = leads.repartitionByRange(*order).sortWithinPartitions(*order)
    leads = leads.mapInArrow(_shared, "shingle bigint, node bigint, rest bigint")
    place = F.shiftright("rest", 8).bitwiseAND(F.lit((1 << 28) - 1)).cast("int").alias("place")
    leads = cut_lineage(leads.select("shingle", "node", F.shiftright("rest", 36).cast("int").alias("size"), place))

    # One node of each shingle against all others, several times over; a shingle within one group is done.
    placed, links = leads.withColumn("root", F.col("node")), None
    for turn in range(TURNS + 1):
        centre = F.struct("node", "root", "size", "place")
        mixed = placed.groupBy("shingle").agg(
            F.min(centre).alias("c"),
            F.min("root").alias("low"),
            F.max("root").alias("high"),
            F.count(F.lit(1)).alias("n_nodes"),
        )
        mixed = mixed.where("low < high").select("shingle", "c.node", "c.root", "c.size", "c.place", "n_nodes")
        mixed = cut_lineage(mixed.toDF("shingle", "centre", "centre_root", "centre_size", "centre_place", "n_nodes"))
        leads = cut_lineage(placed.join(mixed, "shingle"))
        if turn == TURNS:
            break
        meet = _may_meet_first("size", "place", "centre_size", "centre_place")
        pairs = leads.where((F.col("root") != F.col("centre_root")) & meet)
        pairs = pairs.select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
        pairs = (
            pairs.join(nodes.alias("y"), F.expr("b = y.node"))
            .join(nodes.alias("x"), F.expr("a = x.node"))
            .where(_may_be_similar("x", "y"))
            .select("a", "b")
        )
        found = _verified(pairs, docs, nodes, levels)
        links = found if links is None else links.union(found)
        # The centre has met all others, so of two nodes no pair is left.
        placed = leads.where("node <> centre and n_nodes > 2").select("shingle", "node", "size", "place")
        linked = connected_components(links)
        if linked.count() <= BROADCAST_DOCUMENTS:  # spares shuffling the shingles
            linked = F.broadcast(linked)
        placed = placed.join(linked, "node", "left")
        placed = placed.withColumn("root", F.coalesce("root", "node"))

    # Pairs that are still in different groups, tile by tile.
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1.25))).cast("int")
    tiles = cut_lineage(
        leads.select("shingle", "node", "root", "place", F.ceil(F.col("n_nodes") / TILE).cast("int").alias("tiles"))
        .join(nodes, "node")
        .withColumn("band", band)
        .withColumn("tile", F.pmod("node", "tiles").cast("int"))
    )
    others = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    small = tiles.where("9 * place <= n").withColumn("right_tile", others).withColumnRenamed("tile", "left_tile")
    small = small.withColumn("band", F.explode(F.array(F.col("band"), F.col("band") + 1))).alias("x")
    large = tiles.withColumn("left_tile", others).withColumnRenamed("tile", "right_tile").alias("y")
    in_tile = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("shingle", "band", "left_tile", "right_tile")]
    pairs = (
        small.join(large, in_tile)
        .where("(x.n < y.n or x.n = y.n and x.node < y.node) and x.root <> y.root")
        .where(_may_meet_first("x.n", "x.place", "y.n", "y.place") & _may_be_similar("x", "y"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    links = links.union(_verified(pairs, docs, nodes, levels))

    groups = nodes.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = cut_lineage(groups.select("node", "root").join(smallest, "root").select("node", "root", "component_id"))
    return (
        sets.select("doc_id", "text_key", F.col("n").alias("n_shingles"), "node")
        .join(named, "node", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "text_key", "n_shingles", "node", "root", "component_id")
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Documents without words are all kept.
    """
    names, used = docs.columns, ("doc_id", "text")
    docs = set_aside(docs, used)
    found = cut_lineage(near_duplicates(docs))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("x"), "doc_id", "text_key")).alias("keep")
    kept = found.where("node is not null").groupBy("root").agg(first).select("keep.doc_id", "keep.text_key")
    kept = kept.toDF("_id", "_key")
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    with_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    once = keyed.where(with_words).join(kept, F.expr("doc_id <=> _id and _text_key = _key"), "left_semi")
    once = once.dropDuplicates(["doc_id", "_text_key"])
    return put_back(once.unionByName(keyed.where(~F.coalesce(with_words, F.lit(False)))), used, names)
