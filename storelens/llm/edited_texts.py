"""Fingerprint all documents, and each one again after a large edit.

The edit replaces the last third of a text by the beginning of the next
document, in descending order of doc_id.  It shows how well fingerprints tell an
edited text from an unrelated one.

Texts are shuffled once, into sorted ranges of ids, where most documents stand
beside the next one.  Only the documents at the ends of a range are met by those
of other ranges, in a small second step.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.fingerprints import Prefixes, likeness
from storelens.operators.ranking import ensure_checkpoint_dir

RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, shared_prefix bigint"
)
KINDS = {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}


class _Document:
    def __init__(self, doc_id: int | None, text_key: int | None, text: str) -> None:
        self.doc_id, self.text_key, self.text = doc_id, text_key, text

    @cached_property
    def prefixes(self) -> Prefixes:
        return Prefixes(self.text)

    @cached_property
    def fingerprint(self) -> str:
        return self.prefixes.fingerprint()

    def edited_with(self, following: _Document) -> tuple:
        """The row of ``RESULT``."""
        text, third = self.text, len(self.text) // 3
        kept = len(text) - third
        edited = text[:kept] + following.text[:third]
        after = Prefixes(edited)
        changed = after.fingerprint()
        digest = hashlib.sha256(edited.encode("utf-8")).hexdigest()
        near = likeness(self.fingerprint, changed), likeness(self.fingerprint, following.fingerprint)
        alike = kept + self.prefixes.common_extension(kept, after, kept)
        return self.doc_id, len(text), digest, self.fingerprint, changed, *near, alike


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, KINDS[kind]) for column, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields]
    )


ENDS = f"{RESULT}, text_key bigint, text string, copies bigint"


def _compare_neighbours(batches):
    """Results of sorted documents, but for the last one of the task, whose next document is elsewhere.

    That one is passed on with its text and its number of copies, and so are the
    first two, without copies: one of them is the next document of an earlier task's
    last (the second, if copies of one document were split between the tasks).
    """
    this, copies, lent = None, 0, 0
    gap = (None,) * (len(RESULT.split(", ")) - 1)

    def end(document, n):
        return document.doc_id, *gap, document.text_key, document.text, n

    for batch in batches:
        rows = []
        for doc_id, text_key, text in zip(*(batch.column(c) for c in ("doc_id", "text_key", "text"))):
            following = _Document(doc_id.as_py(), text_key.as_py(), text.as_py())
            if this and (this.doc_id, this.text) == (following.doc_id, following.text):
                copies += 1
                continue
            if this:
                rows += [(*this.edited_with(following), None, None, None)] * copies
            if lent < 2:
                rows.append(end(following, 0))
                lent += 1
            this, copies = following, 1
        yield _batch(rows, ENDS)
    if this:
        yield _batch([end(this, copies)], ENDS)


def _compare_ends(batches):
    for batch in batches:
        rows = []
        for doc_id, text, next_text, copies in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
            row = _Document(doc_id, None, text).edited_with(_Document(None, None, next_text))
            rows.append((*row, copies))
        yield _batch(rows, f"{RESULT}, copies bigint")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """One row per document with the fingerprints of its text and of its edited text.

    A null text counts as empty.  Rows with equal id and text are one document
    in the order and get equal results; a null id comes last.  ``shared_prefix``
    is the number of characters that the text and its edited form begin with alike.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("text_key")]
    spread = F.col("copy")  # lets many copies of one document fall into several ranges
    dealt = (
        texts.withColumn("copy", F.monotonically_increasing_id() % 256)
        .repartitionByRange(*order, spread)
        .sortWithinPartitions(*order, spread)
        .select("doc_id", "text_key", "text")
    )
    # Written, as ranges are drawn anew whenever this is computed.
    ensure_checkpoint_dir(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/edits-{uuid.uuid4().hex}"
    dealt.mapInArrow(_compare_neighbours, ENDS).write.option("compression", "zstd").parquet(folder)
    compared = spark.read.schema(ENDS).parquet(folder)
    names = [field.split()[0] for field in RESULT.split(", ")]

    # At most three documents of each range; the window sees their keys only.
    ends = compared.where("text is not null").select("doc_id", "text_key", "text", "copies")
    key = F.struct("doc_id", "text_key")
    in_order = Window.orderBy(*order)
    keys = ends.groupBy("doc_id", "text_key").agg(F.sum("copies").alias("copies"))
    keys = keys.withColumn("next", F.coalesce(F.lead(key).over(in_order), F.first(key).over(in_order)))
    texts = ends.dropDuplicates(["doc_id", "text_key"])
    last = (
        keys.where("copies > 0")
        .join(texts.select(key.alias("own"), "text"), F.struct("doc_id", "text_key").eqNullSafe(F.col("own")))
        .join(texts.select(key.alias("other"), F.col("text").alias("next_text")), F.expr("next <=> other"))
        .select("doc_id", "text", "next_text", "copies")
        .mapInArrow(_compare_ends, f"{RESULT}, copies bigint")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return compared.where("text is null").select(names).union(last.select(names))
