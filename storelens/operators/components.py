"""Connected components and chains in graphs that are too large for one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.ranking import cut_lineage

LINKS_AT_ONCE = 1_000_000


def _smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to n - 1 the smallest node that the links a-b lead to."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]


def _stars(links: pa.Table) -> pa.RecordBatch:
    """As few links that join the same nodes: each node with the smallest one it is joined to."""
    a, b = (links.column(side).combine_chunks() for side in ("a", "b"))
    nodes = pc.unique(pa.concat_arrays([a, b]))
    nodes = nodes.take(pc.sort_indices(nodes))
    codes = (pc.index_in(side, value_set=nodes).to_numpy(zero_copy_only=False) for side in (a, b))
    root = _smallest_linked(*codes, len(nodes))
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(root[leaves])), nodes.take(pa.array(leaves))], names=["a", "b"])


def _join_up(batches):
    """Reduce the links of a task to stars, ``LINKS_AT_ONCE`` at a time, so memory does not depend on the graph."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= LINKS_AT_ONCE:
            yield _stars(pa.Table.from_batches(held))
            held, n = [], 0
    if held:
        yield _stars(pa.Table.from_batches(held))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: node, root (one of the component's nodes).

    ``links`` has columns a and b of one type, whole numbers or text.  Every round
    points each node to its smallest neighbour and contracts the graph along those
    pointers.  Before that, each task joins up what its own links connect, so a graph
    that fits into few Arrow batches takes one or two rounds.  Of larger ones, with ids
    in random order, a round removes a constant share (ids that follow the links, as
    along a chain, take more rounds: put a hash in front of them).  The pointers of all
    rounds are then followed one after the other.  A node with very many links is only
    ever aggregated, never gathered.
    """
    links = links.select("a", "b").where("a <> b").distinct()
    edges = cut_lineage(links.mapInArrow(_join_up, links.schema))
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    rounds = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        pointer = cut_lineage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).withColumnRenamed("a", "node"))
        rounds.append(pointer)
        ends = edges.join(pointer.toDF("a", "to_a"), "a").join(pointer.toDF("b", "to_b"), "b")
        ends = ends.where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct()
        edges = cut_lineage(ends.mapInArrow(_join_up, links.schema))
    out = nodes.withColumn("root", F.col("node"))
    for pointer in rounds:
        step = pointer.toDF("root", "to")
        out = out.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return cut_lineage(out)


def last_in_chain(steps: DataFrame) -> DataFrame:
    """Follow steps to their end: node, last.

    ``steps`` has at most one row per node: node, next; chains must end.  Each turn
    doubles the steps followed, so a chain of a thousand steps takes ten turns.
    """
    ends = steps.select("node", F.col("next").alias("last"))
    while True:
        onward = ends.toDF("last", "further")
        moved = cut_lineage(ends.join(onward, "last", "left").select("node", "last", "further"))
        ends = moved.select("node", F.coalesce("further", "last").alias("last"))
        if moved.where(F.col("further").isNotNull()).isEmpty():
            return ends
