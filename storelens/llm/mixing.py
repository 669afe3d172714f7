"""Mix document sources to target word totals by balanced sampling.

Each source gets a target: its weight's share of the whole mix, at most
``max_repeats`` times its own size, with the excess shared again by weight
among the others.  A document is then taken ``target / source size`` times on
average: the whole part for certain, the fraction by the cube method.

The cube method moves the fractional probabilities of three documents at a time
along a direction that changes neither the expected number of documents nor the
expected number of words, until one of them reaches 0 or 1.  At most two
documents of a group stay undecided.  A source is dealt into groups of about
``GROUP`` rows, so a source of any size is many small tasks; what stays
undecided is grouped again.  In a source's last group ``LANDING`` documents of
different sizes are set aside; with the undecided ones they form a small problem
that is solved by trying every choice and keeping the one nearest to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.columns import put_back, set_aside
from storelens.operators.ranking import cut_lineage

GROUP = 4096
LANDING = 10
DECIDED = 1e-9


def size_in_words(text) -> F.Column:
    """Number of whitespace-separated words; 0 for a null."""
    spaces = r"[\x20\x09-\x0D]+"
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), spaces), "")).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """Target words of each source: source, source_size, n_docs, target.

    ``sizes`` has source and size of every document.  The sources, in code point
    order with null last, take ``weights`` in turn.  The windows here run over
    one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    # Filling the lowest relative limits first: a source is full if the level at its limit is within the total.
    by_limit = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    return (
        totals.withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("used", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("full", F.col("used") + F.col("level") * F.col("open") <= F.col("total"))
        .withColumn("left", F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything))
        .withColumn("sharing", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything))
        .select(
            "source",
            "source_size",
            "n_docs",
            F.when(F.col("full"), F.col("limit"))
            .otherwise(F.col("left") * F.col("weight") / F.col("sharing"))
            .alias("target"),
        )
    )


def balance(chance: np.ndarray, size: np.ndarray, random: np.random.Generator, spare: int = 0) -> np.ndarray:
    """Move ``chance`` towards 0 and 1, keeping its sum and its sum weighted by ``size``.

    Leaves out ``spare`` entries, spread over the array; of the others at most
    two stay between 0 and 1.
    """
    done = chance.copy()
    unsure = np.flatnonzero((chance > DECIDED) & (chance < 1 - DECIDED))
    left_out = np.linspace(0, len(unsure) - 1, min(spare, len(unsure))).astype(int)
    waiting = np.delete(unsure, left_out)[::-1].tolist()
    draws = random.random(2 * len(waiting) + 2)
    held: list[int] = []
    step = 0
    while True:
        while len(held) < 3 and waiting:
            held.append(waiting.pop())
        if len(held) < 2:
            return done
        sizes = [float(size[i]) for i in held]
        if len(held) == 3:
            move = [sizes[1] - sizes[2], sizes[2] - sizes[0], sizes[0] - sizes[1]]
            if not any(move):
                move = [1.0, -1.0, 0.0]
        elif sizes[0] == sizes[1]:
            move = [1.0, -1.0]
        else:
            return done
        up = min(((1 - done[i]) if m > 0 else done[i]) / abs(m) for i, m in zip(held, move) if m)
        down = min((done[i] if m > 0 else (1 - done[i])) / abs(m) for i, m in zip(held, move) if m)
        by = up if draws[step] * (up + down) < down else -down
        step += 1
        for i, m in zip(held, move):
            done[i] += by * m
            if done[i] < DECIDED or done[i] > 1 - DECIDED:
                done[i] = round(done[i])
        held = [i for i in held if 0 < done[i] < 1]


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the few open entries by the choice whose weighted sum is nearest to the expected one."""
    done = chance.copy()
    unsure = np.flatnonzero((chance > 0) & (chance < 1))
    choices = (np.arange(1 << len(unsure))[:, None] >> np.arange(len(unsure))[None, :]) & 1
    missed = np.abs(choices @ size[unsure] - chance[unsure] @ size[unsure])
    done[unsure] = choices[int(np.argmin(missed))]
    return done


def _decider(names: list[str], seed: int):
    """Function that balances one group, large documents first, and lands it if it is the only one of its source."""

    def decide(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["size", *names], ascending=False, kind="stable", ignore_index=True)
        size = frame["size"].to_numpy(float)
        last = frame["groups"].iloc[0] <= 1
        spare = LANDING if last else 0
        chance = balance(frame["chance"].to_numpy(float), size, np.random.default_rng(seed), spare)
        frame["chance"] = land(chance, size) if last else chance
        return frame

    return decide


def copies_to_take(rows: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """``rows`` (with source and size) plus source_size, target and copies: how often each is taken.

    Rows with equal values are told apart only by their order, which does not
    matter.  Reruns agree.  Empty documents are neither balanced nor taken.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole = F.floor(rate + DECIDED)
    plan = F.broadcast(targets) if targets.count() <= 100_000 else targets
    plan = plan.withColumnRenamed("source", "_source")
    open_rows = (
        rows.join(plan, F.col("source").eqNullSafe(F.col("_source")), "inner")
        .withColumn("whole", whole)
        .withColumn("chance", F.when(F.col("size") > 0, F.greatest(rate - whole, F.lit(0.0))).otherwise(0.0))
        .withColumn("groups", F.ceil(F.col("n_docs") / GROUP))
        .drop("n_docs", "_source")
    )
    names = rows.columns
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    groups = -(-most // GROUP)
    decided = None
    while True:
        group = F.pmod(F.xxhash64(*names, F.lit(groups)), F.col("groups"))
        moved = cut_lineage(
            open_rows.withColumn("group", group)
            .groupBy("source", "group")
            .applyInPandas(_decider(names, seed), open_rows.withColumn("group", group).schema)
            .drop("group")
        )
        settled = moved.where("chance in (0, 1)")
        decided = settled if decided is None else decided.unionByName(settled)
        if groups <= 1:
            break
        open_rows = moved.where("chance not in (0, 1)").withColumn("groups", F.ceil(F.col("groups") * 2 / GROUP))
        groups = -(-groups * 2 // GROUP)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("chance")).otherwise(0).cast("int")
    return decided.select(*names, "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as it is taken, with its ``copy`` number from 1.

    An existing column ``copy`` is replaced.  Rows are recognised by doc_id and
    text; equal rows share their copies.
    """
    names, used = [c for c in docs.columns if c != "copy"], ("doc_id", "text", "source")
    docs = set_aside(docs.select(*names), used)
    key = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key")]
    sizes = cut_lineage(docs.select("source", size_in_words(F.col("text")).alias("size"), *key))
    taken = copies_to_take(sizes, source_targets(sizes, weights, share))
    per_key = taken.groupBy("_id", "_key").agg(F.sum("copies").alias("_all"), F.count(F.lit(1)).alias("_rows"))
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
    single = per_key.where("_all > 0 and _rows = 1")
    repeated = per_key.where("_all > 0 and _rows > 1")
    nth = F.row_number().over(Window.partitionBy("doc_id", "_text_key").orderBy("_text_key"))
    several = keyed.join(repeated, same).withColumn("_nth", nth)
    share_of_row = F.floor((F.col("_all") + F.col("_rows") - F.col("_nth")) / F.col("_rows"))
    out = keyed.join(single, same).withColumn("_nth", F.lit(1)).unionByName(several)
    taken_rows = (
        out.withColumn("_take", share_of_row)
        .where("_take > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_take").cast("int"))))
    )
    return put_back(taken_rows, used, names, "copy")
