"""One name per city, whatever its spelling.

Spellings that differ in case and spaces share a form.  A form that is nearly equal to
a far more frequent one is taken for a typing error of it.

Comparing all forms with each other would take their number squared.  Instead, a form
that may have k errors is cut into k + 1 pieces: k errors leave one of them whole, at
most k places away from where it was.  Only forms that share such a piece are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.components import last_in_chain
from storelens.operators.ranking import cut_lineage
from storelens.sources.tables import Store

#: A typing error per so many characters is accepted, if the right form is so many times as frequent.
CHARACTERS_PER_ERROR = 4
TIMES_AS_FREQUENT = 10


@dataclass(frozen=True)
class CanonicalCities:
    """Outcome of :func:`canonical_cities`."""

    spellings: DataFrame  # spelling, rows, canonical_city
    store: Store  # customers and orders with the canonical cities


def canonical_cities(store: Store) -> CanonicalCities:
    """Map every spelling of home and shipping cities to one canonical city.

    A form is a misspelling of one with at least TIMES_AS_FREQUENT times its rows that
    is reached by inserting, deleting or replacing at most one character per
    CHARACTERS_PER_ERROR of that form.  The nearest such form counts, then the most
    frequent, then the smallest; if it is a misspelling itself, its own right form
    holds.  ``canonical_city`` is the most frequent spelling of the form arrived at.
    Null cities stay null and are no spelling.
    """
    places = store.customers.select("city").union(store.orders.select("shipping_city"))
    form = F.regexp_replace(F.trim(F.lower("spelling")), " +", " ")
    spellings = cut_lineage(
        places.where(F.col("city").isNotNull())
        .groupBy(F.col("city").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("form", form)
    )
    forms = spellings.groupBy("form").agg(
        F.sum("rows").alias("rows"),
        F.min(F.struct((-F.col("rows")).alias("order"), "spelling")).alias("usual"),
    )
    forms = cut_lineage(forms.select("form", "rows", F.col("usual.spelling").alias("usual"), F.length("form").alias("size")))
    right = last_in_chain(_misspellings(forms))
    named = forms.select(F.col("form").alias("last"), F.col("usual").alias("canonical_city"))
    mapped = cut_lineage(
        spellings.join(right.withColumnRenamed("node", "form"), "form", "left")
        .withColumn("last", F.coalesce("last", "form"))
        .join(named, "last")
        .select("spelling", "rows", "canonical_city")
    )

    def renamed(table: DataFrame, column: str) -> DataFrame:
        changed = mapped.where("spelling <> canonical_city").select(F.col("spelling").alias(column), "canonical_city")
        joined = table.join(changed, column, "left")
        return joined.withColumn(column, F.coalesce("canonical_city", column)).select(*table.columns)

    cleaned = store.with_tables(
        customers=renamed(store.customers, "city"), orders=renamed(store.orders, "shipping_city")
    )
    return CanonicalCities(mapped, cleaned)


def _misspellings(forms: DataFrame) -> DataFrame:
    """The right form next to each misspelt one: node, next."""
    errors = F.floor(F.col("size") / CHARACTERS_PER_ERROR).cast("int")
    start = F.floor(F.col("piece_no") * F.col("size") / (F.col("errors") + 1)).cast("int")
    end = F.floor((F.col("piece_no") + 1) * F.col("size") / (F.col("errors") + 1)).cast("int")
    length = (end - start).alias("length")

    rights = forms.where(F.col("rows") >= TIMES_AS_FREQUENT).withColumn("errors", errors).where(F.col("errors") > 0)
    pieces = rights.withColumn("piece_no", F.explode(F.sequence(F.lit(0), F.col("errors")))).select(
        F.col("form").alias("next"),
        F.col("rows").alias("next_rows"),
        "size",
        "errors",
        "piece_no",
        F.substring("form", start + 1, length).alias("piece"),
    )
    # the places where a form could hold each piece of a right form of a given size
    sizes = rights.select("size", "errors").distinct()
    wrong = forms.select(F.col("form").alias("node"), F.col("rows").alias("node_rows"), F.col("size").alias("own_size"))
    longer = F.col("own_size") - F.col("size")
    held = (
        wrong.join(sizes, F.abs(longer) <= F.col("errors"))
        .withColumn("piece_no", F.explode(F.sequence(F.lit(0), F.col("errors"))))
        .withColumn("moved", F.explode(F.sequence(-F.col("errors"), F.col("errors"))))
        .where(F.abs("moved") + F.abs(longer - F.col("moved")) <= F.col("errors"))
        .where((start + F.col("moved") >= 0) & (end + F.col("moved") <= F.col("own_size")))
        .select("node", "node_rows", "size", "piece_no", F.substring("node", start + F.col("moved") + 1, length).alias("piece"))
        .distinct()
    )
    changes = F.levenshtein("node", "next")
    return (
        held.join(pieces, ["size", "piece_no", "piece"])
        .where((F.col("next_rows") >= TIMES_AS_FREQUENT * F.col("node_rows")) & (changes <= F.col("errors")))
        .groupBy("node")
        .agg(F.min(F.struct(changes.alias("changes"), (-F.col("next_rows")).alias("order"), "next")).alias("best"))
        .select("node", F.col("best.next").alias("next"))
    )
