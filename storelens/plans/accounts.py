"""Accounts that belong to one person.

Unique keys keep one account per e-mail and drop the others with their orders.  Here
nothing is lost: accounts that share an e-mail, directly or through further accounts,
are recognised as one person, and all their orders move to one account.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.components import connected_components
from storelens.operators.ranking import cut_lineage
from storelens.sources.tables import Store


@dataclass(frozen=True)
class MergedAccounts:
    """Outcome of :func:`merge_duplicate_customers`."""

    accounts: DataFrame  # customer_id, person_id, accounts
    orders: DataFrame  # all orders, under the account that stands for the buyer


def merge_duplicate_customers(store: Store) -> MergedAccounts:
    """Find the person behind every account and move all orders to one account per person.

    Accounts are linked when rows of theirs have the same e-mail, ignoring case;
    null and empty e-mails link nobody.  ``person_id`` is the smallest customer_id
    of all accounts reached through links, ``accounts`` their number.  Orders of
    unknown customers stay as they are, and so do repeated orders.

    Each account is linked to the smallest one with its e-mail instead of to every
    other, so an e-mail that very many accounts share costs one link per account.
    """
    rows = store.customers.where(F.col("customer_id").isNotNull())
    node = F.concat_ws(":", F.hex(F.xxhash64("customer_id")), "customer_id")  # ids in random order
    used = (
        rows.where(F.col("email") != "")
        .select(F.lower("email").alias("email"), node.alias("a"))
        .distinct()
    )
    # Checkpointed, the sums are plain sides of their joins, in which Spark can split what many accounts share.
    hubs = cut_lineage(used.groupBy("email").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    linked = connected_components(used.join(hubs, "email").select("a", "b"))
    account = F.split_part("node", F.lit(":"), F.lit(2)).cast(rows.schema["customer_id"].dataType)
    linked = linked.select("root", account.alias("customer_id"))
    people = cut_lineage(
        linked.groupBy("root").agg(F.min("customer_id").alias("person_id"), F.count(F.lit(1)).alias("accounts"))
    )
    merged = cut_lineage(linked.join(people, "root").select("customer_id", "person_id", "accounts"))
    accounts = (
        rows.select("customer_id")
        .distinct()
        .join(merged, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("person_id", "customer_id").alias("person_id"),
            F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts"),
        )
    )
    moved = merged.where(F.col("person_id") != F.col("customer_id")).select("customer_id", "person_id")
    orders = (
        store.orders.join(moved, "customer_id", "left")
        .withColumn("customer_id", F.coalesce("person_id", "customer_id"))
        .select(*store.orders.columns)
    )
    return MergedAccounts(accounts, orders)
