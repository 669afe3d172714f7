"""Accounts of one person against a plain search through shared e-mails."""

from __future__ import annotations

from collections import Counter

import pytest

from storelens.plans.accounts import merge_duplicate_customers
from storelens.sources import schemas
from storelens.sources.tables import Store


def _people(rows):
    """Account -> set of accounts reached through shared e-mails."""
    person = {account: {account} for account, _ in rows}
    by_email = {}
    for account, email in rows:
        if email:
            by_email.setdefault(email.lower(), set()).add(account)
    for accounts in by_email.values():
        together = set().union(*(person[a] for a in accounts))
        for account in together:
            person[account] = together
    return person


def _check(store):
    person = _people([(r.customer_id, r.email) for r in store.customers.collect()])
    merged = merge_duplicate_customers(store)
    assert sorted(tuple(r) for r in merged.accounts.collect()) == sorted((a, min(p), len(p)) for a, p in person.items())
    want = Counter((o.order_id, min(person.get(o.customer_id, {o.customer_id})), o.order_date) for o in store.orders.collect())
    assert Counter((o.order_id, o.customer_id, o.order_date) for o in merged.orders.collect()) == want
    return merged


@pytest.mark.parametrize("name", ["store01", "store_odd"])
def test_sample_stores(request, name):
    _check(request.getfixturevalue(name))


def test_chains_hot_emails_and_missing_emails(spark, store01):
    """Made up: a chain of 120 accounts, an e-mail of 300 accounts in many spellings, accounts without e-mail."""
    rows = [(i, f"Link{k}@example.com") for i in range(1, 121) for k in (i, i + 1)]
    rows += [(1000 + i, "Family@Example.com" if i % 2 else "FAMILY@example.COM") for i in range(300)]
    rows += [(1000, "link60@EXAMPLE.com"), (2000, None), (2001, ""), (2002, ""), (2003, " a@b"), (2004, "a@b"), (2004, "a@b")]
    customers = spark.createDataFrame(
        [(i, None, e, None, None, None, None, None, None) for i, e in rows], schemas.CUSTOMERS
    )
    orders = spark.createDataFrame(
        [(n, c, None, None, None, None, None, None) for n, c in enumerate([1, 120, 1299, 2001, 7777, 7777])], schemas.ORDERS
    )
    merged = _check(Store(customers, store01.products, orders, store01.order_items))
    assert {r.customer_id for r in merged.orders.collect()} == {1, 2001, 7777}
    empty = merge_duplicate_customers(Store(customers.limit(0), store01.products, orders, store01.order_items))
    assert empty.accounts.count() == 0 and empty.orders.count() == 6
