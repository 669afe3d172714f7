"""City spellings against comparing every form with every other, typing errors made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from storelens.plans.cities import canonical_cities
from storelens.sources import schemas


def _changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _expected(counts):
    form = {s: re.sub(" +", " ", s.lower().strip(" ")) for s in counts}
    rows = Counter()
    for s, n in counts.items():
        rows[form[s]] += n
    right = {}
    for f in rows:
        near = [(_changes(f, g), -rows[g], g) for g in rows if rows[g] >= 10 * rows[f] and abs(len(f) - len(g)) <= len(g) // 4]
        near = [n for n in near if n[0] <= len(n[2]) // 4]
        if near:
            right[f] = min(near)[2]

    def last(f):
        return last(right[f]) if f in right else f

    usual = {f: min((-n, s) for s, n in counts.items() if form[s] == f)[1] for f in rows}
    return {(s, n, usual[last(form[s])]) for s, n in counts.items()}


def _counts(store):
    cities = [r.city for r in store.customers.collect()] + [r.shipping_city for r in store.orders.collect()]
    return Counter(c for c in cities if c is not None)


@pytest.mark.parametrize("name", ["store01", "store_odd"])
def test_sample_stores(request, name):
    store = request.getfixturevalue(name)
    assert {tuple(r) for r in canonical_cities(store).spellings.collect()} == _expected(_counts(store))


def test_typing_errors(spark, store01):
    rng = random.Random(8)
    names = ["Nilapur", "Suryanagar", "Ulm", "Bad Homburg", "São Paulo", "Llanfairpwllgwyngyll", "Nilgapur", "", " ", "long name " * 12]
    cities = [None, None]
    for name in names:
        cities += [name] * (1 if len(name) > 99 else 200)
        for _ in range(25):
            text = list(name)
            for _ in range(rng.randint(1, 1 + len(name) // 4 if len(name) < 99 else 1)):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "n", " ", "É"])
            cities += ["".join(text)] * rng.choice([1, 1, 2, 20, 21])
    cities += [c and c.upper() for c in cities[:300]] + ["nilapur "] * 3
    customers = spark.createDataFrame([(n, None, None, None, c, *[None] * 4) for n, c in enumerate(cities)], schemas.CUSTOMERS)
    store = store01.with_tables(customers=customers, orders=store01.orders.limit(0))
    found = canonical_cities(store)
    rows = {tuple(r) for r in found.spellings.collect()}
    assert rows == _expected(_counts(store))
    names = {s: c for s, _, c in rows}
    assert {r.customer_id: r.city for r in found.store.customers.collect()} == {n: names.get(c) for n, c in enumerate(cities)}
    assert canonical_cities(store.with_tables(customers=customers.limit(0))).spellings.count() == 0
