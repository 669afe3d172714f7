"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from storelens.operators import components


def _groups(links):
    group = {}
    for a, b in links:
        if a == b:
            continue
        joined = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(joined, joined))
    return {frozenset(g) for g in group.values()}


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_components_of_stars_chains_and_random_links(spark, kind):
    rng = random.Random(1)
    links = [(-5, i) for i in range(100, 140)] + [(i, i + 1) for i in range(200, 230)] + [(3, 3), (1, 2), (2, 1), (1, 2)]
    links += [(rng.randint(1000, 1100), rng.randint(1000, 1100)) for _ in range(60)]
    if kind == "string":
        links = [(f"n{a}", f"n{b}") for a, b in links]
    found = components.connected_components(spark.createDataFrame(links, f"a {kind}, b {kind}").repartition(5)).collect()
    members = {}
    for r in found:
        members.setdefault(r.root, set()).add(r.node)
    assert len(found) == sum(map(len, members.values()))
    assert all(root in nodes for root, nodes in members.items())
    assert {frozenset(nodes) for nodes in members.values()} == _groups(links)


def test_links_joined_up_in_parts_join_the_same_nodes(monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 50)
    rng = random.Random(2)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(230)]
    links = [(a, b) for a, b in links if a != b]
    batches = pa.table(dict(zip("ab", map(list, zip(*links))))).to_batches(max_chunksize=20)
    stars = [(r["a"], r["b"]) for batch in components._join_up(batches) for r in batch.to_pylist()]
    assert len(stars) <= len(links) and _groups(stars) == _groups(links)


def test_no_links_no_components(spark):
    assert components.connected_components(spark.createDataFrame([(1, 1)], "a bigint, b bigint")).isEmpty()
