"""Targets are met by small sources too, whatever the size of the sources beside them."""

from __future__ import annotations

import random

import pytest

from storelens.llm import mixing


@pytest.mark.parametrize("large", [2000, 9000])
def test_small_source_beside_a_large_one(spark, large):
    rng = random.Random(5)
    rows = [(i, "large" if i < large else "small", rng.randint(20, 900)) for i in range(large + 30)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint").repartition(4)
    taken = mixing.copies_to_take(sizes, mixing.source_targets(sizes, weights=(300, 1), share=1.2)).collect()
    assert sorted(r.doc_id for r in taken) == [r[0] for r in rows]
    for source in ("large", "small"):
        words = sum(r.size * r.copies for r in taken if r.source == source)
        target = next(r.target for r in taken if r.source == source)
        assert abs(words - target) <= 0.001 * target + 1
    assert all(0 <= r.copies <= 2 for r in taken)
