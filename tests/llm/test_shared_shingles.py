"""Rows of shared shingles are found whatever the batches they come in."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from storelens.llm.shingle_join import _may_meet_first, _shared


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1000])
@pytest.mark.parametrize("seed", range(5))
def test_shared_shingles_do_not_depend_on_batches(size, seed):
    drawn = np.random.default_rng(seed).integers(0, [60, 4], (80, 2))
    rows = sorted(map(tuple, drawn.tolist()))
    table = pa.table({"shingle": [r[0] for r in rows], "node": [r[1] for r in rows]})
    found = [(s, n) for b in _shared(table.to_batches(size)) for s, n in zip(*(c.to_pylist() for c in b.columns))]
    several = {s for s, _ in rows if len({n for t, n in rows if t == s}) > 1}
    assert found == [r for r in sorted(set(rows)) if r[0] in several or r in (rows[0], rows[-1])]


def test_no_rows():
    assert sum(b.num_rows for b in _shared(iter([]))) == 0


def test_sets_that_share_only_late_shingles_are_not_paired(spark):
    """Of all pairs of small sets, a similar one always passes at its first shared shingle; a late one never does."""
    sets = [tuple(i for i in range(12) if bits >> i & 1) for bits in range(1, 1 << 12, 7)]
    rows, similar = [], []
    for a in sets[::9]:
        for b in sets:
            common = sorted(set(a) & set(b))
            if common:
                rows.append((len(rows), len(a), a.index(common[0]), len(b), b.index(common[0])))
                similar.append(100 * len(common) >= 80 * len(set(a) | set(b)))
    rows.append((len(rows), 300, 40, 300, 5))  # 260 shingles are left, 267 are needed
    pairs = spark.createDataFrame(rows, "id int, n int, i int, m int, j int")
    passed = {r.id for r in pairs.where(_may_meet_first("n", "i", "m", "j")).collect()}
    assert any(similar) and {i for i, s in enumerate(similar) if s} <= passed
    assert len(rows) - 1 not in passed and len(passed) < len(rows) / 2
