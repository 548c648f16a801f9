"""The metric range join against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from clickweave.llm import vector_join
from clickweave.llm.vector_join import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string, size int"


def brute_force(rows, cosine):
    def fits(v):
        return v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v)

    n = len(rows)
    links, group = [0] * n, list(range(n))
    for i, (_, v, label, *_) in enumerate(rows):
        for j, (_, w, other, *_) in enumerate(rows[:i]):
            if label is None or label != other or not fits(v) or not fits(w) or len(v) != len(w):
                continue
            x, y = np.float32(v).astype(float), np.float32(w).astype(float)
            if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                links[i] += 1
                links[j] += 1
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], k, least[g], r[0] == least[g]) for r, k, g in zip(rows, links, group, strict=True)), key=str)


@pytest.mark.parametrize("block_rows", [4096, 30])
def test_matches_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(block_rows)
    rows = []
    for i in range(160):
        near = rows and rng.random() < 0.6
        v = np.array(rows[rng.integers(len(rows))][1]) + rng.normal(0, 0.12, 6) if near else rng.normal(0, 1, 6)
        rows.append((i, [float(x) for x in v], int(rng.integers(2)), "x", 1))
    odd = [None, [], [0.0] * 6, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 1.0], [2.0, 2.0], [1e-38, 1e-38]]
    rows += [(500 + i, v, 1, "x", 1) for i, v in enumerate(odd)]
    rows += [rows[0], rows[0], (None, rows[0][1], rows[0][2], "x", 1), (900, rows[0][1], None, "x", 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force(rows, 0.93)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
