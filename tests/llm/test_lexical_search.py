"""Ranked search against scores computed for every document and query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickweave.llm import lexical_search
from clickweave.llm.lexical_search import TermTree, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def ranked(docs, items, top=10):
    """All scores of all pairs, the plain way."""
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1))) for t, h in held.items()}
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n // total
            terms = TERM.findall((text or "").translate(LOWER))
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        best = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top]
        rows += [(item, k, i, -score) for k, (score, _, i) in enumerate(best, 1)]
    return sorted(rows, key=repr)


def made_up(rng, most):
    words = ["The", "the", "é", "É", "x1", "42", "日本", "don't", "a_b", *(f"w{int(rng.paretovariate(0.7))}" for _ in range(30))]
    return rng.choice([" ", "\n", "--"]).join(rng.choices(words, k=rng.randrange(most)))


@pytest.mark.parametrize("block_terms", [1 << 18, 60])
def test_equals_all_scores(spark, documents, block_terms, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", 4)
    rng = random.Random(5)
    docs = [(i, made_up(rng, 60)) for i in range(700)]
    docs += [*docs[:40], (None, docs[3][1]), (None, "the"), (800, None), (801, ""), (802, "!!"), (803, "w1 " * 50_000)]
    docs += [(1000 + i, "w1 w2 w3 copies") for i in range(300)]
    items = [(i, made_up(rng, 12)) for i in range(30)] + [(40, "w1 w2 copies"), (41, None), (42, "unheard"), (None, "the w2")]
    table = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, score string")
    found = best_documents(documents(docs).repartition(3), table, block_terms=block_terms).collect()
    assert sorted(map(tuple, found), key=repr) == ranked(docs, items)


def test_tree_skips_documents_that_cannot_win():
    rng = np.random.default_rng(1)
    count, terms = 5000, 200
    held = [np.unique(np.minimum(rng.zipf(1.3, 20) - 1, terms - 1)).astype(np.int32) for _ in range(count)]
    lists = pa.array(held, pa.list_(pa.int32()))
    times = pa.array([np.ones(len(h), np.int32) for h in held], pa.list_(pa.int32()))
    tree = TermTree(pa.array(range(count)), np.full(count, 100), lists, times, np.arange(terms))
    seen = []
    query = np.array([0, 3, 150, 170])
    tree.low, low = _Noting(tree.low, seen), tree.low
    best = tree.search(query, np.array([10, 50, 900, 950]), 10, np.zeros((3, 0), np.int64))
    assert best.shape == (3, 10)
    assert sum(tree.high[n] - low[n] for n in seen) < count / 2


class _Noting(list):
    """A list that notes which places are read."""

    def __init__(self, values, seen):
        super().__init__(values)
        self.seen = seen

    def __getitem__(self, place):
        self.seen.append(place)
        return super().__getitem__(place)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert best_documents(documents([]), items).count() == 0
    assert best_documents(documents([(1, "the")]), items.limit(0)).count() == 0
