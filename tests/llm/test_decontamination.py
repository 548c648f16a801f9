"""Leaked benchmark items: whole, moved around, partial, and absent."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweave.llm.decontamination import find_leaks, greedy_tiles, without_leaks


def slow_tiles(item, doc, least):
    """Greedy string tiling by its definition: mark all longest matches, again and again."""
    free_i, free_d, covered = [True] * len(item), [True] * len(doc), 0
    while True:
        best = []
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and free_i[i + n] and free_d[d + n]:
                    n += 1
                best.append((-n, i, d))
        n, i, d = min(best, default=(0, 0, 0))
        if -n < least:
            return covered
        free_i[i : i - n] = free_d[d : d - n] = [False] * -n
        covered -= n


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=25), st.lists(st.integers(0, 3), max_size=40), st.integers(1, 4))
def test_tiles_cover_what_the_definition_covers(item, doc, least):
    tiles = greedy_tiles(np.array(item, np.uint64), np.array(doc, np.uint64), least)
    for t in tiles:
        assert t.length >= least
        assert item[t.item_start : t.item_start + t.length] == doc[t.doc_start : t.doc_start + t.length]
    assert sum(t.length for t in tiles) == slow_tiles(item, doc, least)
    used = [w for t in tiles for w in range(t.doc_start, t.doc_start + t.length)]
    assert len(used) == len(set(used))


def test_leaks_and_clean_documents(spark, documents):
    rng = random.Random(2)
    item = [f"q{i}" for i in range(40)]
    filler = [f"w{rng.randrange(500)}" for _ in range(300)]
    moved = item[20:40] + filler[:9] + item[:20]
    texts = {
        1: filler + item + filler,
        2: moved,
        3: filler + item[:20],
        4: filler,
        5: ["Tiny", "Item"] + filler,
        6: item[:10] + ["x"] + item[10:33],
    }
    rows = [*((i, " ".join(t)) for i, t in texts.items()), (7, None), (8, ""), (None, " ".join(item).upper())]
    docs = documents(rows)
    benchmark = spark.createDataFrame(
        [(10, " ".join(item)), (11, "tiny item"), (12, None), (13, " ")], "item_id long, text string"
    )
    for block_bytes in (8 << 20, 1):
        leaks = find_leaks(docs, benchmark, block_bytes=block_bytes).collect()
        assert {(r.doc_id, r.item_id) for r in leaks} == {(1, 10), (2, 10), (5, 11), (6, 10), (None, 10)}
    assert {r.doc_id: r.n_tiles for r in leaks}[2] == 2
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 7, 8]
    assert without_leaks(docs, benchmark.limit(0)).count() == len(rows)
    assert find_leaks(documents([]), benchmark).count() == 0


def test_items_that_repeat_a_phrase(spark, documents):
    phrase = "row of five same words "
    docs = documents([(1, "before " + phrase * 10 + "after"), (2, "before " + phrase + "after")])
    benchmark = spark.createDataFrame([(10, phrase * 10)], "item_id long, text string")
    assert [(r.doc_id, r.coverage) for r in find_leaks(docs, benchmark).collect()] == [(1, 1.0)]
    assert [r.doc_id for r in without_leaks(docs, benchmark).collect()] == [2]
