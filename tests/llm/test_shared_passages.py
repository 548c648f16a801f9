"""Compact windows against their definition, and planted passages."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweave.llm.passage_alignment import similar_stretches
from clickweave.llm.shared_passages import shared_passages, tree_windows


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(1, 6), max_size=14), min_size=1, max_size=4), st.integers(1, 5))
def test_windows_follow_the_definition(texts, width):
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    values = np.array([v for t in texts for v in t], np.uint64)
    expected = []
    for at, text in zip(first, texts, strict=False):
        for c, v in enumerate(text):
            left = right = c
            while left > 0 and text[left - 1] > v:
                left -= 1
            while right + 1 < len(text) and text[right + 1] >= v:
                right += 1
            if right - left + 1 >= width:
                expected.append((at + c, at + left, at + right))
    assert list(zip(*map(np.ndarray.tolist, tree_windows(values, first, width)), strict=True)) == expected


def test_planted_passages(documents):
    # Random words made up for the test; documents 1, 2 and 5 share a passage, 3 has it with two words changed.
    rng = random.Random(8)

    def prose(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    passage, long = prose(52), prose(150)
    changed = long[:70] + ["x", "y"] + long[72:]
    texts = {
        1: prose(200) + passage + prose(90),
        2: passage,
        3: prose(30) + long + prose(20),
        4: changed + prose(80),
        5: prose(500) + passage,
        6: prose(100) + passage[:30],
        7: prose(49),
        8: prose(300),
    }
    rows = [(i, " ".join(t)) for i, t in texts.items()]
    rows += [(17, rows[6][1]), (18, rows[7][1]), (19, rows[1][1].upper()), (20, None), (21, ""), (None, rows[1][1])]
    found = {r.doc_id: r for r in shared_passages(documents(rows)).collect()}
    assert len(found) == len(rows)
    groups = {i: r.component_id for i, r in found.items()}
    assert groups == {
        1: 1, 2: 1, 5: 1, 19: 1, None: 1, 3: 3, 4: 3, 6: 6, 7: 7, 8: 8, 17: 17, 18: 8, 20: 20, 21: 21
    }
    assert found[1].passages == "200:252"
    assert shared_passages(documents([])).count() == 0


def test_passages_with_a_changed_or_added_word(documents):
    # Random words made up for the test.
    rng = random.Random(3)

    def prose(n):
        return [f"w{rng.randrange(50000)}" for _ in range(n)]

    rows, expected = [], {}
    for i in range(0, 120, 4):
        one, two = prose(85), prose(90)
        changed, added = one[:40] + ["x"] + one[41:], two[:45] + ["y"] + two[45:]
        for at, passage in enumerate((one, changed, two, added)):
            rows.append((i + at, " ".join(prose(60) + passage + prose(60))))
            expected[i + at] = i + at - at % 2, f"60:{60 + len(passage)}"
    found = {r.doc_id: (r.component_id, r.passages) for r in shared_passages(documents(rows)).collect()}
    assert sum(found[i] == expected[i] for i in expected) >= 0.95 * len(expected)


def test_common_passages_do_not_hide_longer_ones(documents):
    # Random words made up for the test.
    rng = random.Random(5)

    def prose(n):
        return [f"w{rng.randrange(50000)}" for _ in range(n)]

    common, rows = prose(40), []
    for i in range(0, 120, 2):
        passage = prose(10) + common + prose(10)
        rows += [(i + at, " ".join(prose(60) + passage + prose(60))) for at in (0, 1)]
    found = {r.doc_id: r.component_id for r in shared_passages(documents(rows)).collect()}
    assert found == {i: i - i % 2 for i in range(120)}


def test_all_texts_around_a_common_passage_are_compared(documents):
    # Random words made up for the test.
    rng = random.Random(5)

    def prose(n):
        return [f"w{rng.randrange(50000)}" for _ in range(n)]

    common, rows = prose(44), []
    for i in range(0, 120, 2):
        passage = prose(3) + common + prose(3)
        rows += [(i + at, " ".join(prose(60) + passage + prose(60))) for at in (0, 1)]
    found = {r.doc_id: (r.component_id, r.passages) for r in shared_passages(documents(rows), functions=1).collect()}
    assert found == {i: (i - i % 2, "60:110") for i in range(120)}


def test_stretches_reach_the_threshold_as_a_whole():
    one = np.arange(81, dtype=np.uint32)
    other = np.where((one >= 36) & (one < 41), one + 1000, one)
    assert similar_stretches(one, other, 46, 0.8) == [(0, 81, 0, 81)]
    added = np.concatenate([one[:41], np.arange(2000, 2005, dtype=np.uint32), one[45:]])
    assert similar_stretches(one, added, 46, 0.8) == [(0, 81, 0, 82)]
    moved = np.concatenate([np.arange(60, 120), np.arange(60)]).astype(np.uint32)
    assert sorted(similar_stretches(np.arange(120, dtype=np.uint32), moved, 46, 0.8)) == [(0, 60, 60, 120), (60, 120, 0, 60)]
    assert similar_stretches(one[:40], one, 46, 0.8) == []
    assert similar_stretches(one, one[:41], 46, 0.8) == [(0, 41, 0, 41)]
