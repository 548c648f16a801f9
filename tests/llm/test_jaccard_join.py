"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.llm import jaccard_join
from clickweave.llm.jaccard_join import _blocks, _parts, _sets, near_duplicate_documents, one_of_each_group, tree_links
from clickweave.runtime import stage


def shingle_set(text, k):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, k, num, den):
    sets = [shingle_set(t, k) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and both * den >= num * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g) for g in set(group)}
    return sorted((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))


def edited_copies(seed, docs=60):
    """Texts made up for the test: random words, and copies with some words changed."""
    rng = random.Random(seed)
    texts = []
    for _ in range(docs):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split()
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                if words:
                    words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
        else:
            words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 4, 9, 30, 90, 200]))]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("k", "num", "den"), [(3, 90, 100), (5, 80, 100)])
def test_matches_all_pairs(documents, k, num, den):
    texts = [*edited_copies(k), "", "  \t ", "One two", "one  TWO", "one two", "É a b c", "é a b c"]
    rows = list(enumerate(texts))
    found = near_duplicate_documents(documents([*rows, (900, None)]), words=k, threshold=(num, den))
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect())
    assert got == [*brute_force(rows, k, num, den), (900, 0, 900)]


def test_texts_made_of_common_passages(documents):
    """Most shingles are common to many texts here, so sets need their order by count to tell them apart."""
    rng = random.Random(11)
    passages = [" ".join(f"p{p}w{i}" for i in range(30)) for p in range(12)]
    texts = []
    for n in range(80):
        own = " ".join(f"own{n}w{i}" for i in range(rng.choice([0, 3, 9, 20, 60])))
        texts.append(" ".join([*rng.sample(passages, rng.choice([1, 3, 4])), own]))
        if rng.random() < 0.5:
            texts.append(texts[rng.randrange(len(texts))] + f" end{n} " * rng.choice([0, 1, 7]))
    rows = list(enumerate(texts))
    found = near_duplicate_documents(documents(rows), words=5, threshold=(80, 100))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == brute_force(rows, 5, 80, 100)


def test_shingles_shared_by_chance_join_no_blocks(documents):
    """Texts made up of few words, so nearly every shingle is in several texts, yet no two texts are alike."""
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(200)) for _ in range(300)]
    near = texts[7].split()
    near[100] = "changed"
    docs = documents(list(enumerate([*texts, " ".join(near)]))).withColumn("text_hash", F.xxhash64("text"))
    blocks = _blocks(docs, _sets(docs, 3), 3, (90, 100)).groupBy("block").count().collect()
    assert [b["count"] for b in blocks] == [2]


@pytest.mark.parametrize("threshold", [(90, 100), (80, 100), (50, 100)])
def test_linked_sets_keep_a_part_in_common(threshold):
    num, den = threshold
    rng = np.random.default_rng(1)
    for size in [1, 2, 5, 9, 10, 11, 30, 31, 100] * 4:
        base = rng.integers(0, 1 << 54, size, np.uint64)
        most = size * (den - num) // num
        sets = [np.unique(base)]
        for gone in rng.integers(0, min(most, size - 1) + 1, 6):
            more = rng.integers(0, 1 << 54, rng.integers(0, most - gone + 1), np.uint64)
            sets.append(np.unique(np.concatenate([base[gone:], more])))
        part, row, kind, spare = _parts(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), threshold)
        kept = [set() for _ in sets]
        for r, k in set(zip(row.tolist(), kind.tolist(), strict=True)):
            own = (row == r) & (kind == k)
            commonest_first = sorted(part[own].tolist(), key=lambda p: (-np.count_nonzero(part == p), p))
            kept[r].update(commonest_first[spare[own][0] :])
        for i, a in enumerate(sets):
            for j in range(i):
                both = len(np.intersect1d(a, sets[j]))
                assert both * den < num * (len(a) + len(sets[j]) - both) or kept[i] & kept[j]


def test_repeated_rows_null_ids_and_no_rows(documents):
    text = " ".join(f"w{i}" for i in range(50))
    found = near_duplicate_documents(documents([(4, text), (4, text), (None, text), (None, None)]))
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found.collect()) == [
        ("4", "4"),
        ("4", "4"),
        ("None", "4"),
        ("None", "None"),
    ]
    assert near_duplicate_documents(documents([])).count() == 0
    rows = [(4, text), (4, text), (None, text), (5, text + " x"), (7, "other words"), (8, ""), (9, None)]
    kept = one_of_each_group(documents(rows))
    assert sorted(r.doc_id for r in kept.collect()) == [4, 7, 8, 9]
    assert kept.columns == documents([]).columns


def test_tree_walk_finds_every_link():
    rng = np.random.default_rng(3)
    base = [np.unique(rng.integers(0, 1 << 50, 120, np.uint64)) for _ in range(20)]
    sets = [np.sort(np.concatenate([b[i:], np.uint64(1 << 51) + np.arange(i, dtype=np.uint64)])) for b in base for i in range(0, 40, 3)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(a, sets[j]))
            if both * 100 >= 90 * (len(a) + len(sets[j]) - both):
                group = [group[j] if g == group[i] else g for g in group]
    x, y = tree_links(sets, (90, 100))
    assert len(x) == len(sets) - len(set(group))
    assert all(group[i] == group[j] for i, j in zip(x, y, strict=True))


def test_parts_of_one_set_alone_are_not_stored(documents, monkeypatch):
    # Words made up for the test; no two texts have any in common.
    stored = {}

    def counted(df, name):
        found = stage(df, name)
        stored[name] = stored.get(name, 0) + found.count()
        return found

    monkeypatch.setattr(jaccard_join, "stage", counted)
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(60))) for i in range(20)]
    found = jaccard_join.near_duplicate_documents(documents(rows))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i for i in range(20)}
    assert {name: n for name, n in stored.items() if n} == {"shingle-sets": 20}
