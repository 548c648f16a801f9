"""Periodic runs against a search over every period of every text."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from clickweave.llm.periodic_runs import collapse_runs, find_runs, run_report


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing all words at all lags."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(6, 4 * q):
                found.setdefault((i, end + q), q)
            i = end + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def made_up(rng: random.Random) -> list[str]:
    """Words with loops in them, some within others and some cut short."""
    words: list[str] = []
    for _ in range(rng.randrange(6)):
        words += rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randrange(12))
        loop = words[-rng.randint(1, 9) :] or ["x"]
        words += (loop * rng.randint(1, 9))[: rng.randint(1, 60)]
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(3)
    texts = [made_up(rng) for _ in range(3000)] + [["a"] * 500, list("ab") * 300, [], ["a"] * 5, ["a"] * 6]
    codes = np.array([ord(w) for t in texts for w in t], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    first = np.cumsum([0, *map(len, texts)])
    start, length, period = find_runs(codes, first)
    doc = np.searchsorted(first, start, "right") - 1
    found = [[] for _ in texts]
    for d, s, n, q in zip(doc, start, length, period, strict=True):
        found[d].append((int(s - first[d]), int(n), int(q)))
    assert found == [all_runs(t) for t in texts]


def test_texts_and_digests(documents):
    rng = random.Random(4)
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(made_up(rng))) for i in range(300)]
    rows += [(None, "x " * 9), (7, None), (7, ""), (7, " \n"), rows[0], (8, "Été été " * 4), (9, "one\x0btwo\x0c" * 5)]
    rows += [(10, "lone " * 200_000)]
    docs = documents(rows)
    expected = []
    for i, text in rows:
        words = (text or "").encode().split()
        runs = all_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        gone = {w for s, n, q in runs for w in range(s + q, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        s, n, q = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        digests = [hashlib.sha256(x).hexdigest() for x in (lines.encode(), kept)]
        expected.append((i, len(runs), s, n, q, 1000 * n // q if q else None, *digests))
    assert sorted(map(tuple, run_report(docs).collect()), key=repr) == sorted(expected, key=repr)
    assert {r.text for r in collapse_runs(docs).where("doc_id = 9").collect()} >= {"one two"}


def test_empty_table(documents):
    assert run_report(documents([])).count() == 0
