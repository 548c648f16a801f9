"""Repeat removal against a table of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from clickweave.llm import repeated_bytes
from clickweave.llm.repeated_bytes import repeat_removal_report, without_repeats


def brute_force(texts, width):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    results = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if seen[d[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        results.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return results


def texts_with_passages(seed):
    """Random texts made up for the test, with shared passages, copies, edits and repetition inside a text."""
    rng = random.Random(seed)

    def letters(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))

    passages = [letters(rng.randrange(30, 120)) for _ in range(5)]
    texts = []
    for _ in range(70):
        text = letters(rng.randrange(150))
        for _ in range(rng.randrange(3)):
            text += rng.choice(passages) + letters(rng.randrange(60))
        texts.append(text)
    texts += [texts[3], texts[3], texts[4][:60] + "x" + texts[4][60:], "ab" * 90, "a" * 77, "a" * 39, "", None]
    return texts


@pytest.mark.parametrize("bucket_rows", [10_000, 3])
def test_matches_table_of_all_windows(spark, documents, monkeypatch, bucket_rows):
    monkeypatch.setattr(repeated_bytes, "BUCKET_ROWS", bucket_rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", bucket_rows)
    texts = texts_with_passages(bucket_rows)
    rows = without_repeats(documents(list(enumerate(texts))), width=40, gram=8).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in rows}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 40)


def test_report(documents):
    text = "".join(map(str, range(200)))
    rows = repeat_removal_report(documents([(1, text), (1, text), (None, text[:100] + "x"), (3, None)])).collect()
    whole, empty = hashlib.sha256((text[:100] + "x").encode()).hexdigest(), hashlib.sha256(b"").hexdigest()
    assert sorted(map(str, rows)) == sorted(
        f"Row(doc_id={i}, n_bytes={n}, n_removed={r}, n_spans={s}, kept_sha256='{h}')"
        for i, n, r, s, h in [(1, 490, 490, 1, empty), (1, 490, 490, 1, empty), (None, 101, 0, 0, whole), (3, 0, 0, 0, empty)]
    )
    assert repeat_removal_report(documents([])).count() == 0
