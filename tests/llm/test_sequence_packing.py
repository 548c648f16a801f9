"""Packing as an exact round trip: every token of every document lies in one place."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickweave.llm.sequence_packing import (
    WordTokens,
    default_tokenizer,
    non_negative_least_squares,
    pack_documents,
    plan_sequences,
)


def test_ids_of_every_letter_before_punctuation():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha() and not 0x3400 <= c <= 0xD7FF and c < 0x20000]
    texts = [f"Ta{c}. {c}" for c in letters] + ["TAKİ. x", "\u095d, \u095d"]
    raw = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, raw)])
    ids, first = WordTokens(default_tokenizer()).encode(np.frombuffer(b"".join(raw), np.uint8), offsets)
    found = [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, f, e in zip(texts, found, expected, strict=True) if f != e] == []


def test_round_trip(documents):
    rng = random.Random(1)
    texts = [None, "", " \n ", "Don't  stop\tNOW é́ ß İ\x1c\x85x <|endoftext|> 12345 日本語"]
    texts += [" ".join(rng.choice(["alpha", "Beta!", "42", "zyx"]) for _ in range(n)) for n in (1, 70, 900, 5000, 9000)]
    texts += [" ".join(["tail"] * rng.randrange(400)) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id")]
    packed = pack_documents(documents(rows), default_tokenizer()).collect()

    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packed:
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert (p.ids_crc32, p.doc_tokens) == (zlib.crc32(part), len(ids[p.doc_id]))
        pieces[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert set(pieces) == set(ids)
    for held, ends in [*((pieces[i], len(ids[i])) for i in ids), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(held):
            assert start == at
            at += length
        assert at == ends if ends else at <= 4096
    assert len(sequences) * 4096 - sum(map(len, ids.values())) < 3 * 4096


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(5)
    counts = {u: int(rng.integers(0, 1000)) for u in range(1, 33)}
    plan = plan_sequences(counts, 32, 3)
    used = defaultdict(int)
    for lengths, times in plan:
        assert sum(lengths) <= 32 and times > 0
        for u in lengths:
            used[u] += times
    assert dict(used) == {u: n for u, n in counts.items() if n}


def test_least_squares_against_known_solution():
    a = np.array([[1.0, 0, 1], [0, 1, 1], [1, 1, 0]])
    assert non_negative_least_squares(a, a @ [0.5, 0, 2]) == pytest.approx([0.5, 0, 2])
    assert non_negative_least_squares(np.eye(2), np.array([-1.0, 3])) == pytest.approx([0, 3])


def test_empty_table(documents):
    assert pack_documents(documents([]), default_tokenizer()).count() == 0
