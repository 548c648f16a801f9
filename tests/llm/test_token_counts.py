"""Token counts against the tokenizer itself, run over whole texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickweave.llm.token_counts import PreTokens, count_tokens, default_tokenizer, token_report

# Made up for the test: signs, blanks and letters that pre-tokens meet at.
WORDS = ["the", "The", "don't", "'s", "'re", "''s", "'ll", "'", "I'D", "日本語", "e\u0301", "é", "ñandú", "ſ", "ǅ", "ª", "_"]
BLANKS = [" ", "  ", "\n", "\t", "\r\n", " \n ", "\xa0", "\u3000", "\u200b", "\x85", "\x1c", "\x00"]
SIGNS = ["42", "½", "٣", "ⅷ", "!", "...", "-", "\U0001f600", "<|endoftext|>", "<|endof", "text|>"]
PARTS = WORDS + BLANKS + SIGNS


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def made_up(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(count)]


def test_cuts_where_the_tokenizer_cuts(tokenizer):
    texts = made_up(5000, 1)
    raw = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, raw)])
    data = np.frombuffer(b"".join(raw), np.uint8)
    starts = set(PreTokens(default_tokenizer()).starts(data, offsets).tolist())
    for text, first, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        cuts = [i for i in range(first, end) if i in starts]
        pieces = [data[a:b].tobytes().decode() for a, b in zip(cuts, [*cuts[1:], end][: len(cuts)], strict=True)]
        if "<|endoftext|>" not in text:
            whole = [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            assert pieces == whole
        assert sum(len(tokenizer.encode(p, add_special_tokens=False)) for p in pieces) == len(
            tokenizer.encode(text, add_special_tokens=False)
        )


@pytest.mark.parametrize("common", [1 << 18, 20, 0])
def test_counts_equal_the_tokenizer(documents, tokenizer, common):
    rows = list(enumerate([None, "", *made_up(600, 2), "word " * 50_000, "x" * 30_000]))
    rows += [(None, "no id"), (None, "no id"), (3, "same id, other text"), rows[5], rows[5]]
    found = count_tokens(documents(rows), default_tokenizer(), common=common).collect()
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_limit_and_empty_table(documents):
    found = token_report(documents([(1, "a b"), (2, "a b c")]), default_tokenizer(), limit=2).collect()
    assert {r.doc_id: r.over_limit for r in found} == {1: False, 2: True}
    assert token_report(documents([]), default_tokenizer()).count() == 0
