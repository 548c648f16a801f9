"""Token counts of documents under a byte-level BPE tokenizer, without encoding the documents.

Such a tokenizer cuts a text into pre-tokens (a word with the blank before it,
a number, a run of signs) and merges bytes within each of them only. A
document's count is therefore a sum over its pre-tokens:

1. The distinct pre-tokens of the corpus are collected, and the tokenizer
   counts the pieces of each once.
2. Every document becomes pre-token frequencies, which are joined to those
   counts and summed. The commonest pre-tokens, a number with a fixed bound,
   are joined where the document is read; only the others are shuffled.

Pre-tokens are known by 64-bit hashes. No token ids are kept anywhere.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickweave.llm.text_arrays import byte_sums, string_hashes, text_slices
from clickweave.runtime import stage

COMMON_PIECES = 1 << 18
SLICE_BYTES = 1 << 22
_STEPS_PER_DOUBLING = 16
_BLANK, _LETTER, _NUMBER, _SIGN, _UNKNOWN = range(5)
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokens:
    """Cuts texts where a byte-level BPE tokenizer with the usual split pattern cuts them."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_file(path)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(b"|".join(re.escape(a.encode()) for a in sorted(added, key=len, reverse=True)) or b"(?!)")
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        """Blank, letter, number or sign, as the tokenizer itself sees each character."""
        kinds = self._kinds[codes]
        if (kinds == _UNKNOWN).any():
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str
            for code in np.unique(codes[kinds == _UNKNOWN]):
                c = chr(code)
                if len(pieces(f"a{c}")) == 1:
                    kind = _LETTER
                elif len(pieces(f"1{c}")) == 1:
                    kind = _NUMBER
                else:
                    kind = _SIGN if len(pieces(f"!{c}")) == 1 else _BLANK
                self._kinds[code] = kind
            kinds = self._kinds[codes]
        return kinds

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The first byte of every pre-token of the texts that ``offsets`` cut out of ``data``."""
        if not len(data):
            return np.zeros(0, np.int64)
        raw = data.tobytes()
        at = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        n = len(codes)
        edge = np.zeros(n + 3, bool)
        edge[np.searchsorted(at, offsets)] = True
        whole = [
            np.searchsorted(at, m.span())
            for m in self._added.finditer(raw)
            if np.searchsorted(offsets, m.start(), "right") == np.searchsorted(offsets, m.end() - 1, "right")
        ]
        for first, end in whole:
            edge[[first, end]] = True
        edge[n:] = True

        kinds = self._kinds_of(codes)
        start = edge[:n].copy()
        start[1:] |= kinds[1:] != kinds[:-1]
        # The last blank before a word stands apart from those before it, and a space belongs to the word.
        after = np.flatnonzero(~edge[1:n] & (kinds[:-1] == _BLANK) & (kinds[1:] != _BLANK)) + 1
        start[after - 1] = True
        start[after[codes[after - 1] == ord(" ")]] = False
        # An apostrophe that starts a pre-token takes one of the usual endings with it.
        quotes = np.flatnonzero(start & (codes == ord("'")))
        ahead = np.concatenate([codes, np.zeros(2, np.uint32)])
        for ending in _ENDINGS:
            held = quotes
            for i, c in enumerate(ending, 1):
                held = held[(ahead[held + i] == ord(c)) & ~edge[held + i]]
            start[held + 1] = False
            stop = held + len(ending) + 1
            start[stop[stop < n]] = True
        for first, end in whole:
            start[first + 1 : end] = False
        return at[start]


@cache
def _pre_tokens(path: str) -> PreTokens:
    """One per Python worker: characters seen once are known to later tasks."""
    return PreTokens(path)


def _hashes(cut: PreTokens, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place and hash of every pre-token, and each text's first one."""
    starts = cut.starts(data, offsets)
    ends = np.append(starts, len(data))
    return ends, string_hashes(byte_sums(data), ends[:-1], ends[1:]), np.searchsorted(starts, offsets)


def count_tokens(docs: DataFrame, tokenizer: str, *, common: int = COMMON_PIECES) -> DataFrame:
    """Columns doc_id, n_bytes (of UTF-8) and n_tokens, one row per row of ``docs``.

    ``tokenizer`` is the file of a byte-level BPE tokenizer, readable on every
    executor. Counts are those of its library without tokens added around the
    text; strings of special tokens within a text count as one token each. A
    null text counts as an empty one, with no tokens. doc_id may be null or
    repeated, and repeated rows are counted each. At most ``common``
    pre-tokens are sent to every executor. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = stage(_piece_counts(texts.select("text"), tokenizer), "piece-counts")
    known = docs.sparkSession.sparkContext.broadcast(_commonest(pieces, common))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, (common_keys, sizes) = _pre_tokens(tokenizer), known.value
        for batch in batches:
            for top, last, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                _, found, first = _hashes(cut, data, offsets)
                place = np.minimum(np.searchsorted(common_keys, found), len(common_keys) - 1)
                is_common = common_keys[place] == found
                upto = np.concatenate([[0], np.cumsum(np.where(is_common, sizes[place], 0))])
                row = np.repeat(np.arange(last - top), np.diff(first))[~is_common]
                rare = found[~is_common]
                order = np.lexsort([rare, row])
                row, rare = row[order], rare[order]
                new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (rare[1:] != rare[:-1])])[: len(row)])
                rows = batch.slice(top, last - top)
                who = pa.array(np.concatenate([np.arange(len(rows)), row[new]]))
                no_piece = np.arange(len(who)) < len(rows)
                text_hash = rows["text_hash"]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].take(who),
                        text_hash.take(who),
                        pa.array(~no_piece),
                        pa.array(np.concatenate([text_hash.to_numpy(), rare[new].view(np.int64)])),
                        pa.array(np.concatenate([np.diff(upto[first]), np.diff(new, append=len(row))])),
                        pa.array(np.concatenate([np.diff(offsets), np.zeros(len(new), np.int64)])),
                    ],
                    ["doc_id", "text_hash", "is_piece", "key", "amount", "n_bytes"],
                )

    # A document's own row carries its common pre-tokens, already summed, under a key that only spreads such rows.
    counted = texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        frequencies, "doc_id long, text_hash long, is_piece boolean, key long, amount long, n_bytes long"
    )
    joined = counted.join(pieces, F.col("is_piece") & (F.col("key") == F.col("piece")), "left")
    copies = F.count_if(~F.col("is_piece"))
    return (
        joined.groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.expr("sum(amount * if(is_piece, tokens, 1))").alias("all_tokens"),
            copies.alias("copies"),
        )
        .select(
            "doc_id",
            "n_bytes",
            F.expr("all_tokens div copies").alias("n_tokens"),
            F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
        )
        .drop("copy")
    )


def _piece_counts(texts: DataFrame, tokenizer: str) -> DataFrame:
    """(piece, tokens, times): every distinct pre-token of the corpus, counted once by the tokenizer."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = _pre_tokens(tokenizer)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                ends, found, _ = _hashes(cut, data, offsets)
                order = np.argsort(found, kind="stable")
                found = found[order]
                new = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[: len(found)])
                raw = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
                )
                texts = raw.take(pa.array(order[new])).cast(pa.binary()).cast(pa.string())
                times = pa.array(np.diff(new, append=len(found)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[new].view(np.int64)), texts, times], ["piece", "text", "times"]
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _pre_tokens(tokenizer).tokenizer.encode_batch_fast
        for batch in batches:
            tokens = [len(e) for e in encode(batch["text"].to_pylist(), add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays(
                [batch["piece"], pa.array(tokens, pa.int64()), batch["times"]], ["piece", "tokens", "times"]
            )

    seen = texts.mapInArrow(distinct, "piece long, text string, times long")
    once = seen.groupBy("piece").agg(F.first("text").alias("text"), F.sum("times").alias("times"))
    return once.mapInArrow(count, "piece long, tokens long, times long")


def _commonest(pieces: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and token counts of up to ``most`` pre-tokens, cut off at one frequency.

    The cut comes from a histogram of frequencies on a logarithmic scale, which has a few hundred bars at any size.
    """
    step = F.floor(F.log2("times") * _STEPS_PER_DOUBLING)
    bars = pieces.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    held = np.cumsum([b["count"] for b in bars])
    taken = int(np.searchsorted(held, most, "right"))
    if not taken:
        return np.zeros(1, np.uint64), np.zeros(1, np.int64)
    found = pieces.where(step >= bars[taken - 1]["step"]).select("piece", "tokens").toArrow()
    keys = found["piece"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["tokens"].to_numpy()[order]


def token_report(docs: DataFrame, tokenizer: str, *, limit: int = 1024) -> DataFrame:
    """``count_tokens`` with a mark for documents of more than ``limit`` tokens."""
    return count_tokens(docs, tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
