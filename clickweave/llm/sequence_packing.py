"""Packing tokenised documents into training sequences of one length.

The corpus is reduced to a histogram of piece lengths. Combinations of at
most three pieces that fill a sequence exactly are its columns; non-negative
least squares says how often to use each. What rounding leaves is packed
greedily, longest piece first. Only the histogram, whose size is fixed, is
seen by the driver; the pieces find their places by rank.

Lengths are multiples of a grid, so that a sequence can be filled exactly: a
document is cut into full sequences, one piece on the grid, and a tail
shorter than the grid. Tails are laid end to end in sequences of their own.
"""

from __future__ import annotations

import os
import string
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from clickweave.llm.text_arrays import text_slices
from clickweave.runtime import stage

MOST_CACHED_WORDS = 1_000_000
SHARED_CALL = 200
SLICE_BYTES = 1 << 22
_BLANKS = bytes.maketrans(b"\t\n\r", b"   ")

PIECES = (
    "task int, doc_id long, start long, length long, ids_crc32 long, doc_tokens long, units int, place long"
)


class WordTokens:
    """Token ids of texts, for tokenizers that drop blanks and treat words apart."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self._tokenizer = Tokenizer.from_file(path)
        self._bar = self._tokenizer.encode("|", add_special_tokens=False).ids[0]
        self._forget()

    def _forget(self) -> None:
        self._words, self._stems = _Known(), _Known()

    def _learn(self, words: list[str]) -> None:
        new = [w for w in words if w not in self._words.number]
        halves = [half for w in new for half in _halves(w)]
        self._learn_stems([s for s in set(halves) if s not in self._stems.number])
        ids, first = self._stems.ids_of(halves)
        self._words.add(new, ids, np.diff(first[::2]))

    def _learn_stems(self, new: list[str]) -> None:
        # Words of letters share calls, with a bar after each; bars are tokens of their own, so they show the borders.
        plain = [s for s in new if s.isalpha()]
        rest = [s for s in new if not s.isalpha()]
        lines = [" | ".join(plain[i : i + SHARED_CALL]) + " |" for i in range(0, len(plain), SHARED_CALL)]
        found = self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)
        bars = np.flatnonzero(ids == self._bar)
        self._stems.add(plain, np.delete(ids, bars), np.diff(bars, prepend=-1) - 1)
        apart = [e.ids for e in self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        sizes = np.fromiter(map(len, apart), np.int64, len(apart))
        self._stems.add(rest, np.fromiter(chain.from_iterable(apart), np.uint32), sizes)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts that ``offsets`` cut out of the UTF-8 bytes ``data``, and each text's first one."""
        if len(self._words.number) > MOST_CACHED_WORDS:
            self._forget()
        spaced = pa.py_buffer(data.tobytes().translate(_BLANKS))
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), spaced)
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self._learn(distinct)
        ids, first = self._words.ids_of(distinct)
        n = words.indices.to_numpy()
        ids, first = _runs(ids, first[n], np.diff(first)[n])
        return ids, first[split.offsets.to_numpy()]


class _Known:
    """Token ids of strings seen before, in one array."""

    def __init__(self):
        self.number: dict[str, int] = {}
        self._first = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def add(self, strings: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.number.update(zip(strings, range(len(self.number), len(self.number) + len(strings)), strict=True))
        self._first = np.concatenate([self._first, self._first[-1] + np.cumsum(sizes)])
        self._ids = np.concatenate([self._ids, ids])

    def ids_of(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``strings`` one after another, and the place of each, with the end."""
        n = np.fromiter(map(self.number.__getitem__, strings), np.int64, len(strings))
        return _runs(self._ids, self._first[n], self._first[n + 1] - self._first[n])


def _halves(word: str) -> tuple[str, str]:
    """A word and the punctuation after it, which is tokens of its own after a letter; so "Word," is known after "word".

    Some letters end in a mark once they are normalised or lower-cased, and marks share tokens with punctuation.
    """
    stem = word.rstrip(string.punctuation)
    if not stem or not unicodedata.normalize("NFC", stem).lower()[-1].isalpha() or "|>" in word:
        return word, ""
    return stem.lower() if stem.isascii() else stem, word[len(stem) :]


def _runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` at ``starts`` one after another, and the place of each, with the end."""
    first = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(first[-1]) + np.repeat(starts - first[:-1], sizes)], first


@cache
def _word_tokens(path: str) -> WordTokens:
    """One per Python worker, so that later tasks know the words of earlier ones."""
    return WordTokens(path)


def pack_documents(
    docs: DataFrame, tokenizer: str, *, sequence: int = 4096, grid: int = 32, end_id: int = 2, parts: int = 3
) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence.

    ``tokenizer`` is the file of a word-level-separable tokenizer, readable on
    every executor. Every text gets ``end_id`` appended, so null and empty
    texts are that one token. doc_id may be null or repeated. ``sequence`` must
    be a multiple of ``grid``. Columns: doc_id, start, length, ids_crc32 (of
    little-endian unsigned 32-bit ids), doc_tokens, sequence_id, offset.
    """
    if sequence % grid:
        raise ValueError("sequence must be a multiple of grid")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, seen = _word_tokens(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for top, last, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                rows = []
                found, at = tokens.encode(data, offsets)
                for i, doc in enumerate(batch["doc_id"][top:last].to_pylist()):
                    ids = np.append(found[at[i] : at[i + 1]], np.uint32(end_id)).astype("<u4")
                    full, rest = divmod(len(ids), sequence)
                    start = 0
                    for length in [sequence] * full + [rest - rest % grid, rest % grid]:
                        if length:
                            units = 0 if length % grid else length // grid
                            crc = zlib.crc32(ids[start : start + length])
                            rows.append((task, doc, start, length, crc, len(ids), units, seen[units]))
                            seen[units] += 1 if units else length
                            start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names
                )

    names = [c.split()[0] for c in PIECES.split(", ")]
    kinds = [pa.int32(), *[pa.int64()] * 5, pa.int32(), pa.int64()]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stage(texts.mapInArrow(cut, PIECES), "token-pieces")

    used = F.when(F.col("units") == 0, F.col("length")).otherwise(1)
    sums = pieces.groupBy("units", "task").agg(F.sum(used).alias("used"))
    earlier = Window.partitionBy("units").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select("units", "task", F.coalesce(F.sum("used").over(earlier), F.lit(0)).alias("shift"))
    ranked = pieces.join(shifts, ["units", "task"]).withColumn("rank", F.col("place") + F.col("shift"))

    counts = {r["units"]: r["n"] for r in sums.groupBy("units").agg(F.sum("used").alias("n")).collect()}
    counts.pop(0, None)
    slots, sequences = _slots(plan_sequences(counts, sequence // grid, parts))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    whole = _placed(ranked.where("units > 0").select(*columns, "units", "rank"), slots, grid)
    # A tail that starts within this many tokens of the sequence's first place also ends within it.
    room = sequence - grid + 1
    tails = ranked.where("units = 0").withColumn("filled", F.floor(F.col("rank") / room))
    first = F.min("rank").over(Window.partitionBy("filled"))
    return whole.unionByName(
        tails.select(
            *columns,
            (F.col("filled") + sequences).alias("sequence_id"),
            (F.col("rank") - first).alias("offset"),
        )
    )


def _placed(pieces: DataFrame, slots: dict[int, np.ndarray], grid: int) -> DataFrame:
    """Gives a piece the slot that holds its rank among the pieces of its length."""
    schema = pieces.drop("units", "rank").schema.simpleString()[7:-1].replace(":", " ")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, rank = batch["units"].to_numpy(), batch["rank"].to_numpy()
            where = np.zeros((2, len(batch)), np.int64)
            for u in np.unique(units):
                own = units == u
                first, sequence, offset = slots[int(u)]
                slot = np.searchsorted(first, rank[own], "right") - 1
                where[:, own] = sequence[slot] + rank[own] - first[slot], offset[slot] * grid
            kept = batch.drop_columns(["units", "rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(where[0]), pa.array(where[1])],
                [*kept.schema.names, "sequence_id", "offset"],
            )

    return pieces.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> tuple[dict[int, np.ndarray], int]:
    """For each length its slots (first rank, first sequence, offset), and the number of sequences."""
    slots: dict[int, list] = {}
    taken: Counter = Counter()
    sequences = 0
    for lengths, times in plan:
        offset = 0
        for u in lengths:
            slots.setdefault(u, []).append((taken[u], sequences, offset))
            taken[u] += times
            offset += u
        sequences += times
    return {u: np.array(s, np.int64).T for u, s in slots.items()}, sequences


def plan_sequences(counts: dict[int, int], size: int, parts: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths of at most ``size`` in all, with repeats, that use every counted piece once."""
    left = Counter({u: n for u, n in counts.items() if n > 0})
    combinations = [
        (*c, size - sum(c))
        for k in range(parts)
        for c in combinations_with_replacement(sorted(left), k)
        if size - sum(c) in left and size - sum(c) >= max(c, default=0)
    ]
    plan = []
    if combinations:
        row = {u: i for i, u in enumerate(sorted(left))}
        matrix = np.zeros((len(row), len(combinations)))
        for j, c in enumerate(combinations):
            for u in c:
                matrix[row[u], j] += 1
        total = sum(left.values())
        share = non_negative_least_squares(matrix, np.array([left[u] / total for u in sorted(left)]))
        for j in np.argsort(-share):
            need = Counter(combinations[j])
            times = min(round(share[j] * total), *(left[u] // n for u, n in need.items()))
            if times > 0:
                plan.append((combinations[j], times))
                left.subtract({u: n * times for u, n in need.items()})
    return plan + _greedy(+left, size)


def _greedy(left: Counter, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Fills sequences with the longest pieces that fit, as often as the counts allow."""
    plan = []
    while left:
        lengths, room = [], size
        for u in sorted(left, reverse=True):
            fit = min(left[u], room // u)
            lengths += [u] * fit
            room -= u * fit
        need = Counter(lengths)
        times = min(left[u] // n for u, n in need.items())
        plan.append((tuple(lengths), times))
        left = left - Counter({u: n * times for u, n in need.items()})
    return plan


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-10) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by active sets (Lawson and Hanson)."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[free] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        free[best] = True
        while True:
            solved = np.zeros_like(x)
            solved[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (solved <= tolerance)
            if not low.any():
                break
            steps = x[low] / np.maximum(x[low] - solved[low], tolerance)
            x = x + min(1.0, float(steps.min())) * (solved - x)
            free &= x > tolerance
            x[~free] = 0
        x = solved
    return x


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
