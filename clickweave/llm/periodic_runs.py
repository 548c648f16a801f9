"""Phrases that a text repeats back to back, as generators stuck in a loop leave them.

A run is a stretch of consecutive words with smallest period q: words q apart
are identical, no neighbouring word extends it, and it holds the period at
least four times and at least six words.

1. Every word of a run occurs four times or more within it. Words that are
   rarer than that in their text therefore lie in no run and split the text
   into segments; within a segment words can again be too rare, and so on,
   until no segment changes. Ordinary prose falls apart in a few passes.
2. Segments that survive are scanned lag by lag. A run of period q covers
   three places in a row of those that are multiples of q, so only these are
   looked at: about n log n places for n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.text_arrays import byte_sums, string_hashes, text_slices

LEAST_WORDS = 6
LEAST_PERIODS = 4
SLICE_BYTES = 1 << 22
_BLANKS = b" \t\n\v\f\r"
_IS_BLANK = np.isin(np.arange(256), list(_BLANKS))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Columns doc_id, runs and text, one row per row of ``docs``.

    ``runs`` lists (start, length, period) in words, from word 0, by start and
    then period. ``text`` is what stays when a run keeps its first period only:
    the remaining words, one blank between them. Words are what blanks, tabs
    and line ends set apart, told apart by case. Null, empty and blank texts
    have no runs and become empty. doc_id may be null or repeated; other
    columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, last, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                words, first = _words(data, offsets)
                start, length, period = find_runs(words, first)
                doc = np.searchsorted(first, start, "right") - 1
                borders = np.searchsorted(doc, np.arange(last - top + 1))
                texts = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                start -= first[doc]
                for i in np.unique(doc):
                    kept = np.ones(len(texts[i]), bool)
                    for r in range(borders[i], borders[i + 1]):
                        kept[start[r] + period[r] : start[r] + length[r]] = False
                    texts[i] = [texts[i][w] for w in np.flatnonzero(kept)]
                runs = pa.StructArray.from_arrays(
                    [pa.array(c, pa.int64()) for c in (start, length, period)], ["start", "length", "period"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(top, last - top),
                        pa.ListArray.from_arrays(pa.array(borders, pa.int32()), runs),
                        pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "runs", "text"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        scan, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    )


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and each text's first word."""
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _IS_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~blank[1:] & (blank[:-1] | edge))
    ends = np.flatnonzero(~blank[:-1] & (blank[1:] | edge))
    return string_hashes(byte_sums(data), starts, ends), np.searchsorted(starts, offsets)


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run, by start and period; ``first[d]`` to ``first[d + 1]`` is text d."""
    distinct, codes = np.unique(words, return_inverse=True)
    found = [
        (a + start, length, period)
        for a, b in _segments(codes, first)
        for start, length, period in _runs_of(codes[a:b], distinct)
    ]
    return tuple(np.array(sorted(found), np.int64).reshape(-1, 3).T)


def _segments(codes: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words in which every word occurs often enough to lie in a run."""
    stable = []
    at = np.arange(len(codes))
    segment = np.repeat(np.arange(len(first) - 1), np.diff(first))
    while len(at):
        # Words of a segment that occur too rarely in it.
        order = np.lexsort([codes[at], segment])
        c, s = codes[at][order], segment[order]
        new = np.flatnonzero(np.concatenate([[True], (c[1:] != c[:-1]) | (s[1:] != s[:-1])]))
        times = np.diff(new, append=len(c))
        rare = np.empty(len(at), bool)
        rare[order] = np.repeat(times < LEAST_PERIODS, times)

        split = np.bincount(segment, rare) > 0
        for a, b in _stretches(at[~split[segment]], segment[~split[segment]]):
            stable.append((int(a), int(b)))
        left = split[segment] & ~rare
        parts = _stretches(at[left], segment[left])
        parts = parts[parts[:, 1] - parts[:, 0] >= LEAST_WORDS]
        sizes = parts[:, 1] - parts[:, 0]
        segment = np.repeat(np.arange(len(parts)), sizes)
        at = np.arange(len(segment)) + np.repeat(parts[:, 0] - np.cumsum(sizes) + sizes, sizes)
    return stable


def _stretches(at: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """(first, last + 1) of the runs of consecutive numbers within one segment."""
    if not len(at):
        return np.zeros((0, 2), np.int64)
    cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(segment) != 0)) + 1
    return np.stack([at[np.append(0, cut)], at[np.append(cut - 1, len(at) - 1)] + 1], axis=1)


def _runs_of(codes: np.ndarray, distinct: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs within one segment, shortest period first."""
    n = len(codes)
    sums = byte_sums(codes, distinct | np.uint64(1))
    covered = np.zeros(n, np.int64)  # where the runs found so far that hold a word end
    found = []
    low = 1
    while low <= n // LEAST_PERIODS:
        lags = np.arange(low, min(2 * low, n // LEAST_PERIODS + 1))
        low *= 2
        places = n // lags - 2
        lag = np.repeat(lags, places)
        place = (np.arange(len(lag)) - np.repeat(np.cumsum(places) - places, places)) * lag
        alike = (codes[place] == codes[place + lag]) & (codes[place] == codes[place + 2 * lag])
        place, lag = place[alike], lag[alike]
        alike = string_hashes(sums, place, place + 2 * lag) == string_hashes(sums, place + lag, place + 3 * lag)
        place, lag = place[alike], lag[alike]
        for q in np.unique(lag):
            own = place[lag == q]
            # Inside a run of a shorter period, q is a multiple of that period.
            own = own[covered[own] < own + 3 * q]
            if not len(own):
                continue
            breaks = np.concatenate([[-1], np.flatnonzero(codes[q:] != codes[:-q]), [n - q]])
            after = np.unique(np.searchsorted(breaks, own))
            for start, end in zip(breaks[after - 1] + 1, breaks[after] + q, strict=True):
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
                    found.append((int(start), int(end - start), int(q)))
                    covered[start:end] = np.maximum(covered[start:end], end)
    return found


def run_report(docs: DataFrame) -> DataFrame:
    """Per document how many runs it has, the longest of them, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the shorter
    period; without runs its four columns are null. exponent_milli says how
    often the period fits, in thousandths, rounded down.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    return (
        collapse_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.start")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.period")).alias("period"),
            F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )
