"""Runs of fixed-length byte windows that are named by the smallest hash inside them.

Every window of ``width`` bytes is led by the smallest hash among its
``gram``-byte strings. That depends on the window's bytes alone, so equal
windows have equal leaders wherever they lie. Neighbouring windows mostly
share a leader at one place; such a run is one row instead of many.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clickweave.llm.text_arrays import byte_sums, mix, string_hashes


class Runs(NamedTuple):
    """Windows starts[r] .. starts[r] + counts[r] - 1 have leader leaders[r]; names[r] stands for all bytes they cover."""

    starts: np.ndarray
    counts: np.ndarray
    leaders: np.ndarray
    names: np.ndarray
    sums: np.ndarray


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    have, least = 1, values
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def window_runs(data: np.ndarray, offsets: np.ndarray, width: int, gram: int) -> Runs:
    """Runs of the windows inside each of the texts that ``offsets`` cut out of ``data``."""
    n = len(data) - width + 1
    sums = byte_sums(data)
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.view(np.uint64), none.view(np.uint64), sums)
    at = np.arange(len(data) - gram + 1)
    grams = string_hashes(sums, at, at + gram)
    leader = sliding_min(grams, width - gram + 1)
    new = np.ones(n, bool)
    new[1:] = (leader[1:] != leader[:-1]) | (grams[: n - 1] == leader[:-1])
    inside = np.zeros(n + 1, bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if end - start >= width:
            new[start] = True
            inside[start : end - width + 1] = True
    starts = np.flatnonzero(new & inside[:n])
    stops = np.flatnonzero(inside[:n] & (np.append(new[1:], True) | ~inside[1:])) + 1
    return Runs(starts, stops - starts, leader[starts], mix(string_hashes(sums, starts, stops + width - 1), 9), sums)
