"""Words and shingles of many texts at once, as numpy arrays.

A batch of texts is one UTF-8 buffer with offsets, as Arrow holds it. Words
are runs of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return; A-Z count as a-z. Every word gets a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 256, np.uint64) | np.uint64(1)
_BYTES = _CODES.copy()
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1), modulo 2 ** 64."""
    if len(_powers.get(base, ())) < size:
        steps = np.full(max(size, SLICE_BYTES * 2), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:size]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values; seeds give independent functions."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + _BASE) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, offsets) for runs of rows of about ``limit`` bytes.

    Nulls are empty texts. A text longer than the limit makes a run of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def byte_sums(data: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
    """Running sums from which ``string_hashes`` takes the hash of any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTES if codes is None else codes)[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def string_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end; equal strings have equal hashes."""
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(sums))[starts])


class Words(NamedTuple):
    """``first[d]`` to ``first[d + 1]`` are the words of text d."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray


def prefixes_of(words: Words, size: int) -> np.ndarray:
    """Hashes of the first ``size`` bytes of every word, or of the whole word if it is shorter."""
    return string_hashes(words.sums, words.starts, np.minimum(words.starts + size, words.ends))


def grams_of(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` values, in order; runs may span texts."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    rolled = np.zeros(n, np.uint64)
    for i in range(k):
        rolled = rolled * np.uint64(0xA24BAED4963EE407) + hashes[i : i + n]
    return mix(rolled, k)


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts that ``offsets`` cut out of ``data``."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64), np.zeros(1, np.uint64))
    space = _SPACE[data]
    after = np.empty(n + 1, bool)
    after[0] = after[n] = True
    after[1:n] = space[:-1]
    after[offsets] = True
    starts = np.flatnonzero(after[:n] & ~space)
    after[:n] = space
    after[offsets] = True
    ends = np.flatnonzero(after[1:] & ~space) + 1
    sums = byte_sums(data, _CODES)
    return Words(string_hashes(sums, starts, ends), starts, ends, np.searchsorted(starts, offsets), sums)


def shingles_of(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k-word shingles in text order, and each text's first one.

    A text of one to k - 1 words has its whole word sequence as one shingle.
    """
    h, first = words.hashes, words.first
    counts = np.diff(first)
    n = len(h)
    rolled = np.zeros(n, np.uint64)
    for i in range(k):
        part = h[i:]
        rolled[: n - i] = rolled[: n - i] * np.uint64(0xA24BAED4963EE407) + part if i <= n else 0
    keep = np.ones(n, bool)
    for i in range(1, k):
        tail = first[1:] - i
        keep[tail[counts >= i]] = False
    short = np.flatnonzero((counts > 0) & (counts < k))
    for d in short:
        value = np.uint64(counts[d])
        for w in h[first[d] : first[d + 1]]:
            value = np.uint64((int(value) * 0xA24BAED4963EE407 + int(w)) % (1 << 64))
        rolled[first[d]] = value
        keep[first[d]] = True
    at = np.concatenate([[0], np.cumsum(keep)])
    return mix(rolled[keep], k), at[first]
