"""Similar stretches of two shingle sequences, also where words were changed, added or left out."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np

#: What a place between two runs costs when runs are chained. It is small, so that
#: a run is only left out if the stretch is more alike without it.
GAP = 0.05
#: Runs that are compared with all others at once.
BLOCK = 256


class Stretch(NamedTuple):
    """Shingles start .. end - 1 of one text are similar to other_start .. other_end - 1 of the other."""

    start: int
    end: int
    other_start: int
    other_end: int


def similar_stretches(mine: np.ndarray, theirs: np.ndarray, width: int, threshold: float) -> list[Stretch]:
    """The longest stretches whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    They begin and end with equal shingles. One that is shorter than ``width``
    counts if it is similar enough with other shingles around it that fill it up.
    """
    enough = 2 * width * threshold / (1 + threshold)
    have = np.sort(theirs)
    if not len(have):
        return []
    shared = have[np.minimum(np.searchsorted(have, mine), len(have) - 1)] == mine
    if shared.sum() < enough:
        return []
    whole = _copied(mine, theirs, shared)
    if whole and whole.end - whole.start >= width:
        return [whole]
    runs = common_runs(mine, theirs)
    found = []
    while runs[:, 2].sum() >= enough:
        chain = _chain(runs)
        parts = _without_overlaps(runs[chain])
        for first, last in _by_length(parts, width, threshold):
            (start, other, _), (end, other_end, size) = parts[first], parts[last]
            stretch = Stretch(int(start), int(end + size), int(other), int(other_end + size))
            if _similarity(mine, theirs, stretch, width) >= threshold:
                found.append(stretch)
                chain = chain[first : last + 1]
                break
        runs = np.delete(runs, chain, axis=0)
        if found:
            runs = runs[[not _inside(r, found[-1]) for r in runs.tolist()]]
    return found


def _copied(mine: np.ndarray, theirs: np.ndarray, shared: np.ndarray) -> Stretch | None:
    """The stretch that holds all ``shared`` shingles in one piece, if the other text has it just so: a plain copy."""
    start, size = int(np.argmax(shared)), int(shared.sum())
    if not shared[start : start + size].all():
        return None
    other = np.flatnonzero(theirs == mine[start])
    if len(other) != 1 or not np.array_equal(theirs[other[0] : other[0] + size], mine[start : start + size]):
        return None
    return Stretch(start, start + size, int(other[0]), int(other[0]) + size)


def common_runs(mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """(start, other start, length) of equal runs, by start, at all shifts where a shingle first occurs in both."""
    _, at, other = np.intersect1d(mine, theirs, return_indices=True)
    runs = [np.zeros((0, 3), np.int64)]
    for shift in np.unique(at - other).tolist():
        low, high = max(0, shift), min(len(mine), len(theirs) + shift)
        equal = np.zeros(high - low + 2, np.int8)
        equal[1:-1] = mine[low:high] == theirs[low - shift : high - shift]
        edges = np.flatnonzero(np.diff(equal)).reshape(-1, 2)
        runs.append(np.stack([edges[:, 0] + low, edges[:, 0] + low - shift, edges[:, 1] - edges[:, 0]], axis=1))
    runs = np.concatenate(runs)
    return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def _chain(runs: np.ndarray) -> np.ndarray:
    """Places of the runs that follow each other in both texts and hold most."""
    if len(runs) == 1:
        return np.zeros(1, np.int64)
    starts, sizes = runs[:, :2], runs[:, 2]
    ends = starts + sizes[:, None]
    score, before = sizes.astype(float), np.full(len(runs), -1)
    if (starts[:, 0] - starts[:, 1] == starts[0, 0] - starts[0, 1]).all():
        # Nothing was added or left out, only changed: the cost of going on grows with the distance alone.
        score, before = score.tolist(), before.tolist()
        reach, last = -np.inf, -1
        for j, (start, size) in enumerate(zip(starts[:, 0].tolist(), sizes.tolist(), strict=True)):
            if reach - 2 * GAP * start > 0:
                score[j] += reach - 2 * GAP * start
                before[j] = last
            if score[j] + 2 * GAP * (start + size) > reach:
                reach, last = score[j] + 2 * GAP * (start + size), j
        return _followed(score, before)
    for top in range(0, len(runs), BLOCK):
        # What it costs to go on from each run to each of the block.
        block = slice(top, top + BLOCK)
        gaps = starts[block, None] - ends[None, : top + BLOCK]
        overlap = np.maximum(-gaps.min(axis=2), 0)
        cost = overlap + GAP * np.maximum(gaps, 0).sum(axis=2)
        cost[(overlap >= sizes[block, None]) | (starts[None, : top + BLOCK] >= starts[block, None]).any(axis=2)] = np.inf
        for j in range(max(top, 1), min(top + BLOCK, len(runs))):
            gain = score[:j] - cost[j - top, :j]
            best = gain.argmax()
            if gain[best] > 0:
                score[j] += gain[best]
                before[j] = best
    return _followed(score, before)


def _followed(score: Sequence[float], before: Sequence[int]) -> np.ndarray:
    """The way to the best score, from its first run."""
    chain = [int(np.argmax(score))]
    while before[chain[-1]] >= 0:
        chain.append(int(before[chain[-1]]))
    return np.array(chain[::-1])


def _without_overlaps(runs: np.ndarray) -> np.ndarray:
    parts = runs.tolist()
    for one, after in pairwise(parts):
        over = max(0, one[0] + one[2] - after[0], one[1] + one[2] - after[1])
        after[:] = after[0] + over, after[1] + over, after[2] - over
    return np.array(parts)


def _by_length(runs: np.ndarray, width: int, threshold: float) -> Iterator[tuple[int, int]]:
    """(first, last run) of the stretches that are similar place by place, longest first."""
    equal = np.concatenate([[0], np.cumsum(runs[:, 2])])
    ends = runs[:, :2] + runs[:, 2:]

    def fitting(first: np.ndarray) -> np.ndarray:
        sizes = ends[None] - runs[first, None, :2]
        same = equal[None, 1:] - equal[first, None]
        fits = same >= threshold * (np.maximum(sizes, width).sum(axis=2) - same)
        return fits & (np.arange(len(runs)) >= first[:, None])

    def entry(i: int, last: int) -> tuple[int, int, int]:
        return int(runs[i, 0] - ends[last, 0]), i, last

    whole = fitting(np.zeros(1, np.int64))[0, -1]
    if whole:
        yield 0, len(runs) - 1
    # Each run offers the longest stretch that begins with it; the next shorter one is worked out when it is needed.
    offers = []
    for top in range(0, len(runs), BLOCK):
        first = np.arange(top, min(top + BLOCK, len(runs)))
        fits = fitting(first)
        last = len(runs) - 1 - fits[:, ::-1].argmax(axis=1)
        offers += [entry(i, j) for i, j in zip(first[fits.any(axis=1)].tolist(), last[fits.any(axis=1)].tolist(), strict=True)]
    heapify(offers)
    while offers:
        _, i, j = heappop(offers)
        if not whole or (i, j) != (0, len(runs) - 1):
            yield i, j
        shorter = np.flatnonzero(fitting(np.array([i]))[0, :j])
        if len(shorter):
            heappush(offers, entry(i, int(shorter[-1])))


def _similarity(mine: np.ndarray, theirs: np.ndarray, s: Stretch, width: int) -> float:
    one, two = np.unique(mine[s.start : s.end]), np.unique(theirs[s.other_start : s.other_end])
    both = len(np.intersect1d(one, two, assume_unique=True))
    filled = max(0, width - s.end + s.start) + max(0, width - s.other_end + s.other_start)
    return both / (len(one) + len(two) - both + filled)


def _inside(run: list[int], s: Stretch) -> bool:
    start, other, size = run
    return (s.start <= start and start + size <= s.end) or (s.other_start <= other and other + size <= s.other_end)
