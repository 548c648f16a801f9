"""Benchmark passages in documents, found by greedy string tiling on words.

A benchmark item leaks if tiles cover most of its words. Tiles are matching
word runs that do not overlap on either side, taken longest first, so an item
whose sentences were moved around is found as well. Running Karp-Rabin
hashes find the matches; only document and item pairs that share a run of a
few words (a seed) are tiled.

Documents are read as they lie, without a shuffle. The benchmark is sent to
them in blocks of a bounded size, one pass for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.text_arrays import grams_of, text_slices, words_of

FILTER_BITS = 20


class Tile(NamedTuple):
    """Words item_start .. item_start + length - 1 of an item are those of the document from doc_start on."""

    item_start: int
    doc_start: int
    length: int


class Items(NamedTuple):
    """A benchmark block: item ids, word hashes, and by seed length the sorted seeds with their items and places."""

    ids: list
    words: list[np.ndarray]
    seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, *, least_words: int = 5, coverage: float = 0.8, block_bytes: int = 8 << 20
) -> DataFrame:
    """(doc_id, item_id, coverage, n_tiles, tiles) for every document that holds a benchmark item.

    ``benchmark`` has item_id and text; its null or blank texts match nothing,
    and items shorter than ``least_words`` must occur whole. tiles are
    ``item word:document word:length``, comma-joined. Repeated documents and
    items, and null ids, are reported for each row. Null texts hold nothing.
    """
    schema = "doc_id long, item_id long, coverage double, n_tiles long, tiles string"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, least_words, block_bytes):

        def report(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["doc_id"].to_pylist()
                rows = [
                    (ids[row], items.ids[i], share, len(tiles), ",".join(":".join(map(str, t)) for t in tiles))
                    for row, i, share, tiles in _leaks(batch["text"], items, least_words, coverage)
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(kind.names, r, strict=True)) for r in rows], kind)

        kind = pa.schema(
            [("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int64()), ("tiles", pa.string())]
        )
        found = found.unionByName(texts.mapInArrow(report, schema))
    return found


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, *, least_words: int = 5, coverage: float = 0.8, block_bytes: int = 8 << 20
) -> DataFrame:
    """The documents that hold no benchmark item; see ``find_leaks``."""
    for items in _blocks(benchmark, least_words, block_bytes):

        def clean(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, *_ in _leaks(batch["text"], items, least_words, coverage)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def _blocks(benchmark: DataFrame, least_words: int, block_bytes: int) -> Iterator[Items]:
    """The benchmark in blocks of about ``block_bytes``; a longer item makes a block of its own."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    block, size = [], 0
    for row in rows.toLocalIterator():
        if block and size + len(row["text"]) > block_bytes:
            yield _items(block, least_words)
            block, size = [], 0
        block.append(row)
        size += len(row["text"])
    if block:
        yield _items(block, least_words)


def _items(rows: list, least_words: int) -> Items:
    words = []
    for _, _, data, offsets in text_slices(pa.array([r["text"] for r in rows])):
        found = words_of(data, offsets)
        words += [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
    seeds = {}
    for k in range(1, least_words + 1):
        owners = [i for i, w in enumerate(words) if min(len(w), least_words) == k]
        if owners:
            counted = [np.unique(grams_of(words[i], k), return_counts=True) for i in owners]
            owner = np.repeat(owners, [len(g) for g, _ in counted])
            grams, places = map(np.concatenate, zip(*counted, strict=True))
            order = np.argsort(grams, kind="stable")
            marks = np.zeros(1 << FILTER_BITS, bool)
            marks[grams >> np.uint64(64 - FILTER_BITS)] = True
            seeds[k] = grams[order], owner[order], places[order], marks
    return Items([r["item_id"] for r in rows], words, seeds)


def _leaks(
    texts: pa.Array, items: Items, least_words: int, coverage: float
) -> Iterator[tuple[int, int, float, list[Tile]]]:
    """(row, item, share of the item's words that tiles cover, tiles) of each leak."""
    for first, _, data, offsets in text_slices(texts):
        words = words_of(data, offsets)
        for k, (seeds, owners, places, marks) in items.seeds.items():
            grams = grams_of(words.hashes, k)
            at = np.flatnonzero(marks[grams >> np.uint64(64 - FILTER_BITS)])
            low, high = np.searchsorted(seeds, grams[at], "left"), np.searchsorted(seeds, grams[at], "right")
            at, low, high = at[high > low], low[high > low], high[high > low]
            row = np.searchsorted(words.first, at, "right") - 1
            inside = at + k <= words.first[row + 1]
            pairs = np.repeat(row[inside], (high - low)[inside]), _ranges(low[inside], high[inside])
            tagged = np.unique(np.stack([pairs[0], owners[pairs[1]], pairs[1]]), axis=1)
            for d, i, shared in zip(*_summed(tagged[:2], places[tagged[2]]), strict=True):
                item = items.words[i]
                if shared * k < coverage * len(item):
                    continue
                tiles = greedy_tiles(item, words.hashes[words.first[d] : words.first[d + 1]], k)
                share = sum(t.length for t in tiles) / len(item)
                if share >= coverage:
                    yield first + int(d), int(i), share, tiles


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """low[0] .. high[0] - 1, low[1] .. high[1] - 1, and so on."""
    sizes = high - low
    return np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)


def _summed(pairs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct columns of ``pairs``, sorted as they come, with the sums of their places."""
    if not pairs.size:
        return (np.zeros(0, int),) * 3
    new = np.flatnonzero(np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)))
    return pairs[0, new], pairs[1, new], np.add.reduceat(places, new)


def greedy_tiles(item: np.ndarray, doc: np.ndarray, least: int) -> list[Tile]:
    """Non-overlapping matches of at least ``least`` words, longest first, in item order.

    Matches of the searched length are looked up by hash and grown to their
    full length. If one is found that is much longer, the search starts over
    from there; otherwise matches are marked and the length is halved.
    """
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    tiles = []
    search = max(least, min(len(item), 20))
    while True:
        matches = _matches(item, doc, free_item, free_doc, search)
        longest = max((m.length for m in matches), default=0)
        if longest > 2 * search:
            search = longest
            continue
        for m in sorted(matches, key=lambda m: (-m.length, m.item_start, m.doc_start)):
            i, d = slice(m.item_start, m.item_start + m.length), slice(m.doc_start, m.doc_start + m.length)
            if free_item[i].all() and free_doc[d].all():
                free_item[i] = free_doc[d] = False
                tiles.append(m)
        if any(m.length >= search and _free(m, free_item, free_doc, search) for m in matches):
            continue
        if search == least:
            return sorted(tiles)
        search = max(least, search // 2)


def _free(m: Tile, free_item: np.ndarray, free_doc: np.ndarray, length: int) -> bool:
    """Whether a part of the match of the given length is still unmarked."""
    both = free_item[m.item_start : m.item_start + m.length] & free_doc[m.doc_start : m.doc_start + m.length]
    run = np.diff(np.flatnonzero(np.concatenate([[True], ~both, [True]]))) - 1
    return bool(run.max() >= length)


def _matches(
    item: np.ndarray, doc: np.ndarray, free_item: np.ndarray, free_doc: np.ndarray, length: int
) -> list[Tile]:
    """Longest unmarked matches, grown from equal hashes of ``length`` words; one for each start."""
    places: dict[int, list[int]] = {}
    for i, h in enumerate(grams_of(item, length).tolist()):
        if free_item[i : i + length].all():
            places.setdefault(h, []).append(i)
    grams = grams_of(doc, length)
    matches = []
    for d in np.flatnonzero(np.isin(grams, np.array(list(places), np.uint64))).tolist():
        if not free_doc[d : d + length].all():
            continue
        for i in places[int(grams[d])]:
            if i and d and item[i - 1] == doc[d - 1] and free_item[i - 1] and free_doc[d - 1]:
                continue
            most = min(len(item) - i, len(doc) - d)
            same = (item[i : i + most] == doc[d : d + most]) & free_item[i : i + most] & free_doc[d : d + most]
            matches.append(Tile(i, d, most if same.all() else int(np.argmin(same))))
    return matches
