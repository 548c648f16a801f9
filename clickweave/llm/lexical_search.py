"""The highest-scoring documents for each of many queries, by a tree of shared terms.

Documents are reduced to the terms that some query holds, commonest first. Put
in order, documents with the same first terms lie side by side, so they form a
tree: its nodes are stretches of documents that share a path of terms. A node
keeps how often each term occurs at most in one of its documents, and the
least length factor, which together bound every score below it. Each query
walks the tree depth first, best node first, and leaves out nodes that cannot
reach its ten best documents so far.

A task builds one tree for each batch of documents it reads, and carries the
best documents of each query from tree to tree. Queries are known to all
tasks; many of them are taken in blocks with a bound on their terms. Terms are
told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.llm.text_arrays import byte_sums, string_hashes, text_slices
from clickweave.runtime import stage

BLOCK_TERMS = 200_000
LEAF_DOCUMENTS = 64
BOUND_CELLS = 1 << 23

# Terms are runs of digits, letters and bytes beyond ASCII.
_IN_TERM = np.arange(256) >= 0x80
for _first, _last in ("09", "AZ", "az"):
    _IN_TERM[ord(_first) : ord(_last) + 1] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Queries(NamedTuple):
    """Query i holds ``terms[first[i]]`` to ``terms[first[i + 1]]``, as places in ``hashes``, each ``times`` times."""

    item: np.ndarray
    item_id: pa.Array
    hashes: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    first: np.ndarray


def best_documents(docs: DataFrame, items: DataFrame, *, top: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Columns item_id, rank, doc_id and score: the ``top`` documents for each row of ``items``.

    A term's weight falls with the number of documents that hold it; its share
    of a score grows with its frequency in the document, ever more slowly, and
    shrinks with the document's length against the average. All of it is
    counted over the whole of ``docs``. Terms are runs of letters, digits and
    characters beyond ASCII; only A-Z are lower-cased. Only scores above 0
    count; equal ones go by doc_id, null last. Repeated documents count as
    documents each, repeated items are ranked each. Items without terms, and
    all items if no document has any, have no rows. Further columns are
    ignored. The documents are read once for each block of items.
    """
    spark = docs.sparkSession
    wanted = stage(
        items.select(F.col("item_id").cast("long").alias("item_id"), "text")
        .mapInArrow(_item_terms, "item_id long, terms array<long>")
        .where("size(terms) > 0")
        .withColumn("item", F.monotonically_increasing_id()),
        "item-terms",
    )
    total = wanted.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = math.ceil(total / block_terms)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [
        _search(texts, _queries(wanted.where(F.pmod("item", F.lit(blocks)) == block)), top) for block in range(blocks)
    ]
    none = spark.createDataFrame([], "item long, item_id long, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found, none).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every term, and each text's first one."""
    held = np.zeros(len(data) + 2, bool)
    held[1:-1] = _IN_TERM[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(held[1:] & (~held[:-1] | edge))
    ends = np.flatnonzero(held[:-1] & (~held[1:] | edge))
    return string_hashes(byte_sums(_LOWER[data]), starts, ends), np.searchsorted(starts, offsets)


def _lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, kind))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for top, last, data, offsets in text_slices(batch["text"]):
            hashes, first = _terms(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"].slice(top, last - top), _lists(hashes.view(np.int64), first, pa.int64())],
                ["item_id", "terms"],
            )


def _queries(block: DataFrame) -> Queries:
    rows = block.select("item", "item_id", "terms").toArrow().combine_chunks()
    terms = rows["terms"].combine_chunks()
    owner = np.repeat(np.arange(len(rows)), terms.value_lengths().to_numpy())
    hashes, place = np.unique(terms.flatten().to_numpy().view(np.uint64), return_inverse=True)
    pairs, times = np.unique(owner * len(hashes) + place, return_counts=True)
    first = np.searchsorted(pairs, np.arange(len(rows) + 1) * len(hashes))
    return Queries(rows["item"].to_numpy(), rows["item_id"].combine_chunks(), hashes, pairs % len(hashes), times, first)


def _search(texts: DataFrame, queries: Queries, top: int) -> DataFrame:
    """(item, item_id, doc_id, score): the best documents of every task for each query."""
    context = texts.sparkSession.sparkContext
    hashes = context.broadcast(queries.hashes)

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = hashes.value
        for batch in batches:
            for start, last, data, offsets in text_slices(batch["text"]):
                found, first = _terms(data, offsets)
                place = np.minimum(np.searchsorted(known, found), len(known) - 1)
                row = np.repeat(np.arange(last - start), np.diff(first))
                shared = known[place] == found
                pairs, times = np.unique(row[shared] * len(known) + place[shared], return_counts=True)
                borders = np.searchsorted(pairs, np.arange(last - start + 1) * len(known))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(start, last - start),
                        pa.array(np.diff(first), pa.int64()),
                        _lists(pairs % len(known), borders, pa.int32()),
                        _lists(times, borders, pa.int32()),
                    ],
                    ["doc_id", "n", "terms", "times"],
                )

    vectors = stage(texts.mapInArrow(restrict, "doc_id long, n long, terms array<int>, times array<int>"), "term-vectors")
    counted, length = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(queries.hashes), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * counted + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)
    rank = np.empty(len(holders), np.int64)
    rank[np.argsort(-holders, kind="stable")] = np.arange(len(holders))
    shared = context.broadcast((queries, weights, rank))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, rank = shared.value
        best = [np.zeros((3, 0), np.int64)] * len(queries.item)
        rows = max(LEAF_DOCUMENTS, BOUND_CELLS // len(rank) * LEAF_DOCUMENTS // 4)
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                factor = 25 + 75 * part["n"].to_numpy() * counted // max(length, 1)
                tree = TermTree(part["doc_id"], factor, part["terms"], part["times"], rank)
                for i in range(len(best)):
                    own = slice(queries.first[i], queries.first[i + 1])
                    terms = queries.terms[own]
                    best[i] = tree.search(rank[terms], weights[terms] * queries.times[own], top, best[i])
        sizes = [b.shape[1] for b in best]
        which = np.repeat(np.arange(len(best)), sizes)
        lost, doc, no_id = np.concatenate([*best, np.zeros((3, 0), np.int64)], axis=1)[[0, 2, 1]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(queries.item[which]),
                queries.item_id.take(pa.array(which)),
                pa.array(doc, mask=no_id > 0),
                pa.array(-lost),
            ],
            ["item", "item_id", "doc_id", "score"],
        )

    return vectors.where("size(terms) > 0").mapInArrow(search, "item long, item_id long, doc_id long, score long")


def _share(times: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + 8 * factor)


class TermTree:
    """Documents ordered by their terms, commonest first, as a tree of stretches that share their first terms."""

    def __init__(self, doc_id: pa.Array, factor: np.ndarray, terms: pa.Array, times: pa.Array, rank: np.ndarray):
        sizes = terms.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        ranks, times = rank[terms.flatten().to_numpy()], times.flatten().to_numpy().astype(np.int64)
        inner = np.argsort(row * len(rank) + ranks)
        ranks, times = ranks[inner], times[inner]

        first = np.concatenate([[0], np.cumsum(sizes)])
        path = ranks.astype(">u4").tobytes()
        paths = [path[4 * a : 4 * b] for a, b in zip(first[:-1], first[1:], strict=True)]
        order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        self.first = np.concatenate([[0], np.cumsum(sizes[order])])
        entries = np.arange(len(ranks)) + np.repeat(first[order] - self.first[:-1], sizes[order])
        self.ranks, times = ranks[entries], times[entries]
        self.no_id = doc_id.is_null().to_numpy(zero_copy_only=False)[order].astype(np.int64)
        self.doc_id = doc_id.fill_null(0).to_numpy()[order]
        factor = factor[order]
        self.shares = _share(times, np.repeat(factor, sizes[order]))

        self._grow(len(order))
        # The highest frequency of every term and the least length factor below each node.
        most = np.zeros((len(self.low), len(rank)), np.int32)
        least = np.full(len(self.low), np.iinfo(np.int64).max)
        for node in range(len(self.low) - 1, -1, -1):
            a, b = self.children[node]
            if a < b:
                most[node], least[node] = most[a:b].max(axis=0), least[a:b].min()
            else:
                low, high = self.low[node], self.high[node]
                least[node] = factor[low:high].min()
                own = slice(self.first[low], self.first[high])
                np.maximum.at(most[node], self.ranks[own], times[own])
        self.most, self.least = most, least

    def _grow(self, count: int) -> None:
        """Nodes are documents ``low`` to ``high``; those of a node's children follow one another."""
        self.low, self.high, self.children, depths = [0], [count], [], [0]
        node = 0
        while node < len(self.low):
            low, high, depth = self.low[node], self.high[node], depths[node]
            borders = [low, high]
            while high - low > LEAF_DOCUMENTS and len(borders) == 2:
                at = self.first[low:high] + depth
                inside = at < self.first[low + 1 : high + 1]
                if not inside.any():
                    break
                step = np.where(inside, self.ranks[np.minimum(at, len(self.ranks) - 1)], -1)
                borders = [low, *(np.flatnonzero(np.diff(step)) + low + 1).tolist(), high]
                depth += 1
            self.children.append((len(self.low), len(self.low)))
            if len(borders) > 2:
                # Small neighbours become one leaf.
                start = low
                for a, b in zip(borders[1:-1], borders[2:], strict=True):
                    if b - start > LEAF_DOCUMENTS and a > start:
                        self._add(start, a, depth, depths)
                        start = a
                self._add(start, high, depth, depths)
                self.children[node] = (self.children[node][0], len(self.low))
            node += 1

    def _add(self, low: int, high: int, depth: int, depths: list[int]) -> None:
        self.low.append(low)
        self.high.append(high)
        depths.append(depth)

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, best: np.ndarray) -> np.ndarray:
        """The ``top`` documents of ``best`` and this tree, as rows (minus the score, whether doc_id is null, doc_id)."""
        weight_of = np.zeros(self.most.shape[1], np.int64)
        weight_of[terms] = weights
        stack = [(0, np.iinfo(np.int64).max)]
        while stack:
            node, bound = stack.pop()
            if best.shape[1] == top and bound < -best[0, -1]:
                continue
            a, b = self.children[node]
            if a < b:
                bounds = _share(self.most[a:b, terms].astype(np.int64), self.least[a:b, None]) @ weights
                nearest = np.argsort(bounds, kind="stable")
                stack.extend(zip((nearest + a).tolist(), bounds[nearest].tolist(), strict=True))
                continue
            low, high = self.low[node], self.high[node]
            own = slice(self.first[low], self.first[high])
            scores = np.add.reduceat(weight_of[self.ranks[own]] * self.shares[own], self.first[low:high] - self.first[low])
            least = max(1, -best[0, -1]) if best.shape[1] == top else 1
            rows = np.flatnonzero(scores >= least)
            if len(rows):
                new = np.stack([-scores[rows], self.no_id[low + rows], self.doc_id[low + rows]])
                best = np.concatenate([best, new], axis=1)
                best = best[:, np.lexsort(best[::-1])[:top]]
        return best
