"""Exact Jaccard self-join of documents on word shingles, with signature trees.

1. Every document becomes its set of distinct k-word shingles.
2. Sets are cut into more parts, by hash, than sets at or above the threshold
   can differ in, so such a pair has a whole part in common, and one among its
   rarest. Sets joined by such parts form blocks. Single shingles that texts
   share by chance, as they do ever more in a growing corpus, join none, nor does
   text that many documents have in common if they have enough of their own.
3. Within a block, a signature tree holds sets as bitmaps; its nodes hold the
   OR of the bitmaps below them and the range of set sizes. Walking the tree
   against itself drops node pairs whose largest possible overlap is too
   small. Pairs of sets that are left are counted exactly.

Large blocks are cut into chunks whose pairs are separate tasks. Sets already
known to hang together are not compared again, so many copies cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.llm.components import connected_components
from clickweave.llm.text_arrays import mix, shingles_of, text_slices, words_of
from clickweave.runtime import stage

HASH_BITS = 54
ROWS_PER_SLICE = 1 << (64 - HASH_BITS)
# Shingles and words of bitmaps that a chunk holds.
CHUNK_SHINGLES = 1_000_000
FAN_OUT = 16
BITMAP_WORDS = 64
# Borders of ranges of set sizes, each half as large again as the one before.
SIZE_RANGES = np.unique((1.5 ** np.arange(80)).astype(np.int64))


def near_duplicate_documents(
    docs: DataFrame, *, words: int = 5, threshold: tuple[int, int] = (80, 100)
) -> DataFrame:
    """Columns doc_id, n_shingles, component_id, leads and text_hash, one row per row of ``docs``.

    Documents link when ``100 * shared >= 80 * united`` for the default
    threshold (80, 100); component_id is the smallest doc_id reachable by
    links. A null or blank text has no shingles and links with nothing, so its
    component is itself; a text of fewer words than a shingle is one shingle.
    Repeated rows are documents of their own. Null doc_ids stay null and give
    way to any other doc_id. leads marks the document that can stand for its
    group, and every document without shingles. Columns besides doc_id and text
    are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    sets = stage(_sets(hashed, words), "shingle-sets")
    links = _links(_members(hashed, sets, _blocks(hashed, sets, words, threshold)), words, threshold)
    return _labelled(sets, links)


def _shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, sorted distinct hashes of each row after another, row borders)."""
    for top in range(0, len(column), ROWS_PER_SLICE):
        part = column.slice(top, ROWS_PER_SLICE)
        for first, last, data, offsets in text_slices(part):
            shingles, at = shingles_of(words_of(data, offsets), words)
            row = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(at))
            tagged = (row << np.uint64(HASH_BITS)) | (shingles >> np.uint64(64 - HASH_BITS))
            tagged.sort()
            tagged = tagged[np.concatenate([[True], tagged[1:] != tagged[:-1]])] if len(tagged) else tagged
            borders = np.searchsorted(tagged, np.arange(last - first, dtype=np.uint64) << np.uint64(HASH_BITS))
            yield top + first, top + last, tagged & np.uint64((1 << HASH_BITS) - 1), np.append(borders, len(tagged))


def _sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of each run of values, modulo 2 ** 64."""
    return np.diff(np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])[borders])


def _fingerprints(hashes: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _sums(mix(hashes, 1), borders).view(np.int64), _sums(mix(hashes, 2), borders).view(np.int64)


def _sets(hashed: DataFrame, words: int) -> DataFrame:
    """Set size and 128-bit set fingerprint of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, borders in _shingle_sets(batch["text"], words):
                a, b = _fingerprints(hashes, borders)
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["text_hash"], pa.array(np.diff(borders)), pa.array(a), pa.array(b)],
                    ["doc_id", "text_hash", "n_shingles", "set_a", "set_b"],
                )

    return hashed.mapInArrow(measure, "doc_id long, text_hash long, n_shingles long, set_a long, set_b long")


def _parts(
    hashes: np.ndarray, borders: np.ndarray, threshold: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(part, its row, kind, spare): hashes of parts, of which two sets at the threshold share one of each's rarest.

    Sets of which the smaller has n shingles differ in at most ``n * (den - num)
    / num`` shingles, hence in no more parts. A set keeps one part more than it can
    differ in, in any order that is the same for all sets; spare is how many
    it can do without. The number of parts goes by the size of the larger set,
    so a set is cut for each range of sizes (kind) that its partners can have.
    Where it fills too few parts, its shingles count one by one as well.
    """
    num, den = threshold
    sizes = np.diff(borders)
    needed = sizes * (den - num) // num + 1
    lowest, highest = (np.searchsorted(SIZE_RANGES, n, "right") for n in (sizes, sizes * den // num))
    row = np.repeat(np.arange(len(sizes)), sizes)
    found = []

    def keep(parts: np.ndarray, rows: np.ndarray, kind: np.ndarray, least: np.ndarray) -> np.ndarray:
        held = np.bincount(rows, minlength=len(sizes))
        found.append((mix(parts ^ mix(kind.astype(np.uint64), 3)[rows], 4), rows, kind[rows], np.maximum(held - least, 0)[rows]))
        return held

    for step in range(int((highest - lowest).max(initial=-1)) + 1):
        reach = lowest + step
        most = SIZE_RANGES[reach] - 1
        count = np.maximum(1, 5 * most * (den - num) // (4 * num)).astype(np.uint64)
        used = (lowest + step <= highest)[row]
        rows, values = row[used], hashes[used]
        part = ((values >> np.uint64(HASH_BITS - 32)) * count[rows]) >> np.uint64(32)
        start = np.flatnonzero(np.diff(rows, prepend=-1).astype(bool) | np.diff(part, prepend=np.uint64(0)).astype(bool))
        whole = _sums(mix(values, 5), np.append(start, len(values))) ^ mix(part[start], 6)
        held = keep(whole, rows[start], 2 * reach, needed)
        few = (held < needed)[rows]
        if few.any():
            keep(values[few], rows[few], 2 * reach + 1, sizes + (-num * sizes) // den + 1)
    if not found:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _blocks(hashed: DataFrame, sets: DataFrame, words: int, threshold: tuple[int, int]) -> DataFrame:
    """(set_a, block): sets that may have a partner, by the chain of rare parts they share."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, borders in _shingle_sets(batch["text"], words):
                a, _ = _fingerprints(hashes, borders)
                part, row, kind, spare = _parts(hashes, borders, threshold)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.view(np.int64)), pa.array(a[row]), pa.array(kind.astype(np.int32)), pa.array(spare.astype(np.int32))],
                    ["part", "set_a", "kind", "spare"],
                )

    one = F.min(F.struct("doc_id", "text_hash")).alias("one")
    wanted = sets.where("n_shingles > 0").groupBy("set_a", "set_b").agg(one).select(
        F.col("one.doc_id").alias("wanted_id"), F.col("one.text_hash").alias("wanted_hash")
    )
    same = F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.col("text_hash") == F.col("wanted_hash"))
    texts = hashed.join(wanted, same, "left_semi").select("text")
    parts = texts.mapInArrow(candidates, "part long, set_a long, kind int, spare int")
    repeated = stage(parts.withColumn("n", F.count("*").over(Window.partitionBy("part"))).where("n > 1"), "repeated-parts")
    commonest_first = Window.partitionBy("set_a", "kind").orderBy(F.desc("n"), "part")
    rare = stage(
        repeated
        .distinct()
        .withColumn("place", F.row_number().over(commonest_first))
        .where("place > spare")
        .select("part", "set_a"),
        "rare-parts",
    )
    leaders = rare.groupBy("part").agg(F.min("set_a").alias("leader"))
    edges = rare.join(leaders, "part").where("leader != set_a").select("leader", "set_a").distinct()
    found = connected_components(edges)
    return found.select(F.col("node").alias("set_a"), F.col("component").alias("block")).unionByName(
        found.select(F.col("component").alias("set_a"), F.col("component").alias("block")).distinct()
    )


def _members(hashed: DataFrame, sets: DataFrame, blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct sets of all blocks with a number each, and one text for each."""
    one = F.min(F.struct("doc_id", "text_hash")).alias("one")
    members = stage(
        sets.where("n_shingles > 0")
        .join(blocks, "set_a")
        .groupBy("block", "set_a", "set_b", "n_shingles")
        .agg(one)
        .select("block", "set_a", "set_b", "n_shingles", "one.*", F.monotonically_increasing_id().alias("member")),
        "block-members",
    )
    chunks = members.groupBy("block").agg(F.ceil(F.sum(F.col("n_shingles") + BITMAP_WORDS) / CHUNK_SHINGLES).alias("chunks"))
    wanted = members.join(chunks, "block").select(
        "block", "chunks", "member", F.col("doc_id").alias("wanted_id"), F.col("text_hash").alias("wanted_hash")
    )
    same = F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.col("text_hash") == F.col("wanted_hash"))
    return members, hashed.join(wanted, same).select("block", "chunks", "member", "text")


def _links(found: tuple[DataFrame, DataFrame], words: int, threshold: tuple[int, int]) -> DataFrame:
    """(set_a, set_b, root_a, root_b): sets with links to others, and a set that stands for all of these."""
    members, texts = found
    chunk = F.pmod(F.xxhash64("member"), "chunks")
    others = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1),
        lambda o: F.struct(F.least(o, chunk).alias("i"), F.greatest(o, chunk).alias("j")),
    )
    pairs = F.filter(others, lambda p: (p["i"] < p["j"]) | (F.col("chunks") == 1))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("member")
        column = pa.array(group["text"], pa.string())
        sets = [
            hashes[borders[i] : borders[i + 1]]
            for _, _, hashes, borders in _shingle_sets(column, words)
            for i in range(len(borders) - 1)
        ]
        x, y = tree_links(sets, threshold)
        ids = group["member"].to_numpy()
        return pd.DataFrame({"x": ids[x], "y": ids[y]})

    edges = (
        texts.withColumn("pair", F.explode(pairs))
        .select("block", "pair.*", "member", "text")
        .groupBy("block", "i", "j")
        .applyInPandas(compare, "x long, y long")
    )
    joined = connected_components(edges)
    root = members.select(F.col("member").alias("component"), F.col("set_a").alias("root_a"), F.col("set_b").alias("root_b"))
    return (
        members.join(joined, members["member"] == joined["node"])
        .join(root, "component")
        .select("set_a", "set_b", "root_a", "root_b")
    )


def _labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    grouped = sets.join(links, ["set_a", "set_b"], "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.coalesce("root_a", "set_a").alias("root_a"),
        F.coalesce("root_b", "set_b").alias("root_b"),
    )
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    least = grouped.where("n_shingles > 0").groupBy("root_a", "root_b").agg(F.min(place).alias("least"))
    linked = F.col("n_shingles") > 0
    return grouped.join(least, ["root_a", "root_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(linked, F.col("least.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        (~linked | (place == F.col("least"))).alias("leads"),
        "text_hash",
    )


def one_of_each_group(docs: DataFrame, *, words: int = 5, threshold: tuple[int, int] = (80, 100)) -> DataFrame:
    """``docs`` without near duplicates: the leading document of each group, once, and all without shingles."""
    found = near_duplicate_documents(docs, words=words, threshold=threshold)
    kept = found.where("leads").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("hash"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash"))
    rows = whole.join(kept, same, "left_semi").withColumn("id", F.col("doc.doc_id"))
    return rows.dropDuplicates(["id", "hash"]).select("doc.*")


def tree_links(sets: list[np.ndarray], threshold: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between ``sets`` (sorted distinct hashes), as two index arrays.

    Nodes are stretches of the sets in order of size. Two nodes whose sets all
    hang together already are passed over, so n copies take about n comparisons.
    """
    num, den = threshold
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    bits = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    places = np.concatenate([sets[i] for i in order]) if len(sets) else np.zeros(0, np.uint64)
    places %= np.uint64(BITMAP_WORDS * 64)
    row = np.repeat(np.arange(len(sets)), sizes)
    np.bitwise_or.at(bits, (row, places // np.uint64(64)), np.uint64(1) << (places % np.uint64(64)))
    spare = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [(bits, sizes, sizes, spare)]
    while len(levels[-1][0]) > 1:
        bits, low, high, extra = levels[-1]
        cuts = np.arange(0, len(bits), FAN_OUT)
        levels.append(
            (
                np.bitwise_or.reduceat(bits, cuts),
                np.minimum.reduceat(low, cuts),
                np.maximum.reduceat(high, cuts),
                np.maximum.reduceat(extra, cuts),
            )
        )
    group = np.arange(len(sets))
    members = {i: [i] for i in range(len(sets))}
    links = []
    stack = [(len(levels) - 1, 0, 0)] if len(sets) > 1 else []
    while stack:
        level, p, q = stack.pop()
        below = FAN_OUT**level
        own = group[p * below : (p + 1) * below]
        if p != q and (own == own[0]).all() and (group[q * below : (q + 1) * below] == own[0]).all():
            continue
        bits, low, high, extra = levels[level - 1]
        i = np.arange(p * FAN_OUT, min((p + 1) * FAN_OUT, len(bits)))
        j = np.arange(q * FAN_OUT, min((q + 1) * FAN_OUT, len(bits)))
        shared = np.bitwise_count(bits[i][:, None] & bits[j][None]).sum(axis=2, dtype=np.int64)
        most = np.minimum(shared + np.minimum.outer(extra[i], extra[j]), np.minimum.outer(high[i], high[j]))
        maybe = (most * (num + den) >= num * np.add.outer(low[i], low[j])) & np.less_equal.outer(i, j)
        if level > 1:
            stack.extend((level - 1, int(i[a]), int(j[b])) for a, b in np.argwhere(maybe))
            continue
        for a, b in np.argwhere(maybe & np.not_equal.outer(group[i], group[j])):
            x, y = int(i[a]), int(j[b])
            if group[x] == group[y]:
                continue
            s, t = sets[order[x]], sets[order[y]]
            both = np.concatenate([s, t])
            both.sort(kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            if common * den >= num * (len(s) + len(t) - common):
                links.append((order[x], order[y]))
                small, large = sorted((int(group[x]), int(group[y])), key=lambda g: len(members[g]))
                group[members[small]] = large
                members[large] += members.pop(small)
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]
