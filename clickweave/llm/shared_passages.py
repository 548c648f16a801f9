"""Near-duplicate passages between documents, by compact windows.

A text is its sequence of word shingles. For a hash function, the smallest
hash of a stretch is its signature; the Cartesian tree over the hashes tells
for each shingle the widest stretch that it signs (a compact window). Only
shingles that sign a stretch of the shortest passage matter, a small share.
Texts whose windows share signatures hold a candidate passage; the shingles
around it are then aligned, so that added and missing words do no harm. Each
text is aligned with two others of a signature first. Those that do not hang
together after that are aligned with all others that have enough shingles in
common with them to share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickweave.llm.components import connected_components
from clickweave.llm.passage_alignment import similar_stretches
from clickweave.llm.text_arrays import grams_of, mix, text_slices, words_of
from clickweave.llm.window_anchors import sliding_min
from clickweave.runtime import stage


def shared_passages(
    docs: DataFrame,
    *,
    least_words: int = 50,
    words: int = 5,
    threshold: float = 0.8,
    functions: int = 3,
) -> DataFrame:
    """(doc_id, component_id, n_passages, passages): one row for every row of ``docs``.

    Documents link if they hold passages of ``least_words`` or more words whose
    sets of ``words``-word shingles have a Jaccard similarity of ``threshold``
    or more. component_id is the smallest doc_id reachable by links, passages
    the word ranges shared with the group's leading text as ``start:end``.
    Where a shingle signs several stretches of a text, the first one counts.
    All texts of a signature are compared unless they are in one group already,
    so passages need not name every range that a text shares within its group.
    A passage repeated word for word is found unless every function signs it
    by a shingle that the text has elsewhere before it. Equal texts belong
    together if they are long enough. Null, empty and shorter texts link with
    nothing; null ids give way to others.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    width = least_words - words + 1
    windows = stage(_shared_windows(_compact_windows(texts, width, words, functions)), "shared-windows")
    pairs = stage(_first_partners(windows, threshold), "passage-pairs")
    first = stage(_verified(texts, pairs, width, words, threshold), "passages")
    groups = connected_components(first.select("leader", "key"))
    pairs = stage(_other_partners(texts, windows, groups, width, words, threshold), "passage-pairs")
    others = stage(_verified(texts, pairs, width, words, threshold), "passages")
    joined = connected_components(groups.union(others.select("leader", "key")))
    passages = first.unionByName(others)
    member = passages.select("key", "start", "end").unionByName(
        passages.select(F.col("leader").alias("key"), F.col("leader_start").alias("start"), F.col("leader_end").alias("end"))
    )
    found = (
        member.distinct()
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
        .join(joined.withColumnRenamed("node", "key"), "key", "left")
    )
    shared = F.transform("spans", lambda s: F.concat_ws(":", s["start"], s["end"]))
    rows = _measured(texts, least_words).join(
        found.select("key", F.coalesce("component", "key").alias("root"), shared.alias("shared")), "key", "left"
    )
    rows = rows.withColumn("root", F.when(F.col("long"), F.coalesce("root", "key")))
    least = rows.where("long").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "root", "left").select(
        "doc_id",
        F.when(F.col("long"), F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce(F.size("shared"), F.lit(0)).cast("long").alias("n_passages"),
        F.coalesce(F.array_join("shared", ","), F.lit("")).alias("passages"),
    )


def _measured(texts: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, key, long): whether texts have enough words for a passage."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, last, data, offsets in text_slices(batch["text"]):
                rows = batch.slice(top, last - top)
                enough = np.diff(words_of(data, offsets).first) >= least_words
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["key"], pa.array(enough)], ["doc_id", "key", "long"]
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(measure, f"doc_id {kind}, key long, long boolean")


def tree_windows(values: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(centre, left, right): the widest stretch in its text that each value is the first minimum of.

    Texts are ``values[first[d] : first[d + 1]]``. Only stretches of ``width``
    or more count. Their centres form the Cartesian tree among themselves: a
    smaller neighbour of a centre signs a long stretch too.
    """
    n = len(values) - width + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    least = sliding_min(values, width)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = text[:n] == text[width - 1 :]
    lowest = np.where(inside, least, 0)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
    highest = ~sliding_min(~padded, width)
    centre = np.flatnonzero((values == highest) & (highest > 0))
    v, t = values[centre], text[centre]
    before, after = np.arange(-1, len(centre) - 1), np.arange(1, len(centre) + 1)
    v_end, t_end = np.append(v, 0), np.append(t, -1)
    while (go := (t_end[before] == t) & (v_end[before] > v)).any():
        before[go] = before[before[go]]
    while (go := (t_end[after] == t) & (v_end[after] >= v)).any():
        after[go] = after[after[go]]
    c_end = np.append(centre, 0)
    left = np.where(t_end[before] == t, c_end[before] + 1, first[t])
    right = np.where(t_end[after] == t, c_end[after], first[t + 1]) - 1
    wide = right - left + 1 >= width
    return centre[wide], left[wide], right[wide]


def _compact_windows(texts: DataFrame, width: int, words: int, functions: int) -> DataFrame:
    """(signature, key, centre, left, right), places counted in shingles."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, _, data, offsets in text_slices(batch["text"]):
                found = words_of(data, offsets)
                sizes = np.maximum(np.diff(found.first) - words + 1, 0)
                first = np.concatenate([[0], np.cumsum(sizes)])
                place = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], sizes)
                shingles = grams_of(found.hashes, words)[place]
                for f in range(functions):
                    values = mix(shingles, 40 + f)
                    centre, left, right = tree_windows(values, first, width)
                    text = np.searchsorted(first, centre, "right") - 1
                    _, once = np.unique(values[centre] ^ mix(text.astype(np.uint64)), return_index=True)
                    centre, left, right, text = centre[once], left[once], right[once], text[once]
                    places = [(x - first[text]).astype(np.int32) for x in (centre, left, right)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values[centre].view(np.int64)), batch["key"].take(pa.array(top + text)), *map(pa.array, places)],
                        ["signature", "key", "centre", "left", "right"],
                    )

    return texts.select("text", "key").mapInArrow(scan, "signature long, key long, centre int, left int, right int")


def _shared_windows(windows: DataFrame) -> DataFrame:
    """Windows whose signature several texts have, with their number, and the first text that has it and the one before."""
    place = F.struct("key", "centre", "left", "right")
    by = Window.partitionBy("signature").orderBy("key", "centre")
    leader = F.first(place).over(by.rowsBetween(Window.unboundedPreceding, 0))
    repeated = (F.lag("key").over(by) == F.col("key")) & (F.lag("centre").over(by) == F.col("centre"))
    leads = F.array_distinct(F.array(leader, F.coalesce(F.lag(place).over(by), leader)))
    texts = F.count("*").over(Window.partitionBy("signature"))
    found = windows.withColumns({"leads": leads, "repeated": F.coalesce(repeated, F.lit(False)), "texts": texts})
    return found.where("texts > 1 and not repeated").drop("repeated")


def _first_partners(windows: DataFrame, threshold: float) -> DataFrame:
    """Stretches that texts may share with the first text of a signature, or with the one before them.

    Two partners each, so that a text that has only a part of a passage does
    not stand between those that have all of it.
    """
    return _stretches(windows.withColumn("lead", F.explode("leads")).where("lead.key != key"), threshold)


def _stretches(found: DataFrame, threshold: float) -> DataFrame:
    """(leader, key, start, end, leader_start, leader_end) around the signatures that two texts share.

    Similar passages can reach further from the signature in one text than in
    the other, by the share of shingles that may differ.
    """
    more = F.ceil(F.least(F.expr("right - left"), F.expr("lead.right - lead.left")) * (1 / threshold - 1))
    back, lead_back = F.expr("centre - left"), F.expr("lead.centre - lead.left")
    ahead, lead_ahead = F.expr("right - centre"), F.expr("lead.right - lead.centre")
    return found.groupBy(F.col("lead.key").alias("leader"), "key").agg(
        F.min(F.col("centre") - F.least(back, lead_back + more)).cast("int").alias("start"),
        F.max(F.col("centre") + F.least(ahead, lead_ahead + more)).cast("int").alias("end"),
        F.min(F.col("lead.centre") - F.least(lead_back, back + more)).cast("int").alias("leader_start"),
        F.max(F.col("lead.centre") + F.least(lead_ahead, ahead + more)).cast("int").alias("leader_end"),
    )


def _other_partners(
    texts: DataFrame, windows: DataFrame, groups: DataFrame, width: int, words: int, threshold: float
) -> DataFrame:
    """Stretches that texts of different groups may share around a signature, for all pairs of texts.

    Similar passages have at least ``enough`` shingles in common. So a text
    matters only if other groups have that many shingles of its window, and
    two texts share one that is not among the commonest ``enough - 1`` of either.
    """
    enough = int(np.ceil(2 * width * threshold / (1 + threshold)))
    named = groups.select(F.col("node").alias("key"), "component")
    rest = windows.where("texts > 3").drop("leads", "texts").join(named, "key", "left")
    rest = rest.withColumn("root", F.coalesce("component", "key")).drop("component")
    several = rest.groupBy("signature").agg(F.min("root").alias("least"), F.max("root").alias("most"))
    rest = stage(
        rest.join(several.where("least < most").select("signature"), "signature", "left_semi")
        .withColumn("side", F.dense_rank().over(Window.partitionBy("signature").orderBy("root")))
        .withColumn("number", F.monotonically_increasing_id())
        .drop("root"),
        "open-windows",
    )
    wanted = rest.groupBy("key").agg(F.collect_list(F.struct("signature", "left", "right", "number", "side")).alias("wanted"))
    schema = "spot long, times int, number long, side int"

    def spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, last, data, offsets in text_slices(batch["text"]):
                found = words_of(data, offsets)
                grams = grams_of(found.hashes, words)
                lists = batch["wanted"].slice(top, last - top)
                rows = lists.flatten()
                text = np.repeat(np.arange(last - top), lists.value_lengths().to_numpy())
                begin = found.first[text] + rows.field("left").to_numpy()
                end = found.first[text] + rows.field("right").to_numpy() + 1
                signature, number, side = (rows.field(c).to_numpy() for c in ("signature", "number", "side"))
                for at in range(0, len(text), 1000):
                    part = range(at, min(at + 1000, len(text)))
                    held = [np.unique(grams[begin[i] : end[i]], return_counts=True) for i in part]
                    window = np.repeat(np.array(part), [len(h[0]) for h in held])
                    spot = mix(np.concatenate([h[0] for h in held]) ^ mix(signature[window].view(np.uint64), 7))
                    times = np.concatenate([h[1] for h in held]).astype(np.int32)
                    columns = [spot.view(np.int64), times, number[window], side[window]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in schema.split(", ")])

    one = texts.select("key", "text").dropDuplicates(["key"])
    held = one.join(wanted, "key").mapInArrow(spots, schema)
    alike = Window.partitionBy("spot")
    counted = held.withColumns(
        {"n": F.count("*").over(alike), "least": F.min("side").over(alike), "most": F.max("side").over(alike)}
    ).where("least < most")
    commonest_first = Window.partitionBy("number").orderBy(F.desc("n"), "spot")
    reached = F.sum("times").over(commonest_first.rowsBetween(Window.unboundedPreceding, 0))
    rare = stage(
        counted.withColumn("reached", reached).where(F.col("reached") >= enough).select("spot", "number", "side"),
        "rare-shingles",
    )
    before = rare.select("spot", F.col("number").alias("lead_number"), F.col("side").alias("lead_side"))
    pairs = rare.join(before, "spot").where("lead_side < side").select("number", "lead_number").distinct()
    lead = rest.select(F.col("number").alias("lead_number"), F.struct("key", "centre", "left", "right").alias("lead"))
    return _stretches(pairs.join(rest, "number").join(lead, "lead_number"), threshold)


def _verified(texts: DataFrame, pairs: DataFrame, width: int, words: int, threshold: float) -> DataFrame:
    """The longest passages in these stretches that reach the threshold, with word ranges in both texts."""
    pair = ["leader", "key"]
    sides = pairs.select(
        *pair,
        F.explode(
            F.array(
                F.struct(F.col("key").alias("text_key"), F.col("start").alias("from"), F.col("end").alias("to"), F.lit(False).alias("leads")),
                F.struct(
                    F.col("leader").alias("text_key"), F.col("leader_start").alias("from"), F.col("leader_end").alias("to"), F.lit(True).alias("leads")
                ),
            )
        ).alias("side"),
    )
    wanted = (
        sides.groupBy(F.col("side.text_key").alias("text_key"), F.pmod(F.xxhash64(*pair), F.lit(64)).alias("part"))
        .agg(F.collect_list(F.struct(*pair, "side.from", "side.to", "side.leads")).alias("wanted"))
    )
    one = texts.select("key", "text").dropDuplicates(["key"]).withColumnRenamed("key", "text_key")
    schema = "leader long, key long, from int, leads boolean, shingles binary"

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, last, data, offsets in text_slices(batch["text"]):
                found = words_of(data, offsets)
                wanted = batch["wanted"].slice(top, last - top)
                rows = wanted.flatten()
                text = np.repeat(np.arange(last - top), wanted.value_lengths().to_numpy())
                begin = found.first[text] + rows.field("from").to_numpy()
                end = found.first[text] + rows.field("to").to_numpy() + 1
                grams = (grams_of(found.hashes, words) >> np.uint64(32)).astype(np.uint32)
                parts = [grams[b:e].tobytes() for b, e in zip(begin.tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.field(c) for c in names[:-1]), pa.array(parts, pa.binary())], names
                )

    names = [c.split()[0] for c in schema.split(", ")]
    cuts = one.join(wanted, "text_key").select("text", "wanted").mapInArrow(cut_out, schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, 200) for b in batches for i in range(0, len(b), 200)):
            rows = []
            columns = [part["leader"], part["key"], *(part[c].field(f) for c in ("own", "other") for f in ("from", "shingles"))]
            for leader, key, own, mine, other, theirs in zip(*(c.to_pylist() for c in columns), strict=True):
                found = similar_stretches(np.frombuffer(mine, np.uint32), np.frombuffer(theirs, np.uint32), width, threshold)
                for stretch in found:
                    start, end = _filled_up(own + stretch.start, own + stretch.end, width)
                    other_start, other_end = _filled_up(other + stretch.other_start, other + stretch.other_end, width)
                    rows.append((leader, key, start, end + words - 1, other_start, other_end + words - 1))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], places)

    places = ["leader", "key", "start", "end", "leader_start", "leader_end"]
    part = F.struct("from", "shingles")
    joined = cuts.groupBy(*pair).agg(
        F.max(F.when(~F.col("leads"), part)).alias("own"),
        F.max(F.when(F.col("leads"), part)).alias("other"),
    )
    return joined.mapInArrow(compare, ", ".join(f"{c} long" for c in places))


def _filled_up(start: int, end: int, width: int) -> tuple[int, int]:
    """The stretch with as many shingles before it as it lacks, or after it at the start of a text."""
    start = max(0, min(start, end - width))
    return start, max(end, start + width)
