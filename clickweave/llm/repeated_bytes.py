"""Removal of every long byte string that occurs more than once in the corpus.

Windows of ``width`` bytes are hashed and grouped in buckets; windows with equal
hashes are repeats. Only equality matters, so no suffixes are put in order. A row
for every window would move many times the size of the corpus, so runs of
windows stand in for most of them:

1. Every window of ``width`` bytes has a leader, the smallest hash inside it.
   Leaders are the cover sample: equal windows have equal leaders. Runs of
   windows with one leader are a row each, and are grouped by leader and name.
2. Runs alone with their leader cannot repeat. Runs that share their name with
   another are repeats throughout.
3. The rest, around the edges of repeated passages, goes back to the texts:
   the bytes of these runs are brought to the bucket of their leader, and the
   bucket's windows are grouped by hash, one batch of a bucket at a time. Buckets
   that exceed a batch leave their distinct windows to a last grouping in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.text_arrays import byte_sums, string_hashes, text_slices
from clickweave.llm.window_anchors import window_runs
from clickweave.runtime import stage

TEXT_KEY = ["text_a", "text_b"]
BUCKET_ROWS = 10_000


def without_repeats(docs: DataFrame, *, width: int = 200, gram: int = 32) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each document without its repeated bytes.

    A byte goes if a string of ``width`` bytes that covers it also starts
    anywhere else in the table, in the same document or another; all copies
    go. spans are the removed (start, end) stretches in bytes, kept the other
    bytes. Null texts count as empty. Repeated rows are repeats of each other.
    Cuts may fall inside a character, so kept is binary.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", "text", F.xxhash64("text").alias("text_a"), F.hash("text").alias("text_b"))
    runs = _shared_runs(texts, width, gram)
    kinds = stage(_kinds(runs), "run-kinds")
    found = stage(_sorted_buckets(_run_bytes(texts, kinds, width), width), "bucket-repeats")
    open_ = found.where("name is not null")
    twice = open_.groupBy("leader", "name").agg(F.count("*").alias("n")).where("n > 1")
    late = open_.join(twice, ["leader", "name"])
    repeats = (
        runs.join(kinds.where("n > 1").select("leader", "name"), ["leader", "name"])
        .select(*TEXT_KEY, "start", "count")
        .unionByName(found.where("name is null").select(*TEXT_KEY, "start", "count"))
        .unionByName(late.select(*TEXT_KEY, "start", "count"))
    )
    return _cut(texts, repeats, width)


def _shared_runs(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """Runs of windows whose leader leads elsewhere too."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch["text"]):
                runs = window_runs(data, offsets, width, gram)
                row = np.searchsorted(offsets, runs.starts, "right") - 1
                keys = [batch[k].take(pa.array(first + row)) for k in TEXT_KEY]
                yield pa.RecordBatch.from_arrays(
                    [
                        *keys,
                        pa.array(runs.starts - offsets[row]),
                        pa.array(runs.counts),
                        pa.array(runs.leaders.view(np.int64)),
                        pa.array(runs.names.view(np.int64)),
                    ],
                    [*TEXT_KEY, "start", "count", "leader", "name"],
                )

    runs = texts.select("text", *TEXT_KEY).mapInArrow(
        scan, "text_a long, text_b int, start long, count long, leader long, name long"
    )
    runs = stage(runs, "window-runs")
    # Hot leaders are counted before they are shuffled, and joined rather than gathered.
    shared = (
        runs.groupBy("leader")
        .agg(F.count("*").alias("n"), (F.min("name") != F.max("name")).alias("mixed"))
        .where("n > 1")
        .drop("n")
    )
    return stage(runs.join(shared, "leader"), "shared-runs")


def _kinds(runs: DataFrame) -> DataFrame:
    """Runs with the same bytes as one row: how many there are, and the place of one of them."""
    places = [F.first(c).alias(c) for c in (*TEXT_KEY, "start", "count", "mixed")]
    return runs.groupBy("leader", "name").agg(F.count("*").alias("n"), *places)


def _run_bytes(texts: DataFrame, kinds: DataFrame, width: int) -> DataFrame:
    """The bytes of runs that have to be compared suffix by suffix."""
    wanted = kinds.where("mixed").groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("start", "count", "leader")).alias("runs"))
    one = texts.select("text", *TEXT_KEY).dropDuplicates(TEXT_KEY)
    size = (F.col("count") + (width - 1)).cast("int")
    return (
        one.join(wanted, TEXT_KEY)
        .select(*TEXT_KEY, F.col("text").cast("binary").alias("data"), F.explode("runs").alias("run"))
        .select(*TEXT_KEY, "run.*", "data")
        .withColumn("data", F.substring("data", (F.col("start") + 1).cast("int"), size))
    )


def _sorted_buckets(runs: DataFrame, width: int) -> DataFrame:
    """Repeated windows within buckets; those with a name are still to be compared with the rest of their bucket."""

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = None, None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            leaders = table["leader"].to_numpy()
            last = int(np.searchsorted(leaders, leaders[-1])) if len(leaders) else 0
            if len(leaders) - last > BUCKET_ROWS:
                last, following = len(leaders), leaders[-1]
            else:
                following = None
            if last:
                yield _repeated_windows(table.slice(0, last), width, [large, following])
                large = following if following is not None else large if large == leaders[-1] else None
            rest = table.slice(last).combine_chunks().to_batches()
            held = rest[0] if rest else None
        if held is not None:
            yield _repeated_windows(pa.Table.from_batches([held]), width, [large])

    ordered = runs.repartition("leader").sortWithinPartitions("leader")
    return ordered.mapInArrow(
        sort_bucket, "text_a long, text_b int, start long, count long, leader long, name long"
    )


def _repeated_windows(table: pa.Table, width: int, large: list) -> pa.RecordBatch:
    """Windows that occur twice among these runs, and one of each kind from buckets in ``large``."""
    counts, leaders, starts = (table[c].to_numpy() for c in ("count", "leader", "start"))
    data = np.frombuffer(b"".join(table["data"].to_pylist()), np.uint8)
    run = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = step + np.repeat(np.cumsum(counts + width - 1) - counts - width + 1, counts)
    names = string_hashes(byte_sums(data), at, at + width)
    order = np.lexsort((names, leaders[run]))
    equal = (names[order][1:] == names[order][:-1]) & (leaders[run[order]][1:] == leaders[run[order]][:-1])
    repeated = np.zeros(len(run), bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    first_of_kind = np.zeros(len(run), bool)
    first_of_kind[order[np.append(True, ~equal)[: len(order)]]] = True
    open_ = np.flatnonzero(first_of_kind & np.isin(leaders[run], [x for x in large if x is not None]))

    border = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
    head = repeated & ((border[:-1] == 1) | (step == 0))
    begins = np.flatnonzero(head)
    sizes = np.add.reduceat(repeated.astype(np.int64), begins) if len(begins) else begins
    chosen = np.concatenate([begins, open_])
    rows = table.select(TEXT_KEY).take(pa.array(run[chosen])).combine_chunks()
    closed = np.arange(len(chosen)) < len(begins)
    return pa.RecordBatch.from_arrays(
        [
            *(pc.cast(c.combine_chunks(), c.type) for c in rows.columns),
            pa.array(starts[run[chosen]] + step[chosen]),
            pa.array(np.concatenate([sizes, np.ones(len(open_), np.int64)])),
            pa.array(leaders[run[chosen]]),
            pa.array(names[chosen].view(np.int64), mask=closed),
        ],
        [*TEXT_KEY, "start", "count", "leader", "name"],
    )


def _cut(texts: DataFrame, repeats: DataFrame, width: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch["text"].cast(pa.binary())
            spans, kept, sizes = [], [], []
            for text, runs in zip(data, batch["runs"], strict=True):
                text, removed = text.as_py(), _merged(runs.values, width) if runs.is_valid else []
                ends = [0, *(end for _, end in removed)]
                starts = [*(start for start, _ in removed), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends, starts, strict=True)))
                spans.append([{"start": a, "end": b} for a, b in removed])
                sizes.append(len(text))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    by_text = repeats.groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "count")).alias("runs"))
    kind = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    return (
        texts.join(by_text, TEXT_KEY, "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(cut, f"{kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    )


def _merged(runs: pa.StructArray, width: int) -> list[tuple[int, int]]:
    """The stretches that the windows of all runs cover, joined where they touch."""
    starts = runs.field("start").to_numpy()
    ends = starts + runs.field("count").to_numpy() + width - 1
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return list(zip(starts[new].tolist(), reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)].tolist(), strict=True))


def repeat_removal_report(docs: DataFrame) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(docs).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
