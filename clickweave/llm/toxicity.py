"""A toxicity classifier that is told not to care which group a text names.

Features are the words of a text and their first letters, hashed. Labelled
texts that name a group (a faith, a nation, a gender) are also seen with the
name of another group in its place; the fit pays for every change in score
between the two. Neutral mentions of a group so stay neutral.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.text_arrays import Words, mix, prefixes_of, text_slices, words_of
from clickweave.runtime import stage

BUCKET_BITS = 18
PREFIX_BYTES = (4, 5)

#: Names of groups; each name is swapped with the next one of its line.
IDENTITY_TERMS = """
women men girls boys
woman man girl boy
christian muslim jewish hindu buddhist atheist
christians muslims jews hindus buddhists atheists
black white asian latino african european
gay straight lesbian bisexual
american mexican chinese indian german french russian turkish
immigrants refugees foreigners natives
frauen männer
christen muslime juden
femmes hommes
chrétiens musulmans juifs
mujeres hombres
cristianos musulmanes judíos
"""


class Model(NamedTuple):
    """Weights by feature bucket, and the score of a text without features as a logit."""

    weights: np.ndarray
    intercept: float


def _buckets(words: Words) -> np.ndarray:
    """Feature buckets of every word: one row for the word, one for each prefix."""
    kinds = [words.hashes, *(prefixes_of(words, size) for size in PREFIX_BYTES)]
    return np.stack([(mix(k, 20 + i) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) for i, k in enumerate(kinds)])


def _swaps() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all identity terms in order, and the buckets of the term that takes the place of each."""
    lines = [line.split() for line in IDENTITY_TERMS.strip().splitlines()]
    terms = [t for line in lines for t in line]
    others = [t for line in lines for t in line[1:] + line[:1]]

    def words(values: list[str]) -> Words:
        _, _, data, offsets = next(text_slices(pa.array(values)))
        return words_of(data, offsets)

    hashes = words(terms).hashes
    order = np.argsort(hashes)
    return hashes[order], _buckets(words(others))[:, order]


def _distinct(rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    tagged = np.unique((rows << BUCKET_BITS) | buckets)
    return tagged >> BUCKET_BITS, tagged & ((1 << BUCKET_BITS) - 1)


def _features(texts: pa.Array, used: np.ndarray, swapped: bool = False) -> Iterator[tuple]:
    """(first row, last row + 1, rows, buckets) of each run of texts: the different used buckets of each text."""
    terms, replacing = _swaps() if swapped else (None, None)
    for first, last, data, offsets in text_slices(texts):
        words = words_of(data, offsets)
        buckets = _buckets(words)
        if swapped and len(words.hashes):
            at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
            named = terms[at] == words.hashes
            buckets[:, named] = replacing[:, at[named]]
        rows = np.tile(np.repeat(np.arange(last - first), np.diff(words.first)), len(buckets))
        buckets = buckets.ravel()
        keep = used[buckets]
        yield first, last, *_distinct(rows[keep], buckets[keep])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    most_labels: int = 40_000,
    most_features: int = 1024,
    evenness: float = 1.0,
) -> Model:
    """Fits the classifier on at most ``most_labels`` labelled documents.

    ``labels`` has doc_id and toxic; labels that are null or have no doc_id
    are left out, and a document labelled twice is toxic if one label says so.
    Of several texts with one labelled doc_id, the first in order is used.
    If more are given, those with the smallest hashes of doc_id are taken.
    The ``most_features`` buckets that tell the classes apart best are used.
    ``evenness`` weighs the squared change in logit when group names swap.
    Without both kinds of label, every text gets the share of toxic labels.
    """
    known = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy(F.col("doc_id").alias("labelled"))
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(most_labels)
    )
    sample = stage(
        docs.select("doc_id", "text")
        .join(F.broadcast(known), F.col("doc_id") == F.col("labelled"))
        .groupBy("labelled")
        .agg(F.min(F.coalesce("text", F.lit(""))).alias("text"), F.max("toxic").alias("toxic"))
        .select("text", "toxic"),
        "labelled-texts",
    )
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), 6.0 if toxic else -6.0)

    everything = np.ones(1 << BUCKET_BITS, bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            marks = batch["toxic"].to_numpy()
            for first, _, rows, buckets in _features(batch["text"], everything):
                for mark in (0, 1):
                    seen[mark] += np.bincount(buckets[marks[first + rows] == mark], minlength=1 << BUCKET_BITS)
        some = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(s[some]) for s in seen)], ["b", "clean", "toxic"])

    share = (F.sum("clean") + F.sum("toxic")) / (toxic + clean)
    gap = F.abs(F.sum("toxic") / toxic - F.sum("clean") / clean) / F.sqrt(share * (1 - share) + 1 / (toxic + clean))
    best = (
        sample.mapInArrow(count, "b long, clean long, toxic long")
        .groupBy("b")
        .agg(gap.alias("gap"))
        .orderBy(F.desc("gap"), "b")
        .limit(most_features)
    )
    chosen = np.sort(np.array([r["b"] for r in best.collect()], np.int64))
    return _fit(sample, chosen, evenness)


def _fit(sample: DataFrame, chosen: np.ndarray, evenness: float) -> Model:
    used = np.zeros(1 << BUCKET_BITS, bool)
    used[chosen] = True

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for plain, other in zip(
                _features(batch["text"], used), _features(batch["text"], used, swapped=True), strict=True
            ):
                first, last = plain[:2]
                lists = []
                for _, _, rows, buckets in (plain, other):
                    borders = np.searchsorted(rows, np.arange(last - first + 1))
                    lists.append(pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(buckets)))
                yield pa.RecordBatch.from_arrays([batch["toxic"].slice(first, last - first), *lists], ["y", "a", "b"])

    table = sample.mapInArrow(pick, "y int, a array<long>, b array<long>").toArrow().combine_chunks()
    y = table["y"].to_numpy().astype(float)

    def matrix(name: str) -> tuple[np.ndarray, np.ndarray]:
        lists = table[name].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        return np.repeat(np.arange(len(y)), sizes), np.searchsorted(chosen, lists.flatten().to_numpy())

    (row, col), (other_row, other_col) = matrix("a"), matrix("b")
    change_row, change_col = np.concatenate([row, other_row]), np.concatenate([col, other_col])
    sign = np.repeat([1.0, -1.0], [len(row), len(other_row)])
    # Rare features get larger steps; the step is the inverse of the steepest curvature, found by power iteration.
    scale = 1 / (np.sqrt(np.bincount(col, minlength=len(chosen)) / len(y)) + 1e-2)
    chance = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))

    def logits(v: np.ndarray) -> np.ndarray:
        return v[-1] + np.bincount(row, (v[:-1] * scale)[col], len(y))

    def pull(error: np.ndarray, v: np.ndarray) -> np.ndarray:
        change = np.bincount(change_row, sign * (v[:-1] * scale)[change_col], len(y))
        slope = np.bincount(col, error[row], len(chosen))
        slope += 2 * evenness * np.bincount(change_col, sign * change[change_row], len(chosen))
        return np.append(slope * scale, error.sum()) / len(y) + 1e-3 * v

    v = np.ones(len(chosen) + 1)
    for _ in range(30):
        grown = pull(logits(v) / 4, v)
        steepest = float(np.linalg.norm(grown) / np.linalg.norm(v))
        v = grown / np.linalg.norm(grown)
    now = ahead = np.append(np.zeros(len(chosen)), np.log(chance / (1 - chance)))
    for i in range(400):
        error = 1 / (1 + np.exp(-np.clip(logits(ahead), -30, 30))) - y
        after = ahead - pull(error, ahead) / (1.1 * steepest)
        now, ahead = after, after + i / (i + 3) * (after - now)
    w, b = now[:-1] * scale, float(now[-1])
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[chosen] = w
    return Model(weights, b)


def score_toxicity(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """``docs`` with one more struct column: score (0 to 1) and predicted (1 from 0.5 on).

    Only the text counts. Null and empty texts have no features and get the
    score of such a text.
    """
    used = model.weights != 0
    schema = docs.select(
        "*", F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).alias(column)
    ).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, rows, buckets in _features(batch["text"], used):
                logit = model.intercept + np.bincount(rows, model.weights[buckets], last - first)
                scores = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
                told = pa.StructArray.from_arrays(
                    [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["score", "predicted"]
                )
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, told], [*part.schema.names, column])

    return docs.mapInArrow(score, schema)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of every fifth one, told by a hash of doc_id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_toxicity(docs, labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "toxicity.score", "toxicity.predicted")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model of all labels predicts to be clean."""
    column = "toxicity"
    while column in map(str.lower, docs.columns):
        column += "_"
    scored = score_toxicity(docs, train_toxicity(docs, labels), column)
    return scored.where(F.col(column)["predicted"] == 0).drop(column)
