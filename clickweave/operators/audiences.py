"""Products compared by the users they have in common.

A user's products would make a row for each two of them, and a robot that saw
everything makes millions. Pairs are therefore never rows before they are
counted: a task reads its users one after another and adds each user's
products to a table of counts per pair. Only those counts are shuffled.

That table has a fixed size. Products are dealt into blocks; where they need
more than one, each two blocks are counted by themselves, over the users'
products in these two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.runtime import stage

BLOCK_PRODUCTS = 1024
# Users with more products than this in a block are added one by one.
_FEW = 64
_PAIR_ROWS = 1 << 16


def common_users(views: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of different products with a user in common, in both directions.

    ``views`` has the columns ``user_id`` and ``product``; rows with a null in
    either take no part, and repeated rows count once. Columns: product,
    other_product, common_users, and the numbers of all ``users`` and
    ``other_users`` of the two.
    """
    seen = stage(views.select("user_id", "product").dropna().distinct(), "product-viewers")
    audiences = seen.groupBy("product").agg(F.count(F.lit(1)).alias("users"))
    blocks = max(1, -(-seen.select("product").distinct().count() // block_products))
    audiences = audiences.withColumn("block", F.pmod(F.xxhash64("product"), F.lit(blocks)).cast("int"))
    by_block = Window.partitionBy("block").orderBy("product")
    audiences = stage(audiences.withColumn("place", F.row_number().over(by_block) - 1), "product-audiences")
    room = (audiences.agg(F.max("place")).first()[0] or 0) + 1

    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = (
        seen.join(audiences, "product")
        .select(F.xxhash64("user_id").alias("user"), "user_id", "block", "place", other)
        .select(F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "user", "user_id", "block", "place")
        .repartition("i", "j", "user_id")
        .sortWithinPartitions("i", "j", "user_id")
        .select("i", "j", "user", "block", "place")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, at = None, None
        for rows in _whole_users(batches):
            # Rows are ordered by their pair of blocks.
            for part in np.split(rows, np.flatnonzero((np.diff(rows[:2]) != 0).any(axis=0)) + 1, axis=1):
                if at != (part[0, 0], part[1, 0]):
                    yield from _counted(counts, at)
                    counts, at = np.zeros((room, room), np.int64), (part[0, 0], part[1, 0])
                _add_users(counts, part)
        yield from _counted(counts, at)

    pairs = (
        dealt.mapInArrow(count, "block int, place int, other_block int, other_place int, n long")
        .groupBy("block", "place", "other_block", "other_place")
        .agg(F.sum("n").alias("common_users"))
    )
    others = audiences.select(
        F.col("product").alias("other_product"),
        F.col("users").alias("other_users"),
        F.col("block").alias("other_block"),
        F.col("place").alias("other_place"),
    )
    named = pairs.join(audiences, ["block", "place"]).join(others, ["other_block", "other_place"])
    names = ["product", "other_product", "users", "other_users"]
    back = ["other_product", "product", "other_users", "users"]
    directions = F.array(F.struct(*names), F.struct(*[F.col(b).alias(n) for n, b in zip(names, back, strict=True)]))
    return named.select("common_users", F.inline(directions))


def _whole_users(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The batches as arrays with a row per column, moved so that no user's rows are torn apart."""
    rest = None
    for batch in batches:
        rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
        if rest is not None:
            rows = np.concatenate([rest, rows], axis=1)
        borders = np.flatnonzero((np.diff(rows[:3]) != 0).any(axis=0)) + 1
        if len(borders):
            yield rows[:, : borders[-1]]
            rows = rows[:, borders[-1] :]
        rest = rows
    if rest is not None and rest.shape[1]:
        yield rest


def _add_users(counts: np.ndarray, rows: np.ndarray) -> None:
    """Adds 1 to the pairs of every user in ``rows`` (i, j, user, block, place), which lie in one pair of blocks."""
    (i, j), (_, _, user, block, place) = rows[:2, 0], rows
    number = np.concatenate([[0], np.cumsum(np.diff(user) != 0)])
    left, right = block == i, block == j
    users = number[-1] + 1
    sizes = np.bincount(number[left], minlength=users), np.bincount(number[right], minlength=users)
    first = np.concatenate([[0], np.cumsum(sizes[1])])
    a, b = place[left], place[right]
    many = np.maximum(*sizes) > _FEW
    few = ~many[number[left]]
    times = sizes[1][number[left][few]]
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    np.add.at(counts, (np.repeat(a[few], times), b[np.repeat(first[number[left][few]], times) + step]), 1)
    start = np.concatenate([[0], np.cumsum(sizes[0])])
    for u in np.flatnonzero(many):
        counts[np.ix_(a[start[u] : start[u + 1]], b[first[u] : first[u + 1]])] += 1


def _counted(counts: np.ndarray | None, at: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
    """The pairs that were counted, each once."""
    if counts is None:
        return
    a, b = np.nonzero(np.triu(counts, 1) if at[0] == at[1] else counts)
    for k in range(0, len(a), _PAIR_ROWS):
        x, y = a[k : k + _PAIR_ROWS], b[k : k + _PAIR_ROWS]
        blocks = [pa.array(np.full(len(x), block, np.int32)) for block in at]
        yield pa.RecordBatch.from_arrays(
            [blocks[0], pa.array(x.astype(np.int32)), blocks[1], pa.array(y.astype(np.int32)), pa.array(counts[x, y])],
            ["block", "place", "other_block", "other_place", "n"],
        )


def most_alike(views: DataFrame, top: int = 10, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """For each product the ``top`` others by shared users over all users of the two.

    Columns: product, other_product, position (from 1), common_users,
    similarity. Equal similarities go by the other product's name.
    """
    pairs = common_users(views, block_products).withColumn("either", F.expr("users + other_users - common_users"))
    # Fractions can differ by less than doubles show: the quotient to 60 binary places keeps them apart.
    high = F.expr("shiftleft(common_users, 30) div either")
    low = F.expr("shiftleft(shiftleft(common_users, 30) % either, 30) div either")
    order = Window.partitionBy("product").orderBy(high.desc(), low.desc(), "other_product")
    ranked = pairs.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return ranked.select(
        "product", "other_product", "position", "common_users", (F.col("common_users") / F.col("either")).alias("similarity")
    )
