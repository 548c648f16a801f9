"""Near-duplicate vectors by an exact metric range join over pivots.

Unit vectors with cosine ``c`` lie sqrt(2 - 2c) apart. Each vector lives in
the cell of its nearest pivot. By the triangle inequality, a vector within
that distance of a cell's border may have partners inside, so it visits the
cell as well; every vector then meets all its partners in its own cell, and
cells are joined independently. Large cells are cut into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.components import connected_components
from clickweave.runtime import stage

BLOCK_ROWS = 4096


def near_duplicate_vectors(vectors: DataFrame, *, cosine: float = 0.93, pivots: int = 8) -> DataFrame:
    """(vec_id, n_links, component_id, kept): one row for every row of ``vectors``.

    Two vectors link if their labels and lengths are equal and their cosine in
    double precision is at least ``cosine``. Null, empty or zero vectors, such
    with null or non-finite components, and those without a label link with
    nothing. component_id is the smallest vec_id reachable by links; kept marks
    rows with that id. Repeated rows link with each other; null ids stay null
    and give way to others.
    """
    usable = (
        F.col("label").isNotNull()
        & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    keyed = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable")).withColumns(
        {"key_a": F.xxhash64("label", "embedding"), "key_b": F.hash("embedding")}
    )
    distinct = stage(
        keyed.where("usable")
        .groupBy("key_a", "key_b", "label")
        .agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    found = stage(_cell_links(distinct, cosine, pivots), "vector-links")
    links = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("other is not null").select("node", "other"))
    nodes = (
        distinct.select("key_a", "key_b", "node", "copies", "least")
        .join(links, "node", "left")
        .join(joined, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    told = nodes.join(least, "component").select(
        "key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    rows = keyed.select("vec_id", *[F.when(F.col("usable"), F.col(k)).alias(k) for k in ("key_a", "key_b")])
    return rows.join(told, ["key_a", "key_b"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.col("vec_id")
        .eqNullSafe(F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")))
        .alias("kept"),
    )


def _unit(column) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in column])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cell_links(distinct: DataFrame, cosine: float, pivots: int) -> DataFrame:
    """(node, other, links): partner counts of nodes where other is null, else edges that keep groups together."""
    # Any pivots give the same links; a fixed few are taken from the table.
    chosen: dict[int, list] = {}
    for row in distinct.select("embedding").orderBy(F.xxhash64("node")).limit(pivots).collect():
        chosen.setdefault(len(row["embedding"]), []).append(row["embedding"])
    centres = {size: np.unique(_unit(rows), axis=0) for size, rows in chosen.items()}
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-6

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            sizes = lists.value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                some = batch.take(pa.array(rows))
                pivot = centres.get(int(size), np.eye(1, int(size)))
                near = _unit(some["embedding"].to_pylist()) @ pivot.T
                home = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * pivot @ pivot.T, 1e-300))
                # Distance to the plane halfway between the own pivot and each other one.
                border = (near.max(axis=1, keepdims=True) - near) / apart[home]
                border[np.arange(len(rows)), home] = 0
                row, cell = np.nonzero(border <= reach)
                copied = some.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*copied.columns, pa.array(cell.astype(np.int32)), pa.array(cell == home[row])],
                    [*copied.schema.names, "cell", "home"],
                )

    cells = distinct.select("node", "label", "copies", "embedding", F.size("embedding").alias("size"))
    schema = cells.select("*", F.lit(0).alias("cell"), F.lit(True).alias("home")).schema
    members = cells.mapInArrow(visit, schema)
    key = ["label", "size", "cell"]
    blocks = members.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    as_home = F.when(F.col("home"), F.transform(every, lambda b: F.struct(own.alias("i"), b.alias("j"), F.lit(True).alias("asks"))))
    as_guest = F.transform(every, lambda b: F.struct(b.alias("i"), own.alias("j"), F.lit(False).alias("asks")))
    spread = members.join(blocks, key).withColumn(
        "pair", F.explode(F.concat(F.coalesce(as_home, F.array().cast("array<struct<i:long,j:long,asks:boolean>>")), as_guest))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        mine, theirs = group[asks], group[~asks]
        if not len(mine) or not len(theirs):
            return pd.DataFrame({"node": [], "other": [], "links": []}).astype("Int64")
        a, b = mine["node"].to_numpy(), theirs["node"].to_numpy()
        linked = _unit(mine["embedding"]) @ _unit(theirs["embedding"]).T >= cosine
        linked &= a[:, None] != b[None]
        counts = linked @ theirs["copies"].to_numpy()
        edges = [(x, y) for x, y in _forest(linked, a, b)]
        some = counts > 0
        return pd.DataFrame(
            {
                "node": pd.array([*a[some], *(x for x, _ in edges)], "Int64"),
                "other": pd.array([*[None] * int(some.sum()), *(y for _, y in edges)], "Int64"),
                "links": pd.array([*counts[some], *[None] * len(edges)], "Int64"),
            }
        )

    return (
        spread.select(*key, "pair.*", "node", "copies", "embedding")
        .groupBy(*key, "i", "j")
        .applyInPandas(compare, "node long, other long, links long")
    )


def _forest(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges from each linked row and column to the smallest node of its group in this block."""
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(rows):
        return
    some, a, b = linked[np.ix_(rows, columns)], a[rows], b[columns]
    most = np.iinfo(np.int64).max
    low_a, low_b = a.copy(), b.copy()
    while True:
        new_b = np.minimum(low_b, np.where(some, low_a[:, None], most).min(axis=0))
        new_a = np.minimum(low_a, np.where(some, new_b[None], most).min(axis=1))
        if (new_a == low_a).all() and (new_b == low_b).all():
            break
        low_a, low_b = new_a, new_b
    for node, low in zip([*a.tolist(), *b.tolist()], [*low_a.tolist(), *low_b.tolist()], strict=True):
        if node != low:
            yield node, low
