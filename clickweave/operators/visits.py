"""Product visits.

A visit is a user's unbroken run on one product. Per user, across
categories, rows are ordered by (time, product, category), nulls first. A row
starts a new run when its product and the previous row's product are both
non-null and differ; a null product neither starts nor ends a run, and there
is no timeout. ``visit_no`` is the running count of such changes. A visit is
the rows sharing (category, product, user_id, visit_no), so the same product
seen in a second category continues the run but is its own visit.

Skew-safe plan
--------------
The per-user window of the textbook form puts a user's whole history in one
task. Instead:

1. Rows are dealt out by (user, hour bucket), the only time they are shuffled;
   both the runs and the offsets below come from what that shuffle wrote.
2. A window over (user, bucket) computes change flags and the local running
   count; rows are then collapsed into per-bucket pieces of visits. Repeated
   rows follow each other and change no product, so they share a run number
   and need not be gathered first, which would hold nearly every row in memory.
3. A window over the per-(user, bucket) summary, ordered by bucket, adds the
   change at each bucket boundary (last product of the previous non-empty
   bucket against the first product of this one) and turns change totals
   into an offset per bucket. That summary has one row per user and active
   hour.
4. ``visit_no`` = bucket offset + local running count; pieces sharing
   (category, product, user, visit_no) form one visit.

With ``ties="peers"`` the running count is taken over all rows whose time is
at most the row's time (a RANGE frame), so rows in the same second share one
run number, whatever their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.operators.sessions import (
    DEFAULT_BUCKET_SECONDS,
    salted_time_key,
    time_bucket,
    wall_clock,
)

VISIT_TIES = ("rows", "peers")


def _order_cols() -> list[Column]:
    return [
        F.col("sec").asc(),
        F.col("product").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ]


def _by_hour(rows: DataFrame, bucket_seconds: int) -> DataFrame:
    """``rows`` with owner and bucket, those of one user and hour side by side.

    owner wraps the user_id, so that a missing user equals itself in joins.
    Rows without a valid time get buckets of their own, below all others.
    """
    bucket = salted_time_key(rows, time_bucket("event_seconds", bucket_seconds))
    return rows.withColumns(
        {"owner": F.struct("user_id"), "bucket": bucket, "sec": F.col("event_seconds")}
    ).repartition("owner", "bucket")


def _visit_events(events: DataFrame, bucket_seconds: int) -> DataFrame:
    """(owner, bucket, sec, product, category) of every event, dealt out by hour."""
    used = events.select("user_id", "product", "category", "event_seconds")
    return _by_hour(used, bucket_seconds).select("owner", "bucket", "sec", "product", "category")


def _local_runs(rows: DataFrame, ties: str) -> DataFrame:
    """Change flags and the running change count within each (owner, bucket)."""
    if ties not in VISIT_TIES:
        raise ValueError(f"ties must be one of {VISIT_TIES}, got {ties!r}")
    w = Window.partitionBy("owner", "bucket").orderBy(*_order_cols())
    prev = F.lag("product").over(w)
    flagged = rows.withColumn(
        "change",
        F.when(
            prev.isNotNull() & F.col("product").isNotNull() & (prev != F.col("product")), 1
        ).otherwise(0),
    )
    if ties == "rows":
        running = F.sum("change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        running = F.sum("change").over(Window.partitionBy("owner", "bucket").orderBy("sec"))
    return flagged.withColumn("local_changes", running)


def _pieces(local: DataFrame) -> DataFrame:
    """Per (user, bucket, category, product, local run): bounds and rows.

    A piece is the part of one visit that falls in one bucket. It also keeps
    its first and last row in (time, product, category) order, from which
    the bucket's first and last product are read. Rows without a valid time
    are dropped here: a filter on the parsed time placed before would be
    pushed down into the scan, where the time would be parsed a second time.
    """
    pieces = local.groupBy("owner", "bucket", "category", "product", "local_changes").agg(
        F.min("sec").alias("lo"),
        F.max("sec").alias("hi"),
        F.count(F.lit(1)).alias("rows"),
    )
    return pieces.where(F.col("lo").isNotNull())


def _bucket_offsets(pieces: DataFrame) -> DataFrame:
    """Run-number offset of every (user, bucket).

    The bucket's first and last rows are the least and greatest
    (time, product, category) over its pieces; struct ordering puts nulls
    first, as the row order does. Offsets add, bucket by bucket, the changes
    inside earlier buckets and the change at each bucket edge.
    """
    summary = pieces.groupBy("owner", "bucket").agg(
        F.min(F.struct("lo", "product", "category")).getField("product").alias("first_product"),
        F.max(F.struct("hi", "product", "category")).getField("product").alias("last_product"),
        F.max("local_changes").alias("bucket_changes"),
    )
    wb = Window.partitionBy("owner").orderBy("bucket")
    prev_last = F.lag("last_product").over(wb)
    return (
        summary.withColumn(
            "edge_change",
            F.when(
                prev_last.isNotNull()
                & F.col("first_product").isNotNull()
                & (prev_last != F.col("first_product")),
                1,
            ).otherwise(0),
        )
        .withColumn(
            "offset",
            F.sum(F.col("bucket_changes") + F.col("edge_change")).over(
                wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - F.col("bucket_changes"),
        )
        .select("owner", "bucket", "offset")
    )


def visit_pieces(
    events: DataFrame, ties: str = "rows", bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """The parts of visits within each hour bucket of normalised events.

    An hour's pieces depend on that hour's events alone, so they can be stored
    and joined to those of other hours later (``visits_from_pieces``). Columns:
    user_id, bucket, category, product, local_changes, lo, hi, lo_ts, hi_ts, rows.
    """
    pieces = _pieces(_local_runs(_visit_events(events, bucket_seconds), ties))
    return pieces.select(
        "owner.user_id",
        "bucket",
        "category",
        "product",
        "local_changes",
        "lo",
        "hi",
        wall_clock("lo").alias("lo_ts"),
        wall_clock("hi").alias("hi_ts"),
        "rows",
    )


def visits_from_pieces(pieces: DataFrame) -> DataFrame:
    """One row per visit from all ``visit_pieces`` of the users in question."""
    return _joined_pieces(pieces.withColumn("owner", F.struct("user_id")).drop("user_id"))


def _joined_pieces(pieces: DataFrame) -> DataFrame:
    return (
        pieces.join(_bucket_offsets(pieces), ["owner", "bucket"])
        .withColumn("visit_no", (F.col("offset") + F.col("local_changes")).cast("bigint"))
        .groupBy("category", "product", "owner", "visit_no")
        .agg(
            F.min("lo").alias("start_sec"),
            F.max("hi").alias("end_sec"),
            F.sum("rows").cast("bigint").alias("event_count"),
        )
        .select(
            "category",
            "product",
            "owner.user_id",
            "visit_no",
            wall_clock("start_sec").alias("visit_start"),
            wall_clock("end_sec").alias("visit_end"),
            "start_sec",
            "end_sec",
            "event_count",
            (F.col("end_sec") - F.col("start_sec")).cast("bigint").alias("duration_seconds"),
        )
    )


def visit_rows(
    events: DataFrame,
    ties: str = "rows",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per visit of normalised events.

    Columns: category, product, user_id, visit_no, visit_start, visit_end,
    start_sec, end_sec, duration_seconds, event_count. Every visit is kept,
    even when several share bounds. Visits are assembled from per-bucket
    pieces, so the join with the bucket offsets and the final shuffle carry
    one row per piece, not per event.
    """
    return _joined_pieces(_pieces(_local_runs(_visit_events(events, bucket_seconds), ties)))


def visit_table(events: DataFrame, ties: str = "rows", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Public visit table: one row per (category, product, user_id, visit_no)."""
    return visit_rows(events, ties, bucket_seconds).select(
        "category",
        "product",
        "user_id",
        "visit_no",
        "visit_start",
        "visit_end",
        "duration_seconds",
        "event_count",
    )


def number_visits(
    events: DataFrame, ties: str = "rows", bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Add ``visit_no`` to every normalised event; null-time rows get null."""
    base = events.drop("visit_no")
    offsets = _bucket_offsets(_pieces(_local_runs(_visit_events(base, bucket_seconds), ties)))
    used = {"user_id": "owner.user_id", "product": "product", "category": "category", "event_seconds": "sec"}
    others = {c: f"_other_{c}" for c in base.columns if c not in used}
    rows = base.select(*used, *[F.col(f"`{c}`").alias(name) for c, name in others.items()])
    numbered = _local_runs(_by_hour(rows, bucket_seconds), ties).join(offsets, ["owner", "bucket"], "left")
    places = used | {c: f"`{name}`" for c, name in others.items()}
    return numbered.select(
        *[F.col(places[c]).alias(c) for c in base.columns],
        (F.col("offset") + F.col("local_changes")).cast("bigint").alias("visit_no"),
    )


def product_dwell(visits: DataFrame) -> DataFrame:
    """Per (category, product): dwell_seconds, visit_count, visitor_count.

    A null user counts as one visitor. Visitors are counted in two steps
    (per product and user, then per product) so no group holds raw visits.
    """
    per_user = visits.groupBy("category", "product", "user_id").agg(
        F.sum("duration_seconds").alias("d"), F.count(F.lit(1)).alias("v")
    )
    return per_user.groupBy("category", "product").agg(
        F.sum("d").cast("bigint").alias("dwell_seconds"),
        F.sum("v").cast("bigint").alias("visit_count"),
        F.count(F.lit(1)).cast("bigint").alias("visitor_count"),
    )
