"""Gap sessions.

A gap session is a maximal run of one key's events (by default one user in
one category) in time order with no gap above ``max_gap_seconds`` between
consecutive distinct times. A gap of exactly ``max_gap_seconds`` continues the
session; one second more starts a new one. Sessions have no length limit.

Skew-safe plan
--------------
A plain ``Window.partitionBy(category, user_id)`` sends all events of one key
to one task; a robot account holding a large share of all rows then becomes
one huge sort. The plan here never does that:

1. **Distinct times.** Events are dealt out by (key, hour bucket), the only
   time they are shuffled, and reduced to distinct seconds with a row count.
2. **Local sessions.** A window over (key, bucket) ordered by second splits
   each bucket on gaps. A window partition holds at most ``bucket_seconds``
   rows, whatever the key's share of the data.
3. **Linking.** The local intervals (a few per key and bucket) are linked by
   a second window over the key, ordered by start: an interval starts a new
   session when its start is more than ``max_gap_seconds`` after the previous
   interval's end. That table grows with the key's time span, not its rows.

Session numbers produced this way equal the count of gaps above the
threshold between consecutive distinct times, which is what the per-key
window would give. Events get their session number through an equi-join on
(key, bucket) with a range condition; a bucket holds at most
``bucket_seconds / (max_gap_seconds + 1) + 1`` intervals, so each event meets
a small bounded set of candidates. Where only a session's bounds are wanted,
events find them within their bucket, and only intervals near its edges are
linked and joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.functions.labels import session_id, time_text

DEFAULT_MAX_GAP_SECONDS = 299
DEFAULT_BUCKET_SECONDS = 3600
SESSION_KEYS = ("category", "user_id")
# Salt range for rows without a valid time: they never join a session, and the
# salt keeps them from piling into one join partition. It lies below every real time.
_UNTIMED_SALT = 4096
_BEFORE_ALL_TIMES = -(1 << 62)


def time_bucket(seconds: Column | str, bucket_seconds: int) -> Column:
    """Bucket number of a time in seconds: floor(seconds / bucket_seconds)."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.floor(s / F.lit(bucket_seconds)).cast("bigint")


def null_safe_equal(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Conjunction of null-safe equalities, so a null key matches a null key.

    Also used for derived keys that are never null: a plain equality would
    let the optimizer infer ``IS NOT NULL`` on them and push that test down
    to the scan, where the time would be parsed a second time.
    """
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def salted_time_key(df: DataFrame, key: Column | str) -> Column:
    """``key`` where it is not null, else a salt below all times from a hash of the row.

    Used as a join key for rows without a valid time, which never match: the
    salt spreads them over partitions instead of one null-key partition, and
    being a hash of the row it gives the same value when a task is retried.
    """
    k = F.col(key) if isinstance(key, str) else key
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    return F.coalesce(k, F.lit(_BEFORE_ALL_TIMES) - row_hash.bitwiseAND(F.lit(_UNTIMED_SALT - 1)))


def wall_clock(seconds: str) -> Column:
    """The ``timestamp_ntz`` that lies so many seconds after 1970-01-01 00:00:00."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col(seconds))


def distinct_times(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    seconds_col: str = "event_seconds",
    extra: dict[str, Column] | None = None,
    apart: Sequence[str] = (),
) -> DataFrame:
    """One row per (keys, bucket, second) with a valid time, and its row count.

    ``extra`` names further aggregates over the events of a second; events that
    differ in a column of ``apart`` get rows of their own. Events are
    dealt out by (keys, bucket) first: nearly all seconds are distinct, so
    counting them where they are read would hold a whole file part in memory
    and spare no row. Rows without a valid time are dropped after the
    aggregate, on its output: a filter on the parsed time placed before it
    would be pushed down into the scan, where the time would be parsed a
    second time.
    """
    more = [agg.alias(name) for name, agg in (extra or {}).items()]
    return (
        events.withColumn("sec", F.col(seconds_col))
        .withColumn("bucket", time_bucket("sec", bucket_seconds))
        .repartition(*keys, "bucket")
        .groupBy(*keys, "bucket", "sec", *apart)
        .agg(F.count(F.lit(1)).alias("rows"), F.min("sec").alias("_timed"), *more)
        .where(F.col("_timed").isNotNull())
        .withColumn("ts", wall_clock("sec"))
        .drop("_timed")
    )


def local_intervals(
    times: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS,
    extra: dict[str, Column] | None = None,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Split each (keys, bucket) on gaps: one row per local interval.

    Columns: keys, bucket, local_no, lo, hi (seconds), lo_ts, hi_ts, rows, and
    one per ``extra`` aggregate over the interval's seconds. With ``apart``,
    each value of these columns has its own row, from its first to its last
    time in the interval; gaps are still those between all times, and linking
    such rows gives the same sessions.
    """
    more = [agg.alias(name) for name, agg in (extra or {}).items()]
    w = Window.partitionBy(*keys, "bucket").orderBy("sec")
    flagged = times.withColumn(
        "gap_flag",
        F.when(F.col("sec") - F.lag("sec").over(w) > F.lit(max_gap_seconds), 1).otherwise(0),
    ).withColumn(
        "local_no",
        F.sum("gap_flag").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return flagged.groupBy(*keys, "bucket", "local_no", *apart).agg(
        F.min("sec").alias("lo"),
        F.max("sec").alias("hi"),
        F.min("ts").alias("lo_ts"),
        F.max("ts").alias("hi_ts"),
        F.sum("rows").alias("rows"),
        *more,
    )


def link_intervals(
    intervals: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS,
) -> DataFrame:
    """Number sessions over the time intervals of each key.

    ``intervals`` needs keys, lo, hi, lo_ts, hi_ts. An interval starts a new
    session when its start is more than ``max_gap_seconds`` after the latest
    end among the intervals before it, so intervals may overlap (as when new
    events are merged into existing sessions). Adds ``session_no`` (count of
    gaps above the threshold before the interval, from 0) and the session's
    bounds ``session_start``/``session_end`` (timestamps) and
    ``start_sec``/``end_sec`` on every interval.
    """
    w = Window.partitionBy(*keys).orderBy("lo", "hi")
    latest_end = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    numbered = intervals.withColumn(
        "link_flag",
        F.when(F.col("lo") - latest_end > F.lit(max_gap_seconds), 1).otherwise(0),
    ).withColumn(
        "session_no",
        F.sum("link_flag").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    ws = Window.partitionBy(*keys, "session_no")
    return numbered.drop("link_flag").withColumns(
        {
            "session_start": F.min("lo_ts").over(ws),
            "session_end": F.max("hi_ts").over(ws),
            "start_sec": F.min("lo").over(ws),
            "end_sec": F.max("hi").over(ws),
        }
    )


def session_intervals(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Linked local intervals of normalised events (see the module notes)."""
    times = distinct_times(events, keys, bucket_seconds)
    return link_intervals(local_intervals(times, keys, max_gap_seconds), keys, max_gap_seconds)


def sessions_from_intervals(
    linked: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per session from linked intervals.

    Columns: keys, session_no, session_start, session_end, start_sec, end_sec,
    duration_seconds, event_count, and one column per ``extra`` aggregate.
    """
    more = [agg.alias(name) for name, agg in (extra or {}).items()]
    return (
        linked.groupBy(*keys, "session_no")
        .agg(
            F.min("lo_ts").alias("session_start"),
            F.max("hi_ts").alias("session_end"),
            F.min("lo").alias("start_sec"),
            F.max("hi").alias("end_sec"),
            F.sum("rows").cast("bigint").alias("event_count"),
            *more,
        )
        .withColumn("duration_seconds", (F.col("end_sec") - F.col("start_sec")).cast("bigint"))
    )


def session_rows(
    events: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per gap session of normalised events, with internal columns.

    Rows with a null time take no part. Keeps ``session_no``, ``start_sec``
    and ``end_sec`` for further reports.
    """
    linked = session_intervals(events, keys, max_gap_seconds, bucket_seconds)
    return sessions_from_intervals(linked, keys)


def session_table(
    events: DataFrame,
    max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS,
    id_columns: Sequence[str] = ("category", "user_id"),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per (category, user_id, session_start) of normalised events.

    Columns: category, user_id, session_start, session_end, duration_seconds,
    event_count, session_id. ``id_columns`` chooses the text hashed into the
    id before the bounds (``("category",)`` leaves the user out).
    """
    s = session_rows(events, SESSION_KEYS, max_gap_seconds, bucket_seconds)
    return s.select(
        "category",
        "user_id",
        "session_start",
        "session_end",
        "duration_seconds",
        "event_count",
        session_id(*id_columns, time_text("session_start"), time_text("session_end")).alias("session_id"),
    )


def label_with_sessions(
    events: DataFrame,
    linked: DataFrame,
    keys: Sequence[str],
    bucket_seconds: int,
    take: dict[str, Column],
) -> DataFrame:
    """Left-join every event to the linked interval holding its time.

    ``events`` needs the key columns and ``event_seconds``; ``linked`` comes
    from ``session_intervals`` over the same keys and bucket width.

    ``take`` maps output names to expressions over the interval side, which is
    exposed with columns prefixed ``_iv_``. Events without a valid time get
    nulls; they carry a salted negative bucket so they spread over partitions.
    """
    ev = events.withColumn(
        "_bucket", salted_time_key(events, time_bucket("event_seconds", bucket_seconds))
    )
    iv = linked.select([F.col(c).alias(f"_iv_{c}") for c in linked.columns])
    cond = null_safe_equal(ev, iv, [(k, f"_iv_{k}") for k in keys])
    cond = (
        cond
        & ev["_bucket"].eqNullSafe(iv["_iv_bucket"])
        & (ev["event_seconds"] >= iv["_iv_lo"])
        & (ev["event_seconds"] <= iv["_iv_hi"])
    )
    joined = ev.join(iv, cond, "left")
    return joined.withColumns(take).select(*events.columns, *take.keys())


def enrich_with_sessions(
    events: DataFrame,
    max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS,
    id_columns: Sequence[str] = ("category", "user_id"),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Label every normalised event with its session's start, end and id.

    One output row per input row, duplicates included; rows with a null time
    keep null session columns. Columns already named ``session_start``,
    ``session_end`` or ``session_id`` are replaced, other columns pass
    through, so enrichment can be repeated.
    """
    base = events.drop("session_start", "session_end", "session_id")
    local = local_intervals(distinct_times(base, SESSION_KEYS, bucket_seconds), SESSION_KEYS, max_gap_seconds)
    # Other intervals are too far from the times of the next buckets, so they are whole sessions.
    before = F.col("lo") - F.col("bucket") * bucket_seconds + 1
    after = (F.col("bucket") + 1) * bucket_seconds - F.col("hi")
    edges = link_intervals(local.where(F.least(before, after) <= max_gap_seconds), SESSION_KEYS, max_gap_seconds)
    # A struct equals another one with the same nulls, so missing categories and users join as well.
    key = F.struct(*SESSION_KEYS)
    edges = edges.select(
        key.alias("_key"), F.col("bucket").alias("_bucket"), *[F.col(c).alias(f"_{c}") for c in ("lo", "hi", "start_sec", "end_sec")]
    )
    others = [F.col(f"`{c}`") for c in base.columns if c not in SESSION_KEYS]
    rows = base.select(
        key.alias("_key"), salted_time_key(base, time_bucket("event_seconds", bucket_seconds)).alias("_bucket"), *others
    ).repartition("_key", "_bucket")
    in_time = Window.partitionBy("_key", "_bucket").orderBy("event_seconds")
    gap = F.col("event_seconds") - F.lag("event_seconds").over(in_time) > max_gap_seconds
    rows = rows.withColumn("_gap", F.when(gap, 1).otherwise(0)).withColumn("_local_no", F.sum("_gap").over(in_time))
    interval = Window.partitionBy("_key", "_bucket", "_local_no")
    rows = rows.withColumns({"_first": F.min("event_seconds").over(interval), "_last": F.max("event_seconds").over(interval)})
    # Not an equality on the first time: rows would have to be dealt out by it, too.
    same = (rows["_key"] == edges["_key"]) & (rows["_bucket"] == edges["_bucket"]) & rows["_first"].between(edges["_lo"], edges["_hi"])
    found = rows.join(edges, same, "left").select(
        *[rows["_key"][c].alias(c) if c in SESSION_KEYS else rows[f"`{c}`"] for c in base.columns],
        F.coalesce("_start_sec", "_first").alias("_start"),
        F.coalesce("_end_sec", "_last").alias("_end"),
    )
    found = found.withColumns({"session_start": wall_clock("_start"), "session_end": wall_clock("_end")})
    return found.withColumn(
        "session_id", session_id(*id_columns, time_text("session_start"), time_text("session_end"))
    ).drop("_start", "_end")


def number_sessions(
    events: DataFrame,
    max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``session_no`` to every normalised event: gaps so far, from 0.

    Rows with equal times share a number; null-time rows get null.
    """
    base = events.drop("session_no")
    linked = session_intervals(base, SESSION_KEYS, max_gap_seconds, bucket_seconds)
    take = {"session_no": F.col("_iv_session_no").cast("bigint")}
    return label_with_sessions(base, linked, SESSION_KEYS, bucket_seconds, take)
