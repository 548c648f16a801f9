"""Gap sessions closed by an event-time watermark, each emitted once.

Spark's ``session_window`` groups one key's events into sessions separated
by more than the gap; with a watermark on event time and append output, a
session is emitted once, when the watermark passes its end, and rows that
arrive behind the watermark are dropped. ``session_window`` merges events
exactly one gap apart, so a 299-second gap keeps 299 s inside a session and
splits at 300 s, as the batch rule does.

The watermark needs an instant, so the wall-clock time is mapped to the
instant with the same UTC reading (``timestamp_seconds`` of its seconds);
that keeps the result independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.cleaning import event_seconds, parse_event_time
from clickweave.operators.normalize import normalize_events
from clickweave.operators.sessions import DEFAULT_MAX_GAP_SECONDS
from clickweave.sources.tables import EVENT_COLUMNS

MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def closed_sessions(
    feed: DataFrame,
    max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS,
    watermark_delay: str = "30 minutes",
) -> DataFrame:
    """Streaming sessions of cleaned feed rows, closed by the watermark.

    Redeliveries (the same five raw texts again) are dropped while they are
    within the watermark delay, with state that the watermark expires.
    Columns: category, user_id, session_start, session_end, duration_seconds,
    event_count. Rows with no valid time are left out.
    """
    instant = F.timestamp_seconds(event_seconds(parse_event_time("event_time")))
    raw = (
        feed.withColumn("event_instant", instant)
        .where(F.col("event_instant").isNotNull())
        .withWatermark("event_instant", watermark_delay)
        .dropDuplicatesWithinWatermark(list(EVENT_COLUMNS))
    )
    ev = normalize_events(raw, keep_time_text=False)
    windowed = (
        ev.groupBy("category", "user_id", F.session_window("event_instant", f"{max_gap_seconds} seconds"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.min("event_seconds").alias("start_sec"),
            F.max("event_seconds").alias("end_sec"),
            F.count(F.lit(1)).cast("bigint").alias("event_count"),
        )
    )
    return windowed.select(
        "category",
        "user_id",
        "session_start",
        "session_end",
        (F.col("end_sec") - F.col("start_sec")).cast("bigint").alias("duration_seconds"),
        "event_count",
    )


def write_closed_sessions(sessions: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append each closed session once to a Parquet table (exactly once via the checkpoint).

    Events are merged into sessions before the shuffle as well as after it, so
    a heavy account sends a session per task, not its events, to the task that
    keeps its state. The setting for this is read when the query starts.
    """
    writer = (
        sessions.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    settings = sessions.sparkSession.conf
    before = settings.get(MERGE_BEFORE_SHUFFLE)
    settings.set(MERGE_BEFORE_SHUFFLE, True)
    try:
        q = writer.start()
    finally:
        settings.set(MERGE_BEFORE_SHUFFLE, before)
    if available_now:
        q.awaitTermination()
    return q
