"""Readers for the event tables.

The event table has five nullable text columns bound by position:
category, product, user_id, event_time, event_type. Binding by position
mirrors the CSV exports, whose header text is padded and not trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_COLUMNS = ("category", "product", "user_id", "event_time", "event_type")
FEED_COLUMNS = ("feed_offset", "received_at") + EVENT_COLUMNS
LINE_COLUMNS = ("file_name", "line_no", "line")

EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS])
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in EVENT_COLUMNS]
)
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def bind_event_columns(df: DataFrame, offset: int = 0) -> DataFrame:
    """Name the five event columns by position, starting at ``offset``.

    Columns after the five are kept under their own names.
    """
    cols = df.columns
    if len(cols) < offset + len(EVENT_COLUMNS):
        raise ValueError(f"expected at least {offset + len(EVENT_COLUMNS)} columns, got {cols}")
    named = [
        F.col(f"`{cols[offset + i]}`").cast("string").alias(name)
        for i, name in enumerate(EVENT_COLUMNS)
    ]
    rest = [F.col(f"`{c}`") for j, c in enumerate(cols) if j < offset or j >= offset + len(EVENT_COLUMNS)]
    return df.select(*rest[:offset], *named, *rest[offset:])


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event table stored as Parquet, binding the five columns by position."""
    return bind_event_columns(spark.read.parquet(path))


def read_event_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the collector feed: feed_offset, received_at, then the five event columns."""
    df = spark.read.parquet(path)
    cols = df.columns
    return df.select(
        F.col(f"`{cols[0]}`").cast("bigint").alias("feed_offset"),
        F.col(f"`{cols[1]}`").cast("timestamp").alias("received_at"),
        *[F.col(f"`{cols[2 + i]}`").cast("string").alias(n) for i, n in enumerate(EVENT_COLUMNS)],
    )


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw export lines: file_name, line_no, line."""
    df = spark.read.parquet(path)
    cols = df.columns
    return df.select(
        F.col(f"`{cols[0]}`").cast("string").alias("file_name"),
        F.col(f"`{cols[1]}`").cast("bigint").alias("line_no"),
        F.col(f"`{cols[2]}`").cast("string").alias("line"),
    )
