"""Normalisation of raw event rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.functions.cleaning import clean_text, event_seconds, parse_event_time

TEXT_COLUMNS = ("category", "product", "user_id", "event_type")


def normalize_events(df: DataFrame, trim: bool = True, keep_time_text: bool = True) -> DataFrame:
    """Clean the text columns and type the event time.

    * ``category``, ``product``, ``user_id``, ``event_type``: trimmed, empty
      becomes null (``trim=False`` keeps them exactly as stored).
    * ``event_time``: ``timestamp_ntz`` in whole seconds under the valid-time
      rule, null when the text is missing or invalid.
    * ``event_seconds``: the same time as seconds since 1970-01-01 00:00:00.
    * ``time_text``: the original time text, untrimmed.

    One output row per input row; other columns are passed through.
    """
    raw_time = F.col("event_time")
    cleaned = {c: (clean_text(c) if trim else F.col(c)) for c in TEXT_COLUMNS}
    out = df.withColumns(
        {
            **cleaned,
            "time_text": raw_time,
            "event_time": parse_event_time(raw_time),
        }
    ).withColumn("event_seconds", event_seconds("event_time"))
    if not keep_time_text:
        out = out.drop("time_text")
    base = ["category", "product", "user_id", "event_time", "event_type", "event_seconds"]
    if keep_time_text:
        base.append("time_text")
    extra = [c for c in out.columns if c not in base]
    return out.select(*base, *extra)
