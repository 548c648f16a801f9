"""Column expressions shared by every operator: cleaning, time parsing, labels."""

from clickweave.functions.cleaning import (
    EVENT_TIME_PATTERN,
    clean_text,
    event_seconds,
    has_blank_next_to_colon,
    has_fraction,
    is_valid_time,
    parse_event_time,
    repair_time_text,
)
from clickweave.functions.labels import (
    BAND_HIGH,
    BAND_LOW,
    BAND_MID,
    session_id,
    time_band,
    time_text,
)

__all__ = [
    "EVENT_TIME_PATTERN",
    "clean_text",
    "event_seconds",
    "has_blank_next_to_colon",
    "has_fraction",
    "is_valid_time",
    "parse_event_time",
    "repair_time_text",
    "BAND_HIGH",
    "BAND_LOW",
    "BAND_MID",
    "session_id",
    "time_band",
    "time_text",
]
