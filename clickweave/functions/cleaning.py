"""Cleaning of raw export text.

All values arrive as text padded by a fixed-width exporter. Cleaning trims
blanks at both ends and turns empty text into null; case, inner blanks and
Unicode are kept. Event times are wall-clock text with no zone; the valid-time
rule accepts ``yyyy-MM-dd HH:mm:ss`` (after removing blanks around colons),
optionally followed by a fraction that is dropped, and only real date-times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of an event time once blanks around colons are removed:
# date, one blank, time, optional fraction of a second.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim blanks at both ends; empty text becomes null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != F.lit(""), trimmed)


def repair_time_text(c: Column | str) -> Column:
    """Trim the time text and remove blanks next to colons (``12:34: 56``)."""
    return F.regexp_replace(F.trim(_col(c)), r" *: *", ":")


def is_valid_time(c: Column | str) -> Column:
    """True when the raw time text names a real date-time under the rule."""
    return parse_event_time(c).isNotNull()


def parse_event_time(c: Column | str) -> Column:
    """Raw time text to a zone-free ``timestamp_ntz`` in whole seconds, or null.

    The shape is checked first, so the cast only sees ``yyyy-MM-dd HH:mm:ss``;
    ``try_cast`` then rejects impossible dates such as ``2026-02-30`` or
    ``0000-00-00``. A fraction is cut off, never rounded.
    """
    trimmed = F.trim(_col(c))
    repaired = repair_time_text(c)
    # Most times need no repair; testing them as they are saves the replacement.
    whole = F.when(trimmed.rlike(EVENT_TIME_PATTERN), F.substring(trimmed, 1, 19)).when(
        repaired.rlike(EVENT_TIME_PATTERN), F.substring(repaired, 1, 19)
    )
    return whole.try_cast("timestamp_ntz")


def event_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of the same wall clock.

    ``unix_timestamp`` on a ``timestamp_ntz`` ignores the session time zone,
    so the value is the same in any zone, including across daylight-saving
    changes.
    """
    return F.unix_timestamp(_col(ts))


def has_fraction(c: Column | str) -> Column:
    """True when the repaired time text carries a fraction of a second."""
    return repair_time_text(c).rlike(r"\.\d+\z")


def has_blank_next_to_colon(c: Column | str) -> Column:
    """True when the trimmed time text has a blank before or after a colon."""
    return F.trim(_col(c)).rlike(r"( :|: )")
