"""Derived labels: session ids and time bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time band labels for a user's total seconds: below 60, 60 to 300 inclusive,
# above 300.
BAND_LOW = "< 1"
BAND_MID = "1 to 5"
BAND_HIGH = "> 5"
BAND_LOW_BELOW_SECONDS = 60
BAND_HIGH_ABOVE_SECONDS = 300


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_band(total_seconds: Column | str) -> Column:
    """Band label of a total in seconds; a null total gives a null label."""
    total = _col(total_seconds)
    return (
        F.when(total < BAND_LOW_BELOW_SECONDS, F.lit(BAND_LOW))
        .when(total <= BAND_HIGH_ABOVE_SECONDS, F.lit(BAND_MID))
        .when(total > BAND_HIGH_ABOVE_SECONDS, F.lit(BAND_HIGH))
    )


def time_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a whole-second ``timestamp_ntz``.

    A plain cast is used on purpose: ``date_format`` goes through the session
    time zone and shifts wall-clock times inside a daylight-saving gap.
    """
    return _col(ts).cast("string")


def session_id(*parts: Column | str) -> Column:
    """Lowercase hex MD5 of the parts joined without separator.

    Times are rendered as ``yyyy-MM-dd HH:mm:ss``. Null when any part is null.
    The id is a label only; grouping always uses the natural keys.
    """
    return F.md5(F.concat(*[_col(p) for p in parts]))
