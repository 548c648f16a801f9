"""Shared pieces of the report plans.

Every report function takes ``(spark, data_dir)``: ``data_dir`` is a folder
holding the tables as ``<name>.parquet``. The DataFrame-level operators in
``clickweave.operators`` do the work; these plans only wire tables to them.

Each plan module also carries, as ``*_SQL`` constants, a plain DuckDB
statement of what the report returns over the same tables (registered as
views named ``shop_events``, ``event_feed`` and ``event_lines``). Those
statements use the textbook per-key windows, so they check the skew-safe
Spark plans against an independent formulation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators.normalize import normalize_events
from clickweave.sources.tables import read_event_feed, read_event_lines, read_events

SHOP_EVENTS = "shop_events"
EVENT_FEED = "event_feed"
EVENT_LINES = "event_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw shop events, five text columns bound by position."""
    return read_events(spark, table_path(data_dir, SHOP_EVENTS))


def clean_shop_events(spark: SparkSession, data_dir: str, trim: bool = True) -> DataFrame:
    """Shop events with clean values and typed time (see ``normalize_events``)."""
    return normalize_events(shop_events(spark, data_dir), trim=trim)


def event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_event_feed(spark, table_path(data_dir, EVENT_FEED))


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_event_lines(spark, table_path(data_dir, EVENT_LINES))


# ---------------------------------------------------------------------------
# DuckDB fragments for the check statements.

# Valid-time rule: trim, drop blanks next to colons, exact shape with an
# optional fraction, real date-time; the fraction is cut off.
DUCK_TIME = (
    "CASE WHEN regexp_full_match(regexp_replace(trim({c}, ' '), ' *: *', ':', 'g'), "
    "'\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?') "
    "THEN try_strptime(substr(regexp_replace(trim({c}, ' '), ' *: *', ':', 'g'), 1, 19), "
    "'%Y-%m-%d %H:%M:%S') END"
)


def duck_clean(c: str) -> str:
    return f"nullif(trim({c}, ' '), '')"


def duck_events_cte(source: str = "shop_events", trim: bool = True, extra: str = "") -> str:
    """CTE ``ev``: clean columns, typed time ``ts`` and seconds ``sec``.

    ``extra`` lists further source columns to carry, with a trailing comma.
    """
    txt = duck_clean if trim else (lambda c: c)
    return f"""ev AS (
  SELECT {extra} {txt('category')} AS category, {txt('product')} AS product, {txt('user_id')} AS user_id,
         {txt('event_type')} AS event_type, event_time AS time_text,
         CAST({DUCK_TIME.format(c='event_time')} AS TIMESTAMP) AS ts
  FROM {source}),
evs AS (SELECT *, CAST(epoch(ts) AS BIGINT) AS sec FROM ev)"""


def duck_sessions_cte(gap: int = 299, src: str = "evs") -> str:
    """CTEs ``sn`` (valid rows with session_no) and ``ss`` (one row per session).

    The running sum uses a RANGE frame: rows at the same second are peers and
    share a number whichever of them the first window ordered first.
    """
    return f"""sg AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY category, user_id ORDER BY sec) > {gap}
                 THEN 1 ELSE 0 END AS f
  FROM {src} WHERE sec IS NOT NULL),
sn AS (
  SELECT *, sum(f) OVER (PARTITION BY category, user_id ORDER BY sec
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM sg),
ss AS (
  SELECT category, user_id, session_no, min(ts) AS session_start, max(ts) AS session_end,
         CAST(max(sec) - min(sec) AS BIGINT) AS duration_seconds, CAST(count(*) AS BIGINT) AS event_count
  FROM sn GROUP BY category, user_id, session_no)"""


def duck_visits_cte(peers: bool = False, src: str = "evs") -> str:
    """CTEs ``vn`` (valid rows with visit_no) and ``vv`` (one row per visit)."""
    order = "sec, product NULLS FIRST, category NULLS FIRST"
    frame = (
        "ORDER BY sec RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        if peers
        else f"ORDER BY {order} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    return f"""vl AS (
  SELECT *, lag(product) OVER (PARTITION BY user_id ORDER BY {order}) AS prev_product
  FROM {src} WHERE sec IS NOT NULL),
vf AS (
  SELECT *, CASE WHEN prev_product IS NOT NULL AND product IS NOT NULL AND prev_product <> product
                 THEN 1 ELSE 0 END AS chg FROM vl),
vn AS (SELECT *, sum(chg) OVER (PARTITION BY user_id {frame}) AS visit_no FROM vf),
vv AS (
  SELECT category, product, user_id, CAST(visit_no AS BIGINT) AS visit_no,
         min(ts) AS visit_start, max(ts) AS visit_end,
         CAST(max(sec) - min(sec) AS BIGINT) AS duration_seconds, CAST(count(*) AS BIGINT) AS event_count
  FROM vn GROUP BY category, product, user_id, visit_no)"""


def duck_band(c: str) -> str:
    return (
        f"CASE WHEN {c} < 60 THEN '< 1' WHEN {c} <= 300 THEN '1 to 5' "
        f"WHEN {c} > 300 THEN '> 5' END"
    )


def duck_ts_text(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"
