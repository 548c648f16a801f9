"""Readers and writers for event tables, CSV exports and the event feed."""

from clickweave.sources.csv_lines import read_events_csv, register_events_csv
from clickweave.sources.tables import (
    EVENT_COLUMNS,
    FEED_COLUMNS,
    LINE_COLUMNS,
    bind_event_columns,
    read_event_feed,
    read_event_lines,
    read_events,
)
from clickweave.sources.writers import (
    replace_table,
    write_partitioned_by_date,
)

__all__ = [
    "EVENT_COLUMNS",
    "FEED_COLUMNS",
    "LINE_COLUMNS",
    "bind_event_columns",
    "read_event_feed",
    "read_event_lines",
    "read_events",
    "read_events_csv",
    "register_events_csv",
    "replace_table",
    "write_partitioned_by_date",
]
