"""Streaming: feed files as a stream, first-delivery dedup, incremental tables."""
from clickweave.streaming.watermark import closed_sessions, write_closed_sessions

__all__ = [
    "closed_sessions",
    "write_closed_sessions",
]
