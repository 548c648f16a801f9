"""Small event tables for the tests: times are given in seconds after one fixed moment."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime, timedelta

from clickweave.operators.normalize import normalize_events
from clickweave.sources.tables import EVENT_SCHEMA

BASE = datetime(2026, 3, 1, 12, 0, 0)


def t(seconds: float) -> str:
    """Event time text for ``seconds`` after 2026-03-01 12:00:00."""
    whole = int(seconds)
    text = (BASE + timedelta(seconds=whole)).strftime("%Y-%m-%d %H:%M:%S")
    frac = seconds - whole
    if frac:
        text += f"{frac:.3f}"[1:]
    return text


def raw_events(spark, rows):
    """Raw event rows (category, product, user_id, event_time, event_type) as text."""
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def events(spark, rows):
    """Normalised events from (category, product, user_id, seconds-or-text[, type]) tuples."""
    out = []
    for r in rows:
        cat, prod, user, when = r[:4]
        kind = r[4] if len(r) > 4 else "view"
        text = t(when) if isinstance(when, (int, float)) else when
        out.append((cat, prod, user, text, kind))
    return normalize_events(raw_events(spark, out))


def seconds_of(ts) -> int:
    return int((ts - BASE).total_seconds())


def shuffles(df) -> list[str]:
    """The places of a plan, before it runs, at which rows are dealt out anew."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return [line.strip() for line in text.getvalue().splitlines() if "Exchange" in line]
