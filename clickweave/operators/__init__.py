"""DataFrame operators: normalisation, gap sessions, product visits, ranking."""

from clickweave.operators.normalize import normalize_events
from clickweave.operators.ranking import (
    approx_quantiles,
    exact_median,
    exact_quantiles,
    top_dense_ranks,
)
from clickweave.operators.sessions import (
    DEFAULT_BUCKET_SECONDS,
    DEFAULT_MAX_GAP_SECONDS,
    enrich_with_sessions,
    link_intervals,
    number_sessions,
    session_intervals,
    session_rows,
    session_table,
)
from clickweave.operators.transitions import consecutive_pairs, count_transitions
from clickweave.operators.visits import (
    number_visits,
    product_dwell,
    visit_rows,
    visit_table,
)

__all__ = [
    "DEFAULT_BUCKET_SECONDS",
    "DEFAULT_MAX_GAP_SECONDS",
    "approx_quantiles",
    "consecutive_pairs",
    "count_transitions",
    "enrich_with_sessions",
    "exact_median",
    "exact_quantiles",
    "link_intervals",
    "normalize_events",
    "number_sessions",
    "number_visits",
    "product_dwell",
    "session_intervals",
    "session_rows",
    "session_table",
    "top_dense_ranks",
    "visit_rows",
    "visit_table",
]
