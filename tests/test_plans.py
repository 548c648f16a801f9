"""Physical plan shape of the main jobs: built-ins only, pruned scans, no pair explosions."""

import contextlib
import io
import os
import re

import pytest

from clickweave.plans import event_reports, product_reports, session_reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def nodes(text: str, name: str) -> list[str]:
    """Detail blocks of every node called ``name`` in a formatted plan."""
    blocks = re.split(r"\n(?=\(\d+\) )", text)
    return [b for b in blocks if re.match(rf"\(\d+\) {name}\b", b)]


CORE = {
    "enrich_events_by_session": session_reports.enriched_events,
    "median_session_length_per_category": session_reports.median_session_length_per_category,
    "user_time_band_per_category": session_reports.user_time_band_per_category,
    "top_ten_products_per_category": product_reports.top_ten_products_per_category,
    "product_visit_numbers": product_reports.product_visit_numbers,
    "product_transitions": product_reports.product_transitions,
    "heavy_users": event_reports.heavy_users,
    "session_event_type_funnel": session_reports.session_event_type_funnel,
}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(CORE))
def test_core_jobs_stay_in_the_jvm(spark, small, name):
    text = plan_text(CORE[name](spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in text
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


@pytest.mark.parametrize("name", sorted(CORE))
def test_time_is_never_parsed_in_a_filter(spark, small, name):
    text = plan_text(CORE[name](spark, small))
    assert not [f for f in nodes(text, "Filter") if "RLIKE" in f]


def test_median_scan_reads_only_needed_columns(spark, small):
    text = plan_text(session_reports.median_session_length_per_category(spark, small))
    schema = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schema and all("product" not in s and "event_type" not in s for s in schema)


def test_top_k_is_limited_before_the_shuffle(spark, small):
    text = plan_text(product_reports.top_ten_products_per_category(spark, small))
    assert text.count("WindowGroupLimit") >= 2


def test_sessions_never_window_over_a_whole_key(spark, small):
    """Every window over raw time rows is partitioned by a time bucket too."""
    text = plan_text(session_reports.median_session_length_per_category(spark, small))
    windows = nodes(text, "Window")
    ordered_by_sec = [w for w in windows if re.search(r"sec#\d+L? ASC", w)]
    assert ordered_by_sec and all("bucket" in w for w in ordered_by_sec)
