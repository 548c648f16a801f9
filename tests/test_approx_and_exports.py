"""Approximate reports within their error bounds; exports that round-trip."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickweave.operators.ranking import nearest_quantiles
from clickweave.plans import event_reports, export_reports, product_reports, session_reports
from clickweave.plans.common import clean_shop_events
from clickweave.operators.sessions import session_rows

from compare import assert_same, duck


@pytest.fixture(scope="module")
def table_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def durations(spark, table_dir):
    s = session_rows(clean_shop_events(spark, table_dir)).select("category", "duration_seconds").toPandas()
    return {k: np.sort(g["duration_seconds"].to_numpy()) for k, g in s.groupby("category", dropna=False)}


def _key(k):
    return None if k is None or (isinstance(k, float) and np.isnan(k)) else k


def _exact_q(d, q):
    return float(np.quantile(d, q, method="linear"))


def test_approx_median_within_bounds(spark, table_dir, durations):
    got = event_reports.approx_median_session_length(spark, table_dir).collect()
    lookup = {_key(k): v for k, v in durations.items()}
    assert len(got) == len(lookup)
    for r in got:
        d = lookup[r["category"]]
        assert r["session_count"] == len(d)
        m = r["median_seconds"]
        assert m in set(d.tolist())
        if len(d) < 100:
            n = len(d)
            assert m in (d[(n - 1) // 2], d[n // 2])
        else:
            assert _exact_q(d, 0.49) <= m <= _exact_q(d, 0.51)


def test_approx_quantiles_within_bounds(spark, table_dir, durations):
    lookup = {_key(k): v for k, v in durations.items()}
    for r in event_reports.approx_session_length_quantiles(spark, table_dir).collect():
        d = lookup[r["category"]]
        vals = [r["p25"], r["p50"], r["p75"], r["p90"]]
        assert vals == sorted(vals)
        for q, v in zip((0.25, 0.5, 0.75, 0.9), vals):
            assert v in set(d.tolist())
            assert _exact_q(d, max(q - 0.01, 0)) <= v <= _exact_q(d, min(q + 0.01, 1))


def test_approx_distinct_users_within_bounds(spark, table_dir):
    got = event_reports.approx_distinct_users_per_category(spark, table_dir).toPandas()
    exact = event_reports.active_users_per_day(spark, table_dir).toPandas()
    users = (
        clean_shop_events(spark, table_dir)
        .where(F.col("event_seconds").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("category", F.to_date("event_time").alias("event_date"))
        .agg(F.countDistinct("user_id").alias("n"))
        .toPandas()
    )
    merged = got.merge(users, on=["category", "event_date"], how="left").fillna({"n": 0})
    assert len(got) == len(exact)
    for _, r in merged.iterrows():
        tol = 2 if r["n"] < 40 else 0.05 * r["n"]
        assert abs(r["approx_users"] - r["n"]) <= tol


def test_approx_product_visitors_within_bounds(spark, table_dir):
    got = product_reports.approx_product_visitors(spark, table_dir).toPandas()
    exact = product_reports.product_dwell_time(spark, table_dir).toPandas()
    m = got.merge(exact, on=["category", "product"], suffixes=("", "_x"))
    assert len(m) == len(exact) == len(got)
    assert (m["visit_count"] == m["visit_count_x"]).all() and (m["dwell_seconds"] == m["dwell_seconds_x"]).all()


@pytest.mark.parametrize("tracked", [10_000, 40])
def test_approx_top_products_bounds(spark, table_dir, tracked):
    got = product_reports.approx_top_products(spark, table_dir, tracked).toPandas()
    visits = product_reports.visit_table_report(spark, table_dir).toPandas()
    minute = pd.Timedelta(minutes=1)
    visits["sampled"] = 60 * (visits.visit_end.dt.floor("min") - visits.visit_start.dt.floor("min")) // minute
    exact = visits.groupby(["category", "product"], dropna=False).agg(
        sampled=("sampled", "sum"), dwell=("duration_seconds", "sum"), visits=("sampled", "size")
    )
    for category, rows in got.groupby("category", dropna=False):
        same = exact[exact.index.get_level_values(0).isin([category])]
        error = rows.max_sketch_error_seconds.iloc[0]
        found = same.reset_index().merge(rows, on=["category", "product"])
        # A small summary leaves out products that it cannot tell from rare ones.
        assert len(found) == len(rows) <= 10
        assert tracked < 10_000 or len(rows) == min(10, (same["sampled"] > 0).sum())
        assert ((found["sampled"] - found.approx_dwell_seconds).abs() <= error).all()
        assert ((found["sampled"] - found["dwell"]).abs() <= 60 * 4 * found.visits**0.5).all()
        # No product left out beats one inside by more than both can be off.
        left_out = same.reset_index()[lambda d: ~d["product"].isin(rows["product"])]
        assert left_out.empty or left_out["sampled"].max() <= found["sampled"].min() + 2 * error


def test_nearest_quantiles_of_small_groups(spark):
    rows = [("a", i) for i in range(40)] + [("b", 7)] + [(None, 1), (None, 2), (None, 2)]
    df = spark.createDataFrame(rows, "key string, seconds long")
    got = {r["key"]: (r["p25"], r["p90"]) for r in nearest_quantiles(df, "key", "seconds", {"p25": 0.25, "p90": 0.9}).collect()}
    assert got == {"a": (10.0, 35.0), "b": (7.0, 7.0), None: (2.0, 2.0)}


def test_export_by_day_round_trip_and_rerun(spark, data_root, tmp_path):
    table_dir = os.path.join(data_root, "odd")
    out = str(tmp_path / "by_day")
    events = clean_shop_events(spark, table_dir)
    export_reports.write_enriched_by_day(events, out)
    export_reports.write_enriched_by_day(events, out)
    back = export_reports.read_enriched_by_day(spark, out)
    assert_same(back, duck(table_dir), export_reports.EXPORT_ENRICHED_EVENTS_BY_DAY_SQL)
    folders = sorted(os.listdir(out))
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in folders


def test_stitched_sessions_equal_session_table(spark, data_root):
    table_dir = os.path.join(data_root, "odd")
    stitched = export_reports.stitched_sessions_across_days(spark, table_dir)
    assert stitched.select("passes").distinct().count() == 1
    assert_same(stitched.drop("passes"), duck(table_dir), session_reports.SESSION_TABLE_SQL)
