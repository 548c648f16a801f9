"""Gap sessions: worked scenarios, edge rules and a brute-force property check."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickweave.operators.sessions import enrich_with_sessions, number_sessions, session_rows, session_table
from clickweave.plans.session_reports import _user_totals
from clickweave.functions.labels import time_band

from event_rows import events, seconds_of


def sessions_of(df, **kw):
    rows = session_rows(df, **kw).collect()
    return sorted(
        (
            (r["category"], r["user_id"], seconds_of(r["session_start"]), seconds_of(r["session_end"]), r["event_count"])
            for r in rows
        ),
        key=repr,
    )


def medians(df):
    s = session_rows(df)
    return {r[0]: r[1] for r in s.groupBy("category").agg(F.median("duration_seconds")).collect()}


def bands(df):
    t = _user_totals(session_rows(df)).withColumn("band", time_band("total_seconds"))
    return {(r["category"], r["user_id"]): (r["band"], r["total_seconds"]) for r in t.collect()}


def test_one_session(spark):
    e = enrich_with_sessions(events(spark, [("A", "p", "u1", 2), ("A", "p", "u1", 100), ("A", "p", "u1", 110)]))
    rows = e.collect()
    assert len({r["session_id"] for r in rows}) == 1
    assert {(seconds_of(r["session_start"]), seconds_of(r["session_end"])) for r in rows} == {(2, 110)}


def test_lone_events_each_own_session(spark):
    times = [2, 340, 650, 950, 1250, 1550, 1850, 2150, 2450, 2751]
    rows = [(c, "p", "u1", x) for c in ("A", "B") for x in times]
    e = enrich_with_sessions(events(spark, rows)).collect()
    assert len(e) == 20 and len({r["session_id"] for r in e}) == 20


def test_split_by_gap_and_category(spark):
    rows = [("A", "p", "u1", x) for x in (2, 100, 110, 410, 470)] + [("B", "p", "u1", x) for x in (410, 470)]
    assert [s[4] for s in sessions_of(events(spark, rows))] == [3, 2, 2]


@pytest.mark.parametrize(
    "times,expected",
    [
        ([2, 2, 2], 0.0),
        ([2, 22, 3032, 3062], 25.0),
        ([2, 22, 2432, 2462, 3332, 3342], 20.0),
    ],
)
def test_medians(spark, times, expected):
    assert medians(events(spark, [("A", "p", "u1", x) for x in times])) == {"A": expected}


def test_two_categories(spark):
    rows = [("A", "p", "u1", x) for x in (2, 22, 2432, 2462, 3332, 3342)] + [
        ("B", "p", "u2", x) for x in (2415, 2420, 3332, 3342)
    ]
    assert medians(events(spark, rows)) == {"A": 20.0, "B": 7.5}


def test_band_scenarios(spark):
    low = [("A", "p", "u1", x) for x in (2, 12, 3032, 3037)] + [("A", "p", "u2", x) for x in (0, 15, 3000, 3029)] + [
        ("B", "p", "u2", x) for x in (3300, 3329)
    ]
    assert {v[0] for v in bands(events(spark, low)).values()} == {"< 1"}
    # The stray blank next to a colon must still parse.
    mid = (
        [("A", "p", "u1", x) for x in (2, 42, 3000, 3021)]
        + [("A", "p", "u2", x) for x in (0, 75, 3000, 3045)]
        + [("B", "p", "u2", 3300), ("B", "p", "u2", "2026-03-01 12:59: 59")]
    )
    b = bands(events(spark, mid))
    assert {v[0] for v in b.values()} == {"1 to 5"}
    assert sorted(v[1] for v in b.values()) == [61, 120, 299]
    high = (
        [("A", "p", "u1", x) for x in (2, 122, 180, 479)]
        + [("A", "p", "u2", x) for x in (0, 299, 300, 302)]
        + [("B", "p", "u2", x) for x in (10500, 10799, 10800, 10802)]
    )
    b = bands(events(spark, high))
    assert sorted(v[1] for v in b.values()) == [302, 302, 477]
    assert {v[0] for v in b.values()} == {"> 5"}


def test_gap_299_continues_300_splits(spark):
    s = sessions_of(events(spark, [("A", "p", "u", x) for x in (0, 299, 599)]))
    assert [(x[2], x[3]) for x in s] == [(0, 299), (599, 599)]


def test_sessions_of_users_with_equal_bounds_count_separately(spark):
    rows = [("A", "p", u, x) for u in ("u1", "u2") for x in (0, 10)] + [("A", "p", "u3", x) for x in (0, 40)]
    df = events(spark, rows)
    assert medians(df) == {"A": 10.0}
    s = session_rows(df)
    distinct = s.groupBy("category", "start_sec", "end_sec").count().withColumn("d", F.col("end_sec") - F.col("start_sec"))
    assert distinct.groupBy("category").agg(F.median("d")).collect()[0][1] == 25.0


def test_null_user_is_an_ordinary_group(spark):
    df = events(spark, [("A", "p", None, x) for x in (0, 10, 1000, 1030)])
    st = session_table(df).collect()
    assert len(st) == 2 and all(r["session_id"] is None for r in st)
    assert medians(df) == {"A": 20.0}


def test_bad_time_row_is_kept_unsessioned(spark):
    # "garbage" is a made-up unparseable time for the test.
    df = events(spark, [("A", "p", "u", 0), ("A", "p", "u", "garbage"), ("A", "p", "u", 1000)])
    e = enrich_with_sessions(df).collect()
    assert len(e) == 3
    bad = [r for r in e if r["event_time"] is None]
    assert len(bad) == 1 and bad[0]["session_id"] is None and bad[0]["session_start"] is None
    assert len(sessions_of(df)) == 2


def test_fractions_floor_to_whole_seconds(spark):
    s = sessions_of(events(spark, [("A", "p", "u", 0.9), ("A", "p", "u", 300.1)]))
    assert [(x[2], x[3]) for x in s] == [(0, 0), (300, 300)]


def test_enrich_is_repeatable_and_keeps_extra_columns(spark):
    df = events(spark, [("A", "p", "u", 0), ("A", "p", "u", 100)]).withColumn("extra", F.lit("x"))
    once = enrich_with_sessions(df)
    twice = enrich_with_sessions(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert "extra" in twice.columns


def test_duplicates_add_rows_not_time(spark):
    df = events(spark, [("A", "p", "u", 0), ("A", "p", "u", 0), ("A", "p", "u", 50)])
    assert sessions_of(df) == [("A", "u", 0, 50, 3)]


def test_empty_input_has_full_schema(spark):
    df = events(spark, [("A", "p", "u", 0)]).where(F.lit(False))
    out = enrich_with_sessions(df)
    assert out.count() == 0
    assert {"session_start", "session_end", "session_id"} <= set(out.columns)
    assert session_table(df).columns == [
        "category", "user_id", "session_start", "session_end", "duration_seconds", "event_count", "session_id"
    ]


def brute_sessions(rows, gap=299):
    by_key = defaultdict(list)
    for cat, _, user, sec in rows:
        by_key[(cat, user)].append(sec)
    out = []
    for (cat, user), secs in by_key.items():
        secs.sort()
        start = prev = secs[0]
        n = 1
        for s in secs[1:]:
            if s - prev > gap:
                out.append((cat, user, start, prev, n))
                start, n = s, 0
            prev = s
            n += 1
        out.append((cat, user, start, prev, n))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_events_match_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(400):
        cat = rng.choice(["A", "B", None])
        user = rng.choice(["u1", "u2", "u3", None])
        # Times cluster so gaps near 299/300 and bucket edges occur often.
        sec = rng.choice([0, 3300, 7000, 86000]) + rng.randint(0, 2400) + rng.choice([0, 0, 299, 300])
        rows.append((cat, "p", user, sec))
    df = events(spark, rows)
    expected = brute_sessions(rows)
    for bucket in (60, 3600, 86400):
        got = sorted(sessions_of(df, bucket_seconds=bucket), key=repr)
        assert got == expected, f"bucket {bucket}"
    numbered = number_sessions(df).collect()
    assert len(numbered) == len(rows)
    # Equal keys and times share a number; numbers rise by one per session.
    per_key = defaultdict(set)
    for r in numbered:
        per_key[(r["category"], r["user_id"])].add(r["session_no"])
    for k, nos in per_key.items():
        assert nos == set(range(len(nos)))
