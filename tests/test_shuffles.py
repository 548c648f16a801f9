"""What the jobs over events deal out anew, which is what they cost on large tables."""

import random

from clickweave.operators.sessions import distinct_times, enrich_with_sessions, local_intervals, session_rows
from clickweave.operators.visits import visit_pieces
from clickweave.plans.event_reports import deduplicate
from clickweave.plans.marketing_reports import recommend
from clickweave.plans.session_reports import product_counts

from event_rows import events, raw_events, shuffles


def some_events(spark, n=400):
    """Made-up events of few users, many of them near full hours, some without a time, user or product."""
    rng = random.Random(9)
    near = [h * 3600 + d for h in range(5) for d in (-300, -299, -150, -1, 0, 1, 149, 298, 299)]
    times = [*near, *near, "n/a", None, *(rng.randrange(5 * 3600) for _ in range(20))]
    return events(spark, [(rng.choice("AB"), rng.choice(["p", "q", "r", None]), rng.choice(["u", "v", None]), rng.choice(times)) for _ in range(n)])


def test_events_are_dealt_out_once_to_find_their_intervals(spark):
    assert len(shuffles(local_intervals(distinct_times(some_events(spark))))) == 1


def test_enrichment_links_only_intervals_near_full_hours(spark):
    df = some_events(spark)
    found = enrich_with_sessions(df)
    # Events in full, their times, and twice the intervals near full hours.
    assert len(shuffles(found)) == 4
    bounds = [(r.category, r.user_id, r.session_start, r.session_end) for r in session_rows(df).collect()]
    rows = found.collect()
    assert len(rows) == df.count()
    for r in rows:
        mine = [b[2:] for b in bounds if b[:2] == (r.category, r.user_id) and r.event_time and b[2] <= r.event_time <= b[3]]
        assert mine == ([(r.session_start, r.session_end)] if r.event_time else [])
        assert r.event_time or r.session_start is None


def test_products_are_counted_without_labelling_events(spark):
    df = some_events(spark)
    counts = product_counts(df)
    assert len(shuffles(counts)) == 3
    products = {}
    for r in enrich_with_sessions(df).where("event_time is not null").collect():
        products.setdefault((r.category, r.user_id, r.session_start), set()).update({r.product} - {None})
    for r in counts.collect():
        sizes = [len(p) for key, p in products.items() if key[0] == r.category]
        assert (r.session_count, r.max_products, r.multi_product_sessions) == (len(sizes), max(sizes), sum(s > 1 for s in sizes))
        assert abs(r.mean_products - sum(sizes) / len(sizes)) < 1e-9


def test_repeated_rows_are_counted_after_they_are_dealt_out(spark):
    df = deduplicate(raw_events(spark, [("A", "p", None, "x", "view"), ("A ", "p", " ", "x", "view"), ("B", "p", None, "x", "view")]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange") :]
    assert sorted((r.category, r.copies) for r in df.collect()) == [("A", 2), ("B", 1)]


def test_candidates_stay_with_their_users(spark):
    views = spark.createDataFrame([(f"u{i % 7}", f"p{i % 11}") for i in range(60)], "user_id string, product string")
    assert [s.split("(")[1].split("#")[0] for s in shuffles(recommend(views)) if "hashpartitioning" in s] == ["user_id"]


def test_runs_are_found_without_gathering_events_first(spark):
    df = some_events(spark)
    pieces = visit_pieces(df.unionByName(df))
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Window") :]
    once = {r[:-1]: r.rows for r in visit_pieces(df).collect()}
    assert {r[:-1]: r.rows for r in pieces.collect()} == {piece: 2 * n for piece, n in once.items()}
    assert sum(once.values()) == df.where("event_time is not null").count()
