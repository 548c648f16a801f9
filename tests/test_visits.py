"""Product visits: the top-ten scenario, tie rules and a brute-force property check."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickweave.operators.visits import number_visits, product_dwell, visit_rows
from clickweave.plans.product_reports import _top_products

from event_rows import events


def dwell(df, ties="rows"):
    v = visit_rows(df, ties=ties)
    return {(r[0], r[1]): r[2] for r in v.groupBy("category", "product").agg(F.sum("duration_seconds")).collect()}


def test_top_ten_scenario(spark):
    rows = []
    # In A, u1 visits P, Q, P for 5, 5 and 6 s; u2 visits P, Q, P, R for 6, 5, 8 and 59 s.
    t0 = 0
    for prod, length in [("P", 5), ("Q", 5), ("P", 6)]:
        rows += [("A", prod, "u1", t0), ("A", prod, "u1", t0 + length)]
        t0 += 100
    for prod, length in [("P", 6), ("Q", 5), ("P", 8), ("R", 59)]:
        rows += [("A", prod, "u2", t0), ("A", prod, "u2", t0 + length)]
        t0 += 100
    for i, length in enumerate(range(2, 10)):
        rows += [("A", f"X{length}", f"v{i}", t0), ("A", f"X{length}", f"v{i}", t0 + length)]
    rows += [("B", "Z", "w", 0), ("B", "Z", "w", 9)]
    top = _top_products(visit_rows(events(spark, rows))).collect()
    a = sorted([r for r in top if r["category"] == "A"], key=lambda r: (r["product_rank"], r["product"]))
    assert [r["product"] for r in a[:3]] == ["R", "P", "Q"]
    assert [r["dwell_seconds"] for r in a[:3]] == [59, 25, 10]
    assert "X2" not in {r["product"] for r in a}
    assert len([r for r in top if r["category"] == "B"]) == 1


def test_equal_times_on_two_products(spark):
    df = events(spark, [("A", "P", "u", 0), ("A", "P", "u", 10), ("A", "Q", "u", 10), ("A", "Q", "u", 20)])
    assert dwell(df) == {("A", "P"): 10, ("A", "Q"): 10}
    assert dwell(df, ties="peers") == {("A", "P"): 0, ("A", "Q"): 10}


def test_zero_length_visits(spark):
    df = events(spark, [("A", "P", "u", 0), ("A", "Q", "u", 0)])
    assert visit_rows(df).where(F.col("duration_seconds") == 0).count() == 2


def test_no_timeout_inside_a_visit(spark):
    assert dwell(events(spark, [("A", "P", "u", 0), ("A", "P", "u", 5000)])) == {("A", "P"): 5000}


def test_same_product_in_another_category_continues_the_run(spark):
    df = events(spark, [("A", "P", "u", 0), ("B", "P", "u", 10), ("A", "P", "u", 20)])
    assert dwell(df) == {("A", "P"): 20, ("B", "P"): 0}


def test_null_product_neither_starts_nor_ends_a_run(spark):
    df = events(spark, [("A", "P", "u", 0), ("A", None, "u", 5), ("A", "P", "u", 9)])
    assert dwell(df) == {("A", "P"): 9, ("A", None): 0}


def test_rank_ties_can_return_more_rows(spark):
    rows = []
    for i, (prod, length) in enumerate([("P", 9), ("Q", 9), ("R", 5), ("S", 1)]):
        rows += [("A", prod, f"u{i}", 0), ("A", prod, f"u{i}", length)]
    from clickweave.operators.ranking import top_dense_ranks

    d = product_dwell(visit_rows(events(spark, rows)))
    assert top_dense_ranks(d, ["category"], "dwell_seconds", 2).count() == 3


def brute_visit_numbers(rows, peers=False):
    by_user = defaultdict(list)
    for cat, prod, user, sec in rows:
        by_user[user].append((sec, prod, cat))
    out = {}
    for user, items in by_user.items():
        items.sort(key=lambda x: (x[0], x[1] is not None, x[1] or "", x[2] is not None, x[2] or ""))
        flags = []
        prev = None
        for i, (sec, prod, cat) in enumerate(items):
            f = 1 if i > 0 and prev is not None and prod is not None and prev != prod else 0
            flags.append(f)
            prev = prod
        running = 0
        for i, item in enumerate(items):
            running += flags[i]
            if peers:
                no = sum(f for j, f in enumerate(flags) if items[j][0] <= item[0])
            else:
                no = running
            out.setdefault((user,) + item, no)
    return out


@pytest.mark.parametrize("seed,peers", [(7, False), (8, True), (9, False)])
def test_random_visit_numbers_match_brute_force(spark, seed, peers):
    rng = random.Random(seed)
    rows = []
    for _ in range(300):
        rows.append(
            (
                rng.choice(["A", "B", None]),
                rng.choice(["P", "Q", "R", None]),
                rng.choice(["u1", "u2", None]),
                rng.choice([0, 3590, 7190]) + rng.randint(0, 40),
            )
        )
    df = events(spark, rows)
    expected = brute_visit_numbers(rows, peers)
    for bucket in (60, 3600):
        got = number_visits(df, ties="peers" if peers else "rows", bucket_seconds=bucket).collect()
        assert len(got) == len(rows)
        for r in got:
            key = (r["user_id"], r["event_seconds"] - 1772366400, r["product"], r["category"])
            assert r["visit_no"] == expected[key], f"bucket {bucket} {key}"


def test_rows_are_dealt_out_once(spark):
    """Runs and their offsets read one shuffle of the rows."""
    visits = visit_rows(events(spark, [("A", "P", "u", 0), ("A", "Q", "u", 4000), (None, "Q", None, 4000)]))
    assert visits.count() == 3
    visits.collect()
    plan = visits._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert len([line for line in dealt if "ReusedExchange" not in line]) == 1
    assert len(dealt) == 2


def test_rows_without_a_time_stay_apart_from_early_times(spark):
    rows = [("A", p, "u", sec) for p, sec in [("P", -9000), ("Q", -5000), ("P", -1), ("P", 7)]]
    late = events(spark, rows)
    start = late.agg(F.max("event_seconds")).first()[0] - 7
    timed = late.withColumn("event_seconds", F.col("event_seconds") - start)
    untimed = timed.withColumns(
        {"event_time": F.lit(None).cast("timestamp_ntz"), "event_seconds": F.lit(None).cast("bigint"), "product": F.lit("R")}
    )
    found = number_visits(timed.unionByName(untimed)).select("event_seconds", "visit_no").collect()
    assert sorted(tuple(r) for r in found if r[0] is not None) == [(-9000, 0), (-5000, 1), (-1, 2), (7, 2)]
    assert [r[1] for r in found if r[0] is None] == [None] * 4
