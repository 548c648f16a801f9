"""Shared audiences, site visits, cohorts and segments against worked cases and plain searches."""

from __future__ import annotations

import random
from datetime import date
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from clickweave.operators.audiences import most_alike
from clickweave.operators.segments import log_scores, segment_rows
from clickweave.plans.audience_reports import concurrent_visitors, landings_and_exits, retention

from event_rows import events, seconds_of


def alike(rows, top):
    """The most similar products by comparing all audiences."""
    seen = {}
    for user, name in rows:
        if user is not None and name is not None:
            seen.setdefault(name, set()).add(user)
    out = []
    for a in seen:
        others = [(-Fraction(len(seen[a] & seen[b]), len(seen[a] | seen[b])), b) for b in seen if b != a and seen[a] & seen[b]]
        for position, (ratio, b) in enumerate(sorted(others, key=lambda o: (o[0], o[1].encode()))[:top], 1):
            out.append((a, b, position, len(seen[a] & seen[b]), float(-ratio)))
    return sorted(out)


@pytest.mark.parametrize("block_products", [1024, 7])
def test_most_alike_equals_all_comparisons(spark, block_products):
    rng = random.Random(2)
    names = [f"p{i}" for i in range(30)] + ["Ærø", "\U0001f600", "z"]
    rows = [(f"u{rng.randrange(60)}", rng.choice(names)) for _ in range(500)]
    rows += [("robot", n) for n in names] + [(None, "p1"), ("u1", None), ("alone", "seen by one")] + rows[:50]
    found = most_alike(spark.createDataFrame(rows, "user_id string, product string"), 10, block_products).collect()
    assert sorted(map(tuple, found)) == alike(rows, 10)


def test_most_alike_with_a_user_of_thousands_of_products(spark):
    rows = [("robot", f"p{i}") for i in range(3000)] + [("u", "p1"), ("u", "p2")]
    found = most_alike(spark.createDataFrame(rows, "user_id string, product string")).collect()
    assert len(found) == 30_000
    assert {tuple(r)[1:] for r in found if r.product == "p1" and r.position == 1} == {("p2", 1, 2, 1.0)}


def test_most_alike_of_an_empty_table(spark):
    assert most_alike(spark.createDataFrame([], "user_id string, product string")).count() == 0


def test_landings_exits_and_bounces(spark):
    rows = [
        # One site session over two categories; 299 s apart is still the same one.
        ("A", "p", "u1", 0),
        ("B", "q", "u1", 299),
        # 300 s later another one, which holds one page only, twice.
        ("A", "p", "u1", 599),
        ("A", "p", "u1", 600),
        ("A", "p", "u1", 600),
        # Within a second, nulls come first, then products in order; categories decide last.
        ("B", "r", "u2", 0),
        ("A", "r", "u2", 0),
        ("C", None, "u2", 0),
        # Over a full hour, the exit lies in another hour than the landing.
        *[("D", "long", None, 3000 + 250 * i) for i in range(8)],
        ("D", "end", None, 5000),
        ("A", "p", "u3", "n/a"),
    ]
    found = {(r.category, r.product): tuple(r)[2:] for r in landings_and_exits(events(spark, rows)).collect()}
    assert found == {
        ("A", "p"): (2, 1, 1, 0.5),
        ("B", "q"): (0, 1, 0, None),
        ("C", None): (1, 0, 0, 0.0),
        ("B", "r"): (0, 1, 0, None),
        ("D", "long"): (1, 0, 0, 0.0),
        ("D", "end"): (0, 1, 0, None),
    }


def test_visitors_at_the_same_time(spark):
    # 12:00:00 is second 0; the next hour starts at 3600.
    rows = [
        *[("A", "p", "u1", s) for s in range(3400, 3900, 100)],  # open from 3400 to 3800
        ("B", "p", "u2", 3599),
        ("B", "q", "u3", 3599),
        ("B", "q", "u3", 3600),
        ("C", "q", None, 3800),
        ("C", "q", "u4", 9000),
    ]
    found = [(r.peak_visitors, seconds_of(r.hour_start), seconds_of(r.peak_time), r.session_count) for r in concurrent_visitors(events(spark, rows)).collect()]
    assert sorted(found) == [(1, 7200, 9000, 1), (2, 3600, 3600, 3), (3, 0, 3599, 3)]


def test_retention(spark):
    day = 86_400
    rows = [
        ("A", "p", "u1", 0),
        ("B", "p", "u1", 5),
        ("A", "p", "u1", 2 * day),
        ("A", None, "u2", 10),
        (None, "p", "u3", day),
        ("A", "p", None, 0),
        ("A", "p", "u4", "n/a"),
    ]
    found = sorted(map(tuple, retention(events(spark, rows)).collect()))
    first, second = date(2026, 3, 1), date(2026, 3, 2)
    assert found == [(first, 0, 2, 2, 1.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0)]


def least_cost(points: np.ndarray, groups: int) -> float:
    """The least sum of squared distances to group means over all ways to form ``groups`` groups."""
    best = np.inf
    for rest in product(range(groups), repeat=len(points) - 1):
        of = np.array([0, *rest])
        # Each grouping once, numbered by first member.
        if len(set(of)) == groups and list(dict.fromkeys(of)) == list(range(groups)):
            best = min(best, sum(((points[of == g] - points[of == g].mean(axis=0)) ** 2).sum() for g in range(groups)))
    return best


@pytest.mark.parametrize("seed", [1, 2])
def test_segments_are_close_to_the_best_grouping(spark, seed):
    rng = random.Random(seed)
    rows = [(i, int(rng.paretovariate(0.6)), int(rng.paretovariate(0.9)), 7) for i in range(8)]
    table = spark.createDataFrame(rows, "id long, a long, b long, same long")
    found = segment_rows(table, ["a", "b", "same"], rank_by="a", segments=4).toPandas().sort_values("id")
    scored = log_scores(table, ["a", "b", "same"]).toPandas().sort_values("id")
    points = scored[["a_score", "b_score", "same_score"]].to_numpy()
    assert (points[:, 2] == 0).all()
    assert np.allclose(points[:, 0].std(), 1)
    of = found.segment.to_numpy()
    assert set(of) == {1, 2, 3, 4}
    cost = sum(((points[of == g] - points[of == g].mean(axis=0)) ** 2).sum() for g in set(of))
    assert cost <= 1.1 * least_cost(points, 4)
    means = found.groupby("segment").a.mean()
    assert list(means) == sorted(means)


def test_few_distinct_points_are_segments_of_their_own(spark):
    table = spark.createDataFrame([(i, i % 3, 5) for i in range(9)], "id long, a long, b long")
    found = segment_rows(table, ["a", "b"], rank_by="a").collect()
    assert {(r.a, r.segment) for r in found} == {(0, 1), (1, 2), (2, 3)}
    assert segment_rows(table.limit(0), ["a", "b"], rank_by="a").count() == 0
