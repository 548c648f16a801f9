"""Add-on rules, recommendations and return scores against plain searches and made-up habits."""

from __future__ import annotations

import random
from datetime import date
from itertools import combinations

import pytest

from clickweave.operators.audiences import most_alike
from clickweave.plans.marketing_reports import add_on_rules, recommend, return_scores

from event_rows import events


def test_rules_equal_a_search_over_all_sets(spark):
    rng = random.Random(4)
    baskets = [sorted(rng.sample("abcdeé", rng.randint(1, 4))) for _ in range(60)] + [list("xyz")] * 5 + [["w", "x"]] * 4
    found = add_on_rules(spark.createDataFrame([(b,) for b in baskets] + [([],)], "products array<string>")).collect()

    def holding(products):
        return sum(set(products) <= set(b) for b in baskets)

    expected = []
    names = sorted({p for b in baskets for p in b})
    for size in range(2, 5):
        for items in combinations(names, size):
            if holding(items) >= 5:
                for p in items:
                    rest = [i for i in items if i != p]
                    confidence = holding(items) / holding(rest)
                    expected.append((rest, p, holding(items), confidence, confidence / (holding([p]) / len(baskets))))
    got = sorted(map(tuple, found), key=lambda r: (r[0], r[1]))
    assert [r[:3] for r in got] == [r[:3] for r in sorted(expected, key=lambda r: (r[0], r[1]))]
    for r, e in zip(got, sorted(expected, key=lambda r: (r[0], r[1])), strict=True):
        assert r[3:] == pytest.approx(e[3:])


def test_rules_need_a_share_of_all_baskets(spark):
    baskets = [["a", "b"]] * 7 + [["c"]] * 593
    table = spark.createDataFrame([(b,) for b in baskets], "products array<string>")
    assert add_on_rules(table, least_share=0.0116).count() == 2
    assert add_on_rules(table, least_share=0.0117).count() == 0
    assert add_on_rules(table.limit(0)).count() == 0


def test_recommendations_leave_out_what_was_seen(spark):
    rng = random.Random(6)
    rows = [(f"u{rng.randrange(25)}", f"p{rng.randrange(18)}") for _ in range(160)] + [("new", "p1"), (None, "p2"), ("u1", None)]
    views = spark.createDataFrame(rows + rows[:20], "user_id string, product string")
    near = {}
    for r in most_alike(views).collect():
        near.setdefault(r.product, []).append((r.other_product, r.similarity))
    seen = {}
    for user, product in rows:
        if user and product:
            seen.setdefault(user, set()).add(product)
    expected = {}
    for user, products in seen.items():
        scores = {}
        for p in products:
            for other, similarity in near.get(p, []):
                if other not in products:
                    scores.setdefault(other, []).append(similarity)
        ranked = sorted(scores, key=lambda o: (-round(sum(scores[o]), 9), o))[:10]
        expected |= {(user, o): (i, round(sum(scores[o]), 9), len(scores[o])) for i, o in enumerate(ranked, 1)}
    found = {(r.user_id, r.product): (r.position, round(r.score, 9), r.based_on) for r in recommend(views).collect()}
    assert found == expected


def test_return_scores_follow_habits(spark):
    rng = random.Random(7)
    day = 86_400
    rows = [("A", "p", f"daily{u}", d * day) for u in range(40) for d in range(14) if rng.random() < 0.9]
    rows += [("A", "p", f"once{u}", rng.randrange(14) * day) for u in range(60)]
    # Times from the cut on are no part of what is known.
    rows += [("A", "p", "later", 14 * day), ("A", "p", None, 0), ("A", "p", "no time", "n/a")]
    found = return_scores(events(spark, rows), until=date(2026, 3, 15)).collect()
    assert len(found) == len({r.user_id for r in found}) == 100
    assert all(0 <= r.return_probability <= 1 for r in found)
    daily = [r.return_probability for r in found if r.user_id.startswith("daily")]
    once = [r.return_probability for r in found if r.user_id.startswith("once")]
    assert min(daily) > 0.7
    assert sum(once) / len(once) < 0.2


def test_return_scores_without_earlier_days(spark):
    found = return_scores(events(spark, [("A", "p", "u1", 0)]), until=date(2026, 3, 2)).collect()
    assert [(r.user_id, r.active_days, r.return_probability) for r in found] == [("u1", 1, 0.5)]
