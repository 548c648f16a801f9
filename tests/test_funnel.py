"""Ordered session funnel: view, then add to cart, then order check."""

import random
from collections import defaultdict

import pytest

from clickweave.plans.session_reports import FUNNEL_STAGES, event_type_funnel

from event_rows import events

VIEW, CART, ORDER = FUNNEL_STAGES


def funnel_rows(df):
    return {
        r["category"]: (
            r["session_count"],
            r["view_sessions"],
            r["cart_sessions"],
            r["order_sessions"],
            r["view_to_cart_rate"],
            r["cart_to_order_rate"],
        )
        for r in event_type_funnel(df).collect()
    }


def test_worked_funnel(spark):
    rows = [
        # A/u1, first session (0..20): a cart before any view does not count;
        # a view with a tracking suffix, a cart in the same second, an order.
        ("A", "p", "u1", 0, CART),
        ("A", "p", "u1", 10, VIEW + "?ref=x1"),
        ("A", "q", "u1", 10, CART),
        ("A", "q", "u1", 20, ORDER),
        # A/u1, second session after a 300 s gap: the order check comes before
        # the cart, so the session stops at the cart stage.
        ("A", "p", "u1", 320, ORDER),
        ("A", "p", "u1", 330, VIEW.upper()),
        ("A", "p", "u1", 340, ORDER),
        ("A", "p", "u1", 350, CART),
        # An anonymous visitor who never reaches a stage.
        ("A", "p", None, 0, "view details"),
        # A row without a valid time belongs to no session.
        ("A", "p", "u3", "n/a", VIEW),
        # No view at all: the later stages do not count.
        ("B", "p", "u1", 0, CART),
        ("B", "p", "u1", 5, ORDER),
        # Null category, a duplicated cart row and a 299 s gap kept in one session.
        (None, "p", "u2", 0, VIEW),
        (None, "p", "u2", 100, CART),
        (None, "p", "u2", 100, CART),
        (None, "p", "u2", 399, ORDER),
    ]
    got = funnel_rows(events(spark, rows))
    assert got == {
        "A": (3, 2, 2, 1, 1.0, 0.5),
        "B": (1, 0, 0, 0, None, None),
        None: (1, 1, 1, 1, 1.0, 1.0),
    }


def brute_funnel(rows, gap=299):
    per_key = defaultdict(list)
    for cat, _prod, user, sec, kind in rows:
        per_key[(cat, user)].append((sec, kind.split("?")[0].lower()))
    out = defaultdict(lambda: [0, 0, 0, 0])
    for (cat, _user), evs in per_key.items():
        evs.sort()
        sessions, prev = [], None
        for sec, kind in evs:
            if prev is None or sec - prev > gap:
                sessions.append([])
            sessions[-1].append((sec, kind))
            prev = sec
        for s in sessions:
            counts = out[cat]
            counts[0] += 1
            reached = None
            for stage, label in enumerate((VIEW, CART, ORDER), start=1):
                times = [t for t, k in s if k == label and (reached is None or t >= reached)]
                if not times:
                    break
                reached = min(times)
                counts[stage] += 1
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("seed", [7, 8])
def test_random_funnel_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    kinds = [VIEW, VIEW + "?ref=r", CART, ORDER, "compare", "view details"]
    rows = []
    for _ in range(500):
        cat = rng.choice(["A", "B", None])
        user = rng.choice(["u1", "u2", None])
        # Times cluster near hour edges and 299/300 s gaps.
        sec = rng.choice([0, 3300, 7000]) + rng.randint(0, 900) + rng.choice([0, 299, 300])
        rows.append((cat, "p", user, sec, rng.choice(kinds)))
    got = {k: v[:4] for k, v in funnel_rows(events(spark, rows)).items()}
    assert got == brute_funnel(rows)
