"""Personal data spans against Python's regular expressions, and learned contexts."""

from __future__ import annotations

import hashlib
import re

from clickweave.llm.personal_data import personal_data_report


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text):
    def only(value):
        return re.sub("[^0-9]", "", value)

    found = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(only(v)) <= 19 and luhn(only(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(only(v)) <= 15),
    ]
    spans = [
        (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
        for rank, (kind, pattern, fits) in enumerate(found)
        for m in re.finditer(pattern, text)
        if fits(m[0])
    ]
    return [s for _, _, s in sorted(spans)]


# Addresses and numbers made up for the test.
TEXTS = [
    None,
    "",
    "é😀 write to a.b+c@mail.example.com, or x@y.z_q@r.s and +1 (743) 555-3824 now",
    "at 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8 and 001.02.3.0004",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 or 4111111111111111 4111111111111111",
    "+1234 +12345678901234567890 +44 20 7946 0958.",
    "1 2 3 4 " * 3000,
    "a" * 4_000 + "@",
    "9" * 5_000,
]


def test_base_spans(documents):
    found = {r.doc_id: r for r in personal_data_report(documents(list(enumerate(TEXTS)))).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = expected(text or "")
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text[:80]
        assert found[i].n_phone == sum(s.startswith("phone") for s in spans)


def test_contexts_lead_to_unseen_identifiers(documents):
    # Made-up card numbers; two of them fail the check digit, and one of these follows the usual word.
    cards = [f"{n}" for n in range(4111111111110000, 4111111111110400) if luhn(str(n))][:30]
    similar = [(i, f"our badge {c} is") for i, c in enumerate(cards)] + [(99, "our badge 4111111111110001 is")]
    similar += [(100, "other word 4111111111110003 is")]
    assert not luhn("4111111111110001")
    found = {r.doc_id: r for r in personal_data_report(documents(similar)).collect()}
    assert found[99].spans == "context:10:26"
    assert found[100].spans == ""


def test_only_the_own_context_makes_a_token_personal(documents):
    # Made-up phone and card numbers; their parts are ordinary numbers elsewhere.
    cards = [f"{n}" for n in range(4111111111110000, 4111111111110400) if luhn(str(n))][:30]
    rows = [(i, f"our badge {c} is") for i, c in enumerate(cards)]
    rows += [(99, "our badge 4111111111110001 is"), (100, "some sum 4111111111110001 is")]
    rows += [(101, "reach +44 20 7946 0958 or pay 4111 1111 1111 1111"), (102, "in 20 days 7946 steps and 1111 more")]
    found = {r.doc_id: r for r in personal_data_report(documents(rows)).collect()}
    assert found[99].n_learned == 1
    assert found[100].spans == found[102].spans == ""
    assert found[101].n_learned == 0


def test_identifiers_of_other_shapes(documents):
    # Made-up phone numbers and identifiers; no fixed pattern knows those from 90 on.
    rows = [(i, f"please call +1-415-555-01{i} today") for i in range(10, 40)]
    rows += [(i, f"{'abcdefghij'[i % 10] * (i // 10)} +1-415-555-02{i} reaches my desk") for i in range(40, 70)]
    rows += [(90, "please call 555-0199 today"), (91, "You call AB77/x. Now"), (92, "ring 12/345 reaches my desk")]
    rows += [(93, "please wait 15 minutes"), (94, "room 12/345 is free")]
    found = {r.doc_id: r.spans for r in personal_data_report(documents(rows)).collect() if r.doc_id >= 90}
    assert found == {90: "context:12:20", 91: "context:9:16", 92: "context:5:11", 93: "", 94: ""}


def test_long_texts_take_linear_time(documents):
    rows = [(1, "a" * 3_000_000 + "@"), (2, "9" * 3_000_000), (3, "1.2." * 50_000)]
    assert {r.n_card for r in personal_data_report(documents(rows)).collect()} == {0}


def test_empty_table(documents):
    assert personal_data_report(documents([])).count() == 0
