from datetime import datetime

from pyspark.sql import functions as F

from clickweave.functions.cleaning import clean_text, parse_event_time
from clickweave.functions.labels import time_band
from clickweave.operators.normalize import normalize_events

from event_rows import raw_events


def test_time_variants(spark):
    # Made-up time texts for the test, valid and deliberately malformed.
    cases = [
        ("2026-03-01 00:09:54", datetime(2026, 3, 1, 0, 9, 54)),
        ("  2026-03-01 00:09:54   ", datetime(2026, 3, 1, 0, 9, 54)),
        ("2026-03-01 12:34: 56", datetime(2026, 3, 1, 12, 34, 56)),
        ("2026-03-01 12 :34:56", datetime(2026, 3, 1, 12, 34, 56)),
        ("2026-03-01 12:00:00.9", datetime(2026, 3, 1, 12, 0, 0)),
        ("2026-03-01 12:34:56.789", datetime(2026, 3, 1, 12, 34, 56)),
        ("", None),
        ("n/a", None),
        ("unknown", None),
        ("2026-03-01T12:00:00Z", None),
        ("01/03/2026 12:00", None),
        ("0000-00-00 00:00:00", None),
        ("2026-02-30 00:00:00", None),
        ("2026-03-01 24:00:00", None),
        ("2026-03-01 12:34:56.", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [e for _, e in cases]


def test_time_is_zone_free(spark):
    # 02:30 on 2026-03-08 does not exist in New York; a wall-clock value must survive.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = normalize_events(
            raw_events(spark, [("a", "p", "u", "2026-03-08 02:30:00", "v"), ("a", "p", "u", "1970-01-01 00:00:01", "v")])
        )
        rows = df.select("event_time", "event_seconds", F.col("event_time").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows[0][0] == datetime(2026, 3, 8, 2, 30)
    assert rows[0][2] == "2026-03-08 02:30:00"
    assert rows[1][1] == 1
    assert rows[0][1] == int((datetime(2026, 3, 8, 2, 30) - datetime(1970, 1, 1)).total_seconds())


def test_clean_text_keeps_case_and_inner_blanks(spark):
    df = spark.createDataFrame([("  Garden  Tools  ",), ("   ",), ("",), (None,), ("Søvik ",)], "v string")
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    assert got == ["Garden  Tools", None, None, None, "Søvik"]


def test_normalize_keeps_rows_and_original_text(spark):
    raw = raw_events(
        spark,
        [
            (" audio ", " P ", "u1  ", " 2026-03-01 12:00:00 ", "view "),
            (" audio ", " P ", "u1  ", " 2026-03-01 12:00:00 ", "view "),
            ("", None, "", "bad", ""),
        ],
    )
    rows = normalize_events(raw).orderBy("time_text").collect()
    assert len(rows) == 3
    assert rows[0]["time_text"] == " 2026-03-01 12:00:00 "
    assert rows[0]["category"] == "audio" and rows[0]["user_id"] == "u1" and rows[0]["event_type"] == "view"
    assert rows[2]["category"] is None and rows[2]["event_time"] is None and rows[2]["event_seconds"] is None


def test_band_edges(spark):
    # Totals 59, 60, 300, 301 and null.
    df = spark.createDataFrame([(59,), (60,), (300,), (301,), (None,)], "x bigint")
    got = [r[0] for r in df.select(time_band("x")).collect()]
    assert got == ["< 1", "1 to 5", "1 to 5", "> 5", None]


def test_time_followed_by_a_line_feed_is_rejected(spark):
    df = spark.createDataFrame([("2026-03-01 12:00:00\n",), ("2026-03-01 12:00:00",)], "t string")
    assert [r[0] is None for r in df.select(parse_event_time("t")).collect()] == [True, False]
