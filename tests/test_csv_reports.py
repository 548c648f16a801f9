"""From CSV export files to written reports."""

from clickweave.plans.csv_reports import scorecard, write_reports
from clickweave.plans.sql_forms import run_sql
from clickweave.sources.csv_lines import register_events_csv

HEADER = "category  ,product  ,user_id  ,event_time  ,event_type"


def _lines(spark, lines):
    rows = [("day.csv", n, line) for n, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_reports_are_written_and_replaced(spark, tmp_path):
    # Made-up export lines, two of them deliberately broken.
    lines = [
        'books  , "A, B" ,u1,2026-03-01 12:00:00,view',
        "books,C,u1,2026-03-01 12:01:40,view",
        "books,C,u1,2026-03-01 12:03:20,view",
        "books,C,u2,2026-03-01 12:00:00,view",
        ",C,,2026-03-01 12:00:00,view",
        "books,C,u1,soon,view",
        "books,C,u1",
    ]
    folder = str(tmp_path / "reports")
    reports = write_reports(_lines(spark, lines), folder, "made_up_events")
    # u1: one session of 200 s, of which product C takes 100 s; u2: one of 0 s.
    assert {tuple(r) for r in scorecard(reports).collect()} == {
        ("books", 4, 2, 100.0, 1, 1, 0, "C", 100, 2),
        (None, 1, 1, 0.0, 1, 0, 0, "C", 0, 1),
    }
    bad = spark.read.parquet(f"{folder}/quarantine").select("line_no", "status").collect()
    assert {tuple(r) for r in bad} == {(7, "bad_time"), (8, "bad_fields")}

    reports = write_reports(_lines(spark, lines[:1]), folder, "made_up_events")
    assert [tuple(r) for r in scorecard(reports).collect()] == [("books", 1, 1, 0.0, 1, 0, 0, "A, B", 0, 1)]
    assert spark.table("made_up_events").count() == 1


def test_sql_reports_start_from_csv_files(spark, tmp_path):
    for day in (1, 2):
        text = f"{HEADER}\nbooks ,A,u1,2026-03-0{day} 12:00:00,view\nbooks,A,u1,2026-03-0{day} 12:00: 50,view\n"
        (tmp_path / f"{day}.csv").write_text(text, encoding="utf-8")
    register_events_csv(spark, str(tmp_path), "made_up_files")
    medians = run_sql(spark, "median_session_length_per_category", "made_up_files").collect()
    assert [tuple(r) for r in medians] == [("books", 50.0)]
