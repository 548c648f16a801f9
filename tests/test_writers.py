"""Table writers and loads: reruns replace, quarantine keeps file and line."""

from pyspark.sql import functions as F

from clickweave import runtime
from clickweave.operators.sessions import enrich_with_sessions
from clickweave.plans.event_reports import write_deduplicated
from clickweave.plans.export_reports import csv_median_session_length, register_load
from clickweave.plans.session_reports import enrich_events_by_session
from clickweave.sources.csv_lines import load_export_lines, write_load
from clickweave.sources.writers import replace_table, write_partitioned_by_date

from event_rows import events, raw_events


def test_replace_table_rerun_replaces(spark, tmp_path):
    out = str(tmp_path / "enriched")
    df = enrich_with_sessions(events(spark, [("A", "p", "u", 0), ("A", "p", "u", 10)]))
    replace_table(df, out)
    replace_table(df, out)
    assert spark.read.parquet(out).count() == 2


def test_dates_are_folders_and_reruns_replace_only_theirs(spark, tmp_path):
    path = str(tmp_path / "by_date")
    rows = [("2026-03-01", n) for n in range(50)] + [("2026-03-02", 1), (None, 2)]
    write_partitioned_by_date(spark.createDataFrame(rows, "event_date string, n int"), path)
    assert sorted(p.name for p in (tmp_path / "by_date").glob("event_date=*")) == [
        "event_date=2026-03-01",
        "event_date=2026-03-02",
        "event_date=__HIVE_DEFAULT_PARTITION__",
    ]
    write_partitioned_by_date(spark.createDataFrame([("2026-03-01", 7)], "event_date string, n int"), path)
    left = spark.read.parquet(path).selectExpr("cast(event_date as string) d", "n").collect()
    assert sorted((str(r.d), r.n) for r in left) == [("2026-03-01", 7), ("2026-03-02", 1), ("None", 2)]


def test_deduplicated_table(spark, tmp_path):
    # Made-up rows: the second differs from the first only by end padding.
    raw = raw_events(spark, [("a", "p", "u", "t", "v"), ("a ", "p", "u  ", "t", "v "), ("a", None, "u", "t", "v")])
    out = str(tmp_path / "dedup")
    write_deduplicated(raw, out)
    got = {(r["product"], r["copies"]) for r in spark.read.parquet(out).collect()}
    assert got == {("p", 2), (None, 1)}


def test_load_writes_clean_and_quarantine_and_registers(spark, tmp_path):
    lines = spark.createDataFrame(
        [
            ("f.csv", 1, "category,product,user_id,event_time,event_type"),
            ("f.csv", 2, "a,p,u,2026-03-01 12:00:00,v"),
            ("f.csv", 3, "a,p,u,not a time,v"),
            ("f.csv", 4, "a,p,u"),
        ],
        "file_name string, line_no bigint, line string",
    )
    loaded = load_export_lines(lines)
    write_load(loaded, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 1
    q = spark.read.parquet(str(tmp_path / "quarantine")).orderBy("line_no").collect()
    assert [(r["file_name"], r["line_no"], r["status"]) for r in q] == [("f.csv", 3, "bad_time"), ("f.csv", 4, "bad_fields")]
    register_load(loaded.where(F.col("line_no") <= 2), "loaded_lines")
    assert spark.table("loaded_lines").count() == 1
    register_load(loaded, "loaded_lines")
    assert spark.table("loaded_lines").count() == 3


def test_written_tables_stay_where_they_are_asked_for(spark, data_root, tmp_path):
    spark.conf.set("spark.clickweave.tables", str(tmp_path / "tables"))
    try:
        for _ in range(2):
            rows = enrich_events_by_session(spark, f"{data_root}/sf0.001").count()
            medians = csv_median_session_length(spark, f"{data_root}/sf0.001").count()
    finally:
        spark.conf.unset("spark.clickweave.tables")
    assert not [p for p in runtime._made if str(tmp_path) in p]
    assert spark.read.parquet(str(tmp_path / "tables" / "enriched_events")).count() == rows > 0
    assert spark.read.parquet(str(tmp_path / "tables" / "csv_median_session_length")).count() == medians > 0
    assert spark.read.parquet(str(tmp_path / "tables" / "export_load" / "quarantine")).count() > 0
