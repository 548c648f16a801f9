"""CSV export lines: splitting, unquoting, headers, blanks and statuses."""

import csv
import os
import re
from datetime import datetime

import duckdb
from pyspark.sql import functions as F

from clickweave.sources.csv_lines import split_fields
from clickweave.plans.export_reports import export_file_summary
from clickweave.sources.csv_lines import load_export_lines, loaded_as_events, parse_export_lines, read_events_csv

HEADER = "category      ,product      ,user_id   ,event_time         ,event_type"


def lines_df(spark, files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_line_kinds_and_fields(spark):
    # Made-up export lines for the test, including deliberately broken ones.
    files = {
        "a.csv": [
            HEADER,
            'books   ,"Tales, vol. 2"  ,u1  ,2026-03-01 12:00:00,view   ',
            'books,  "Say ""hi""" ,u1,2026-03-01 12:00:05,view',
            "",
            "     ",
            "### export interrupted, resuming ###",
            "books,P,u1,2026-03-01 12:00:09",
            "books,P,u1,2026-03-01 12:00:09,view,web",
            HEADER.replace("  ", " "),
            "books,P,,n/a,view",
            ",P,u2,2026-03-01 12:01:00,",
        ]
    }
    parsed = {r["line_no"]: r for r in parse_export_lines(lines_df(spark, files)).collect()}
    assert parsed[1]["kind"] == "header" and parsed[9]["kind"] == "header"
    assert parsed[4]["kind"] == "blank" and parsed[5]["kind"] == "blank"
    assert parsed[2]["product"] == "Tales, vol. 2" and parsed[2]["status"] == "ok"
    assert parsed[3]["product"] == 'Say "hi"'
    assert parsed[6]["status"] == "bad_fields" and parsed[6]["category"] is None
    assert parsed[7]["status"] == "bad_fields" and parsed[8]["status"] == "bad_fields"
    assert parsed[10]["status"] == "bad_time" and parsed[10]["user_id"] is None
    assert parsed[11]["category"] is None and parsed[11]["event_type"] is None and parsed[11]["status"] == "ok"
    loaded = load_export_lines(lines_df(spark, files))
    assert loaded.count() == 7
    assert loaded_as_events(loaded).count() == 3


def test_file_summary_counts_add_up(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.001")
    s = export_file_summary(spark, table_dir)
    bad = s.where(
        F.col("total_lines")
        != F.col("header_lines") + F.col("blank_lines") + F.col("ok_rows") + F.col("bad_time_rows") + F.col("bad_fields_rows")
    )
    assert bad.count() == 0
    total = duckdb.sql(f"SELECT count(*) FROM '{table_dir}/event_lines.parquet'").fetchall()[0][0]
    assert s.agg(F.sum("total_lines")).first()[0] == total


def _python_parse(lines):
    """Brute-force parse with the standard library's CSV reader."""

    def fields(line):
        return [f.strip(" ") for f in next(csv.reader([line], skipinitialspace=True))] if line else [""]

    def ptime(t):
        if t is None:
            return None
        s = re.sub(r" *: *", ":", t.strip(" "))
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?", s):
            return None
        try:
            return datetime.strptime(s[:19], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    header, out = {}, {}
    for f, n, line in lines:
        if n == 1:
            header[f] = fields(line)
            continue
        if line.strip(" ") == "" or fields(line) == header.get(f):
            continue
        fl = fields(line)
        if len(fl) != 5:
            out[(f, n)] = (None,) * 6 + ("bad_fields",)
            continue
        v = [x if x != "" else None for x in fl]
        ts = ptime(v[3])
        out[(f, n)] = tuple(v) + (ts, "ok" if ts else "bad_time")
    return out


def test_export_lines_match_standard_csv_reader(spark, data_root):
    table_dir = os.path.join(data_root, "odd")
    lines = duckdb.sql(f"SELECT file_name, line_no, line FROM '{table_dir}/event_lines.parquet'").fetchall()
    expected = _python_parse(sorted(lines))
    from clickweave.plans.common import event_lines

    got = {(r[0], r[1]): tuple(r)[2:] for r in load_export_lines(event_lines(spark, table_dir)).collect()}
    assert got == expected


def test_csv_files_read_by_position(spark, tmp_path):
    p = tmp_path / "export.csv"
    p.write_text(HEADER + '\nbooks , "A, B" ,u1 ,2026-03-01 12:00:00,view\n\na,5" nail,,x\n', encoding="utf-8")
    assert sorted(map(tuple, read_events_csv(spark, str(p)).collect())) == [
        ("a", '5" nail', None, "x", None),
        ("books ", "A, B", "u1 ", "2026-03-01 12:00:00", "view"),
    ]


def test_unclosed_quotes_and_blanks_before_quotes(spark):
    # Made-up lines: an inch mark, a quoted field after a blank, and empty fields at both ends.
    lines = ['a,p,u,2026-03-01 12:00:00,5" nail', 'books, "A, B" ,u1,x,y', ",,,,", 'a,"b ""c"", d",e,f,g', ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert [len(f) for f in got] == [5, 5, 5, 5, 1]
    assert got[0][4] == '5" nail' and got[1][1] == ' "A, B" ' and got[3][1] == '"b ""c"", d"'
