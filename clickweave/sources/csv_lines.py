"""Parsing of raw CSV export lines held as text.

Each export file has a header on line 1 (blank-padded field names), then one
event per line: five comma-separated, blank-padded fields. A field holding a
comma or a double quote is wrapped in quotes with inner quotes doubled.
Files can be glued together (headers repeated mid-file) and hold blank lines,
junk lines and lines with the wrong number of fields.

Parsing stays inside Spark's expression engine: a line is split on commas
outside quotes with one regular expression, then each field is unquoted and
trimmed. Line kinds:

* ``header``: line 1 of its file, or a later line whose trimmed fields equal
  line 1's;
* ``blank``: empty or only blanks;
* data lines, with ``status`` ``ok``, ``bad_time`` (time null or invalid) or
  ``bad_fields`` (not exactly five fields; the five fields are then null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.cleaning import clean_text, parse_event_time
from clickweave.sources.tables import EVENT_COLUMNS
from clickweave.sources.writers import replace_table

# A comma and the field after it, read from left to right: commas between two
# quotes belong to the field, and a quote that nothing closes is a plain character.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"|")*+)'

STATUS_OK = "ok"
STATUS_BAD_TIME = "bad_time"
STATUS_BAD_FIELDS = "bad_fields"
KIND_HEADER = "header"
KIND_BLANK = "blank"
KIND_DATA = "data"


def split_fields(line: Column) -> Column:
    """Array of raw field texts of a CSV line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), F.lit(1))


def field_text(raw: Column) -> Column:
    """A field as stored: blanks around quotes dropped, ``""`` inside made ``"``, other text left alone."""
    t = F.trim(raw)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(raw)


def unquote_field(raw: Column) -> Column:
    """``field_text`` without blanks at its ends."""
    return F.trim(field_text(raw))


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """The five text columns of CSV export files, by position, header line skipped.

    Fields follow the same rules as export lines and keep their padding.
    Missing and empty fields are null, fields after the fifth are left out.
    """
    # With a separator that no text holds, the reader skips headers and leaves lines whole.
    lines = spark.read.schema("line string").csv(path, header=True, sep="\uffff", quote="", enforceSchema=True)
    fields = lines.where(F.trim("line") != "").select(F.transform(split_fields(F.col("line")), field_text).alias("f"))
    return fields.select(*[F.nullif(F.get("f", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(EVENT_COLUMNS)])


def register_events_csv(spark: SparkSession, path: str, view_name: str) -> DataFrame:
    """Register CSV export files as a temporary view; registering again replaces it."""
    df = read_events_csv(spark, path)
    df.createOrReplaceTempView(view_name)
    return df


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Classify every line and parse data lines into the five event fields.

    Input: file_name, line_no, line. Output: file_name, line_no, kind,
    field_count, category, product, user_id, event_time (trimmed text),
    event_type, event_ts (valid time or null) and status (data lines only).

    Line 1 of each file is joined back to that file's lines by file name.
    The header table has one row per file; Spark picks broadcast or shuffle
    from its measured size at run time (adaptive execution), so a large
    number of files never forces a broadcast.
    """
    fields = F.transform(split_fields(F.col("line")), unquote_field)
    parsed = lines.withColumn("_fields", fields)
    headers = parsed.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_h_file"), F.col("_fields").alias("_h_fields")
    )
    joined = parsed.join(headers, parsed["file_name"] == headers["_h_file"], "left")
    blank = F.trim(F.col("line")) == F.lit("")
    kind = (
        F.when(F.col("line_no") == 1, F.lit(KIND_HEADER))
        .when(blank, F.lit(KIND_BLANK))
        .when(F.col("_h_fields").isNotNull() & (F.col("_fields") == F.col("_h_fields")), F.lit(KIND_HEADER))
        .otherwise(F.lit(KIND_DATA))
    )
    n = F.size("_fields")
    five = n == 5
    out = joined.withColumn("kind", kind).withColumn("field_count", n.cast("int"))
    is_data = F.col("kind") == KIND_DATA
    values = {
        name: F.when(is_data & five, clean_text(F.col("_fields").getItem(i)))
        for i, name in enumerate(EVENT_COLUMNS)
    }
    out = out.withColumns(values).withColumn("event_ts", parse_event_time(F.col("event_time")))
    status = (
        F.when(~is_data, F.lit(None).cast("string"))
        .when(~five, F.lit(STATUS_BAD_FIELDS))
        .when(F.col("event_ts").isNull(), F.lit(STATUS_BAD_TIME))
        .otherwise(F.lit(STATUS_OK))
    )
    return out.withColumn("status", status).select(
        "file_name",
        "line_no",
        "kind",
        "field_count",
        *EVENT_COLUMNS,
        "event_ts",
        "status",
    )


def load_export_lines(lines: DataFrame) -> DataFrame:
    """Data lines only: one row per line that is neither header nor blank."""
    return parse_export_lines(lines).where(F.col("kind") == KIND_DATA).select(
        "file_name", "line_no", *EVENT_COLUMNS, "event_ts", "status"
    )


def loaded_as_events(loaded: DataFrame) -> DataFrame:
    """``ok`` rows as normalised events (clean fields, typed time, seconds)."""
    return loaded.where(F.col("status") == STATUS_OK).select(
        "category",
        "product",
        "user_id",
        F.col("event_ts").alias("event_time"),
        "event_type",
        F.unix_timestamp("event_ts").alias("event_seconds"),
        "file_name",
        "line_no",
    )


def write_load(loaded: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write ``ok`` rows to the clean table and other rows, with file and line, to quarantine."""
    replace_table(loaded.where(F.col("status") == STATUS_OK), clean_path)
    replace_table(loaded.where(F.col("status") != STATUS_OK), quarantine_path)
