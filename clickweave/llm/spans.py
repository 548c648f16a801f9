"""Pattern matches with their places in a text, in Spark SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string,before:string>>"


def matches(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches of a Java pattern, in order, as an array of SPAN structs.

    start and end are code points, end exclusive; ``rank`` orders kinds at one
    start; ``before`` is the word ahead of the match. The texts between the
    matches give the places, as no built-in function does. Texts without a
    match cost one search. Null texts have no matches.
    """
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(done: Column, item: Column) -> Column:
        start = done["at"] + F.length(item["gap"])
        return F.struct(
            (start + F.coalesce(F.length(item["hit"]), F.lit(0))).alias("at"),
            F.concat(done["starts"], start.cast("string"), F.lit(",")).alias("starts"),
        )

    # Starts are gathered as text: growing an array would copy all its structs at every step.
    starts = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), hits.alias("hit")),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("starts")),
        step,
        lambda done: F.split(done["starts"], ","),
    )

    def span(item: Column) -> Column:
        start = item["start"].cast("int")
        tail = F.rtrim(F.translate(F.right(item["gap"], F.lit(60)), "\n\t\r", "   "))
        return F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            (start + F.length(item["hit"])).alias("end"),
            F.lit(kind).alias("kind"),
            item["hit"].alias("value"),
            F.lower(F.substring_index(tail, " ", -1)).alias("before"),
        )

    zipped = F.arrays_zip(hits.alias("hit"), starts.alias("start"), gaps.alias("gap"))
    located = F.transform(F.filter(zipped, lambda item: item["hit"].isNotNull()), span).cast(SPAN)
    return F.when(text.rlike(pattern), located).otherwise(F.array().cast(SPAN))


def in_order(spans: Column) -> Column:
    """Spans by start, then rank, then end."""
    return F.array_sort(spans)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with every stretch that spans cover replaced by ``mask``; overlapping spans count as one."""

    def step(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(done["out"], F.array(kept, F.lit(mask)))).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(
            in_order(spans),
            start,
            step,
            lambda done: F.concat(
                F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))
            ),
        )
    )
