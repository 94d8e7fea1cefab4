"""Spans of regular expression matches as columns, without leaving SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,found:string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches in ``text``, leftmost first and without overlap, as an array of spans.

    Positions count code points from 0 and the end is exclusive. They come
    from the lengths of the matches and of what lies between them. The
    pattern must not match an empty string.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    starts = F.aggregate(
        F.filter(steps, lambda s: s["match"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda acc, s: F.struct((acc["at"] + s["gap"] + F.length(s["match"])).alias("at"),
                                F.array_append(acc["starts"], acc["at"] + s["gap"]).alias("starts")),
        lambda acc: acc["starts"])
    spans = F.zip_with(starts, found, lambda start, match: F.struct(
        F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"), match.alias("found")))
    return F.when(text.rlike(pattern), spans).otherwise(no_spans())


def rank_of(kind: Column, kinds: list[str]) -> Column:
    """Place of a kind in a list, from 1; 0 if it is missing."""
    return F.array_position(F.array(*map(F.lit, kinds)), kind)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
