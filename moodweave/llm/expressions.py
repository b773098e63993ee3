"""Column helpers shared by the operators that use Spark's built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` mentions it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def matches(text: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Leftmost non-overlapping matches that ``keep`` accepts, as ``array<struct<start, end, value>>`` in code points.

    The pattern must not match the empty string.
    """
    kind = "array<struct<start:int,end:int,value:string>>"
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.coalesce(F.length(item["value"]), F.lit(0))
        new = F.array(F.struct(start.alias("start"), end.alias("end"), item["value"].alias("value"))).cast(kind)
        return F.struct(end.alias("at"), F.when(item["value"].isNotNull() & keep(item["value"]), F.concat(state["found"], new))
                        .otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))
    spans = F.aggregate(found, start, step, lambda state: state["found"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(kind))
