"""Plan shaping helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add costly per-row columns that later filters and projections share.

    Catalyst pushes a filter below the projection that defines the columns it
    reads by copying their expressions into the filter, so a parsed JSON
    struct or a language score would be recomputed for every reference. The
    columns are produced here by a one-row ``inline`` generator instead: a
    filter on generated columns cannot move below the generator, so each
    expression runs once per row. The outer form matters: for the plain one Catalyst
    infers a filter on the array, which would compute all of it a second time.
    """
    structs = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline_outer(F.array(structs)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` mentions it."""
    return F.transform(F.array(value), body)[0]
