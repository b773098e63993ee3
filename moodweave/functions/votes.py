"""The plurality vote over an array of emotion votes, as pure column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID = "invalid"


def _tally(votes: Column) -> Column:
    """(negated count, emotion) per distinct vote; its minimum is the plurality winner."""
    return F.transform(
        F.array_distinct(votes),
        lambda e: F.struct(
            (-F.size(F.filter(votes, lambda v: v == e))).alias("neg"),
            e.alias("emotion"),
        ),
    )


def plurality_winner(votes: Column) -> Column:
    """Most frequent vote; ties go to the emotion first in code-point order."""
    return F.array_min(_tally(votes)).getField("emotion")


def has_repeat(votes: Column) -> Column:
    return F.size(F.array_distinct(votes)) < F.size(votes)


def plurality_vote(votes: Column) -> Column:
    """Winner when there is exactly one vote or some vote repeats, else ``invalid``.

    Null or empty vote lists give null.
    """
    n = F.size(votes)
    return (F.when(votes.isNull() | (n == 0), F.lit(None).cast("string"))
            .when((n == 1) | has_repeat(votes), plurality_winner(votes))
            .otherwise(F.lit(INVALID)))


def vote_outcome(votes: Column) -> Column:
    """no_vote, single, plurality, tie or invalid."""
    n = F.coalesce(F.size(votes), F.lit(0))
    tally = _tally(votes)
    best = F.array_min(tally).getField("neg")
    leaders = F.size(F.filter(tally, lambda t: t.getField("neg") == best))
    return (F.when(votes.isNull() | (n <= 0), F.lit("no_vote"))
            .when(n == 1, F.lit("single"))
            .when(~has_repeat(votes), F.lit(INVALID))
            .when(leaders == 1, F.lit("plurality"))
            .otherwise(F.lit("tie")))
