"""The plurality vote and its outcomes."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodweave.functions.votes import plurality_vote, vote_outcome


def vote(spark, votes):
    df = spark.createDataFrame([(votes,)], "v array<string>")
    return df.select(plurality_vote(F.col("v")).alias("l"), vote_outcome(F.col("v")).alias("o")).first()


@pytest.mark.parametrize("votes, label, outcome", [
    (["joy"], "joy", "single"),
    (["joy", "sadness"], "invalid", "invalid"),
    (["joy", "joy", "fear", "love", "sadness"], "joy", "plurality"),
    (["love", "love", "joy", "joy"], "joy", "tie"),
    ([], None, "no_vote"),
])
def test_examples(spark, votes, label, outcome):
    r = vote(spark, votes)
    assert (r.l, r.o) == (label, outcome)


emotions = st.lists(st.sampled_from(["joy", "love", "sadness", "angry", "fear", "surprise"]), min_size=1, max_size=6)


@settings(max_examples=25, deadline=None)
@given(emotions, st.randoms())
def test_order_does_not_matter_and_doubling_turns_invalid_into_tie(spark, votes, rnd):
    shuffled = list(votes)
    rnd.shuffle(shuffled)
    assert vote(spark, votes).l == vote(spark, shuffled).l
    if vote(spark, votes).l == "invalid":
        doubled = vote(spark, votes + votes)
        assert doubled.o == "tie" and doubled.l == min(votes)
