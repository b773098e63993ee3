"""Elections over made-up posts: copies, two lexicons, lost messages and emoji that the lexicon lacks."""

import json

import pytest
from pyspark.sql import functions as F

from moodweave.plans import labelling as P

JOY, SAD, CAT, ODD, HEART = "\U0001F600", "\U0001F62D", "\U0001F63A", "\U0001F610", "\U0001F496"
# Made-up texts with the number of equal messages.
POSTS = [(f"the sun {JOY}", 1), (f"the rain {SAD}{ODD}", 2), (f"the mix {JOY}{SAD}", 1), (f"the mix again {JOY}{SAD}", 2), (f"the cat {CAT}{ODD}", 1),
         (f"the heart {HEART}", 3), ("the plain", 1), (f"der Hund {JOY}", 1), (f"the odd {ODD}", 1), (f"the joy {JOY}{ODD}", 1), (None, 2)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder, rows = str(tmp_path_factory.mktemp("elections")), []
    for i, (text, copies) in enumerate(POSTS):
        value = json.dumps({"payload": {"Id": i, "Text": text, "CreatedAt": 5}}).encode()
        rows += [(0, 10 * i + copy, bytearray(value)) for copy in range(copies)]
    messages = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, value binary")
    messages = messages.withColumn("msg_time", F.timestamp_seconds("msg_offset")).withColumn("msg_key", F.lit(None).cast("binary"))
    messages.write.parquet(f"{folder}/post_messages.parquet")
    lexicon = [("U+1F600", "joy"), ("U+1F62D", "sadness"), ("U+1F63A", "joy"), ("U+1F63A", "love"), ("U+1F496", "love"), ("U+1F610", None)]
    spark.createDataFrame(lexicon, "codepoint string, emotion string").write.parquet(f"{folder}/emoji_lexicon.parquet")
    spark.createDataFrame([("en", "the"), ("de", "der")], "lang string, word string").write.parquet(f"{folder}/lang_stopwords.parquet")
    return folder


def test_copies_cast_their_votes(spark, root):
    labels = {r.Id: r.emotion for r in P.label_posts(spark, root).collect()}
    assert labels == {"0": "joy", "1": "sadness", "3": "joy", "9": "joy"}
    outcomes = {r.outcome: r.groups for r in P.vote_outcomes(spark, root).collect()}
    assert outcomes == {"single": 2, "plurality": 1, "invalid": 2, "tie": 1, "no_vote": 1}


def test_funnel_accounts_for_every_message(spark, root):
    got = {r.fate: r.messages for r in P.labelling_funnel(spark, root).collect()}
    assert got == {"no_text": 2, "other_language": 1, "no_emoticon": 4, "no_vote": 1, "invalid": 2, "labelled": 6}


def test_unknown_emoji_take_the_labels_of_their_posts(spark, root):
    got = [tuple(r) for r in P.lexicon_candidates(spark, root).collect()]
    assert got == [("U+1F610", 2, "joy", 0.5)]


def test_revised_lexicon_shows_changed_labels(spark, root, tmp_path):
    file = tmp_path / "lexicon.csv"
    file.write_text("﻿U+1F600,joy\n\nU+1F62D,fear\nU+1F63A\nU+1F496,love\nU+1F610,surprise,more\n", encoding="utf-8")
    got = {(r.old_emotion, r.new_emotion): r.posts for r in P.lexicon_change_impact(spark, root, str(file), str(tmp_path / "aside")).collect()}
    assert got == {("joy", "joy"): 2, ("sadness", "fear"): 1, ("joy", "fear"): 1, (None, None): 3}
    assert spark.read.parquet(str(tmp_path / "aside")).count() == 2
    same = tmp_path / "same.csv"
    same.write_text("U+1F496,love\nU+1F63A,love\nU+1F63A,joy\nU+1F62D,sadness\nU+1F600,joy\n", encoding="utf-8")
    assert all(r.old_emotion == r.new_emotion for r in P.lexicon_change_impact(spark, root, str(same)).collect())
    assert {(r.old_emotion, r.new_emotion) for r in P.lexicon_change_impact(spark, root).collect()} == {
        ("joy", "joy"), ("sadness", "sadness"), (None, None)}
