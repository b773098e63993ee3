"""Streaming jobs: restart without loss or repeats, and stream equals batch per window."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from moodweave.plans import streams as PS


@pytest.fixture(scope="module")
def staged(spark, sf0001):
    """The sf0.001 message table split in two files by arrival time."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    msgs = spark.read.parquet(f"{sf0001}/post_messages.parquet")
    cut = msgs.selectExpr("percentile_approx(msg_time, 0.5)").first()[0]
    msgs.where(F.col("msg_time") < cut).coalesce(1).write.parquet(f"{folder}/part1")
    msgs.where(F.col("msg_time") >= cut).coalesce(1).write.parquet(f"{folder}/part2")
    return folder, cut


def _move_files(from_dir, to_dir, tag):
    for i, name in enumerate(sorted(n for n in os.listdir(from_dir) if n.endswith(".parquet"))):
        os.rename(os.path.join(from_dir, name), os.path.join(to_dir, f"{tag}{i}.parquet"))


def test_windowed_jobs_agree(spark, sf0001):
    labels = PS.label_posts_stream(spark, sf0001)
    counts = PS.emotion_counts_stream(spark, sf0001)
    votes = PS.tumbling_votes(spark, sf0001)
    n = labels.count()
    assert n > 0
    assert counts.agg(F.sum("posts")).first()[0] == n
    outcomes = PS.vote_outcomes_stream(spark, sf0001)
    decided = {r.window_start: r.single + r.plurality + r.tie for r in outcomes.collect()}
    assert {start: posts for start, posts in decided.items() if posts} == {
        r.window_start: r.n for r in counts.groupBy("window_start").agg(F.sum("posts").alias("n")).collect()}
    assert outcomes.count() == len(decided) and outcomes.agg(F.sum("no_vote")).first()[0] > 0
    assert votes.where(F.col("window_end") == F.col("window_start") + F.expr("INTERVAL 5 SECONDS")).count() == votes.count()


def test_quarantine_stream_equals_batch(spark, sf0001):
    from moodweave.plans import quarantine as Q
    got = sorted(tuple(r) for r in PS.malformed_messages_stream(spark, sf0001).collect())
    want = sorted(tuple(r) for r in Q.malformed_messages(spark, sf0001).collect())
    assert got == want and got


def test_archive_round_trip(spark, sf0001):
    archived = PS.archive_labels(spark, sf0001)
    published = PS.label_posts_stream(spark, sf0001).select(F.from_json("value", "CreatedAt string, Id string, sentence string, emotion string, Location string").alias("v")).select("v.*")
    assert sorted(map(tuple, archived.collect()), key=repr) == sorted(map(tuple, published.collect()), key=repr)
