"""Streaming jobs replayed over the message table, and the label archive.

Each job reads ``post_messages.parquet`` of the folder as a file stream, runs
until it has caught up (``availableNow``), and returns what its sink holds.
Sinks and checkpoints live in the ``work`` folder; a later call with the same
folder resumes there and reads only new files. Without one, each call starts afresh in a
new folder under the session's shared checkpoint folder. Windowed jobs then ``drain``: one heartbeat past the last event
time closes the remaining windows, and a second run on the same checkpoint
emits them. Messages that reach a resumed windowed job with a time before that heartbeat's
watermark are late and not counted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.models import training as TR
from moodweave.operators import labelling as L
from moodweave.plans.inputs import Tables
from moodweave.plans.models import _trained_sentence_model
from moodweave.schemas import ARCHIVE_SCHEMA, MESSAGE_KEY
from moodweave.session import new_work_dir
from moodweave.sources import archive as AR
from moodweave.sources import messages as M
from moodweave.sources.tables import table_path
from moodweave.streaming import labelling as SL
from moodweave.streaming import live as LV
from moodweave.streaming import sources as SS

MESSAGES_FILE = "post_messages.parquet"
WINDOW_SECONDS = 5
DELAY_SECONDS = 2


def _messages(spark: SparkSession, root: str) -> DataFrame:
    """The message log as a stream; the pattern finds a single file and the parts of a folder alike."""
    return SS.file_message_stream(spark, f"{root}/{MESSAGES_FILE}*")


def _run(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", **kwargs) -> None:
    SS.run_until_caught_up(SS.start_file_sink(df, path, checkpoint, fmt, **kwargs))


def _empty_heartbeats(spark: SparkSession, folder: str) -> None:
    spark.createDataFrame([], SL.HEARTBEAT_SCHEMA).write.mode("append").parquet(folder)


def _drain_time(spark: SparkSession, root: str):
    """An event time past the end of the last window of the replayed table."""
    last = spark.read.parquet(table_path(root, "post_messages")).agg(F.max("msg_time")).first()[0]
    if last is None:
        return None
    return last + timedelta(seconds=WINDOW_SECONDS + DELAY_SECONDS + 1)


def _windowed(spark: SparkSession, root: str, work: str, build, fmt: str = "parquet") -> str:
    """Run a windowed job to completion: replay, heartbeat, run again on the same checkpoint."""
    beats = f"{work}/heartbeats"
    _empty_heartbeats(spark, beats)
    sink, checkpoint = f"{work}/sink", f"{work}/checkpoint"
    _run(build(beats), sink, checkpoint, fmt)
    until = _drain_time(spark, root)
    if until is not None:
        SL.write_heartbeat(spark, beats, until)
        _run(build(beats), sink, checkpoint, fmt)
    return sink


def _votes(spark: SparkSession, root: str, beats: str) -> DataFrame:
    t = Tables(spark, root)
    matched = SL.matched_votes(_messages(spark, root), t.lexicon, t.language_words, time_col="msg_time")
    return SL.tumbling_votes(matched, SL.heartbeat_stream(spark, beats), time_col="msg_time")


def _tallies(spark: SparkSession, root: str, beats: str) -> DataFrame:
    t = Tables(spark, root)
    return SL.window_tallies(_messages(spark, root), SL.heartbeat_stream(spark, beats), t.lexicon, t.language_words)


def tumbling_votes(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Votes per post and 5-second window, each group emitted once its window closes."""
    work = work or new_work_dir(spark, "tumbling_votes")

    def build(beats: str) -> DataFrame:
        v = _votes(spark, root, beats)
        return v.select(*L.POST_KEYS, F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), "votes")
    return spark.read.parquet(_windowed(spark, root, work, build))


def label_posts_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keyed JSON labels published by the continuous labelling job."""
    work = work or new_work_dir(spark, "label_posts_stream")
    return spark.read.parquet(publish_labels(spark, root, work))


def publish_labels(spark: SparkSession, root: str, work: str) -> str:
    """Run the labelling stream in the folder ``work``; returns the folder of published messages."""
    def build(beats: str) -> DataFrame:
        return L.encode_labelled_json(SL.labelled_groups(_tallies(spark, root, beats)))
    return _windowed(spark, root, work, build)


def emotion_counts_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Labelled groups per 5-second window and emotion, appended once per closed window."""
    work = work or new_work_dir(spark, "emotion_counts_stream")

    def build(beats: str) -> DataFrame:
        return SL.emotion_counts(SL.labelled_groups(_tallies(spark, root, beats)))
    return spark.read.parquet(_windowed(spark, root, work, build))


def vote_outcomes_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """How the votes of each 5-second window ended, appended once the window has closed."""
    work = work or new_work_dir(spark, "vote_outcomes_stream")
    return spark.read.parquet(_windowed(spark, root, work, lambda beats: SL.vote_outcomes(_tallies(spark, root, beats))))


def live_labelling(spark: SparkSession, root: str, work: str | None = None, target: str | None = None) -> DataFrame:
    """The live job with the message log as input topic, stopped once it has labelled all that is there.

    A later call with the same work folder resumes there. Labels go to ``target``, by default a folder in ``work``.
    """
    work = work or new_work_dir(spark, "live_labelling")
    target, t = target or f"{work}/labels", Tables(spark, root)
    query = LV.label_folder(_messages(spark, root), target, work, t.lexicon, t.language_words)
    try:
        LV.wait_until_idle(query)
    finally:
        query.stop()
    return spark.read.schema("key string, value string").parquet(target)


def archive_labels(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Label topic archived as JSON lines (at most 1,000 per file), read back."""
    work = work or new_work_dir(spark, "archive_labels")
    topic = publish_labels(spark, root, f"{work}/labels")
    archive = f"{work}/archive"
    values = spark.readStream.schema("key string, value string").parquet(topic).select("value")
    _run(values, archive, f"{work}/archive_checkpoint", fmt="text", max_records_per_file=AR.ARCHIVE_RECORDS)
    return spark.read.schema(ARCHIVE_SCHEMA).json(archive)


def stamp_time(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each streamed message stamped with its micro-batch's processing time."""
    work = work or new_work_dir(spark, "stamp_time")
    stamped = SL.stamp_time(_messages(spark, root)).select(*MESSAGE_KEY, "eventTime")
    _run(stamped, f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")


def read_post_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every streamed message decoded into a typed post."""
    work = work or new_work_dir(spark, "read_post_stream")
    _run(M.decode_posts(_messages(spark, root)), f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")


def malformed_messages_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Undecodable messages diverted to their own sink with a reason."""
    work = work or new_work_dir(spark, "malformed_messages_stream")
    _run(SL.quarantine(_messages(spark, root)), f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")


def score_posts_stream(spark: SparkSession, root: str, work: str | None = None,
                       model_path: str | None = None) -> DataFrame:
    """Saved sentence model applied to the stream of cleaned English posts."""
    t = Tables(spark, root)
    work = work or new_work_dir(spark, "score_posts_stream")
    model, _ = _trained_sentence_model(spark, t, model_path)
    posts = L.prepare_posts(_messages(spark, root), t.language_words)
    scored = TR.predict(model, posts.withColumn("sentence", F.col("value")), ["key", "value"])
    _run(scored, f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")


def archive_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Exactly-once view of the label archive."""
    return AR.first_copies(Tables(spark, root).archive)
