"""The live labelling job: from an input topic to an output topic, in windows of processing time.

A post's event time is the time of the micro-batch that reads it, so nothing is ever late. A clock stream moves time on, so
that the last windows close although no further message comes.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodweave.operators import labelling as L
from moodweave.streaming import labelling as SL
from moodweave.streaming import sources as SS

EVENT_TIME = "eventTime"


def live_labels(messages: DataFrame, lexicon: DataFrame, words_to_langs: Mapping[str, Sequence[str]], lang: str = "en") -> DataFrame:
    """Keyed JSON labels of a message stream, each given out once its window of processing time has closed."""
    clock = messages.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load().withColumnRenamed("timestamp", EVENT_TIME)
    tallies = SL.window_tallies(SL.stamp_time(messages), clock, lexicon, words_to_langs, EVENT_TIME, lang)
    return L.encode_labelled_json(SL.labelled_groups(tallies))


def label_topic(spark: SparkSession, servers: str, source: str, target: str, work: str, lexicon: DataFrame,
                words_to_langs: Mapping[str, Sequence[str]], **options: str) -> StreamingQuery:
    """Label the posts of a Kafka topic and publish them to another one until the query is stopped.

    Progress and state lie in the folder ``work``; a later call with the same folder goes on there. ``options`` go to the reader.
    """
    messages = SS.kafka_message_stream(spark, servers, source, **options)
    return SS.start_kafka_sink(live_labels(messages, lexicon, words_to_langs), servers, target, f"{work}/checkpoint")


def label_folder(messages: DataFrame, target: str, work: str, lexicon: DataFrame, words_to_langs: Mapping[str, Sequence[str]]) -> StreamingQuery:
    """The same job with a folder of Parquet files as output topic, where every label arrives exactly once."""
    return SS.start_file_sink(live_labels(messages, lexicon, words_to_langs), target, f"{work}/checkpoint", available_now=False)


def wait_until_idle(query: StreamingQuery, window_seconds: int = 5, batches: int = 4) -> None:
    """Wait until all windows of the messages read so far are closed and written, and no more have come.

    That is so some batches after event time has passed the window of the last message: each of the chained
    aggregations hands its rows on in a batch of its own.
    """
    seen, closes, quiet = -1, None, 0
    while query.isActive:
        for progress in query.recentProgress:
            if progress.batchId <= seen:
                continue
            seen, mark = progress.batchId, progress.eventTime.get("watermark")
            if any(source.numInputRows for source in progress.sources if "RateStream" not in source.description):
                closes, quiet = datetime.fromisoformat(progress.timestamp) + timedelta(seconds=window_seconds), 0
            elif closes is None or (mark and datetime.fromisoformat(mark) >= closes):
                quiet += 1
        if quiet >= batches:
            return
        time.sleep(0.5)
    if query.exception() is not None:
        raise query.exception()
