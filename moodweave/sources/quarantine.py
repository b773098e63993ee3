"""Faulty input rows of every source, in one form: ``source``, ``position`` and ``reason``.

The rules are those by which the readers accept rows, so each row is either used or listed here, with one reason.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodweave.sources.archive import parse_archive
from moodweave.sources.corpus import row_fault
from moodweave.sources.messages import message_fault, with_envelope
from moodweave.sources.reference import lexicon_rejects

log = logging.getLogger("moodweave.quarantine")


def _listed(rows: DataFrame, source: str, position: Column, reason: Column) -> DataFrame:
    return (rows.select(F.lit(source).alias("source"), position.cast("string").alias("position"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def faulty_messages(messages: DataFrame) -> DataFrame:
    """Messages that yield no post, by log partition and offset."""
    return _listed(with_envelope(messages), "post_messages", F.concat_ws(":", "msg_partition", "msg_offset"),
                   message_fault(F.col("value"), F.col("envelope")))


def faulty_corpus_lines(corpus: DataFrame) -> DataFrame:
    """Corpus lines of any split that are unfit for training, by line id."""
    return _listed(corpus, "corpus_lines", F.col("line_id"), row_fault(F.col("sentence"), F.col("emotion")))


def faulty_file_rows(rows: DataFrame) -> DataFrame:
    """Rows of corpus files that don't have exactly two fields, by their text."""
    # Spark refuses to read the column of broken rows alone, so the sentence is read with it.
    return _listed(rows.where("broken IS NOT NULL"), "corpus_file", F.coalesce("broken", "sentence"), F.lit("field_count"))


def faulty_archive_lines(lines: DataFrame) -> DataFrame:
    """Archive lines that hold no labelled record, by file and line number."""
    return _listed(parse_archive(lines), "label_archive", F.concat_ws(":", "object_key", "line_no"), F.col("fault"))


def faulty_lexicon_rows(lexicon: DataFrame, source: str = "emoji_lexicon") -> DataFrame:
    """Lexicon rows with a null field, by codepoint, which can be the null one; repeated rows stay."""
    return _listed(lexicon_rejects(lexicon), source, F.col("codepoint"), F.lit("null_field"))


def faulty_labels(records: DataFrame) -> DataFrame:
    """Published messages that hold no labelled record, by their text."""
    return _listed(records, "published_labels", F.col("value"), F.col("fault"))


def write_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Write faulty rows as a table with a folder for each source, log how many there are, and read them back."""
    rejected.write.partitionBy("source").parquet(path)
    written = rejected.sparkSession.read.schema(rejected.schema).parquet(path).select("source", "position", "reason")
    for row in written.groupBy("source", "reason").count().collect():
        log.warning("%d rows of %s left out: %s (%s)", row["count"], row["source"], row["reason"], path)
    return written
