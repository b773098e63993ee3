"""The labelled sentence corpus: splits, validity and label ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from moodweave.functions.labels import is_valid_label, is_valid_sentence, label_id
from moodweave.schemas import CORPUS_SCHEMA, LABEL_ALIASES


# Quotes are doubled inside quoted values, spaces belong to the value, and a value can hold line breaks.
CORPUS_FILE = {"sep": ";", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def read_corpus_file(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a headerless ``sentence;emotion`` file or folder, as they are, but for empty values, which are null.

    ``broken`` holds the text of a row that doesn't have exactly two fields, and is null for all others.
    """
    reader = spark.read.options(**CORPUS_FILE, multiLine="true", columnPruning="false", columnNameOfCorruptRecord="broken")
    return reader.csv(path, schema=StructType([*CORPUS_SCHEMA.fields, StructField("broken", StringType())]))


def write_corpus_file(rows: DataFrame, path: str) -> None:
    """Write ``sentence`` and ``emotion`` in the form that ``read_corpus_file`` reads."""
    rows.select("sentence", "emotion").write.options(**CORPUS_FILE).csv(path)


def row_fault(sentence: Column, emotion: Column, aliases: Mapping[str, str] = LABEL_ALIASES) -> Column:
    """Why a line is unfit for training: ``bad_sentence`` (null, empty or only spaces), else ``bad_label``; null if it is fit."""
    return (F.when(~is_valid_sentence(sentence), F.lit("bad_sentence"))
            .when(~is_valid_label(emotion, aliases), F.lit("bad_label")))


def read_corpus(corpus: DataFrame, split: str, aliases: Mapping[str, str] = LABEL_ALIASES) -> DataFrame:
    """One split, values as stored, with ``valid`` marking rows fit for training."""
    return (corpus.where(F.col("split") == split)
            .select("line_id", "sentence", "emotion", row_fault(F.col("sentence"), F.col("emotion"), aliases).isNull().alias("valid")))


def corpus_rejects(corpus: DataFrame, aliases: Mapping[str, str] = LABEL_ALIASES) -> DataFrame:
    """Invalid rows per split and reason."""
    return (corpus.select("split", row_fault(F.col("sentence"), F.col("emotion"), aliases).alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("split", "reason").agg(F.count(F.lit(1)).alias("lines")))


def union_corpora(first: DataFrame, second: DataFrame) -> DataFrame:
    """UNION ALL by column name: duplicates across the two stay separate rows."""
    return first.unionByName(second)


def training_rows(corpus: DataFrame, splits=("train", "val"), aliases: Mapping[str, str] = LABEL_ALIASES) -> DataFrame:
    """Valid rows of the given splits with the canonical ``label`` id and ``emotion`` name."""
    parts = [read_corpus(corpus, s, aliases).withColumn("split", F.lit(s)) for s in splits]
    rows = parts[0]
    for p in parts[1:]:
        rows = union_corpora(rows, p)
    return (rows.where("valid")
            .select("line_id", "split", "sentence", label_id(F.col("emotion"), aliases).alias("label")))


def unknown_label_error(emotion: Column) -> Column:
    return F.raise_error(F.concat(F.lit("unknown emotion label: "),
                                  F.coalesce(F.to_json(F.array(emotion)), F.lit("null"))))


def encode_labels(df: DataFrame, emotion_col: str = "emotion", out_col: str = "label_id",
                  on_unknown: str = "fail", aliases: Mapping[str, str] = LABEL_ALIASES) -> DataFrame:
    """Add the fixed label id of each emotion (angry counts as anger).

    ``on_unknown="fail"`` stops the job at the first unknown, empty or null
    label and names it; ``"skip"`` gives such rows a null id.
    """
    ids = label_id(F.col(emotion_col), aliases)
    if on_unknown == "fail":
        ids = F.when(ids.isNull(), unknown_label_error(F.col(emotion_col)).cast("double")).otherwise(ids)
    elif on_unknown != "skip":
        raise ValueError("on_unknown must be 'fail' or 'skip'")
    return df.withColumn(out_col, ids)


def split_side(sentence: Column, fraction: float, buckets: int = 10000) -> Column:
    """``validation`` or ``train`` from a hash of the exact sentence text.

    The first 8 hex digits of md5 pick one of ``buckets`` buckets, so equal
    sentences always share a side, whatever the partitioning or run.
    """
    bucket = F.conv(F.substring(F.md5(sentence), 1, 8), 16, 10).cast("bigint") % buckets
    return F.when(bucket < F.lit(int(round(fraction * buckets))), F.lit("validation")).otherwise(F.lit("train"))
