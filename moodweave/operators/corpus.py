"""Corpus checks: label balance, defects, leakage between splits and vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodweave.functions.labels import canonical_emotion, is_valid_sentence
from moodweave.functions.text import ascii_words
from moodweave.operators.labelling import tally_columns, tally_label
from moodweave.schemas import EMOTIONS
from moodweave.sources.corpus import row_fault


def label_balance(corpus: DataFrame) -> DataFrame:
    """Lines per split and stored emotion, with the share within the split."""
    counts = corpus.groupBy("split", "emotion").agg(F.count(F.lit(1)).alias("lines"))
    per_split = F.sum("lines").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("lines") / per_split)


def quality_report(corpus: DataFrame) -> DataFrame:
    """Defect counts per split: null_label, unknown_label, blank_sentence,
    repeated_line and conflicting_label.

    All five come from one aggregation on (sentence, emotion, split) that is
    combined map-side, so a very frequent sentence never lands whole in one
    task; the second level holds at most a few entries per sentence.
    """
    cells = (corpus.groupBy("sentence", "emotion", "split")
             .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_id")))
    # First line of each (sentence, emotion) pair across all splits.
    pair_first = F.min("first_id").over(Window.partitionBy("sentence", "emotion"))
    # Distinct non-null emotions per non-null sentence.
    labels_per_sentence = F.size(F.collect_set("emotion").over(Window.partitionBy("sentence")))
    marked = cells.select("*", pair_first.alias("pair_first"), labels_per_sentence.alias("n_labels"))
    known = F.col("emotion").isin(EMOTIONS)
    issues = F.array(
        F.struct(F.lit("null_label").alias("issue"), F.when(F.col("emotion").isNull(), F.col("n")).alias("lines")),
        F.struct(F.lit("unknown_label").alias("issue"),
                 F.when(F.col("emotion").isNotNull() & ~known, F.col("n")).alias("lines")),
        F.struct(F.lit("blank_sentence").alias("issue"),
                 F.when(~is_valid_sentence(F.col("sentence")), F.col("n")).alias("lines")),
        F.struct(F.lit("repeated_line").alias("issue"),
                 (F.col("n") - F.when(F.col("first_id") == F.col("pair_first"), 1).otherwise(0)).alias("lines")),
        F.struct(F.lit("conflicting_label").alias("issue"),
                 F.when(F.col("sentence").isNotNull() & F.col("emotion").isNotNull() & (F.col("n_labels") > 1),
                        F.col("n")).alias("lines")),
    )
    exploded = marked.select("split", F.inline(issues))
    return (exploded.groupBy("split", "issue").agg(F.sum("lines").cast("bigint").alias("lines"))
            .where(F.col("lines") > 0))


def split_leakage(corpus: DataFrame) -> DataFrame:
    """Non-blank sentences found in test and also in train or val."""
    rows = corpus.where(is_valid_sentence(F.col("sentence")))
    per = (rows.groupBy("sentence")
           .agg(F.count(F.when(F.col("split") == "test", 1)).alias("test_lines"),
                F.count(F.when(F.col("split").isin("train", "val"), 1)).alias("train_lines"),
                F.collect_set(F.when(F.col("split").isin("test", "train", "val"), F.col("emotion"))).alias("labels")))
    return (per.where((F.col("test_lines") > 0) & (F.col("train_lines") > 0))
            .select("sentence", "test_lines", "train_lines", (F.size("labels") <= 1).alias("same_label")))


def token_frequency(corpus: DataFrame) -> DataFrame:
    """Occurrences and distinct lines per ASCII word token, over all splits.

    Counted per (token, line) first, so a token present in every line is
    reduced map-side instead of collecting a set of line ids.
    """
    tokens = corpus.select("line_id", F.explode(ascii_words(F.col("sentence"))).alias("token"))
    per_line = tokens.groupBy("token", "line_id").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("token").agg(F.sum("n").cast("bigint").alias("occurrences"),
                                         F.count(F.lit(1)).alias("lines"))


def majority_baseline(valid_rows: DataFrame) -> DataFrame:
    """Most frequent canonical label per split (ties: code-point order), and its share."""
    counts = (valid_rows.select("split", canonical_emotion(F.col("emotion")).alias("label"))
              .groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows")))
    best = F.min(F.struct((-F.col("rows")).alias("neg"), F.col("label")))
    return (counts.groupBy("split")
            .agg(best.alias("best"), F.sum("rows").cast("bigint").alias("n_rows"))
            .select("split", F.col("best.label").alias("label"), (-F.col("best.neg")).cast("bigint").alias("rows"),
                    "n_rows", ((-F.col("best.neg")) / F.col("n_rows")).alias("share")))


def training_sentences(curated: DataFrame, archived: DataFrame, held_out: DataFrame) -> DataFrame:
    """Each sentence of two labelled sources once, with the emotion that its rows elect, and without those of a test set.

    All three have ``sentence`` and ``emotion``. Sentences that differ only in the number of spaces are one. Rows unfit for training
    don't count, but every test row keeps its sentence out. A sentence whose rows all disagree is left out, as an undecided vote is.
    Rows are counted per sentence and emotion before the shuffle, and nothing is joined.
    """
    sentence = F.trim(F.regexp_replace("sentence", " +", " ")).alias("sentence")

    def candidates(rows: DataFrame, *counts: int) -> DataFrame:
        fit = rows.where(row_fault(F.col("sentence"), F.col("emotion")).isNull())
        return fit.select(sentence, canonical_emotion(F.col("emotion")).alias("emotion"), *map(F.lit, counts))

    rows = (candidates(curated, 1, 0, 0).union(candidates(archived, 0, 1, 0))
            .union(held_out.select(sentence, F.lit(None).cast("string"), F.lit(0), F.lit(0), F.lit(1)))
            .toDF("sentence", "emotion", "corpus", "archive", "test"))
    votes = (rows.groupBy("sentence", "emotion").agg(*(F.sum(c).alias(c) for c in ("corpus", "archive", "test")))
             .withColumn("n", F.col("corpus") + F.col("archive")))
    elected = votes.groupBy("sentence").agg(F.sum("corpus").alias("corpus_rows"), F.sum("archive").alias("archive_rows"),
                                            F.sum("test").alias("test"), *tally_columns())
    return (elected.where("test = 0").select("sentence", tally_label().alias("emotion"), "corpus_rows", "archive_rows")
            .where("emotion IS NOT NULL"))
