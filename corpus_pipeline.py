"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, root)`` and works on all that its predecessor
kept. ``run`` applies them to the ``documents`` table of a folder and writes the table between the stages.
Stages that run Python functions limit the session's Arrow batches by size, since texts can be long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.llm.decontamination import without_benchmark_passages
from moodweave.llm.expressions import let
from moodweave.llm.jobs import tokenizer_path
from moodweave.llm.language_id import UNKNOWN, predicted_language, train_language_model
from moodweave.llm.near_duplicates import near_duplicates
from moodweave.llm.personal_data import masked, personal_spans, train_span_classifier
from moodweave.llm.piece_encoding import encoded
from moodweave.llm.tables import WorkTables, read_documents, unused_name
from moodweave.session import limit_batches

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those in which no language stands out.

    Without any labelled text there is no language to tell apart, so all documents with a letter stay.
    """
    limit_batches(spark)
    model = train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guess = unused_name(docs, "guess")
    judged = docs.withColumn(guess, predicted_language(F.col("text"), model))
    known = (F.col(guess)["lang"] != UNKNOWN) & (F.col(guess)["score"] >= MIN_LANGUAGE_SCORE)
    return judged.where(known).drop(guess)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates: five-word shingles, 80 % in common.

    Rows that are equal in id and text are one document. Documents without a word stay. Groups are told apart
    by their texts, so documents with a null or repeated id are only dropped for a near copy.
    """
    limit_batches(spark)
    key = unused_name(docs, "row_key")
    groups = near_duplicates(docs)
    first = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("text_component", "component_id").agg(F.min("text_id").alias("text_id"))
             .select(F.xxhash64("component_id", "text_id").alias(key)))
    keyed = docs.withColumn(key, F.xxhash64(F.col("doc_id"), F.xxhash64("text")))
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).drop(key)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table; null and empty texts stay."""
    limit_batches(spark)
    return without_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind in angle brackets, and count the characters anew where the table has a count.

    Null and empty texts stay as they are.
    """
    classifier = train_span_classifier(docs)
    text = let(personal_spans(F.col("text"), classifier), lambda spans: masked(F.col("text"), spans))
    clean = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace each text by its subword ids; null and empty texts have none."""
    limit_batches(spark)
    ids = encoded(F.col("text"), tokenizer_path("piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", ids.alias("ids"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("subword encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result has one row of ids per document that is left."""
    docs, work = read_documents(spark, root), WorkTables(spark)
    for name, stage in STAGES[:-1]:
        before, docs = docs, work.write(stage(spark, docs, root), name.replace(" ", "-"))
        work.drop(before)
    return STAGES[-1][1](spark, docs, root)
