"""Corpus jobs over a folder of Parquet tables: each applies one operator to the whole ``documents`` table.

Every job is a function of the session and the folder. Spans and texts are
given as short digests where they would repeat the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.llm import credentials, personal_data
from moodweave.llm.decontamination import find_benchmark_passages
from moodweave.llm.fill_in_middle import fill_in_middle, restored_text
from moodweave.llm.language_id import identify_language, train_language_model
from moodweave.llm.main_text import extract_main_text
from moodweave.llm.near_duplicates import near_duplicates
from moodweave.llm.piece_encoding import encode_documents
from moodweave.llm.quality_rules import judge_quality, train_quality_rules
from moodweave.llm.repeated_passages import remove_repeated_passages
from moodweave.llm.sharding import assign_shards
from moodweave.llm.tables import read_documents
from moodweave.llm.token_files import read_token_files, write_token_files
from moodweave.session import new_work_dir


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict each document's language with a network that has not seen a quarter of the documents.

    ``held_out`` marks that quarter, on which the accuracy can be measured.
    """
    docs = read_documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Count the words of passages that occur elsewhere, and fingerprint what is left of each document."""
    kept = remove_repeated_passages(read_documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether the rules learned from ``labels`` keep it."""
    docs = read_documents(spark, root)
    rules = train_quality_rules(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judge_quality(docs, rules)


def _span_digests(spans: Column, counted: tuple[str, ...]) -> list[Column]:
    """Number of spans of each counted kind, a hash of those spans, and all spans as text.

    ``spans`` are in order and have ``kind``, ``start`` and ``end``.
    """
    def listed(items: Column) -> Column:
        return F.array_join(F.transform(items, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return [*map(number, counted),
            F.sha2(listed(F.filter(spans, lambda x: x["kind"].isin(*counted))).cast("binary"), 256).alias("base_sha256"),
            listed(spans).alias("spans")]


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate personal data in each document."""
    docs = read_documents(spark, root)
    found = personal_data.find_personal_data(docs, personal_data.train_span_classifier(docs))
    names = F.array(*map(F.lit, personal_data.KINDS))
    spans = F.transform("spans", lambda x: F.struct(F.element_at(names, x["k"] + 1).alias("kind"), x["start"], x["end"]))
    return found.select("doc_id", *_span_digests(spans, personal_data.BASE_KINDS))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate credentials in each document."""
    return credentials.scan_secrets(read_documents(spark, root)).select("doc_id", *_span_digests(F.col("spans"),
                                                                                             credentials.KINDS[:3]))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group near-duplicate documents, at 85 % of common three-word shingles, and keep the first of each group."""
    groups = near_duplicates(read_documents(spark, root), shingle_words=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each document's ids lie."""
    path = f"{new_work_dir(spark, 'tokens')}/ids"
    write_token_files(read_documents(spark, root), path, tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal the documents out to 40 shards of equally many rows."""
    return assign_shards(read_documents(spark, root), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document to subword ids, and fingerprint the text that decoding them gives back."""
    ids = encode_documents(read_documents(spark, root), tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    return ids.select("doc_id", F.size("ids").alias("n_pieces"), "ids",
                      F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "intact")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that occurs in a document, with the document's id and the number of edits."""
    return find_benchmark_passages(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))


def middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint the fill-in-the-middle example of each document, and the text that can be rebuilt from it."""
    made = fill_in_middle(read_documents(spark, root))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
