"""Shared access to the tables of one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moodweave.sources.reference import stop_words, stop_words_by_language
from moodweave.sources.tables import read_table


class Tables:
    """Lazy readers for one folder of tables, plus the collected stop-word lookups."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def messages(self) -> DataFrame:
        return self.read("post_messages")

    @property
    def lexicon(self) -> DataFrame:
        return self.read("emoji_lexicon")

    @cached_property
    def corpus(self) -> DataFrame:
        return self.read("corpus_lines")

    @property
    def archive(self) -> DataFrame:
        return self.read("label_archive")

    @property
    def lemmas(self) -> DataFrame:
        return self.read("lemma_forms")

    @property
    def vectors(self) -> DataFrame:
        return self.read("word_vectors")

    @property
    def stopwords(self) -> DataFrame:
        return self.read("lang_stopwords")

    @cached_property
    def language_words(self) -> dict[str, list[str]]:
        return stop_words_by_language(self.stopwords)

    @cached_property
    def english_stop_words(self) -> list[str]:
        return stop_words(self.stopwords, "en")
