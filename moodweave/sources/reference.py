"""Small reference tables: emoji lexicon and stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lexicon that is shipped to every task; larger ones are joined by a shuffle.
BROADCAST_ROW_LIMIT = 200_000


# Quotes are doubled inside quoted values, and spaces belong to the value.
LEXICON_FILE = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated lexicon without a header: a code point and an emotion on each line.

    A byte-order mark and blank lines are ignored; missing fields are null, and so are both fields of a line with too many.
    """
    rows = spark.read.options(**LEXICON_FILE).csv(path, schema="codepoint string, emotion string, more string")
    whole = F.col("more").isNull()
    return rows.select(F.when(whole, F.col("codepoint")).alias("codepoint"), F.when(whole, F.col("emotion")).alias("emotion"))


def write_lexicon_file(lexicon: DataFrame, path: str) -> None:
    """Write complete lexicon rows as a comma-separated file."""
    read_lexicon(lexicon).coalesce(1).write.options(**{k: v for k, v in LEXICON_FILE.items() if k != "multiLine"}).csv(path)


def unambiguous_rows(lexicon: DataFrame) -> DataFrame:
    """Each code point with exactly one emotion, once."""
    return (read_lexicon(lexicon).groupBy("codepoint").agg(F.min("emotion").alias("emotion"), F.max("emotion").alias("last"))
            .where("emotion = last").drop("last"))


def read_lexicon(lexicon: DataFrame) -> DataFrame:
    """Complete lexicon rows ``codepoint, emotion``, repeats kept (each row is one vote)."""
    return lexicon.select("codepoint", "emotion").where(
        F.col("codepoint").isNotNull() & F.col("emotion").isNotNull())


def lexicon_rejects(lexicon: DataFrame) -> DataFrame:
    """Lexicon rows left out because a field is null."""
    return lexicon.select("codepoint", "emotion").where(
        F.col("codepoint").isNull() | F.col("emotion").isNull())


def stop_words(stopwords: DataFrame, lang: str = "en") -> list[str]:
    """The stop words of one language; such lists are closed and short."""
    rows = stopwords.where((F.col("lang") == lang) & F.col("word").isNotNull()).select("word").distinct()
    return sorted(r.word for r in rows.collect())


def stop_words_by_language(stopwords: DataFrame) -> dict[str, list[str]]:
    """Word -> sorted languages that list it."""
    rows = stopwords.where(F.col("lang").isNotNull() & F.col("word").isNotNull())
    return {r.word: sorted(r.langs) for r in rows.groupBy("word").agg(F.collect_set("lang").alias("langs")).collect()}
