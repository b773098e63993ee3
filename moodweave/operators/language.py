"""Language detection by counting stop-word hits per language.

Tokens are the maximal runs of Unicode letters, lower-cased. Each language
scores the number of tokens, repeats counted, found in its stop-word list;
the best score wins, ties go to the alphabetically first code, and a best
score of 0 (or null text) gives ``und``.

The stop words are small reference data, held as one constant set per language
that every task looks up in the projection, so detection is a narrow, shuffle-free step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodweave.functions.plan import compute_once
from moodweave.functions.text import letter_runs
from moodweave.sources.reference import stop_words_by_language

UNDETERMINED = "und"


def language_score(text: Column, words_to_langs: Mapping[str, Sequence[str]]) -> Column:
    """struct(language, hits) for a text column, in one pass over its tokens.

    ``aggregate`` keeps one counter per language, raised by each token in that
    language's word set; its finishing step picks the winner from the counters.
    """
    langs = sorted({lang for ls in words_to_langs.values() for lang in ls})
    if not langs:
        return F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0).cast("bigint").alias("hits"))
    words = {lang: sorted(w for w, ls in words_to_langs.items() if lang in ls) for lang in langs}
    zero = F.struct(*[F.lit(0).cast("bigint").alias(lang) for lang in langs])

    def add(acc: Column, token: Column) -> Column:
        return F.struct(*[(acc.getField(lang) + F.when(token.isin(words[lang]), 1).otherwise(0)).alias(lang)
                          for lang in langs])

    def pick(acc: Column) -> Column:
        best = F.array_min(F.array(*[F.struct((-acc.getField(lang)).alias("neg"), F.lit(lang).alias("lang"))
                                     for lang in langs]))
        count = -best.getField("neg")
        return F.struct(F.when(count > 0, best.getField("lang")).otherwise(F.lit(UNDETERMINED)).alias("language"),
                        count.alias("hits"))

    return F.when(text.isNull(), F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0).cast("bigint").alias("hits"))) \
        .otherwise(F.aggregate(letter_runs(text), zero, add, pick))


def detect_language(df: DataFrame, text_col: str, words_to_langs: Mapping[str, Sequence[str]],
                    language_col: str = "language", hits_col: str = "hits") -> DataFrame:
    """Add ``language`` and ``hits`` (the winning count) for the text column."""
    scored = compute_once(df, _lang=language_score(F.col(text_col), words_to_langs))
    return (scored.withColumn(language_col, F.col("_lang").getField("language"))
            .withColumn(hits_col, F.col("_lang").getField("hits").cast("bigint"))
            .drop("_lang"))


def detect_language_with(df: DataFrame, text_col: str, stopwords: DataFrame, **kwargs) -> DataFrame:
    """``detect_language`` with the stop words read from a ``lang, word`` table."""
    return detect_language(df, text_col, stop_words_by_language(stopwords), **kwargs)
