"""Hand-worked text cases for cleaning, sanitising, tokenising and emoji extraction."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodweave.functions import emoji as E
from moodweave.functions import text as X


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"t {dtype}").select(expr(F.col("t")).alias("o")).first().o


@pytest.mark.parametrize("raw, cleaned", [
    ("a\r\nb", "a..b"),
    ("see http://x.io\nnext word", "see  word"),
    ("ok http://x.io\U0001F600", "ok "),
    ("RT @sam: #PARTY at 10:30", "  PAY at 1030"),
    ("awwww sam@example.com", "a sam.com"),
    (None, None),
])
def test_clean_text(spark, raw, cleaned):
    assert one(spark, X.clean_text, raw) == cleaned


def test_sanitize_sentence(spark):
    assert one(spark, X.sanitize_sentence, "café\U0001F600 it's ok!") == "caf   it's ok!"
    assert one(spark, X.sanitize_sentence, None) is None


def test_tokenize_words(spark):
    assert one(spark, X.ascii_words, "Don't STOP_me, café") == ["don", "t", "stop_me", "caf"]
    assert one(spark, X.ascii_words, "\U0001F600 !!") == []


def test_extract_emoji_code_points(spark):
    text = "a\U0001F600\U0001F600 \U0001F44A\U0001F3FD ❤️ \U0001F923 |"
    got = one(spark, E.extract_emoji, text)
    assert got == ["\U0001F600", "\U0001F44A", "\U0001F3FD", "\U0001F923"]
    codes = spark.createDataFrame([(got,)], "e array<string>").select(E.emoji_codepoints(F.col("e"))).first()[0]
    assert codes == ["U+1F600", "U+1F44A", "U+1F3FD", "U+1F923"]


def test_document_tokens_and_letters(spark):
    tokens = one(spark, X.document_tokens, "Don't stop, café 10!")
    assert tokens == ["Don't", "stop", ",", "café", "10", "!"]
    df = spark.createDataFrame([(["don't", "10", "!"],)], "t array<string>")
    assert df.select(X.letters_only(F.col("t"))).first()[0] == ["dont"]


texts = st.text(alphabet=st.sampled_from(list("aRT:#@w h\r\n.x/\U0001F600é")), max_size=30)


@settings(max_examples=30, deadline=None)
@given(texts)
def test_sanitize_and_strip_are_idempotent(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    once = df.select(X.sanitize_sentence(F.col("t")).alias("a"), X.strip_urls(F.col("t")).alias("b"))
    twice = once.select(X.sanitize_sentence(F.col("a")).alias("a"), X.strip_urls(F.col("b")).alias("b"))
    assert once.first() == twice.first()
