"""Reference tables of any size, repeated posts, time zones and extreme times, on rows made up for the tests."""

from pyspark.sql import functions as F
from moodweave.operators import labelling as L
from moodweave.plans import corpus

EXTREMES = [-2 ** 63, 2 ** 63 - 1, 1_700_003_599_999]


def _tables(spark, extra=0):
    forms = spark.createDataFrame([("cats", "cat"), ("ran", "run"), (None, "x")], "form string, lemma string")
    more = spark.range(extra).select(F.concat(F.lit("form"), "id").alias("form"), F.lit("x").alias("lemma"))
    vectors = spark.createDataFrame([("cat", [1.0, 2.0]), ("run", [3.0, 6.0])], "word string, vector array<float>")
    return forms.union(more), vectors


def test_tasks_that_pool_sentences_grow_in_number_with_the_lines(spark, sf0001, monkeypatch):
    monkeypatch.setattr(corpus, "POOLED_LINES", 10)
    lines = spark.read.parquet(f"{sf0001}/corpus_lines.parquet").count()
    tasks = corpus.pool_embeddings(spark, sf0001).select(F.spark_partition_id()).distinct().count()
    assert lines / 20 < tasks <= -(-lines // 10)


def test_counted_votes_equal_collected_votes(spark):
    lexicon = spark.createDataFrame([("U+1F600", "joy"), ("U+1F631", "fear"), ("U+1F60D", "love")], "codepoint string, emotion string")
    posts = {"a": ("\U0001F600", 1), "b": ("\U0001F600\U0001F631", 1), "c": ("\U0001F631\U0001F600", 2), None: ("\U0001F60D\U0001F600", 500)}
    rows = spark.createDataFrame([(key, text) for key, (text, copies) in posts.items() for _ in range(copies)], "key string, value string")
    rows = rows.select("key", *[F.lit(None).cast("string").alias(c) for c in L.POST_KEYS[1:3]], "value")
    got = {r.key: r.label for r in L.elect(rows, lexicon).collect()}
    assert got == {"a": "joy", "b": "invalid", "c": "fear", None: "joy"}
    joined = L.join_lexicon(L.with_codes(rows), lexicon)
    assert got == {r.key: r.label for r in L.vote(L.collect_votes(joined)).collect()}
