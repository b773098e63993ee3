"""Large groups of similar texts are compared in few steps, and in parts."""

import random

from moodweave.llm import near_duplicates as module


def changed(rng, words, places):
    """The made-up text with new words at some places."""
    return " ".join(f"x{rng.randrange(10 ** 9)}" if i in places else word for i, word in enumerate(words))


def grouped(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {r.doc_id: r.component_id for r in module.near_duplicates(docs, shingle_words=3, percent=85).collect()}


def test_thousands_of_similar_texts_take_few_jobs(spark):
    """All pairs of made-up texts have 79 % in common, just too little for a link, except for one pair."""
    rng, words = random.Random(5), [f"w{i}" for i in range(80)]
    texts = [changed(rng, words, (20, 40, 60)) for _ in range(3200)]
    texts.append(changed(rng, texts[7].split(), (70,)))
    spark.sparkContext.setJobGroup("large group", "near duplicates of a large group")
    try:
        found = grouped(spark, texts)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("large group"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == {i: i for i in range(3200)} | {3200: 7}
    assert jobs < 150


def test_blocks_of_a_node_find_all_links(spark, monkeypatch):
    """Pairs of made-up texts whose partners mostly fall into other blocks."""
    monkeypatch.setattr(module, "NODE_TEXTS", 8)
    rng, words, texts = random.Random(6), [f"w{i}" for i in range(80)], []
    for _ in range(60):
        pair = changed(rng, words, (15, 35, 55)).split()
        texts += [" ".join(pair), changed(rng, pair, (70,))]
    assert grouped(spark, texts) == {i: i - i % 2 for i in range(120)}
