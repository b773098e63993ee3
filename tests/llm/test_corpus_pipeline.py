"""Single stages of corpus preparation on small made-up tables."""

import random

import corpus_pipeline


def words(rng, n):
    return [f"w{rng.randint(0, 9999)}" for _ in range(n)]


def test_unrelated_texts_stay_under_null_and_repeated_ids(spark):
    rng = random.Random(4)
    texts = [" ".join(words(rng, 60)) for _ in range(12)]
    long = words(rng, 200)
    copies = [" ".join(long), " ".join([*long[:-1], "new"])]
    rows = [(None, text) for text in texts[:5]] + [(7, text) for text in texts[5:10]] + [(1, texts[10]), (2, texts[11])]
    odd = [(None, ""), (None, " "), (7, ""), (7, "\n"), (8, "")]
    repeated = [rows[0], rows[5], odd[0]]
    table = spark.createDataFrame([*rows, *odd, *repeated, (None, copies[0]), (None, copies[1]), (3, texts[10])],
                                  "doc_id bigint, text string")
    kept = [tuple(row) for row in corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()]
    assert len([row for row in kept if row[1] in copies]) == 1
    assert sorted((row for row in kept if row[1] not in copies), key=str) == sorted(rows + odd, key=str)


def test_documents_with_a_letter_stay_without_any_language_label(spark):
    table = spark.createDataFrame([(1, "some words", None), (2, "слово", None), (3, "12 !", "en"), (4, "", None), (5, None, "en")],
                                  "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    assert kept.columns == table.columns and sorted(row.doc_id for row in kept.collect()) == [1, 2]
