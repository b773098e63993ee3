"""Decoding, quarantine reasons, language detection and arrival-order lateness."""

import json

from pyspark.sql import functions as F

from moodweave.operators import messages as G
from moodweave.operators.language import detect_language
from moodweave.plans import labelling as P
from moodweave.sources import messages as M

# Made-up raw messages for the tests, including deliberately broken ones.
RAW = [
    (0, 1, None),
    (0, 2, b""),
    (0, 3, b'{"payload":{"Id":3,"Text":"a"'),
    (0, 4, b"[1, 2]"),
    (0, 5, b'{"data":{"Id":5,"Text":"x"}}'),
    (0, 6, b'{"payload":{"Id":6,"text":"x"}}'),
    (0, 7, b'{"payload":{"Id":"seven","Text":"x"}}'),
    (0, 8, b'{"payload":{"Id":8,"Text":"fine \\ud83d\\ude00","CreatedAt":5,"User":{"Location":"Oslo"}}}'),
    (0, 9, b'{"payload":{"Id":12345678901234567890,"Text":"x"}}'),
    (0, 10, b'\xff\xfe{"payload":{"Id":10,"Text":"x"}}'),
]


def messages(spark):
    return spark.createDataFrame(RAW, "msg_partition int, msg_offset bigint, value binary").withColumn(
        "msg_time", F.timestamp_seconds(F.col("msg_offset")))


def test_malformed_reasons(spark):
    got = {r.msg_offset: r.reason for r in G.malformed_messages(messages(spark)).collect()}
    assert got == {1: "null_value", 2: "not_json", 3: "not_json", 4: "not_json", 5: "no_payload",
                   6: "no_text", 7: "bad_id", 9: "bad_id", 10: "not_json"}


def test_decode_keeps_every_message_and_partial_fields(spark):
    rows = {r.msg_offset: r for r in M.decode_posts(messages(spark)).collect()}
    assert len(rows) == len(RAW)
    assert rows[8].Text == "fine \U0001F600" and rows[8].location == "Oslo" and rows[8].CreatedAt == 5
    assert rows[7].Id is None and rows[7].Text == "x"
    assert rows[4].Text is None and rows[1].Id is None


def test_enriched_payloads_are_parsed_once(spark, tmp_path):
    # Made-up messages again: one comes twice, one has no text, one has a null payload.
    more = [(0, 11, b'{"payload":{"Id":11,"Text":null,"User":{"Name":null},"extra":1}}'), (0, 12, b'{"payload":null}'),
            (0, 13, b'{"payload":{"Id":13,"Text":"The cat AND the hat"}}'), (0, 14, b'{"payload":{"Id":13,"Text":"The cat AND the hat"}}')]
    rows = spark.createDataFrame(RAW + more, "msg_partition int, msg_offset bigint, value binary")
    rows.write.parquet(f"{tmp_path}/post_messages.parquet")
    spark.createDataFrame([("en", "the"), ("en", "and")], "lang string, word string").write.parquet(f"{tmp_path}/lang_stopwords.parquet")
    enriched = P.enrich_payload_json(spark, str(tmp_path))
    got = {r.msg_offset: json.loads(r.value) for r in enriched.collect()}
    cat = {"Id": 13, "Text": "The cat AND the hat", "FilteredText": ["cat", "hat"]}
    assert got == {6: {"Id": 6}, 7: {"Text": "x", "FilteredText": ["x"]},
                   8: {"CreatedAt": 5, "Id": 8, "Text": "fine \U0001F600", "User": {"Location": "Oslo"}, "FilteredText": ["fine"]},
                   9: {"Text": "x", "FilteredText": ["x"]}, 11: {"Id": 11, "User": {}}, 13: cat, 14: cat}
    assert enriched._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_language_ties_and_und(spark):
    words = {"the": ["en"], "de": ["es", "fr"], "la": ["es", "fr"], "und": ["de"]}
    df = spark.createDataFrame([(1, "The the LA"), (2, "de la"), (3, "xyz 123"), (4, None)], "i int, t string")
    got = {r.i: (r.language, r.hits) for r in detect_language(df, "t", words).collect()}
    assert got == {1: ("en", 2), 2: ("es", 2), 3: ("und", 0), 4: ("und", 0)}


def test_watermark_late_rows_matches_brute_force(spark, sf0001):
    d = P.decode_posts(spark, sf0001).where(F.col("CreatedAt").isNotNull())
    rows = sorted(d.select("msg_time", "msg_partition", "msg_offset", "CreatedAt").collect())
    expected, best = set(), None
    for r in rows:
        if best is not None:
            wm = best - 2000
            if (r.CreatedAt // 5000) * 5000 + 5000 <= wm:
                expected.add((r.msg_partition, r.msg_offset, r.CreatedAt, wm))
        best = r.CreatedAt if best is None else max(best, r.CreatedAt)
    got = {tuple(r) for r in P.watermark_late_rows(spark, sf0001).collect()}
    assert expected and got == expected


def test_dedup_keeps_first_delivery(spark, sf0001):
    out = P.dedup_messages(spark, sf0001)
    ids = out.where(F.col("Id").isNotNull()).groupBy("Id").count()
    assert ids.where("count > 1").count() == 0
    dup = P.duplicate_deliveries(spark, sf0001)
    total = spark.read.parquet(f"{sf0001}/post_messages.parquet").count()
    extra = dup.agg(F.sum(F.col("deliveries") - 1)).first()[0] or 0
    assert out.count() == total - extra
