"""Strict decoding and the quarantine, on made-up and deliberately broken rows."""

from pyspark.sql import functions as F

from moodweave.plans import quarantine as Q
from moodweave.sources import messages as M

# Made-up messages: value, text of the post, reason why there is none.
MESSAGES = [
    (b'{"payload":{"Id":1,"Text":"fine"}}', "fine", None),
    (b' {"payload":{"Id":1,"Text":"spaces around"}}\n', "spaces around", None),
    (b'{"payload":{"Id":1,"Text":"a","Text":"b"}}', "b", None),
    (b'{"payload":{"Id":1,"Text":"a"}} junk', None, "not_json"),
    (b'{"payload":{"Id":1,"Text":"a"}}] junk', None, "not_json"),
    (b'{"payload":{"Id":1,"Text":"a"}},{"end":1}', None, "not_json"),
    (b'{"payload":{"Id":1,"Text":123}}', None, "no_text"),
    (b'{"payload":{"Id":1,"Text":{"a":1}}}', None, "no_text"),
    (b'{"payload":{"Id":1,"text":"a"}}', None, "no_text"),
    (b'{"payload":{"Id":"1","Text":"a"}}', "a", "bad_id"),
    (b'{"payload":7}', None, "no_payload"), (b"null", None, "not_json"), (b"", None, "not_json"), (None, None, "null_value"),
]


def test_wrong_types_are_null_and_leave_their_neighbours(spark):
    raw = (b'{"payload":{"Id":5,"Text":"a","CreatedAt":"x","User":{"Id":3,"Location":5,"Name":true,"ScreenName":"s","timestamp":17},'
           b'"HashtagEntities":[{"Text":"t"},{"Text":1},null]}}')
    row = M.decode_posts(spark.createDataFrame([(bytearray(raw),)], "value binary")).first()
    assert (row.Id, row.Text, row.CreatedAt, row.user_id, row.location, row.user_name, row.screen_name, row.user_ts,
            row.hashtags) == (5, "a", None, 3, None, None, "s", None, ["t", None, None])


def test_every_message_is_a_post_or_rejected(spark, tmp_path):
    root = str(tmp_path)
    rows = [(1, i, bytearray(value) if value is not None else None) for i, (value, _, _) in enumerate(MESSAGES)]
    messages = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, value binary")
    messages = messages.withColumn("msg_time", F.timestamp_seconds("msg_offset")).withColumn("msg_key", F.lit(None).cast("binary"))
    messages.write.parquet(f"{root}/post_messages.parquet")
    lines = [(1, "train", "ok", "joy"), (2, "val", "  ", "joy"), (3, "test", None, None), (4, "train", "x", "Joy"), (5, "train", "y", "angry")]
    spark.createDataFrame(lines, "line_id bigint, split string, sentence string, emotion string").write.parquet(f"{root}/corpus_lines.parquet")
    records = ['{"sentence":"s","emotion":"joy","Id":"7"}', '{"payload":{"sentence":"s","emotion":"joy","Id":8}}', '{"sentence":"s"}', "",
               '{"sentence":"s","emotion":"joy"} tail', "[]", '{"sentence":1,"emotion":"joy"}']
    spark.createDataFrame([("f", i, record) for i, record in enumerate(records)], "object_key string, line_no int, record string").write.parquet(
        f"{root}/label_archive.parquet")
    spark.createDataFrame([("U+1", "joy"), ("U+2", None), ("U+2", None), (None, "joy")], "codepoint string, emotion string").write.parquet(
        f"{root}/emoji_lexicon.parquet")
    expected = [("post_messages", f"1:{i}", reason) for i, (_, _, reason) in enumerate(MESSAGES) if reason]
    expected += [("corpus_lines", "2", "bad_sentence"), ("corpus_lines", "3", "bad_sentence"), ("corpus_lines", "4", "bad_label")]
    expected += [("label_archive", f"f:{i}", reason) for i, reason in
                 ((2, "missing_field"), (3, "not_json"), (4, "not_json"), (5, "not_json"), (6, "missing_field"))]
    expected += [("emoji_lexicon", position, "null_field") for position in ("U+2", "U+2", None)]
    got = Q.rejected_rows(spark, root, f"{root}/aside")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert spark.read.parquet(f"{root}/aside").count() == len(expected)
    posts = M.decode_posts(messages).orderBy("msg_offset").collect()
    assert [post.Text for post in posts] == [text for _, text, _ in MESSAGES]
    assert {r.msg_offset for r in Q.malformed_messages(spark, root).collect()} == {i for i, (_, _, reason) in enumerate(MESSAGES) if reason}
    assert [(r.line_no, r.Id) for r in Q.read_label_archive(spark, root).orderBy("line_no").collect()] == [(0, 7), (1, 8)]
    assert [(r.line_id, r.valid) for r in Q.read_corpus(spark, root).orderBy("line_id").collect()] == [(1, True), (4, False), (5, True)]
    assert [r.codepoint for r in Q.read_lexicon(spark, root).collect()] == ["U+1"]
