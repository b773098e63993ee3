"""The live job, stopped in mid-stream and resumed in its folder, on made-up messages."""

import json
import time

from pyspark.sql import functions as F

from moodweave.plans import streams as PS
from moodweave.plans.inputs import Tables
from moodweave.streaming import live


def test_no_label_is_lost_or_repeated_by_a_stop(spark, tmp_path):
    root, work = str(tmp_path / "tables"), str(tmp_path / "work")
    spark.createDataFrame([("U+1F600", "joy")], "codepoint string, emotion string").write.parquet(f"{root}/emoji_lexicon.parquet")
    spark.createDataFrame([("en", "the")], "lang string, word string").write.parquet(f"{root}/lang_stopwords.parquet")

    def arrive(ids):
        rows = [(0, i, bytearray(json.dumps({"payload": {"Id": i, "Text": f"the post \U0001F600 {i}"}}).encode())) for i in ids]
        rows.append((0, ids[0] + 1000, bytearray(b"{broken")))
        table = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, value binary").withColumn("msg_time", F.current_timestamp())
        table.withColumn("msg_key", F.lit(None).cast("binary")).coalesce(1).write.mode("append").parquet(f"{root}/post_messages.parquet")

    arrive(range(20))
    t = Tables(spark, root)
    query = live.label_folder(PS._messages(spark, root), f"{work}/labels", work, t.lexicon, t.language_words)
    while not any(source.numInputRows for progress in query.recentProgress for source in progress.sources if "Rate" not in source.description):
        time.sleep(0.2)
    query.stop()
    arrive(range(20, 40))
    labels = PS.live_labelling(spark, root, work)
    assert sorted(int(r.key) for r in labels.collect()) == list(range(40))
    assert json.loads(labels.where("key = 7").first().value) == {"Id": "7", "sentence": "the post   7", "emotion": "joy"}
