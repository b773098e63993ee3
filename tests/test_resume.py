"""Jobs that continue in a given folder or use a saved model, and learnt word vectors, on made-up text."""

import pytest
from moodweave.plans import models as MP
from moodweave.plans import streams as S
from moodweave.sources import messages as M


def test_stream_job_resumes_in_its_folder(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/post_messages.parquet")
    early, late = log.where("msg_offset % 2 = 0"), log.where("msg_offset % 2 = 1")
    table, work = str(tmp_path / "in/post_messages.parquet"), str(tmp_path / "work")
    early.write.parquet(table)
    assert S.read_post_stream(spark, str(tmp_path / "in"), work).count() == early.count()
    late.write.mode("append").parquet(table)
    posts = S.read_post_stream(spark, str(tmp_path / "in"), work)
    assert posts.count() == log.count() == posts.select("msg_partition", "msg_offset").distinct().count()


def test_scoring_uses_the_saved_model(spark, sf0001, monkeypatch):
    path = MP.save_model(spark, sf0001).first().path
    monkeypatch.setattr(MP, "fit_sentence_model", lambda *a, **b: pytest.fail("trained again"))
    assert MP.score_posts(spark, sf0001, path).count() > 0
    assert MP.evaluate_model(spark, sf0001, path).first().n_rows > 0


def test_single_quotes_are_not_json(spark):
    row = spark.createDataFrame([(bytearray(b"{'payload':{'Id':1,'Text':'x'}}"),)], "value binary")
    assert M.decode_posts(row).first().Id is None
