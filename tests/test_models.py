"""Model training, persistence, evaluation and the label-id mapping."""

import pytest
from pyspark.sql import functions as F

from moodweave.functions.labels import canonical_emotion
from moodweave.models import training as TR
from moodweave.plans import corpus as C
from moodweave.plans import models as MP
from moodweave.plans.inputs import Tables
from moodweave.sources import corpus as S


def _accuracy_and_majority(spark, root, predictions):
    c = spark.read.parquet(f"{root}/corpus_lines.parquet")
    j = predictions.join(c, "line_id").select("prediction", canonical_emotion(F.col("emotion")).alias("e"))
    acc = j.agg(F.avg((F.col("prediction") == F.col("e")).cast("double"))).first()[0]
    top = j.groupBy("e").count().agg(F.max("count") / F.sum("count")).first()[0]
    return acc, top


def test_sentence_model_beats_majority_and_survives_save(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    model, report = MP.fit_sentence_model(t)
    assert report.validation_rows > 0 and report.validation_accuracy is not None
    test = MP._valid_test(t.corpus)
    before = {r.line_id: r.prediction for r in TR.predict(model, test, ["line_id"]).collect()}
    path = TR.save_model(model, str(tmp_path / "sentence_"))
    after = {r.line_id: r.prediction for r in TR.predict(TR.load_model(path), test, ["line_id"]).collect()}
    assert before == after
    acc, top = _accuracy_and_majority(spark, sf001, TR.predict(model, test, ["line_id"]))
    assert acc >= top + 0.15


def test_token_model_beats_majority(spark, sf001):
    acc, top = _accuracy_and_majority(spark, sf001, MP.train_token_model(spark, sf001))
    assert acc >= top + 0.10


def test_load_missing_model_names_path(tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        TR.load_model(str(tmp_path / "nowhere"))


def test_encode_labels_fails_naming_label(spark):
    df = spark.createDataFrame([(1, "joy"), (2, "happiness")], "line_id bigint, emotion string")
    with pytest.raises(Exception, match="happiness"):
        S.encode_labels(df, on_unknown="fail").collect()
    got = {r.line_id: r.label_id for r in S.encode_labels(df, on_unknown="skip").collect()}
    assert got == {1: 5.0, 2: None}


def test_stand_in_metrics_example(spark):
    from moodweave.operators import metrics as MX
    pairs = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (2.0, 5.0), (5.0, 5.0)], "label_id double, prediction double")
    assert MX.accuracy(pairs).first().accuracy == 0.75
    m = {r.label_id: r for r in MX.class_metrics(pairs).collect()}
    assert m[2.0].recall == 0.0 and m[2.0].precision is None and m[2.0].f1 is None
    assert m[5.0].precision == 0.5 and m[5.0].recall == 1.0


def test_split_is_reproducible_and_keeps_copies_together(spark, sf001):
    a = C.split_validation(spark, sf001, 0.125)
    rows = S.training_rows(Tables(spark, sf001).corpus).select("line_id", "sentence")
    j = a.join(rows, "line_id")
    assert j.groupBy("sentence").agg(F.countDistinct("side").alias("n")).where("n > 1").count() == 0
    assert a.count() == rows.count()
    assert sorted(a.collect()) == sorted(C.split_validation(spark, sf001, 0.125).collect())
