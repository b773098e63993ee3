"""Saved models that were moved, side by side and as the second source of emotions."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from moodweave.functions.labels import canonical_emotion
from moodweave.models import training as TR
from moodweave.plans import labelling as P
from moodweave.plans import models as MP
from moodweave.plans.inputs import Tables


@pytest.fixture(scope="module")
def moved(spark, sf0001, tmp_path_factory):
    """Both models after their directories were moved and the tables that they were made from are gone, with their earlier predictions."""
    folder, t = tmp_path_factory.mktemp("moved"), Tables(spark, sf0001)
    test, found = MP._valid_test(t.corpus), {}
    token, _ = MP.fit_token_model(t)
    work = token.stages[0].getOrDefault("folder")
    for name, model in (("token", token), ("sentence", MP.fit_sentence_model(t)[0])):
        before = {r.line_id: r.prediction for r in TR.predict(model, test, ["line_id"]).collect()}
        os.rename(TR.save_model(model, str(folder / "saved_")), folder / name)
        found[name] = str(folder / name), before
    shutil.rmtree(work)
    spark.catalog.clearCache()
    return found


def test_moved_models_predict_as_before(spark, sf0001, moved):
    test = MP._valid_test(Tables(spark, sf0001).corpus)
    for path, before in moved.values():
        assert {r.line_id: r.prediction for r in TR.predict(TR.load_model(path), test, ["line_id"]).collect()} == before


def test_comparison_counts_each_row_once(spark, sf0001, moved):
    truth = {r.line_id: r.e for r in MP._valid_test(Tables(spark, sf0001).corpus).select("line_id", canonical_emotion(F.col("emotion")).alias("e")).collect()}
    hits = {name: {i for i, e in truth.items() if before[i] == e} for name, (_, before) in moved.items()}
    got = {r.model: tuple(r)[1:] for r in MP.compare_models(spark, sf0001, moved["token"][0], moved["sentence"][0]).collect()}
    assert got == {name: (len(truth), len(hits[name]), len(hits[name]) / len(truth), len(hits[name] - hits[other]))
                   for name, other in (("token", "sentence"), ("sentence", "token"))}


def test_every_post_gets_one_emotion(spark, sf0001, moved, monkeypatch):
    monkeypatch.setattr(MP, "fit_sentence_model", lambda *a, **b: pytest.fail("trained again"))
    rows = MP.emotion_for_every_post(spark, sf0001, moved["sentence"][0]).collect()
    posts = P.prepare_posts(spark, sf0001).distinct().count()
    assert len(rows) == len({tuple(r)[:4] for r in rows}) == posts and all(r.emotion for r in rows)
    labels = sorted((r.Id or "", r.sentence, r.emotion.replace("angry", "anger")) for r in P.label_posts(spark, sf0001).collect())
    assert sorted((r.key or "", r.sentence, r.emotion) for r in rows if r.source == "emoji") == labels
    predicted = {(r.sentence, r.emotion) for r in rows if r.source == "model"}
    assert len(predicted) == len({sentence for sentence, _ in predicted})


def test_archived_labels_add_training_rows(spark, sf0001):
    alone, more = MP.train_with_archive(spark, sf0001).orderBy("n_train").collect()
    assert (alone.training_set, more.training_set) == ("corpus", "corpus_and_archive")
    assert alone.n_rows == more.n_rows and more.n_train > alone.n_train and alone.majority_rate == more.majority_rate
