"""Jobs that train, save, load, apply and evaluate the emotion models.

Jobs with a ``model_path`` use the model saved there; without one they train a model first.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.functions.labels import canonical_emotion, label_id
from moodweave.functions.text import sanitize_sentence
from moodweave.models import features as FT
from moodweave.models import stages as ST
from moodweave.models import training as TR
from moodweave.operators import labelling as L
from moodweave.plans.inputs import Tables
from moodweave.session import new_work_dir
from moodweave.sources import archive as AR
from moodweave.sources import corpus as S
from moodweave.sources.quarantine import faulty_archive_lines, write_quarantine

log = logging.getLogger("moodweave.jobs")

SENTENCE_HOLDOUT = 0.125
TOKEN_HOLDOUT = 0.1


def _log_excluded(corpus: DataFrame) -> dict[str, int]:
    rejects = {f"{r.split}/{r.reason}": int(r.lines) for r in S.corpus_rejects(corpus).collect()}
    for key, n in sorted(rejects.items()):
        log.info("excluded corpus rows %s: %d", key, n)
    return rejects


def _valid_test(corpus: DataFrame) -> DataFrame:
    return S.read_corpus(corpus, "test").where("valid").select("line_id", "sentence", "emotion")


def fit_sentence_model(t: Tables, rows: DataFrame | None = None,
                       fraction: float = SENTENCE_HOLDOUT) -> tuple[PipelineModel, TR.TrainingReport]:
    """Fit the whole-sentence model on valid train+val rows (or given labelled rows)."""
    report = TR.TrainingReport()
    if rows is None:
        report.excluded = _log_excluded(t.corpus.where(F.col("split").isin("train", "val")))
        rows = S.training_rows(t.corpus)
    return TR.fit_with_holdout(ST.sentence_pipeline(), rows, fraction, report)


def token_stage(t: Tables) -> ST.TokenFeatures:
    return ST.TokenFeatures.from_tables(t.english_stop_words, t.lemmas, t.vectors, new_work_dir(t.spark, "token-tables"))


def fit_token_model(t: Tables, fraction: float = TOKEN_HOLDOUT) -> tuple[PipelineModel, TR.TrainingReport]:
    """Fit the token model (pooled vectors of cleaned lemmas) on valid train+val rows."""
    report = TR.TrainingReport(excluded=_log_excluded(t.corpus.where(F.col("split").isin("train", "val"))))
    return TR.fit_with_holdout(ST.token_pipeline(token_stage(t)), S.training_rows(t.corpus), fraction, report)


def _model_prefix(spark: SparkSession, name: str) -> str:
    return f"{new_work_dir(spark, 'models')}/{name}_"


def train_sentence_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the sentence model; predictions for the valid test rows."""
    t = Tables(spark, root)
    model, _ = fit_sentence_model(t)
    path = TR.save_model(model, _model_prefix(spark, "sentence_model"))
    log.info("sentence model saved to %s", path)
    return TR.predict(TR.load_model(path), _valid_test(t.corpus), ["line_id"])


def train_token_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the token model; predictions for the valid test rows."""
    t = Tables(spark, root)
    model, _ = fit_token_model(t)
    path = TR.save_model(model, _model_prefix(spark, "token_model"))
    log.info("token model saved to %s", path)
    return TR.predict(TR.load_model(path), _valid_test(t.corpus), ["line_id"])


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Classifier over pooled sentence vectors; predictions for the valid test rows."""
    t = Tables(spark, root)
    model, _ = fit_token_model(t)
    return TR.predict(model, _valid_test(t.corpus), ["line_id"])


def embed_sentences(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF vector of each whole, uncased sentence (IDF fitted on the training side)."""
    t = Tables(spark, root)
    model, _ = fit_sentence_model(t)
    featurizer = PipelineModel(stages=model.stages[:3])
    return featurizer.transform(t.corpus.select("line_id", "sentence")).select("line_id", F.col("features").alias("vector"))


def fit_word_vectors(spark: SparkSession, root: str, dim: int = 32) -> DataFrame:
    """Word vectors learnt from the company that uncased terms keep in the training sentences."""
    rows = S.training_rows(Tables(spark, root).corpus, splits=("train",))
    terms = SQLTransformer(statement=ST.SENTENCE_TERMS_SQL.format(col="sentence")).transform(rows)
    return FT.context_vectors(terms, "terms", dim)


def _trained_sentence_model(spark: SparkSession, t: Tables, path: str | None = None) -> tuple[PipelineModel, str]:
    """The model saved at ``path``, or else one that is trained and saved now."""
    if path:
        return TR.load_model(path), path
    model, _ = fit_sentence_model(t)
    path = TR.save_model(model, _model_prefix(spark, "sentence_model"))
    return TR.load_model(path), path


def compare_models(spark: SparkSession, root: str, token_path: str | None = None, sentence_path: str | None = None) -> DataFrame:
    """A saved token model next to a saved sentence model on the valid test rows; a missing one is trained first."""
    t = Tables(spark, root)
    if token_path is None:
        token_path = TR.save_model(fit_token_model(t)[0], _model_prefix(spark, "token_model"))
    sentence_model, _ = _trained_sentence_model(spark, t, sentence_path)
    test = _valid_test(t.corpus).withColumn("emotion", canonical_emotion(F.col("emotion")))
    return TR.compare({"token": TR.load_model(token_path), "sentence": sentence_model}, test)


def emotion_for_every_post(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """One emotion for each distinct English post: what its emoji elect, or else what a saved sentence model predicts."""
    t = Tables(spark, root)
    model, _ = _trained_sentence_model(spark, t, model_path)
    tallied = L.tally_votes(L.prepare_posts(t.messages, t.language_words), L.lexicon_side(t.lexicon))
    posts = tallied.select(*L.POST_KEYS, sanitize_sentence(F.col("value")).alias("sentence"), canonical_emotion(L.tally_label()).alias("label"))
    scored = TR.predict(model, posts.withColumnRenamed("label", "elected"), [*L.POST_KEYS, "sentence", "elected"])
    return scored.select(*L.POST_KEYS, "sentence", F.coalesce("elected", "prediction").alias("emotion"),
                         F.when(F.col("elected").isNull(), "model").otherwise("emoji").alias("source"))


def train_with_archive(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """The sentence model trained on the curated corpus alone and with the archived emoji labels added, on the same test rows.

    Both models are saved. Archive lines without a record are set aside in ``quarantine``.
    """
    t = Tables(spark, root)
    write_quarantine(faulty_archive_lines(t.archive), quarantine or new_work_dir(spark, "quarantine"))
    corpus = S.training_rows(t.corpus).select("sentence", "label")
    archived = AR.read_label_archive(AR.first_copies(t.archive))
    fit = S.row_fault(F.col("sentence"), F.col("emotion")).isNull()
    both = corpus.union(archived.where(fit).select("sentence", label_id(F.col("emotion"))))
    test, results = _valid_test(t.corpus).select("sentence", "emotion"), []
    for name, rows in (("corpus", corpus), ("corpus_and_archive", both)):
        model, report = fit_sentence_model(t, rows)
        path = TR.save_model(model, _model_prefix(spark, f"sentence_model_{name}"))
        log.info("model of %s saved to %s", name, path)
        n_train = report.train_rows + report.validation_rows
        results.append(TR.evaluate(TR.load_model(path), test).select(
            F.lit(name).alias("training_set"), F.lit(n_train).cast("bigint").alias("n_train"), "n_rows", "accuracy", "majority_rate"))
    return results[0].union(results[1])


def save_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the sentence model and save it under a prefix plus epoch milliseconds."""
    _, path = _trained_sentence_model(spark, Tables(spark, root))
    return spark.createDataFrame([(path,)], "path string")


def load_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Load a saved sentence model and score the test rows with a sentence."""
    t = Tables(spark, root)
    model, _ = _trained_sentence_model(spark, t, model_path)
    rows = t.corpus.where((F.col("split") == "test") & F.col("sentence").isNotNull())
    return TR.predict(model, rows, ["line_id"])


def predict(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Apply a trained sentence model to the test rows with a sentence."""
    t = Tables(spark, root)
    model, _ = _trained_sentence_model(spark, t, model_path)
    rows = t.corpus.where((F.col("split") == "test") & F.col("sentence").isNotNull())
    return TR.predict(model, rows.select("line_id", "sentence", F.col("emotion").alias("label")),
                      ["line_id", "sentence", "label"])


def decode_predictions(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predicted names beside their ids and the stored label's id."""
    p = predict(spark, root, model_path)
    return p.select("line_id", label_id(F.col("label")).alias("label_id"),
                    label_id(F.col("prediction")).alias("prediction_id"), "prediction")


def evaluate_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Accuracy of a saved sentence model on the test split, next to the majority rate."""
    t = Tables(spark, root)
    model, _ = _trained_sentence_model(spark, t, model_path)
    test = t.corpus.where(F.col("split") == "test").select("sentence", "emotion")
    return TR.evaluate(model, test, on_unknown="skip")


def score_posts(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Emotion predicted by a saved sentence model for every cleaned English post."""
    t = Tables(spark, root)
    model, _ = _trained_sentence_model(spark, t, model_path)
    posts = L.prepare_posts(t.messages, t.language_words).select("key", F.col("value"))
    return TR.predict(model, posts.withColumn("sentence", F.col("value")), ["key", "value"])


def label_model_agreement(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """How often the sentence model agrees with the emoji labels, per emotion."""
    t = Tables(spark, root)
    model, _ = _trained_sentence_model(spark, t, model_path)
    labelled = L.label_posts(t.messages, t.lexicon, t.language_words)
    scored = TR.predict(model, labelled.select("sentence", canonical_emotion(F.col("emotion")).alias("emotion")),
                        ["emotion"])
    return (scored.groupBy("emotion")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum((F.col("prediction") == F.col("emotion")).cast("bigint")).alias("agree"))
            .withColumn("rate", F.col("agree") / F.col("rows")))


def label_train_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Label posts, archive them, train on the archive, evaluate on the test corpus."""
    t = Tables(spark, root)
    work = new_work_dir(spark, "label_train_evaluate")
    labelled = L.encode_labelled_json(L.label_posts(t.messages, t.lexicon, t.language_words))
    archive = f"{work}/archive"
    AR.write_json_lines(labelled.select("value"), archive)
    corpus = AR.read_label_archive(AR.read_archive_files(spark, archive))
    n_train = corpus.count()
    rows = corpus.select(F.col("Id").alias("line_id"), "sentence",
                         label_id(F.col("emotion")).alias("label")).where(F.col("label").isNotNull())
    model, _ = fit_sentence_model(t, rows, SENTENCE_HOLDOUT)
    path = TR.save_model(model, f"{work}/sentence_model_")
    test = t.corpus.where(F.col("split") == "test").select("sentence", "emotion")
    result = TR.evaluate(TR.load_model(path), test, on_unknown="skip")
    return result.select(F.lit(n_train).cast("bigint").alias("n_train"), "n_rows", "accuracy", "majority_rate")
