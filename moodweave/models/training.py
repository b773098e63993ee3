"""Training, persistence, scoring and evaluation of the emotion models."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, NaiveBayesModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.functions.labels import label_id
from moodweave.models.stages import PREDICTED, name_stage
from moodweave.operators.metrics import accuracy
from moodweave.schemas import EMOTIONS
from moodweave.sources.corpus import encode_labels, split_side

log = logging.getLogger("moodweave.models")


@dataclass
class TrainingReport:
    train_rows: int = 0
    validation_rows: int = 0
    validation_accuracy: float | None = None
    loss_history: list[float] = field(default_factory=list)
    excluded: dict[str, int] = field(default_factory=dict)


def assign_sides(rows: DataFrame, fraction: float, sentence_col: str = "sentence") -> DataFrame:
    """Add ``side`` (train or validation) from the sentence text and the fraction."""
    return rows.withColumn("side", split_side(F.col(sentence_col), fraction))


def fit_named(pipeline: Pipeline, rows: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Fit a pipeline whose last stage names the predicted emotion; returns the model and the emotions in the order of its probabilities.

    Naive Bayes numbers only the labels that it has seen, so its predictions are named by those.
    """
    model = pipeline.fit(rows)
    if not any(isinstance(stage, NaiveBayesModel) for stage in model.stages):
        return model, EMOTIONS
    seen = [EMOTIONS[int(row.label)] for row in rows.select("label").distinct().orderBy("label").collect()]
    return PipelineModel(stages=[*model.stages[:-1], name_stage(emotions=seen)]), seen


def fit_with_holdout(pipeline: Pipeline, rows: DataFrame, fraction: float,
                     report: TrainingReport | None = None) -> tuple[PipelineModel, TrainingReport]:
    """Fit on the training side of a sentence-hash split and log validation accuracy.

    The training side is persisted around ``fit`` because the solver passes
    over it once per iteration.
    """
    report = report or TrainingReport()
    sided = assign_sides(rows, fraction)
    train = sided.where(F.col("side") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report.train_rows = train.count()
        if report.train_rows == 0:
            raise ValueError("no training rows left after the validation hold-out")
        model, _ = fit_named(pipeline, train)
    finally:
        train.unpersist()
    for stage in model.stages:
        if isinstance(stage, LogisticRegressionModel) and stage.hasSummary:
            report.loss_history = [float(x) for x in stage.summary.objectiveHistory]
    for i, loss in enumerate(report.loss_history):
        log.info("iteration %d training loss %.6f", i, loss)
    held = sided.where(F.col("side") == "validation")
    scored = model.transform(held).select(F.col("label").alias("label_id"), label_id(F.col(PREDICTED)).alias("prediction"))
    row = accuracy(scored).first()
    report.validation_rows = int(row["n_rows"])
    report.validation_accuracy = row["accuracy"]
    log.info("validation accuracy %s on %d rows", report.validation_accuracy, report.validation_rows)
    return model, report


def save_model(model: PipelineModel, prefix: str) -> str:
    """Save under ``prefix`` + epoch milliseconds; an existing directory is never overwritten."""
    path = f"{prefix}{int(time.time() * 1000)}"
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Restore a saved model; a missing or incomplete directory fails with its path."""
    try:
        return PipelineModel.load(path)
    except Exception as exc:  # the reader's own error does not always name the path
        raise FileNotFoundError(f"no complete saved model at {path}: {exc}") from exc


def predict(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Apply a fitted model; ``prediction`` is the emotion name."""
    return model.transform(df).select(*keep, F.col(PREDICTED).alias("prediction"))


def evaluate(model: PipelineModel, test_rows: DataFrame, on_unknown: str = "fail") -> DataFrame:
    """n_rows, accuracy and majority_rate of a model on labelled rows.

    With ``fail``, a null, empty or unknown label stops the job and names it;
    with ``skip``, such rows and rows without a sentence are left out.
    """
    rows = test_rows
    if on_unknown == "skip":
        rows = rows.where(F.col("sentence").isNotNull())
    rows = encode_labels(rows, "emotion", "label_id", on_unknown)
    if on_unknown == "skip":
        rows = rows.where(F.col("label_id").isNotNull())
    scored = model.transform(rows).select("label_id", label_id(F.col(PREDICTED)).alias("prediction"))
    per_label = (scored.groupBy("label_id")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum((F.col("label_id") == F.col("prediction")).cast("int")).alias("hits")))
    return per_label.agg(F.sum("n").cast("bigint").alias("n_rows"),
                         (F.sum("hits") / F.sum("n")).alias("accuracy"),
                         (F.max("n") / F.sum("n")).alias("majority_rate"))


def compare(models: dict[str, PipelineModel], rows: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Two models on the same labelled rows: hits, accuracy, and the rows that only one of them gets right.

    ``rows`` have a unique id, a ``sentence`` and an ``emotion`` with aliases resolved.
    """
    (one, first), (other, second) = models.items()
    truth = rows.select(id_col, "emotion")
    scored = [predict(model, rows.select(id_col, "sentence"), [id_col]).withColumnRenamed("prediction", name)
              for name, model in (("_one", first), ("_other", second))]
    hits = (truth.join(scored[0], id_col).join(scored[1], id_col)
            .select(F.coalesce(F.col("_one") == F.col("emotion"), F.lit(False)).alias("one"),
                    F.coalesce(F.col("_other") == F.col("emotion"), F.lit(False)).alias("other")))
    totals = hits.agg(F.count(F.lit(1)).alias("n"), *(F.count_if(condition).alias(name) for name, condition in (
        ("one", F.col("one")), ("other", F.col("other")), ("only_one", F.col("one") & ~F.col("other")),
        ("only_other", F.col("other") & ~F.col("one")))))
    lines = F.array(*(F.struct(F.lit(label).alias("model"), F.col("n").alias("n_rows"), F.col(name).alias("correct"),
                               F.try_divide(F.col(name), F.col("n")).alias("accuracy"), F.col(f"only_{name}").alias("only_correct"))
                      for label, name in ((one, "one"), (other, "other"))))
    return totals.select(F.inline(lines))
