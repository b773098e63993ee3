"""Classification metrics over (label_id, prediction) pairs of doubles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(pairs: DataFrame, label: str = "label_id", prediction: str = "prediction") -> DataFrame:
    """One row: n_rows and the share of rows whose prediction equals the label (null if none)."""
    return pairs.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def confusion_matrix(pairs: DataFrame, label: str = "label_id", prediction: str = "prediction") -> DataFrame:
    return (pairs.groupBy(F.col(label).alias("label_id"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("rows")))


def class_metrics(pairs: DataFrame, label: str = "label_id", prediction: str = "prediction") -> DataFrame:
    """Support, precision, recall and F1 per id that occurs as a label or a prediction."""
    hit = (F.col(label) == F.col(prediction)).cast("int")
    events = pairs.select(F.explode(F.array(
        F.struct(F.col(label).alias("id"), F.lit(1).alias("sup"), F.lit(0).alias("pred"), hit.alias("tp")),
        F.struct(F.col(prediction).alias("id"), F.lit(0).alias("sup"), F.lit(1).alias("pred"), F.lit(0).alias("tp")),
    )).alias("e")).select("e.*")
    per = events.groupBy("id").agg(F.sum("sup").cast("bigint").alias("support"),
                                   F.sum("pred").alias("predicted"), F.sum("tp").alias("tp"))
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted"))
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support"))
    f1 = F.when(p.isNull() | r.isNull(), F.lit(None)).when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
    return per.select(F.col("id").alias("label_id"), "support", p.alias("precision"), r.alias("recall"),
                      f1.alias("f1"))
