"""Judging labels by models that have not seen their sentences."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.functions.labels import emotion_name
from moodweave.models.stages import PREDICTED
from moodweave.models.training import fit_named
from moodweave.schemas import EMOTIONS


def judged_labels(rows: DataFrame, pipeline: Pipeline, path: str, parts: int = 5) -> DataFrame:
    """The predicted emotion of each row, and the probability that the model gives to the row's own label.

    ``rows`` have ``line_id``, ``sentence`` and ``label``. A hash of the sentence deals them into parts, so copies stay together.
    Each part is judged by a model fitted on the others. If these are empty, as in a table with one sentence, all emotions
    are equally probable and the first one is predicted. Each part is written to the new folder ``path`` before the next model is
    fitted, so that only one model at a time takes up memory.
    """
    part = F.pmod(F.xxhash64("sentence"), F.lit(parts))
    rows = rows.select("line_id", "sentence", "label", emotion_name(F.col("label")).alias("emotion"))
    for number in range(parts):
        others, own = rows.where(part != number), rows.where(part == number)
        if others.isEmpty():
            seen, even = EMOTIONS, F.array_repeat(F.lit(1 / len(EMOTIONS)), len(EMOTIONS))
            scored = own.withColumn(PREDICTED, F.lit(EMOTIONS[0])).withColumn("chances", even)
        else:
            model, seen = fit_named(pipeline, others)
            scored = model.transform(own).withColumn("chances", vector_to_array("probability"))
        chances = F.map_from_arrays(F.array(*map(F.lit, seen)), F.col("chances"))
        # An emotion that the model has never seen is impossible to it.
        own_chance = F.coalesce(F.try_element_at(chances, F.col("emotion")), F.lit(0.0))
        judged = scored.select("line_id", "emotion", F.col(PREDICTED).alias("prediction"), own_chance.alias("own_probability"))
        judged.write.parquet(f"{path}/part={number}")
    return rows.sparkSession.read.schema(judged.schema).parquet(path).select(judged.columns)
