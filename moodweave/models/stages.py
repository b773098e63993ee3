"""Pipeline stages of the two emotion models.

The sentence model ends in naive Bayes and the token model in logistic
regression, both over fixed label ids 0-5, followed by a stage that writes the predicted emotion name, so a saved
``PipelineModel`` maps raw sentences to emotion names on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.models import features as FT
from moodweave.schemas import EMOTIONS

PREDICTED = "predicted_emotion"

# Whole-sentence terms: uncased runs of letters and digits, inner apostrophes kept.
SENTENCE_TERMS_SQL = (
    "SELECT *, regexp_extract_all(lower(coalesce({col}, '')), "
    "'[\\\\p{{L}}\\\\p{{N}}]+(?:''[\\\\p{{L}}\\\\p{{N}}]+)*', 0) AS terms FROM __THIS__")


def name_stage(prediction_col: str = "prediction", emotions: Sequence[str] = EMOTIONS) -> SQLTransformer:
    """prediction id -> emotion name."""
    names = ", ".join(f"'{e}'" for e in emotions)
    return SQLTransformer(statement=(
        f"SELECT *, element_at(array({names}), CAST({prediction_col} AS INT) + 1) AS {PREDICTED} FROM __THIS__"))


def classifier(features_col: str = "features", label_col: str = "label", max_iter: int = 60,
               reg_param: float = 0.001) -> LogisticRegression:
    return LogisticRegression(featuresCol=features_col, labelCol=label_col, family="multinomial",
                              maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0, standardization=True)


def sentence_pipeline(sentence_col: str = "sentence", num_features: int = 1 << 18,
                      smoothing: float = 1.0) -> Pipeline:
    """Whole-sentence model: uncased terms -> hashed TF -> IDF -> naive Bayes -> name.

    IDF is an estimator, so its document frequencies are fitted on the
    training side only. Multinomial naive Bayes trains in one aggregation
    pass, however wide the hashed feature space, where an iterative solver
    would ship the full coefficient matrix once per iteration.
    """
    return Pipeline(stages=[
        SQLTransformer(statement=SENTENCE_TERMS_SQL.format(col=sentence_col)),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing),
        name_stage(),
    ])


LOOKUP_TABLES = ("lemmas", "vectors")


class TokenFeaturesWriter(DefaultParamsWriter):
    """Saves the stage together with its tables, so that its directory holds all that it needs."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for name in LOOKUP_TABLES:
            table = self.sparkSession.read.parquet(f"{self.instance.getOrDefault('folder')}/{name}")
            table.write.parquet(f"{path}/{name}")


class TokenFeaturesReader(DefaultParamsReader):
    """Restores the stage with the tables of the directory that it is read from."""

    def load(self, path: str) -> TokenFeatures:
        stage = super().load(path)
        return stage._set(folder=path)


class TokenFeatures(Transformer, HasInputCol, HasOutputCol, MLReadable, MLWritable):
    """Sentence -> mean word vector of its cleaned lemmas, as an ML vector.

    The lemma and vector tables are kept as Parquet in ``folder``; a saved stage has its own copy.
    """

    stopWords = Param(Params._dummy(), "stopWords", "words removed regardless of case",
                      typeConverter=TypeConverters.toListString)
    folder = Param(Params._dummy(), "folder", "shared folder with the tables lemmas and vectors",
                   typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="sentence", outputCol="features", stopWords=None, folder=None):
        super().__init__()
        self._setDefault(stopWords=[])
        self._set(**self._input_kwargs)

    def write(self) -> TokenFeaturesWriter:
        return TokenFeaturesWriter(self)

    @classmethod
    def read(cls) -> TokenFeaturesReader:
        return TokenFeaturesReader(cls)

    @classmethod
    def from_tables(cls, stop: list[str], lemma_forms: DataFrame, word_vectors: DataFrame, folder: str,
                    inputCol: str = "sentence", outputCol: str = "features") -> "TokenFeatures":
        """Copy the tables to a new folder and make a stage that uses them."""
        lemma_forms.select("form", "lemma").write.parquet(f"{folder}/lemmas")
        word_vectors.select("word", "vector").write.parquet(f"{folder}/vectors")
        return cls(inputCol=inputCol, outputCol=outputCol, stopWords=sorted(stop), folder=folder)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lemmas, vectors = (dataset.sparkSession.read.parquet(f"{self.getOrDefault('folder')}/{name}")
                           for name in LOOKUP_TABLES)
        pooled = FT.pool_vectors(dataset, self.getInputCol(), self.getOrDefault("stopWords"), lemmas, vectors, "_pooled")
        return pooled.withColumn(self.getOutputCol(), array_to_vector(F.col("_pooled"))).drop("_pooled")


def token_pipeline(stage: TokenFeatures, reg_param: float = 0.001) -> Pipeline:
    """Token model: cleaned-lemma mean word vector -> classifier -> name."""
    return Pipeline(stages=[stage, classifier(reg_param=reg_param), name_stage()])
