"""Jobs over the labelled sentence corpus: reading, checks, tokens and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.functions.labels import is_valid_label, is_valid_sentence
from moodweave.models import features as FT
from moodweave.operators import corpus as C
from moodweave.operators import metrics as MX
from moodweave.plans.inputs import Tables
from moodweave.sources import corpus as S

# Lines whose sentence vectors one task makes, on average; a vector takes several times the memory of its sentence.
POOLED_LINES = 25_000


def union_corpora(spark: SparkSession, root: str) -> DataFrame:
    """Training split followed by the validation split, duplicates kept."""
    c = Tables(spark, root).corpus.select("line_id", "split", "sentence", "emotion")
    return S.union_corpora(c.where(F.col("split") == "train"), c.where(F.col("split") == "val"))


def split_validation(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """Train/validation side of every valid train and val row, by sentence hash."""
    rows = S.training_rows(Tables(spark, root).corpus)
    return rows.select("line_id", S.split_side(F.col("sentence"), fraction).alias("side"))


def corpus_label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Lines per split and stored label, with shares within each split."""
    return C.label_balance(Tables(spark, root).corpus)


def corpus_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts per split and issue."""
    return C.quality_report(Tables(spark, root).corpus)


def corpus_split_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Test sentences that also occur in train or val."""
    return C.split_leakage(Tables(spark, root).corpus)


def token_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Token occurrences and lines per token over the whole corpus."""
    return C.token_frequency(Tables(spark, root).corpus)


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent valid label per split and its share."""
    corpus = Tables(spark, root).corpus
    valid = corpus.where(is_valid_sentence(F.col("sentence")) & is_valid_label(F.col("emotion")))
    return C.majority_baseline(valid.select("split", "emotion"))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Fixed label id per corpus line; unknown labels give null (skip option)."""
    return S.encode_labels(Tables(spark, root).corpus, on_unknown="skip").select("line_id", "label_id")


def _stand_in_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Test rows with a known label and a deterministic stand-in prediction.

    The prediction is the label except on every fourth line id, where it is the
    next id: a fixed, known error pattern to check the metrics against.
    """
    c = Tables(spark, root).corpus.where(F.col("split") == "test")
    ids = S.encode_labels(c, on_unknown="skip").where(F.col("label_id").isNotNull())
    wrong = (F.col("label_id") + 1) % 6
    return ids.select("line_id", "label_id",
                      F.when(F.col("line_id") % 4 != 0, F.col("label_id")).otherwise(wrong).alias("prediction"))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of stand-in predictions equal to the label."""
    return MX.accuracy(_stand_in_pairs(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rows per true and predicted label id."""
    return MX.confusion_matrix(_stand_in_pairs(spark, root))


def class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 per label id."""
    return MX.class_metrics(_stand_in_pairs(spark, root))


# Token chain ---------------------------------------------------------------------

def _chain(t: Tables) -> DataFrame:
    base = t.corpus.select("line_id", "sentence")
    chain = FT.token_chain(F.col("sentence"), t.english_stop_words)
    out = base
    for name, expr in chain.items():
        out = out.withColumn(name, expr)
    return out


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word and punctuation tokens of each sentence, case kept."""
    return _chain(Tables(spark, root)).select("line_id", "tokens")


def normalize_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens reduced to their letters; empty ones dropped."""
    return _chain(Tables(spark, root)).select("line_id", "normalized")


def clean_stop_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Normalised tokens without English stop words, any case."""
    return _chain(Tables(spark, root)).select("line_id", "clean")


def lemmatize(spark: SparkSession, root: str) -> DataFrame:
    """Lemma of each cleaned token, unknown tokens kept."""
    t = Tables(spark, root)
    return FT.lemmatize(_chain(t).select("line_id", "clean"), t.lemmas).select("line_id", "lemmas")


def embed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per lemma position that has a word vector."""
    t = Tables(spark, root)
    lemmas = FT.token_lemmas(_chain(t).select("line_id", "clean"), t.lemmas)
    return FT.token_vectors(lemmas, t.vectors).select("line_id", "pos", "word", "vector")


def pool_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Mean word vector per sentence; zeros when no token has a vector."""
    t = Tables(spark, root)
    lines = t.corpus.where(F.col("sentence").isNotNull()).select("line_id", "sentence")
    partitions = max(spark.sparkContext.defaultParallelism, -(-t.corpus.count() // POOLED_LINES))
    pooled = FT.pool_vectors(lines, "sentence", t.english_stop_words, t.lemmas, t.vectors, "vector", partitions=partitions)
    return pooled.select("line_id", "vector")


# Reference SQL (DuckDB), used by the tests to check the jobs above ------------------

LABEL_ID_SQL = ("CASE emotion WHEN 'sadness' THEN 0.0 WHEN 'anger' THEN 1.0 WHEN 'angry' THEN 1.0 "
                "WHEN 'love' THEN 2.0 WHEN 'surprise' THEN 3.0 WHEN 'fear' THEN 4.0 WHEN 'joy' THEN 5.0 END")
VALID_ROW_SQL = ("(replace(coalesce(sentence, ''), ' ', '') <> '' AND coalesce(emotion IN "
                 "('sadness', 'anger', 'love', 'surprise', 'fear', 'joy', 'angry'), false))")
STAND_IN_PAIRS_SQL = f"""
    SELECT line_id, label_id,
           CASE WHEN line_id % 4 <> 0 THEN label_id ELSE (label_id + 1) % 6 END AS prediction
    FROM (SELECT line_id, {LABEL_ID_SQL} AS label_id FROM corpus_lines WHERE split = 'test')
    WHERE label_id IS NOT NULL"""

READ_CORPUS_TRAIN_SQL = f"""
SELECT line_id, sentence, emotion, {VALID_ROW_SQL} AS valid FROM corpus_lines WHERE split = 'train'"""

UNION_CORPORA_SQL = """
SELECT line_id, split, sentence, emotion FROM corpus_lines WHERE split = 'train'
UNION ALL
SELECT line_id, split, sentence, emotion FROM corpus_lines WHERE split = 'val'"""

SPLIT_VALIDATION_SQL = f"""
SELECT line_id,
       CASE WHEN ('0x' || substr(md5(sentence), 1, 8))::BIGINT % 10000 < 1000
            THEN 'validation' ELSE 'train' END AS side
FROM corpus_lines WHERE split IN ('train', 'val') AND {VALID_ROW_SQL}"""

CORPUS_LABEL_BALANCE_SQL = """
SELECT split, emotion, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM corpus_lines GROUP BY split, emotion"""

CORPUS_QUALITY_REPORT_SQL = """
WITH lines AS (
  SELECT c.*,
         EXISTS (SELECT 1 FROM corpus_lines o WHERE o.line_id < c.line_id
                 AND o.sentence IS NOT DISTINCT FROM c.sentence
                 AND o.emotion IS NOT DISTINCT FROM c.emotion) AS repeated,
         c.sentence IS NOT NULL AND c.emotion IS NOT NULL AND EXISTS (
                 SELECT 1 FROM corpus_lines o WHERE o.sentence = c.sentence
                 AND o.emotion IS NOT NULL AND o.emotion <> c.emotion) AS conflicting
  FROM corpus_lines c),
issues AS (
  SELECT split, 'null_label' AS issue FROM lines WHERE emotion IS NULL
  UNION ALL SELECT split, 'unknown_label' FROM lines
    WHERE emotion IS NOT NULL AND emotion NOT IN ('sadness', 'anger', 'love', 'surprise', 'fear', 'joy')
  UNION ALL SELECT split, 'blank_sentence' FROM lines WHERE replace(coalesce(sentence, ''), ' ', '') = ''
  UNION ALL SELECT split, 'repeated_line' FROM lines WHERE repeated
  UNION ALL SELECT split, 'conflicting_label' FROM lines WHERE conflicting)
SELECT split, issue, count(*) AS lines FROM issues GROUP BY split, issue"""

CORPUS_SPLIT_LEAKAGE_SQL = """
SELECT sentence,
       count(*) FILTER (WHERE split = 'test') AS test_lines,
       count(*) FILTER (WHERE split IN ('train', 'val')) AS train_lines,
       count(DISTINCT emotion) FILTER (WHERE split IN ('test', 'train', 'val')) <= 1 AS same_label
FROM corpus_lines WHERE replace(coalesce(sentence, ''), ' ', '') <> ''
GROUP BY sentence
HAVING count(*) FILTER (WHERE split = 'test') > 0 AND count(*) FILTER (WHERE split IN ('train', 'val')) > 0"""

TOKEN_FREQUENCY_SQL = """
WITH t AS (SELECT line_id, unnest(regexp_extract_all(lower(sentence), '[A-Za-z0-9_]+')) AS token
           FROM corpus_lines WHERE sentence IS NOT NULL)
SELECT token, count(*) AS occurrences, count(DISTINCT line_id) AS lines FROM t GROUP BY token"""

MAJORITY_BASELINE_SQL = f"""
WITH v AS (SELECT split, CASE WHEN emotion = 'angry' THEN 'anger' ELSE emotion END AS label
           FROM corpus_lines WHERE {VALID_ROW_SQL}),
c AS (SELECT split, label, count(*) AS rows FROM v GROUP BY split, label),
r AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY rows DESC, label) AS rn,
             sum(rows) OVER (PARTITION BY split) AS n_rows FROM c)
SELECT split, label, rows, n_rows::BIGINT AS n_rows, rows / n_rows AS share FROM r WHERE rn = 1"""

ENCODE_LABELS_SQL = f"SELECT line_id, {LABEL_ID_SQL} AS label_id FROM corpus_lines"

ACCURACY_SQL = f"""
SELECT count(*) AS n_rows, avg(CASE WHEN label_id = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({STAND_IN_PAIRS_SQL})"""

CONFUSION_MATRIX_SQL = f"""
SELECT label_id, prediction, count(*) AS rows FROM ({STAND_IN_PAIRS_SQL}) GROUP BY label_id, prediction"""

CLASS_METRICS_SQL = f"""
WITH p AS ({STAND_IN_PAIRS_SQL}),
ids AS (SELECT label_id AS id FROM p UNION SELECT prediction FROM p),
m AS (SELECT id,
             (SELECT count(*) FROM p WHERE label_id = id) AS support,
             (SELECT count(*) FROM p WHERE prediction = id) AS predicted,
             (SELECT count(*) FROM p WHERE prediction = id AND label_id = id) AS tp
      FROM ids),
pr AS (SELECT id, support,
              CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
              CASE WHEN support > 0 THEN tp / support END AS recall FROM m)
SELECT id AS label_id, support, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
            WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr"""

REFERENCE_SQL = {
    "read_corpus": READ_CORPUS_TRAIN_SQL,
    "union_corpora": UNION_CORPORA_SQL,
    "split_validation": SPLIT_VALIDATION_SQL,
    "corpus_label_balance": CORPUS_LABEL_BALANCE_SQL,
    "corpus_quality_report": CORPUS_QUALITY_REPORT_SQL,
    "corpus_split_leakage": CORPUS_SPLIT_LEAKAGE_SQL,
    "token_frequency": TOKEN_FREQUENCY_SQL,
    "majority_baseline": MAJORITY_BASELINE_SQL,
    "encode_labels": ENCODE_LABELS_SQL,
    "accuracy": ACCURACY_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "class_metrics": CLASS_METRICS_SQL,
}
