"""Jobs that keep the labels in order: drift, transitions, suspect corpus lines, audits of the live job, and clean training files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.models.stages import sentence_pipeline
from moodweave.models.suspects import judged_labels
from moodweave.operators import audit as AU
from moodweave.operators import labelling as L
from moodweave.operators import trends as TD
from moodweave.operators.corpus import training_sentences
from moodweave.plans.inputs import Tables
from moodweave.plans.streams import publish_labels
from moodweave.session import new_work_dir
from moodweave.sources import archive as AR
from moodweave.sources import corpus as S
from moodweave.sources import messages as M
from moodweave.sources import quarantine as Q

SPLITS = ("train", "val", "test")


def label_drift(spark: SparkSession, root: str) -> DataFrame:
    """Daily emotion shares of the labelled posts next to those of the corpus."""
    t = Tables(spark, root)
    return TD.label_drift(L.label_posts(t.messages, t.lexicon, t.language_words), t.corpus)


def emotion_transitions(spark: SparkSession, root: str) -> DataFrame:
    """From which emotion to which users go between two labelled posts."""
    t = Tables(spark, root)
    return TD.emotion_transitions(L.label_posts(t.messages, t.lexicon, t.language_words), M.decode_posts(t.messages))


def suspect_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every valid corpus line with the emotion predicted by a sentence model that never saw its sentence."""
    return judged_labels(S.training_rows(Tables(spark, root).corpus, SPLITS), sentence_pipeline(), new_work_dir(spark, "suspects"))


def audit_live_labels(spark: SparkSession, root: str, published: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Labels in the folder ``published`` that a batch run over the same messages gives more or less often.

    Without a folder, the labelling stream fills one first. Messages that hold no record are set aside in ``quarantine``.
    """
    t = Tables(spark, root)
    published = published or publish_labels(spark, root, new_work_dir(spark, "audit"))
    records = AU.decode_published(spark.read.schema("key string, value string").parquet(published))
    Q.write_quarantine(Q.faulty_labels(records), quarantine or new_work_dir(spark, "quarantine"))
    return AU.differing_labels(records.where("fault IS NULL"), L.label_posts(t.messages, t.lexicon, t.language_words))


def build_training_file(spark: SparkSession, root: str, files: Mapping[str, str] | None = None, target: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Write one training file from the corpus files and the label archive, and return its sentences with their numbers of rows.

    ``files`` names the files of the splits train, val and test; without it they are written from the corpus table. Rows without
    exactly two fields and unreadable archive lines are set aside in ``quarantine``.
    """
    t, work = Tables(spark, root), new_work_dir(spark, "training-file")
    if files is None:
        files = {split: f"{work}/{split}" for split in SPLITS}
        for split, path in files.items():
            S.write_corpus_file(t.corpus.where(F.col("split") == split), path)
    splits = {split: S.read_corpus_file(spark, files[split]) for split in SPLITS}
    faulty = Q.faulty_archive_lines(t.archive)
    for rows in splits.values():
        faulty = faulty.union(Q.faulty_file_rows(rows))
    Q.write_quarantine(faulty, quarantine or f"{work}/quarantine")
    train, val, test = (splits[split].where("broken IS NULL").drop("broken") for split in SPLITS)
    archived = AR.read_label_archive(AR.first_copies(t.archive)).select("sentence", "emotion")
    # Kept as a table, so that the file and the returned rows come from one computation.
    training_sentences(train.union(val), archived, test).write.parquet(f"{work}/sentences")
    sentences = spark.read.parquet(f"{work}/sentences")
    S.write_corpus_file(sentences, target or f"{work}/file")
    return sentences
