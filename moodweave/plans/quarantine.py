"""Jobs that read a source and set its faulty rows aside in a quarantine table.

The table goes to the folder ``quarantine``, or to a new one in the session's shared folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodweave.operators.messages import malformed_messages as faulty_posts
from moodweave.plans.inputs import Tables
from moodweave.session import new_work_dir
from moodweave.sources import archive as AR
from moodweave.sources import corpus as S
from moodweave.sources import quarantine as Q
from moodweave.sources.reference import read_lexicon as complete_rows


def _set_aside(rejected: DataFrame, quarantine: str | None) -> DataFrame:
    return Q.write_quarantine(rejected, quarantine or new_work_dir(rejected.sparkSession, "quarantine"))


def rejected_rows(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """The faulty rows of the message log, corpus, label archive and lexicon, with position and reason."""
    t = Tables(spark, root)
    parts = [Q.faulty_messages(t.messages), Q.faulty_corpus_lines(t.corpus), Q.faulty_archive_lines(t.archive),
             Q.faulty_lexicon_rows(t.lexicon)]
    return _set_aside(reduce(DataFrame.unionByName, parts), quarantine)


def read_lexicon(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Complete lexicon rows, repeats kept; rows with a null field are set aside."""
    lexicon = Tables(spark, root).lexicon
    _set_aside(Q.faulty_lexicon_rows(lexicon), quarantine)
    return complete_rows(lexicon)


def read_corpus(spark: SparkSession, root: str, split: str = "train", quarantine: str | None = None) -> DataFrame:
    """One split as stored, with rows unfit for training flagged invalid and listed in the quarantine."""
    corpus = Tables(spark, root).corpus
    _set_aside(Q.faulty_corpus_lines(corpus.where(F.col("split") == split)), quarantine)
    return S.read_corpus(corpus, split)


def read_label_archive(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Archived label records (flat or wrapped) as a labelled corpus; other lines are set aside."""
    lines = Tables(spark, root).archive
    _set_aside(Q.faulty_archive_lines(lines), quarantine)
    return AR.read_label_archive(lines)


def malformed_messages(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Messages that cannot yield a post, with the first reason; they are also set aside."""
    messages = Tables(spark, root).messages
    _set_aside(Q.faulty_messages(messages), quarantine)
    return faulty_posts(messages)
