"""Jobs against their reference SQL in DuckDB, on the sf0.01 tables."""

import pytest

from moodweave.plans import corpus as C
from moodweave.plans import labelling as P
from moodweave.plans import quarantine as Q
from tests.oracle_check import diff, duck, rows_of_spark, rows_of_sql

JOBS = {
    "read_corpus": Q.read_corpus,
    "union_corpora": C.union_corpora,
    "split_validation": C.split_validation,
    "corpus_label_balance": C.corpus_label_balance,
    "corpus_quality_report": C.corpus_quality_report,
    "corpus_split_leakage": C.corpus_split_leakage,
    "token_frequency": C.token_frequency,
    "majority_baseline": C.majority_baseline,
    "encode_labels": C.encode_labels,
    "accuracy": C.accuracy,
    "confusion_matrix": C.confusion_matrix,
    "class_metrics": C.class_metrics,
    "read_lexicon": Q.read_lexicon,
    "emotion_by_hour": P.emotion_by_hour,
    "vote_outcomes": P.vote_outcomes,
    "filter_has_emoticon": P.filter_has_emoticon,
    "lexicon_conflicts": P.lexicon_conflicts,
    "emoji_frequency": P.emoji_frequency,
    "clean_text": P.clean_text,
    "detect_language": P.detect_language_job,
    "language_mix": P.language_mix,
    "prepare_posts": P.prepare_posts,
    "plurality_vote": P.plurality_vote,
    "label_posts": P.label_posts,
    "emotion_counts": P.emotion_counts,
    "emotion_by_location": P.emotion_by_location,
    "delivery_lag": P.delivery_lag,
    "duplicate_deliveries": P.duplicate_deliveries,
}
SQL = {**C.REFERENCE_SQL, **P.REFERENCE_SQL}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, con, name):
    got = rows_of_spark(JOBS[name](spark, sf001))
    want = rows_of_sql(con, SQL[name])
    assert got, f"{name} returned no rows"
    assert got == want, diff(got, want)
