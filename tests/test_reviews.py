"""Drift, transitions, audits, suspect labels and training files, on made-up and deliberately broken rows."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

from moodweave.models.stages import sentence_pipeline
from moodweave.models.suspects import judged_labels
from moodweave.operators import audit as AU
from moodweave.operators import trends as TD
from moodweave.plans import reviews as R
from moodweave.sources import corpus as S

LABELLED = "CreatedAt string, Id string, sentence string, emotion string, Location string"
DAY = 86_400_000


def test_drift_has_every_emotion_on_every_day(spark):
    posts = [("5", "1", "a", "joy", None), ("6", "2", "a", "angry", None), ("7", "3", "b", "joy", None), (str(DAY), None, "c", "love", None),
             (None, "5", "d", "joy", None), (str(10 ** 17), "6", "d", "joy", None)]
    corpus = spark.createDataFrame([(1, "x", "anger"), (2, "y", "angry"), (3, "z", "fear"), (4, " ", "joy"), (5, "w", None)],
                                   "line_id bigint, sentence string, emotion string")
    rows = TD.label_drift(spark.createDataFrame(posts, LABELLED), corpus).collect()
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    got = {(r.day, r.emotion): (r.posts, round(r.post_share, 4), round(r.corpus_share, 4)) for r in rows}
    shares = {"anger": 0.6667, "fear": 0.3333, "joy": 0.0, "love": 0.0}
    posts = {first: {"joy": (2, 0.6667), "anger": (1, 0.3333)}, second: {"love": (1, 1.0)}, None: {"joy": (2, 1.0)}}
    assert got == {(day, e): (*found.get(e, (0, 0.0)), share) for day, found in posts.items() for e, share in shares.items()}
    empty = TD.label_drift(spark.createDataFrame([("5", "1", "a", "joy", None)], LABELLED), corpus.limit(0)).collect()
    assert [tuple(r) for r in empty] == [(first, "joy", 1, 1.0, None)]


def test_transitions_equal_a_walk_over_each_user(spark):
    dice = random.Random(3)
    posts = [(str(dice.randrange(-5, 40) * 1_200_000), str(i // 2), "s", dice.choice(["joy", "fear", "love"]), None) for i in range(400)]
    posts += [(None, "1", "s", "joy", None), ("5", None, "s", "joy", None), ("5", "900", "s", "joy", None)]
    owners = [(i, i % 7 if i % 3 else 1) for i in range(200)] + [(4, 90), (900, None), (None, 3)]
    got = TD.emotion_transitions(spark.createDataFrame(posts, LABELLED), spark.createDataFrame(owners, "Id bigint, user_id bigint")).collect()
    owner, walks, expected = {}, defaultdict(list), Counter()
    for post, user in owners:
        if post is not None and user is not None:
            owner[str(post)] = min(user, owner.get(str(post), user))
    for at, post, _, emotion, _ in posts:
        if at and post in owner:
            walks[owner[post]].append((int(at), int(post), emotion))
    for walk in walks.values():
        walk.sort()
        expected.update((a[2], b[2]) for a, b in zip(walk, walk[1:]))
    assert {(r.emotion, r.next_emotion): r.pairs for r in got} == expected
    for r in got:
        assert r.share == pytest.approx(r.pairs / sum(n for (first, _), n in expected.items() if first == r.emotion))


def test_audit_finds_lost_repeated_and_unexpected_labels(spark):
    def message(**fields):
        return json.dumps(fields)
    good = message(CreatedAt="1", Id="1", sentence="a", emotion="joy")
    values = [good, message(CreatedAt="2", Id="2", sentence="b", emotion="joy", Location=None), message(Id="3", sentence="c", emotion="fear"),
              message(Id="3", sentence="c", emotion="fear"), message(Id="9", sentence="c", emotion="fear"), good + " tail", "", message(Id=4), "[]"]
    records = AU.decode_published(spark.createDataFrame([(None, v) for v in values] + [(None, None)], "key string, value string"))
    assert Counter(r.fault for r in records.collect()) == {None: 5, "not_json": 4, "wrong_type": 1}
    expected = [("1", "1", "a", "joy", None), ("2", "2", "b", "joy", None), (None, "3", "c", "fear", None), ("5", "5", "e", "joy", "x")]
    got = AU.differing_labels(records.where("fault IS NULL"), spark.createDataFrame(expected, LABELLED)).collect()
    assert {(r.Id, r.published, r.expected) for r in got} == {("3", 2, 1), ("9", 1, 0), ("5", 0, 1)}


def test_suspect_labels_are_judged_without_their_sentence(spark, tmp_path):
    cues = {1.0: "rage", 4.0: "dread", 5.0: "sun"}
    rows = [(i, f"{cues[label]} number {i // 2}", label) for i, label in enumerate([1.0, 1.0, 4.0, 4.0, 5.0, 5.0] * 20)]
    # Two copies of one sentence, the second with a wrong label.
    rows += [(900, "sun again", 5.0), (901, "sun again", 1.0)]
    table = spark.createDataFrame(rows, "line_id bigint, sentence string, label double")
    got = {r.line_id: r for r in judged_labels(table, sentence_pipeline(), str(tmp_path / "judged")).collect()}
    assert len(got) == len(rows)
    assert all(r.prediction == r.emotion and r.own_probability >= 1 / 6 for i, r in got.items() if i != 901)
    assert (got[901].emotion, got[901].prediction) == ("anger", "joy") and got[901].own_probability < 0.5
    alone = judged_labels(table.where("line_id >= 900"), sentence_pipeline(), str(tmp_path / "alone")).collect()
    assert [(r.prediction, round(r.own_probability, 3)) for r in alone] == [("sadness", 0.167)] * 2


def test_corpus_files_keep_their_values(spark, tmp_path):
    odd = [("a;b", "joy"), (' "quoted" text ', " joy"), ("two\nlines", "x\r\ny"), ("tab\t\\", ""), (None, "joy"), ("", None), ("end\\", "é\U0001F600"), ('"', '""'), ("c\rd", "joy")]
    S.write_corpus_file(spark.createDataFrame(odd, "sentence string, emotion string"), str(tmp_path / "odd"))
    back = S.read_corpus_file(spark, str(tmp_path / "odd")).collect()
    assert Counter((r.sentence, r.emotion, r.broken) for r in back) == Counter((sentence or None, emotion or None, None) for sentence, emotion in odd)


def test_training_file_has_each_sentence_once(spark, tmp_path):
    files = {"train": "so  glad ;joy\nso glad;angry\nso glad;joy\nseen;joy\nno label;\none field\na;b;c\nsplit;joy\nSo glad;love\n",
             "val": "split;fear\nmad;angry\n", "test": " seen;unknown\n"}
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    records = [json.dumps({"sentence": s, "emotion": e, "Id": str(i)}) for i, (s, e) in enumerate([("mad", "anger"), ("new ", "fear"), ("seen", "joy"), ("so glad", "fear")])]
    lines = [("f", i, record) for i, record in enumerate([*records, records[0], "broken"])]
    spark.createDataFrame(lines, "object_key string, line_no int, record string").write.parquet(str(tmp_path / "label_archive.parquet"))
    got = R.build_training_file(spark, str(tmp_path), {name: str(tmp_path / name) for name in files}, str(tmp_path / "out"), str(tmp_path / "aside"))
    expected = {("so glad", "joy", 3, 1), ("So glad", "love", 1, 0), ("mad", "anger", 1, 1), ("new", "fear", 0, 1)}
    assert {tuple(r) for r in got.collect()} == expected
    assert {(r.sentence, r.emotion) for r in S.read_corpus_file(spark, str(tmp_path / "out")).collect()} == {row[:2] for row in expected}
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert {(r.source, r.position, r.reason) for r in aside} == {
        ("corpus_file", "one field", "field_count"), ("corpus_file", "a;b;c", "field_count"), ("label_archive", "f:5", "not_json")}
