"""Fill-in-the-middle examples on made-up texts, against plain string slicing."""

import hashlib
import random

import numpy as np

from moodweave.llm.fill_in_middle import CHUNK_BYTES, ERROR_BOUND, CharacterIndex, fill_in_middle, fit_segments, restored_text

TEXTS = ["", None, "a", "é", "漢字 😀 mixed", "has <M> in it", "x" * 3000, "short\ntext", "aé漢😀" * 20_000, "tail"]


def example(doc_id, text):
    """The example that the docstring promises, by slicing."""
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_equal_slicing_and_can_be_undone(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "old") for i in range(120)] + [(None, "no id", "old"), (7, "short\ntext", "old"), (7, "short\ntext", "old")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, form string")
    made = fill_in_middle(docs)
    got = made.withColumn("restored", restored_text(made.output, made.form)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(((i, *example(i, text)) for i, text, _ in rows), key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert sorted(r.restored for r in got) == sorted(text or "" for _, text, _ in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_character_index_is_exact():
    rng = random.Random(5)
    texts = ["".join(rng.choices("aé漢😀", weights, k=n)) for weights in ((9, 1, 0, 0), (1, 0, 9, 1), (1, 1, 1, 1))
             for n in (0, 1, 7, 900, CHUNK_BYTES)]
    raw = [text.encode() for text in texts]
    index = CharacterIndex(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert np.diff(index.first).tolist() == list(map(len, texts))
    whole = "".join(texts)
    expected = np.cumsum([0, *(len(char.encode()) for char in whole)])
    assert (index.offsets(np.arange(len(whole) + 1)) == expected).all()


def test_residuals_stay_within_the_bound():
    offsets = np.cumsum(np.r_[np.ones(5000, int), np.full(5000, 4), np.ones(77, int)])
    first, _, residuals = fit_segments(offsets)
    assert np.abs(residuals).max() <= ERROR_BOUND and 1 < len(first) < 40
