"""Removing word sequences that occur more than once in a corpus, by difference-cover anchors.

A passage counts as repeated if a window of ``WINDOW`` consecutive words also
starts anywhere else. Hashing every window would shuffle one row per word. Short
anchors are hashed instead, and only where the position modulo ``PERIOD`` lies in
a difference cover: for any two positions some common shift below ``PERIOD`` puts
both on the cover, so two equal windows always share an aligned anchor. Only
windows around repeated anchors are then compared at their full width.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodweave.llm.word_hashes import hash_windows, hash_words, mix, text_blocks

WINDOW = 35
# Every difference modulo 21 is a difference of two of these.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
_ON_COVER = np.isin(np.arange(PERIOD), COVER)
# Bytes of text whose hashes are held at once; hashes and their order take many times the memory of the text.
PART_BYTES = 4 << 20
# One place, or several that are known to be repeated.
_ROWS = "key bigint, text_id bigint, place int, places array<int>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sightings(choose: Callable[[dict, int, np.ndarray], tuple[np.ndarray, np.ndarray]]):
    """Turn batches of texts into rows that tell which hashes occur where.

    ``choose`` gives the places and hashes of one text. Within a batch, equal texts are combined, and within
    each part of it of about ``PART_BYTES``, equal hashes: each is sent once under its own key, with its place if
    it is the only one. Places already known to be repeated go together in one row per text under a key of
    their own, so that a passage in a great many documents makes no large group.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("text_id").to_numpy(zero_copy_only=False)
            _, first, copies = np.unique(ids, return_index=True, return_counts=True)
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            parts = np.cumsum(sizes[first], dtype=np.int64) // PART_BYTES
            cuts = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
            for start, end in pairwise(cuts):
                chosen = first[start:end]
                columns = {name: batch.column(name).take(pa.array(chosen)) for name in batch.schema.names if name != "id"}
                yield from _combined(ids[chosen], copies[start:end], *_chosen(choose, columns))
    return run


def _chosen(choose: Callable[[dict, int, np.ndarray], tuple[np.ndarray, np.ndarray]],
            columns: dict) -> tuple[np.ndarray, ...]:
    """The rows, places and hashes that ``choose`` gives for all texts."""
    owners, places, hashes = [], [], []
    for row, data, offsets in text_blocks(columns["text"]):
        words, starts = hash_words(data, offsets)
        for i, (a, b) in enumerate(zip(starts[:-1], starts[1:]), row):
            at, found = choose(columns, i, words[a:b])
            owners.append(np.full(len(at), i, np.int32))
            places.append(at.astype(np.int32))
            hashes.append(found)
    return tuple(map(np.concatenate, (owners, places, hashes)))


def _combined(ids: np.ndarray, copies: np.ndarray, owners: np.ndarray, places: np.ndarray,
              hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.argsort(hashes, kind="stable")
    owners, places, hashes = owners[order], places[order], hashes[order]
    new = np.ones(len(hashes) + 1, bool)
    new[1:-1] = hashes[1:] != hashes[:-1]
    many = ~(new[:-1] & new[1:]) | (copies[owners] > 1)
    own, lone = new[:-1], new[:-1] & ~many
    yield _rows(hashes[own], ids[owners[own]], np.where(lone, places, -1)[own])
    rest = np.flatnonzero(~lone)
    rest = rest[np.argsort(owners[rest], kind="stable")]
    cuts = np.flatnonzero(np.diff(owners[rest], prepend=-1, append=-1)) if len(rest) else np.zeros(1, np.int64)
    texts = ids[owners[rest[cuts[:-1]]]]
    lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(places[rest]))
    yield _rows(mix(texts.astype(np.uint64) + np.uint64(1)), texts, np.full(len(texts), -1, np.int32), lists)


def _rows(keys: np.ndarray, texts: np.ndarray, places: np.ndarray, lists: pa.Array | None = None) -> pa.RecordBatch:
    if lists is None:
        lists = pa.nulls(len(keys), pa.list_(pa.int32()))
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(texts), pa.array(places), lists],
                                      ["key", "text_id", "place", "places"])


def _anchors(window: int):
    width = window - PERIOD + 1

    def choose(columns: dict, row: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(words) < window:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        found = hash_windows(words, width)
        at = np.flatnonzero(_ON_COVER[np.arange(len(found)) % PERIOD])
        return at, found[at]
    return choose


def _windows(window: int):
    def choose(columns: dict, row: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = hash_windows(words, window)
        anchors = np.asarray(columns["places"][row].as_py(), np.int64)
        near = np.zeros(len(found) + PERIOD, np.int64)
        np.add.at(near, np.maximum(anchors - PERIOD + 1, 0), 1)
        np.add.at(near, np.minimum(anchors, len(found) - 1) + 1, -1)
        at = np.flatnonzero(np.cumsum(near)[:len(found)])
        return at, found[at]
    return choose


def _repeated_places(rows: DataFrame) -> DataFrame:
    """For each text, the places whose hash occurs more than once."""
    occurrences = F.count("*").over(Window.partitionBy("key"))
    found = F.coalesce("places", F.array("place"))
    return (rows.withColumn("n", occurrences).where("places is not null or (n > 1 and place >= 0)")
            .groupBy("text_id").agg(F.array_distinct(F.flatten(F.collect_set(found))).alias("places")))


def _strip(window: int):
    @F.arrow_udf("struct<kept:string,n_words:bigint,n_removed:bigint>")
    def strip(texts: pa.Array, places: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for text, starts in zip(texts, places):
            words = _WORD.findall(text.as_py() or "")
            total.append(len(words))
            if starts.is_valid:
                covered = np.zeros(len(words) + 1, np.int64)
                at = np.asarray(starts.as_py(), np.int64)
                np.add.at(covered, at, 1)
                np.add.at(covered, at + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(covered)[:-1] == 0)]
            removed.append(total[-1] - len(words))
            kept.append(" ".join(words))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                                           pa.array(removed, pa.int64())], ["kept", "n_words", "n_removed"])
    return strip


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a window of words which also starts elsewhere in the corpus.

    Returns one row per input row: the id, ``kept`` (the words left, joined by one
    space), ``n_words`` and ``n_removed``. Words are runs of characters other than
    ASCII white space, compared as they are. Elsewhere includes the same document and its
    copies, so of repeated rows nothing of a window's length stays. Windows are judged
    on the input, not on what is left. A null text has no words; other columns are
    ignored. ``window`` must be at least 22.
    """
    if window <= PERIOD:
        raise ValueError(f"a window needs more than {PERIOD} words")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_id"),
                        F.col(text_col).alias("text"))
    anchors = texts.select("text_id", "text").mapInArrow(_sightings(_anchors(window)), _ROWS)
    near = texts.join(_repeated_places(anchors), "text_id").select("id", "text_id", "text", "places")
    repeated = _repeated_places(near.mapInArrow(_sightings(_windows(window)), _ROWS))
    stripped = texts.join(repeated, "text_id", "left").select("id", _strip(window)("text", "places").alias("s"))
    return stripped.select(F.col("id").alias(id_col), "s.*")
