"""Token ids as compact binary tables: fixed-size blocks of ids, split into byte planes, each compressed on its own.

The low bytes of neighbouring ids look alike in no way, the high bytes very
much so; apart they compress better than together. A chunk holds whole documents. It begins
with an index of its planes, so that a block can be read without the rest.

Chunk layout, little-endian: number of ids (u64), ids per block (u32), planes
per block (u32), then one u32 size for each plane of each block, then the planes.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodweave.llm.tables import strings

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
MEMO_UNITS = 1_000_000
_HEADER = struct.Struct("<QII")
_CUT = re.compile(r" (?=\S)")


def pack_ids(ids: np.ndarray, block: int = BLOCK_IDS) -> bytes:
    """Write unsigned 32-bit ids as one chunk."""
    ids = np.ascontiguousarray(ids, "<u4")
    planes = max(1, -(-int(ids.max()).bit_length() // 8)) if len(ids) else 1
    compressor = zstandard.ZstdCompressor(level=1)
    parts = [compressor.compress(np.ascontiguousarray(ids[at:at + block].view(np.uint8).reshape(-1, 4)[:, plane]))
             for at in range(0, len(ids), block) for plane in range(planes)]
    index = np.array([len(part) for part in parts], "<u4").tobytes()
    return b"".join([_HEADER.pack(len(ids), block, planes), index, *parts])


def unpack_ids(chunk: bytes) -> np.ndarray:
    """Read all ids of a chunk."""
    count, block, planes = _HEADER.unpack_from(chunk)
    blocks = -(-count // block)
    sizes = np.frombuffer(chunk, "<u4", blocks * planes, _HEADER.size)
    ends = _HEADER.size + 4 * len(sizes) + np.cumsum(sizes, dtype=np.int64)
    ids = np.zeros((count, 4), np.uint8)
    decompressor = zstandard.ZstdDecompressor()
    for i, (size, end) in enumerate(zip(sizes.tolist(), ends.tolist())):
        at = i // planes * block
        rows = min(block, count - at)
        ids[at:at + rows, i % planes] = np.frombuffer(decompressor.decompress(chunk[end - size:end], rows), np.uint8)
    return ids.reshape(-1).view("<u4")


class TextTokenizer:
    """Encodes texts with a tokenizer file, remembering the ids of space-separated units.

    A byte-level tokenizer starts a new word at every space that something other than white space
    follows, so a text may be cut there. New units are encoded together.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.starts = np.zeros(max(names.values()) + 1, bool)
        self.starts[[i for name, i in names.items() if name.startswith("Ġ")]] = True
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.memo: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow a space.

        A space inside a word or white space at its end would hide where the next one starts; line breaks inside don't.
        """
        plain = [word for word in words if " " not in word and not word[-1].isspace()]
        for at in range(0, len(plain), 500):
            part = plain[at:at + 500]
            joined = " " + " ".join(part)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
            cuts = [*(4 * np.flatnonzero(self.starts[ids])).tolist(), 4 * len(ids)]
            if len(cuts) == len(part) + 1:
                raw = ids.tobytes()
                self.memo.update(zip(part, (raw[a:b] for a, b in zip(cuts, cuts[1:]))))
        for word in words.difference(self.memo):
            self.memo[word] = self._whole(" " + word)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.memo) > MEMO_UNITS:
            self.memo.clear()
        units, unknown = [], set()
        for text in texts:
            first, *words = text.split(" ")
            found = list(map(self.memo.get, words))
            missing = list(compress(range(len(words)), map(not_, found)))
            if any(not words[i] or words[i][0].isspace() for i in missing):
                first, *words = _CUT.split(text)
                found = list(map(self.memo.get, words))
                missing = list(compress(range(len(words)), map(not_, found)))
            unknown.update(words[i] for i in missing)
            units.append((text, first, words, found, missing))
        if unknown:
            self._learn(unknown)
        encoded = []
        for text, first, words, found, missing in units:
            if any(token in text for token in self.special):
                encoded.append(self._whole(text))
                continue
            for i in missing:
                found[i] = self.memo[words[i]]
            encoded.append(b"".join([self._whole(first), *found]))
        return encoded


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str) -> TextTokenizer:
    return TextTokenizer(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0) -> None:
    """Encode every text, end it with ``end_id``, and write all ids in ascending order of the document id.

    The result is a table of chunks, written by Spark to any storage: ``shard``
    and ``start`` place a chunk, ``ids`` and ``lengths`` list its documents and ``chunk`` holds the
    packed ids. Null texts are empty; null ids come first; rows of equal id are ordered by a hash of their texts. Other columns are
    ignored.
    """
    schema = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("docs", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("chunk", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(tokenizer_file), np.uint32(end_id).tobytes()
        shard, start, names, found, size = TaskContext.get().partitionId(), 0, [], [], 0

        def chunk() -> pa.RecordBatch:
            packed = pack_ids(np.frombuffer(b"".join(found), "<u4"))
            return pa.RecordBatch.from_pylist([{"shard": shard, "start": start, "docs": names, "chunk": packed,
                                                "lengths": [len(ids) // 4 for ids in found]}], schema)

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                for name, ids in zip(part.column(0).to_pylist(), tokenizer.encode(list(strings(part.column(1))))):
                    names.append(name)
                    found.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= CHUNK_IDS:
                        yield chunk()
                        start, names, found, size = start + size, [], [], 0
        if names:
            yield chunk()

    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.orderBy("id", F.xxhash64("text"))
    (ordered.mapInArrow(pack, "shard int, start bigint, docs array<bigint>, lengths array<bigint>, chunk binary")
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read written ids back: one row per document with ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit integers.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                values = {name: batch.column(name)[row].as_py() for name in ("first", "docs", "lengths", "chunk")}
                raw = unpack_ids(values["chunk"]).tobytes()
                cuts = np.cumsum([0, *values["lengths"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values["docs"], pa.int64()), pa.array(values["first"] + cuts[:-1]),
                     pa.array([raw[4 * a:4 * b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())], pa.binary())],
                    ["doc_id", "start", "ids"])

    chunks = spark.read.parquet(path)
    sizes = chunks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    placed = chunks.join(F.broadcast(shards), "shard").withColumn("first", F.col("before") + F.col("start"))
    return placed.select("first", "docs", "lengths", "chunk").mapInArrow(unpack, "doc_id bigint, start bigint, ids binary")
