"""Fill-in-the-middle examples: texts cut in three at random characters, with the middle moved to the end.

Cuts are drawn in characters but made in UTF-8 bytes. A learned index gives the byte offset of each character: straight
segments of bounded error predict it, and one stored byte per character holds the exact difference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodweave.functions.plan import compute_once
from moodweave.llm.word_hashes import text_blocks

CHUNK_BYTES = 1 << 16
# The largest difference that a signed byte holds.
ERROR_BOUND = 127
MARKS = ("<P>", "<S>", "<M>")


def fit_segments(offsets: np.ndarray, bound: int = ERROR_BOUND) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First rank and slope of straight segments through ascending offsets, and each offset's residual.

    Segments run from their first offset to their last and are halved until no residual is beyond the bound.
    """
    ranks, first = np.arange(len(offsets)), np.zeros(1, np.int64)
    while True:
        last = np.append(first[1:], len(offsets)) - 1
        slopes = (offsets[last] - offsets[first]) / np.maximum(last - first, 1)
        owner = np.repeat(np.arange(len(first)), last - first + 1)
        residuals = offsets - offsets[first][owner] - np.rint(slopes[owner] * (ranks - first[owner])).astype(np.int64)
        wide = np.maximum.reduceat(np.abs(residuals), first) > bound
        if not wide.any():
            return first, slopes, residuals
        first = np.sort(np.append(first, (first[wide] + last[wide] + 1) // 2))


class CharacterIndex:
    """Byte offset of every character of several texts that lie one after another in ``data``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray) -> None:
        first, base, slopes, residuals = [], [], [], []
        count = 0
        # Rank of each text's first character; the last one is the number of all characters.
        self.first = np.zeros(len(starts), np.int64)
        for at in range(0, len(data), CHUNK_BYTES):
            offsets = np.flatnonzero((data[at:at + CHUNK_BYTES] & 0xC0) != 0x80) + at
            here = slice(*np.searchsorted(starts, [at, at + CHUNK_BYTES]))
            self.first[here] = count + np.searchsorted(offsets, starts[here])
            if len(offsets):
                ranks, slope, residual = fit_segments(offsets)
                first.append(ranks + count)
                base.append(offsets[ranks])
                slopes.append(slope)
                residuals.append(residual.astype(np.int8))
                count += len(offsets)
        self.first[starts == len(data)] = count
        # The end of the data is a boundary of its own.
        self.segments = np.concatenate([*first, [count]]).astype(np.int64)
        self.base = np.concatenate([*base, [len(data)]]).astype(np.int64)
        self.slopes = np.concatenate([*slopes, [0.0]])
        self.residuals = np.concatenate([*residuals, np.zeros(1, np.int8)])

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Exact byte offsets of characters, given by their place among all texts."""
        segment = np.searchsorted(self.segments, ranks, "right") - 1
        guess = self.base[segment] + np.rint(self.slopes[segment] * (ranks - self.segments[segment])).astype(np.int64)
        return guess + self.residuals[ranks]


def _cutter(marks: tuple[str, str, str]):
    before, after, middle = (mark.encode() for mark in marks)

    def cut(texts: pa.Array, one: pa.Array, other: pa.Array, forms: pa.Array) -> pa.Array:
        draws, forms = np.stack([one.to_numpy(), other.to_numpy()]), forms.to_pylist()
        counts = np.zeros((3, len(texts)), np.int64)
        outputs = []
        for row, data, starts in text_blocks(texts):
            index, rows = CharacterIndex(data, starts), slice(row, row + len(starts) - 1)
            n = np.diff(index.first)
            low, high = np.sort(draws[:, rows] % (n + 1), axis=0)
            counts[:, rows] = n, low, high - low
            a, b = (np.where(k == n, starts[1:], index.offsets(index.first[:-1] + k)) for k in (low, high))
            raw = data.tobytes()
            for form, start, x, y, end in zip(forms[rows], starts.tolist(), a.tolist(), b.tolist(), starts[1:].tolist()):
                if form == "psm":
                    outputs.append(b"".join((before, raw[start:x], after, raw[y:end], middle, raw[x:y])))
                elif form == "spm":
                    outputs.append(b"".join((after, raw[y:end], before, raw[start:x], middle, raw[x:y])))
                else:
                    outputs.append(raw[start:end])
        ends = np.cumsum([0, *map(len, outputs)]).astype(np.int32)
        output = pa.Array.from_buffers(pa.string(), len(outputs), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(outputs))])
        return pa.StructArray.from_arrays([output, *map(pa.array, counts)], ["output", "n", "prefix", "middle"])
    return F.arrow_udf(cut, "struct<output:string,n:bigint,prefix:bigint,middle:bigint>")


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made from, byte for byte."""
    before, after, middle = marks
    outer, inner = F.substring_index(output, middle, 1), F.substring_index(output, middle, -1)
    parts = {"psm": (F.substring_index(F.substring_index(outer, after, 1), before, -1), F.substring_index(outer, after, -1)),
             "spm": (F.substring_index(outer, before, -1), F.substring_index(F.substring_index(outer, before, 1), after, -1))}
    whole = {name: F.concat(prefix, inner, suffix) for name, (prefix, suffix) in parts.items()}
    return F.when(form == "psm", whole["psm"]).when(form == "spm", whole["spm"]).otherwise(output)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10,
                   spm_percent: int = 20, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Turn every text into an example: the id, its number of characters ``n``, ``form``, the lengths ``prefix_chars``
    and ``middle_chars``, and ``output``.

    Form ``psm`` puts prefix, suffix and middle after their marks, ``spm`` the suffix first. ``plain_percent`` of the texts stay as they
    are, as do empty texts, null ones, which count as empty, and those that contain a mark; their lengths are null. Cuts and
    form depend on the seed and the id alone, so repeated rows give equal examples, and a
    null id counts as the empty string. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), digest.alias("digest"))
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    plain = (F.col("text") == "") | (draws[2] % 100 >= 100 - plain_percent)
    for mark in marks:
        plain = plain | F.contains(F.col("text"), F.lit(mark))
    form = F.when(plain, "plain").when(draws[3] % 100 < spm_percent, "spm").otherwise("psm")
    formed = rows.select("id", "text", draws[0].alias("one"), draws[1].alias("other"), form.alias("form"))
    made = compute_once(formed, made=_cutter(marks)("text", "one", "other", "form"))
    cut = F.col("form") != "plain"
    return made.select(F.col("id").alias(id_col), F.col("made.n").alias("n"), "form", F.when(cut, F.col("made.prefix")).alias("prefix_chars"),
                       F.when(cut, F.col("made.middle")).alias("middle_chars"), F.col("made.output").alias("output"))
