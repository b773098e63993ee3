"""Encoding text to subword ids and back, with a streaming search over piece boundaries.

The vocabulary is a SentencePiece model file of merged pairs. Its encoding of a text is the only chain of pieces in
which each piece fits its predecessor, that is, in which no better merge crosses their border. So a
Viterbi-style pass keeps one predecessor for each position instead of a score. Only positions within the
longest piece's length can still be extended; once the chains of all of them meet, the ids before that point are final.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import compress
from operator import not_
from typing import TYPE_CHECKING

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodweave.functions.plan import compute_once
from moodweave.llm.tables import strings

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

# Pieces never hold a space after another character, so a text can be cut there.
_UNIT = re.compile(r" *[^ ]+| +")
COMMIT_EVERY = 256
# Words and borders remembered by a worker; it lives on after the encoding, so this bounds what later steps have to share with it.
# Words met once and words met again are kept apart, so that rare ones don't drive out the frequent ones.
MEMO_UNITS, MEMO_FITS = 60_000, 180_000


class PieceDecoder:
    """Decoder for the bytes of each piece. It needs none of the encoder's tables, so it takes little memory."""

    def __init__(self, raw: list[bytes]) -> None:
        self.raw = raw

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text that the ids stand for."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """What each id stands for; nothing for control, unknown and unused ones."""
    raw = [b""] * model.get_piece_size()
    for i in range(len(raw)):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            raw[i] = bytes([int(piece[3:5], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            raw[i] = piece.replace("▁", " ").encode()
    return raw


class PieceCodec(PieceDecoder):
    """Encoder and decoder for one model file."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        super().__init__(_piece_bytes(model))
        self.bytes = [-1] * 256
        self.ids: dict[str, int] = {}
        for i, raw in enumerate(self.raw):
            if model.is_byte(i):
                self.bytes[raw[0]] = i
            elif raw:
                self.ids[raw.decode()] = i
        order = sorted(self.ids, key=lambda text: (-model.get_score(self.ids[text]), self.ids[text]))
        self.rank = {text: place for place, text in enumerate(order) if len(text) > 1}
        self.longest = max(map(len, self.ids), default=1)
        self.halves: dict[str, tuple[str, str]] = {}
        # For each piece, whether it fits the pieces it was found behind, and how many such answers there are.
        self.fits: dict[str, dict[str, bool]] = {}
        self.known_fits = 0
        self.memo: dict[str, bytes] = {}
        self.recent: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for text in order:
            if len(text) > 1:
                self._split(text)
            if text in self.halves:
                self.fits[text] = {}
                self.automaton.add_word(text, (text, len(text), self.fits[text]))
        self.automaton.make_automaton()

    def _split(self, text: str) -> None:
        """Remember the last merge that makes the piece, if merging its characters makes it at all."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, len(self.rank) * 2) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] >= len(self.rank) * 2:
                return
            if len(parts) == 2:
                self.halves[text] = (parts[0], parts[1])
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces together gives just these two.

        Merges are undone from the last to the first. Whenever two pieces meet at the border,
        their own merge must not come before the one that is undone next; at a tie the left one comes first.
        """
        rank, halves = self.rank, self.halves
        limit = len(rank)
        while rank.get(left + right, limit) >= limit:
            made_left, made_right = rank.get(left, -1), rank.get(right, -1)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                limit, left = made_left, halves[left][1]
            else:
                limit, right = made_right + 1, halves[right][0]
        return False

    def _ids_of(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        return [known] if known is not None else [self.bytes[b] for b in piece.encode("utf-8", "replace")]

    def search(self, text: str) -> list[int]:
        """Ids of a text without the leading space that the model expects."""
        ids: list[int] = []
        full = COMMIT_EVERY + self.longest
        # last[i] is the piece that ends i characters after base in the encoding of the text up to there.
        base, last, size = 0, [""], 1
        for stop, (piece, length, fits) in self.automaton.iter(text):
            end = stop + 1 - base
            if size > end:
                continue
            while size < end:
                last.append(text[base + size - 1])
                size += 1
            before = last[end - length]
            if before:
                fit = fits.get(before)
                if fit is None:
                    fit = fits[before] = self._fit(before, piece)
                    self.known_fits += 1
                if not fit:
                    continue
            last.append(piece)
            size += 1
            if end >= full and (final := self._meeting_point(last)):
                ids += self._chain(last, final)
                base += final
                last = last[final:]
                size -= final
        last += text[base + size - 1:]
        if self.known_fits > MEMO_FITS:
            for fits in self.fits.values():
                fits.clear()
            self.known_fits = 0
        found = self._chain(last, len(last) - 1)
        return ids + found if ids else found

    def _meeting_point(self, last: list[str]) -> int:
        """The latest boundary that the chains of all positions still in reach go through."""
        open_ends = set(range(len(last) - self.longest, len(last)))
        while len(open_ends) > 1:
            end = max(open_ends)
            open_ends.remove(end)
            open_ends.add(max(0, end - len(last[end])) if end else 0)
        return open_ends.pop()

    def _chain(self, last: list[str], end: int) -> list[int]:
        found = []
        while end > 0:
            piece = last[end]
            found.append(piece)
            end -= len(piece)
        found.reverse()
        try:
            return [self.ids[piece] for piece in found]
        except KeyError:
            return [i for piece in found for i in self._ids_of(piece)]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if not text:
            return b""
        memo, recent = self.memo, self.recent
        if len(memo) > MEMO_UNITS:
            memo.clear()
        if len(recent) > MEMO_UNITS:
            recent.clear()
        uneven = "  " in text or text[0] == " " or text[-1] == " "
        units = [unit[1:] for unit in _UNIT.findall(" " + text)] if uneven else text.split(" ")
        found = list(map(memo.get, units))
        for i in list(compress(range(len(units)), map(not_, found))):
            unit = units[i]
            ids = recent.get(unit)
            if ids is None:
                ids = recent[unit] = array("i", self.search(" " + unit)).tobytes()
            else:
                memo[unit] = ids
            found[i] = ids
        return b"".join(found)


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, kept for the life of the process."""
    return PieceCodec(model_file)


@lru_cache(maxsize=2)
def decoder(model_file: str) -> PieceDecoder:
    """The decoder of a model file, kept for the life of the process."""
    from sentencepiece import SentencePieceProcessor
    return PieceDecoder(_piece_bytes(SentencePieceProcessor(model_file=model_file)))


def encoded(text: Column | str, model_file: str) -> Column:
    """Ids of a text column as ``array<int>``; empty for null and empty texts."""
    def encode(texts: pa.Array) -> pa.Array:
        model = codec(model_file)
        found = [model.encode(value) for value in strings(texts)]
        cuts = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.frombuffer(b"".join(found), np.int32)))
    return F.arrow_udf(encode, "array<int>")(text)


def decoded(ids: Column | str, model_file: str) -> Column:
    """The texts of a column of ids; null for null."""
    def decode(rows: pa.Array) -> pa.Array:
        model = decoder(model_file)
        # Few texts exist as Python strings at a time, so that a batch of long ones isn't held twice.
        parts = [pa.array([model.decode(row.values.to_numpy(zero_copy_only=False).tolist()) if row.is_valid else None
                           for row in rows[at:at + 64]], pa.string()) for at in range(0, len(rows), 64)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())
    return F.arrow_udf(decode, "string")(ids)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``ids``, the encoding of its whole text, ``decoded``, the text that these ids
    stand for, and ``intact``, whether that is the input. A null text counts as empty.

    The ids are those of the SentencePiece library, except that a literal U+2581, which that library
    turns into a space, is spelled in bytes, so that decoding gives back every text that is valid UTF-8. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    ids = compute_once(texts, ids=encoded(F.col("_text"), model_file))
    back = ids.withColumn("decoded", decoded("ids", model_file))
    return back.select(id_col, "ids", "decoded", (F.col("decoded") == F.coalesce("_text", F.lit(""))).alias("intact"))
