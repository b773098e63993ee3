"""Finding credentials in text: keyword automaton first, anchored patterns only at its hits, checksums last."""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodweave.llm.tables import strings

KINDS = ("assign", "access", "hex", "github", "npm")
# Keywords in lower case, with the kind whose pattern is tried where they start.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github",
    "ghr_": "github", "npm_": "npm",
}
PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "github": re.compile(r"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
    "npm": re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX = re.compile("[0-9a-f]{32,}")
_HEX_OR_NOT = bytes(1 if byte in b"0123456789abcdef" else 0 for byte in range(256))


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def _is_secret(kind: str, found: re.Match) -> bool:
    if kind == "assign":
        return len(found[1]) >= 8
    if kind == "access":
        return len(found[0]) >= 16
    value, digits = zlib.crc32(found[1].encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == found[2]


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each secret, by start and then by the order of ``KINDS``.

    Matches of a kind don't overlap; the leftmost counts, also where it then
    fails its length or checksum. Offsets are in code points.
    """
    raw = text.encode("utf-8", "surrogatepass")
    found, free = [], dict.fromkeys(KINDS, 0)
    for last, (length, kind) in _automaton().iter(raw.lower().decode("utf-8", "surrogatepass")):
        start = last + 1 - length
        if start >= free[kind] and (match := PATTERNS[kind].match(text, start)):
            free[kind] = match.end()
            if _is_secret(kind, match):
                found.append((start, match.end(), kind))
    if b"\1" * 32 in raw.translate(_HEX_OR_NOT):
        found += [(*match.span(), "hex") for match in _HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(text)] for text in strings(texts)],
                    kind)


def secret_spans(text: Column | str) -> Column:
    """All secrets of a text column as ``array<struct<kind, start, end>>``; empty for null and empty texts."""
    return F.arrow_udf(_spans, "array<struct<kind:string,start:int,end:int>>")(text)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``spans``, the secrets in its text.

    Assignments to password-like names, access key ids and long hexadecimal
    strings are judged by their length; repository and registry tokens by the checksum in their
    last six characters. Repeated rows give equal rows; other columns are ignored.
    """
    return docs.select(F.col(id_col), secret_spans(F.col(text_col)).alias("spans"))
