"""Emoji expressions: code-point ranges, extraction and U+ codes.

Emoji are handled as single code points, not as displayed symbol sequences: a
skin-tone modifier is a code point of its own, while joiners and variation
selectors fall outside the ranges and are never listed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code-point ranges, inclusive, as (first, last).
EMOTICONS = ((0x1F600, 0x1F64F),)
# Miscellaneous Symbols and Pictographs through Emoticons, then Supplemental
# Symbols and Pictographs: the emoji that may vote.
VOTING_EMOJI = ((0x1F300, 0x1F64F), (0x1F900, 0x1F9FF))


def char_class(ranges: Sequence[tuple[int, int]]) -> str:
    """A Java regex character class for code-point ranges."""
    return "[" + "".join(f"\\x{{{lo:X}}}-\\x{{{hi:X}}}" for lo, hi in ranges) + "]"


def has_code_point_in(text: Column, ranges: Sequence[tuple[int, int]] = EMOTICONS) -> Column:
    """True when the text holds at least one code point in the ranges."""
    return text.rlike(char_class(ranges))


def extract_emoji(text: Column, ranges: Sequence[tuple[int, int]] = VOTING_EMOJI) -> Column:
    """Distinct code points of the text inside the ranges, in order of first appearance."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(char_class(ranges)), 0))


def codepoint_label(ch: Column) -> Column:
    """One character as U+ and upper-case hexadecimal without leading zeros."""
    return F.format_string("U+%X", F.ascii(ch))


def emoji_codepoints(emoji: Column) -> Column:
    """Each one-code-point string of a list as its U+ code, in the same order."""
    return F.transform(emoji, codepoint_label)
