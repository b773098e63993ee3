"""Text expressions: decoding, cleaning, tokenising and sanitising post text.

Every function takes and returns a Column and is null-safe: a null input gives
a null output. Patterns are Java regular expressions evaluated by Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s is exactly space, tab, LF, VT, FF and CR, so \S is "non-space".
HTTP_LINK = r"http\S+"

# The seven ordered, case-sensitive rewrites of post cleaning: (pattern, replacement).
CLEANING_RULES: tuple[tuple[str, str], ...] = (
    (r"[\r\n]", "."),   # each CR or LF becomes a dot, so CRLF gives two dots
    (HTTP_LINK, ""),     # http links, and anything glued to them
    (r"#", ""),          # hash marks; the tag's word stays
    (r"@\w+", ""),       # mentions: @ and ASCII word characters
    (r"RT", ""),         # retweet marks, also inside words
    (r"www\S+", ""),     # www links
    (r":", ""),          # colons
)

# Characters a labelled sentence keeps; every other code point becomes a space.
SENTENCE_ALLOWED = r"[^ 'a-zA-Z0-9,.?!]"


def utf8_text(value: Column) -> Column:
    """Bytes read as UTF-8, each invalid byte sequence becoming U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def clean_text(text: Column, rules: Sequence[tuple[str, str]] = CLEANING_RULES) -> Column:
    """Apply the cleaning rewrites in order, each to every match left to right."""
    out = text
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def strip_urls(text: Column) -> Column:
    """Remove every http link (http followed by non-space characters)."""
    return F.regexp_replace(text, HTTP_LINK, "")


def sanitize_sentence(text: Column) -> Column:
    """Replace each code point other than ASCII letters, digits, space and ',.?!' by a space."""
    return F.regexp_replace(text, SENTENCE_ALLOWED, " ")


def ascii_words(text: Column) -> Column:
    """Lower-case, then split at every character that is not [A-Za-z0-9_]; no empty tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\w+"), 0)


def letter_runs(text: Column) -> Column:
    """Maximal runs of Unicode letters, each lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0), lambda t: F.lower(t))


# Words are runs of letters and digits with single inner apostrophes; any other
# code point that is not white space is a token of its own.
DOCUMENT_TOKEN = r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]"


def document_tokens(text: Column) -> Column:
    """Word and punctuation tokens in text order, case kept."""
    return F.regexp_extract_all(text, F.lit(DOCUMENT_TOKEN), 0)


def letters_only(tokens: Column) -> Column:
    """Strip every non-letter code point from each token and drop tokens left empty."""
    stripped = F.transform(tokens, lambda t: F.regexp_replace(t, r"\P{L}", ""))
    return F.filter(stripped, lambda t: t != F.lit(""))


def remove_words(tokens: Column, words: Sequence[str], case_sensitive: bool = False) -> Column:
    """Drop tokens found in ``words``, keeping order and repeats of the rest."""
    if not words:
        return tokens
    if case_sensitive:
        return F.filter(tokens, lambda t: ~t.isin(sorted(set(words))))
    return F.filter(tokens, lambda t: ~F.lower(t).isin(sorted({w.lower() for w in words})))


def hash_words(text: Column) -> Column:
    """Hash-prefixed words split at white space, # removed, empties dropped, sorted, distinct."""
    pieces = F.split(text, r"\s+")
    tags = F.transform(F.filter(pieces, lambda p: p.startswith("#")), lambda p: F.substring(p, 2, 1 << 30))
    return F.array_sort(F.array_distinct(F.filter(tags, lambda t: t != F.lit(""))))
