"""Finding benchmark passages in documents: exact pieces first, bit-parallel edit distance around them.

An item that occurs with at most ``k`` edits has at least one of its ``k + 1`` pieces unchanged. One
automaton over the pieces of many items reads each text once; only stretches around its hits are compared.
A passage that starts or ends inside a word has one more edit for each such end.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodweave.llm.tables import WorkTables, strings, unused_name

ERROR_PERCENT = 6
BLOCK_CHARS = 8_000_000
# Scripts without spaces between words: Thai to Myanmar, Khmer, Kana and Han.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3005-\u31ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def normalized(text: str) -> str:
    """The text in lower case, with one space for each run of white space."""
    return " ".join(text.lower().split())


def _in_word(char: str) -> bool:
    return (char == "_" or unicodedata.category(char)[0] in "LMN") and not _UNSPACED.match(char)


def inside_word(text: str, at: int) -> bool:
    """Whether a word of the text goes on across a place."""
    return 0 < at < len(text) and _in_word(text[at - 1]) and _in_word(text[at])


def pieces(item: str, budget: int) -> Iterator[tuple[int, str]]:
    """Offset and text of ``budget + 1`` pieces of nearly equal length."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return ((a, item[a:b]) for a, b in zip(cuts, cuts[1:]))


def distances(item: str, text: str, anchored: bool = False) -> Iterator[int]:
    """The smallest edit distance between the item and a stretch of the text that ends at each place, from 0 on.

    Stretches start anywhere, or all at the text's beginning if ``anchored``. Myers' algorithm: one column of the
    distance table is held as two bit vectors, the rises and the falls.
    """
    places: dict[str, int] = {}
    for i, char in enumerate(item):
        places[char] = places.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    rises, falls, distance = full, 0, len(item)
    yield distance
    for char in text:
        same = places.get(char, 0)
        diagonal = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        distance += bool(up & top) - bool(down & top)
        yield distance
        up, down = up << 1 & full | anchored, down << 1 & full
        rises, falls = down | ~(diagonal | up) & full, up & diagonal


def least_distance(item: str, text: str) -> int:
    """The smallest edit distance between the item and any stretch of the text."""
    return min(distances(item, text))


def passage_edits(item: str, text: str, start: int, end: int, budget: int) -> int:
    """The fewest edits that make a passage between two places of the text from the item, or more than the budget."""
    start, best = max(start, 0), budget + 1
    at = text.find(item, start, end)
    while at >= 0 and best:
        best = min(best, inside_word(text, at) + inside_word(text, at + len(item)))
        at = text.find(item, at + 1, end)
    if not budget or not best:
        return best
    ends = sorted((found + inside_word(text, start + i), start + i) for i, found in enumerate(distances(item, text[start:end]))
                  if found < best)
    for least, stop in ends:
        if least >= best:
            break
        # From the end backwards, the same search tells where the passage starts.
        before = text[max(0, stop - len(item) - budget):stop][::-1]
        found = (edits + inside_word(text, stop - i) for i, edits in enumerate(distances(item[::-1], before, True)) if edits < best)
        best = min(best, min(found, default=best) + inside_word(text, stop))
    return best


class PassageFinder:
    """Searches texts for a block of items."""

    def __init__(self, items: tuple[str, ...], percent: int) -> None:
        self.items = items
        self.budgets = [len(item) * percent // 100 for item in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            for offset, piece in pieces(item, self.budgets[number]):
                found.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in found.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def search(self, text: str) -> dict[int, int]:
        """Number of each item found in the normalized text, with its fewest edits."""
        stretches: dict[int, list[list[int]]] = {}
        for last, (length, owners) in self.automaton.iter(text):
            for number, offset in owners:
                start = last + 1 - length - offset - self.budgets[number]
                end = start + len(self.items[number]) + 2 * self.budgets[number]
                known = stretches.setdefault(number, [])
                if known and start <= known[-1][1] and end >= known[-1][0]:
                    known[-1] = [min(start, known[-1][0]), max(end, known[-1][1])]
                else:
                    known.append([start, end])
        found = {}
        for number, known in stretches.items():
            best = budget = self.budgets[number]
            best += 1
            for start, end in known:
                best = min(best, passage_edits(self.items[number], text, start, end, budget))
                if not best:
                    break
            if best <= budget:
                found[number] = best
        return found


@lru_cache(maxsize=1)
def _finder(items: tuple[str, ...], percent: int) -> PassageFinder:
    return PassageFinder(items, percent)


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks of bounded size, with their numbers in the sorted table."""
    texts = items.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("string").alias("item"),
                                                            F.col(text_col).alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    count = total // BLOCK_CHARS + 1
    for block in range(count):
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block).distinct().collect()
        yield sorted((row.item, clean) for row in rows if (clean := normalized(row.text)))


def _matches(text: Column, block: list[tuple[str, str]], percent: int) -> Column:
    names, items = [name for name, _ in block], tuple(clean for _, clean in block)

    def match(texts: pa.Array) -> pa.Array:
        finder = _finder(items, percent)
        found = [[{"item": names[n], "distance": d} for n, d in sorted(finder.search(normalized(value)).items())]
                 for value in strings(texts)]
        return pa.array(found, pa.list_(pa.struct([("item", pa.string()), ("distance", pa.int32())])))
    return F.arrow_udf(match, "array<struct<item:string,distance:int>>")(text)


def _searches(text_col: str, items: DataFrame, id_col: str, item_text_col: str, percent: int) -> Iterator[Column]:
    """The matches of one block of items after the other, as ``array<struct<item, distance>>``."""
    for block in _blocks(items, id_col, item_text_col):
        if block:
            yield _matches(F.col(text_col), block, percent)


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text",
                            percent: int = ERROR_PERCENT) -> DataFrame:
    """One row for each input row and item found in it: the document's id, the item's id and ``distance``.

    An item occurs if some passage of the text can be turned into it by at most ``percent`` edits per hundred of its characters,
    after lower-casing and joining white space. An end of the passage inside a word counts as an edit, so
    short items must occur as whole words. Items without text never occur, and neither do any in null and empty texts.
    Documents without a passage have no row; repeated rows give repeated results. Of two equal
    items both are reported. Other columns are ignored.

    Items are read in blocks of about ``BLOCK_CHARS`` characters. The results of a block are written
    before the next one is read, so the driver and each worker hold one block at a time.
    """
    kind = items.schema[item_col].dataType
    none = docs.select(F.col(id_col), F.lit(None).cast(kind).alias(item_col), F.lit(0).alias("distance")).where(F.lit(False))
    work, done, last = WorkTables(docs.sparkSession), [], none
    for matches in _searches(text_col, items, item_col, item_text_col, percent):
        if last is not none:
            done.append(work.write(last, "passages"))
        found = docs.select(F.col(id_col).alias("id"), F.explode(matches).alias("m"))
        last = found.select(F.col("id").alias(id_col), F.col("m.item").cast(kind).alias(item_col), F.col("m.distance").alias("distance"))
    return reduce(DataFrame.union, done, last)


def without_benchmark_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                               item_text_col: str = "text", percent: int = ERROR_PERCENT) -> DataFrame:
    """The rows whose text holds no item, as ``find_benchmark_passages`` finds them; null and empty texts stay."""
    work, last, left = WorkTables(docs.sparkSession), None, docs
    found = unused_name(docs, "found")
    for matches in _searches(text_col, items, item_col, item_text_col, percent):
        if last is not None:
            written = work.write(left, "documents")
            work.drop(last)
            last = left = written
        last = left if last is None else last
        left = left.withColumn(found, matches).where(F.size(found) == 0).drop(found)
    return left
