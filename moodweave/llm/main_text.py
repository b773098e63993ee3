"""Main text of web pages: parser events become lines, and dense runs of lines mark the content region.

Python's own HTML parser reads a page piece by piece. Every block element starts a new line, whose density is its number of
characters for each tag in it. Densities are smoothed with a Gaussian over neighbouring lines; lines above the
spread of the smoothed values are content. The region is the article around them, or else the
smallest element that holds nearly all of them, and is kept whole, short paragraphs included.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.llm.tables import strings

PIECE_CHARS = 1 << 16
SMOOTHING_LINES = 2.0
# Share of the content that an element must hold to stand for all of it.
REGION_SHARE = 0.8

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SECTIONS = frozenset("article blockquote body div main section td".split())
# Elements in which an open paragraph or list item doesn't end.
SCOPES = SECTIONS | frozenset("aside dl fieldset figure footer form header html menu nav ol table th ul".split())
BLOCKS = SCOPES | frozenset("address caption center dd details dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary "
                            "tbody tfoot thead title tr".split())
HEADINGS = frozenset(("h1", "h2", "h3"))
CLOSES_ITSELF = frozenset("dd dt li option p td th tr".split())
NEVER_CONTENT = frozenset("aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select "
                          "style svg template textarea title video".split())
# Content may start inside these although they were never closed, or although they wrap the whole page.
LEFT_OPEN = frozenset(("head", "nav", "header", "form"))
NEVER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# First words of the class or id of an element beside the content.
NEVER_NAMES = re.compile(
    r"(?:^|\s)(?:ads?|adverts?|advertisements?|adsense|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|login|menu|modal|nav|"
    r"navbar|navigation|newsletter|notices?|notification|popup|promos?|promotion|recommended|related|share|sharing|sidebar|"
    r"signup|social|sponsor|sponsored|subscribe|toolbar|widget|(?:site[_-]|page[_-])?footer)(?:$|[\s_-])", re.IGNORECASE)
PAGE_HEADER = re.compile(r"(?:^|\s)(?:masthead|topbar|(?:site[_-]|page[_-])?header)(?:$|[\s_-])", re.IGNORECASE)


class PageLines(HTMLParser):
    """Collects the lines of a page that no menu, form or other element beside the content holds."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: name, section that their text belongs to, whether they are left out.
        self.stack: list[tuple[str, int, bool]] = []
        self.open: Counter[str] = Counter()
        # Each section's name and parent, and the article, or else the main element, that it lies in.
        self.names, self.parents, self.articles = [""], [0], [-1]
        self.lines: list[tuple[str, int, int, bool]] = []
        self.pieces: list[str] = []
        self.tags, self.heading, self.ended = 0, False, False

    def read(self, page: str) -> PageLines:
        """Feed a whole page, a bounded piece at a time."""
        for at in range(0, len(page), PIECE_CHARS):
            self.feed(page[at:at + PIECE_CHARS])
        self.ended = True
        self.close()
        self._end_line()
        return self

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 and self.ended else end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i)

    def _place(self) -> tuple[int, bool]:
        return self.stack[-1][1:] if self.stack else (0, False)

    def _end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append((text, max(self.tags, 1), self._place()[0], self.heading))
        self.pieces, self.tags, self.heading = [], 0, False

    def _beside_content(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in NEVER_CONTENT:
            return True
        if tag in ("html", "body", "main"):
            return False
        section = self._place()[0]
        in_article = self.articles[section] >= 0
        if tag == "header" or (tag == "article" and in_article and self.open["article"]):
            # The header of an article has its title; an article within one is a reader's comment.
            return tag == "article" or not in_article
        named = dict(attrs)
        if "hidden" in named or (named.get("role") or "").lower() in NEVER_ROLES:
            return True
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        return tag != "article" and bool(NEVER_NAMES.search(names) or (not in_article and PAGE_HEADER.search(names)))

    def _close(self, depth: int) -> None:
        """End the open elements from the given depth on."""
        for tag, _, _ in self.stack[depth:]:
            self.open[tag] -= 1
        del self.stack[depth:]

    def _innermost(self, tags: frozenset[str] | set[str], within: frozenset[str] = frozenset()) -> int:
        """Depth of the innermost open element with one of the names, or -1 if there is none before one of ``within``."""
        if any(self.open[tag] for tag in tags):
            for depth in range(len(self.stack) - 1, -1, -1):
                if self.stack[depth][0] in tags:
                    return depth
                if self.stack[depth][0] in within:
                    break
        return -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
            table = frozenset(("table",)) if tag in ("td", "th", "tr") else SCOPES
            ended = {"p"} | ({tag} if tag in CLOSES_ITSELF else set())
            if (depth := self._innermost(ended, table)) >= 0:
                self._close(depth)
        if tag in ("body", "main", "article"):
            hidden = next((i for i, (_, _, out) in enumerate(self.stack) if out), None)
            if hidden is not None and self.stack[hidden][0] in LEFT_OPEN:
                self._close(hidden)
        self.tags += 1
        if tag in VOID:
            if tag in ("br", "hr"):
                self.pieces.append(" ")
            return
        section, out = self._place()
        out = out or self._beside_content(tag, attrs)
        if tag in SECTIONS and not out:
            self.names.append(tag)
            self.parents.append(section)
            section, around = len(self.parents) - 1, self.articles[section]
            starts = tag == "article" or (tag == "main" and around < 0)
            self.articles.append(section if starts else around)
        self.stack.append((tag, section, out))
        self.open[tag] += 1
        self.heading = self.heading or tag in HEADINGS

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        if self.open[tag] and (depth := self._innermost({tag})) >= 0:
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self._place()[1]:
            self.pieces.append(data)


def content_lines(densities: np.ndarray) -> np.ndarray:
    """Which lines are content: those whose smoothed density reaches the standard deviation of all."""
    reach = int(3 * SMOOTHING_LINES)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING_LINES) ** 2)
    smooth, total = (np.convolve(values, weights)[reach:-reach] for values in (densities, np.ones(len(densities))))
    smooth /= total
    return smooth >= smooth.std()


def main_text(page: str) -> str:
    """The blocks of a page's content, one a line, with character references decoded; empty if it has none."""
    found = PageLines().read(page)
    if not found.lines:
        return ""
    texts, tags, sections, headings = zip(*found.lines)
    sizes = np.array([len(text) for text in texts], float)
    mass = np.where(content_lines(sizes / np.array(tags)), sizes, 0.0)
    kept = _region(found, sections, mass)
    first = kept.index(True)
    if not any(heading and keep for heading, keep in zip(headings, kept)):
        while first and headings[first - 1]:
            first -= 1
            kept[first] = True
    return "\n".join(text for text, keep in zip(texts, kept) if keep)


def _region(found: PageLines, sections: tuple[int, ...], mass: np.ndarray) -> list[bool]:
    """Which lines the content region holds, given each line's section and its number of content characters."""
    around = {found.articles[section] for section, size in zip(sections, mass) if size} - {-1}
    around = {section for section in around if found.names[section] == "article"} or around
    if around:
        return [found.articles[section] in around for section in sections]
    held = np.zeros(len(found.parents))
    np.add.at(held, list(sections), mass)
    for section in range(len(held) - 1, 0, -1):
        held[found.parents[section]] += held[section]
    # Sections are numbered from the outside in, so the last one that holds enough is the smallest.
    region = int(np.flatnonzero(held >= REGION_SHARE * held[0])[-1])
    inside = [section == region for section in range(len(held))]
    for section in range(region + 1, len(held)):
        inside[section] = inside[found.parents[section]]
    return [inside[section] for section in sections]


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page) for page in strings(pages)], pa.string())


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """One row per input row: the id, the columns of ``keep``, ``text``, the main text of the page, and its length ``n_chars``.

    Null and empty pages, and pages with nothing but markup, have an empty text. A page without
    markup is its own text. Repeated rows stay; columns that aren't named are ignored.
    """
    names = dict.fromkeys((id_col, *keep))
    found = pages.select(*names, F.arrow_udf(_main_texts, "string")(F.col(html_col)).alias("_main_text"))
    return found.select(*names, F.col("_main_text").alias("text"), F.length("_main_text").cast("bigint").alias("n_chars"))
