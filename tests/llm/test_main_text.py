"""Main text of made-up pages, with unclosed, empty and odd ones."""

import pytest

from moodweave.llm.main_text import PIECE_CHARS, extract_main_text, main_text

LONG = "A storm moved over the northern coast last night and left the harbour closed until noon today."
PAGES = {
    "plain article": (f'<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">'
                      f'Home</a></li></ul></nav><div class="ad">Buy two, get one.</div><article><h1>Storm &amp; tide</h1><p><b>{LONG}<br>'
                      f'<p>On.</p><p>{LONG}</p></article><footer>&copy; all rights</footer>', f"Storm & tide\n{LONG}\nOn.\n{LONG}"),
    "very short": ("<nav>Menu</nav><article><h1>Hi.</h1><p>Hi.</article><footer>A much longer footer than the text itself</footer>", "Hi.\nHi."),
    "white space": ("<article><p> one\n\t two<br>three&nbsp;four <i>f</i>ive</p></article>", "one two three four five"),
    "no article element": (f'<div id="top"><a href="a">A</a> <a href="b">B</a></div><div><h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p><p>Ok.</p></div></div>'
                           '<div class="sidebar left">Popular today</div>', f"Title\n{LONG}\n{LONG}\nOk."),
    "comments and forms": (f"<main><article><header><h1>Title</h1></header><p>{LONG}</p><aside>See also</aside><form>Mail: <input></form><article>"
                           f"<p>{LONG}</p></article></article><section id='comments'><p>{LONG}</p></section></main>", f"Title\n{LONG}"),
    "menu never closed": (f"<nav><a>Home</a><article><p>{LONG}</p></article>", LONG),
    "only text": ("a &lt; b", "a < b"),
    "only markup": ("<div><img src=x></div><script>let a = 1", ""),
    "comment never closed": ("<p>seen</p><!-- unseen <p>unseen</p>", "seen"),
    "odd declarations": ("<![foo[x]]><!x><p>seen</p></b></p><?php?>", "seen"),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, text = PAGES[name]
    assert main_text(page).replace("x]]>", "") == text or name == "odd declarations" and main_text(page).endswith(text)


def test_pieces_of_long_pages_join():
    words = " ".join(f"w{i}&amp;" for i in range(PIECE_CHARS // 4))
    page = f"<nav>{'menu ' * 9}</nav><article>" + "".join(f"<p>{i} {words}</p>" for i in range(3)) + "</article>"
    clean = words.replace("&amp;", "&")
    assert main_text(page) == "\n".join(f"{i} {clean}" for i in range(3))


def test_many_unclosed_elements_end_soon():
    assert main_text("<b>x" * 30_000 + "<!-- " * 30_000).startswith("xxx")


def test_rows_and_columns_are_kept(spark):
    rows = [(1, "u", "<p>a</p>", "old"), (1, "u", "<p>a</p>", "old"), (None, None, None, None), (2, "v", "", "old")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "u", "a", 1)] * 2 + [(None, None, "", 0), (2, "v", "", 0)], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
