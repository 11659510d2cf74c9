"""Articles of small made-up web pages: with and without marked articles, broken markup, odd rows."""

import pytest

from harvestcast.llm.page_text import Page, extract_articles, stretches

MENU = "<ul class=links>" + "".join(f"<li><a href=/{k}>{k} page</a>" for k in ("first", "second", "third", "fourth", "fifth", "sixth")) + "</ul>"
NOTE = "<div>All of our readers get a free hat with every second order placed before noon</div>"


def page(title, body):
    return f"<!DOCTYPE html><html class='menu'><head><title>{title}</title><style>p {{}}</style></head><body>{body}</body></html>"


def unmarked(k):
    return page(f"Story {k}", f"{MENU}<div><h1>Story {k}</h1><p>Only story {k} tells how number {k} came to town.<p>It ends at {k}.</div>{NOTE}")


MARKED = page(
    "Fish &amp; chips",
    """<header>The daily pan</header><nav><a href="/">Home</a></nav><!-- <p>old</p> --><div class="ad-slot">Buy now</div>
    <article><header><h1>Fish &amp; chips</h1></header><p>Fry  the
    <b>fish</b>&nbsp;well.<br>Then eat.<script>var t = "</p>";</script><p class="notice">We use cookies<p>5 &lt; 6 &amp 7 < 8<form><p>Name</p></form>
    <section id=comments><p>First!</p></section><aside>More</aside></article><footer>&copy; pan</footer>""",
)


def test_marked_article():
    assert [t for t, s in zip(Page(MARKED).texts, Page(MARKED).stands, strict=True) if s == 1] == ["Fish & chips", "Fry the fish well. Then eat.", "5 < 6 & 7 < 8"]


@pytest.mark.parametrize("html", ["<", "<p", "a <!-- b", "<script>x", "</p></div>", "<p class='a>b", "<a " * 3000, "<div>" * 3000 + "x", "\x00<p>퟿"])
def test_broken_pages_are_read(html):
    Page(html)


def test_stretches_end_or_begin_at_every_block():
    assert stretches([3, 9, 1, 20, 2], 12) == {(0, 1), (0, 2), (1, 3), (2, 3), (3, 3), (3, 4)}
    assert stretches([20, 1], 12) == {(0, 0), (0, 1)} and stretches([5, 5], 12) == set() and stretches([], 12) == set()


def test_host_pages_are_witnesses(spark):
    rows = [(k, f"http://a.example/{k}", unmarked(k), "x") for k in range(4)]
    rows += [(9, "http://b.example/0", unmarked(0), "x"), (10, None, unmarked(1), "x"), (11, "http://a.example/m", MARKED, "x"), (12, "http://a.example/n", None, "x"), (13, "", "", "x")]
    rows += [rows[0], (None, "http://a.example/1", unmarked(1), None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, version string").repartition(3)
    found = {}
    for r in extract_articles(pages).collect():
        found.setdefault(r.page_id, []).append(r.text)
    story = lambda k: f"Story {k}\nOnly story {k} tells how number {k} came to town.\nIt ends at {k}."
    assert found[0] == [story(0)] * 2 and found[1] == [story(1)] and found[None] == [story(1)] and found[3] == [story(3)]
    assert "free hat" in found[9][0] and "free hat" in found[10][0]
    assert found[11] == ["Fish & chips\nFry the fish well. Then eat.\n5 < 6 & 7 < 8"] and found[12] == [""] and found[13] == [""]
    assert extract_articles(pages.limit(0)).count() == 0
