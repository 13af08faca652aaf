"""Main texts of made-up pages, with templates told by recurrence, name and place."""

from __future__ import annotations

import pytest

from shopframe.llm import html_text
from shopframe.llm.html_text import PageTree


@pytest.mark.parametrize("html,text", [
    ("<body><nav>Menu</nav><article><h1>Tea &amp; cake</h1><p>One  two\n three<p>Four <b>five</b><script>x</script>.</article><footer>f</footer>",
     "Tea & cake\nOne two three\nFour five."),
    ("<article>Real<section class='reader-comments'><p>First!</p></section><aside>Ad</aside></article><article class='comment'>No</article>", "Real"),
    ("<form><main><p>In a form</p></main></form>", "In a form"),
    ("<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
    ("<article><p>cut off &quo", "cut off &quo"), ("just text", "just text"), ("", ""), ("<div>" * 3000 + "deep", "deep"),
    ("<div class='content with-sidebar'><p>Main</p></div><div class='site-sidebar'>Links</div>", "Main"),
    ("<form id='page'><div><p>A page in a form</p><nav>Menu</nav></div></form>", "A page in a form"),
    ("<article><p class='share-price'>Shares fell.</p><div class='share'>Share this</div></article>", "Shares fell."),
    ("<div><b>" * 2000 + "<p>deep</p><script>var a;</script><nav>Menu</nav>", "deep")])
def test_page_structure(html, text):
    assert PageTree(html).text(frozenset()) == text


@pytest.mark.parametrize("sent", [1000, 0])
def test_recurring_elements_are_cut(spark, sent):
    page = "<body><div>All our shops</div><div><p>Story {0} of today</p></div><div>Call us</div></body>"
    rows = [(i, f"http://Shop.example/{i}", page.format(i)) for i in range(8)]
    rows += [(20 + i, f"http://few.example/{i}", page.format(i)) for i in range(2)]
    rows += [(30 + i, f"http://copy.example/{i}", f"<nav>{i}</nav><article><p>The same story</p></article>") for i in range(9)]
    rows += [(40, None, None), (41, "http://Shop.example/1", ""), (0, "http://Shop.example/0", page.format(0))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = html_text.extract_text(pages, sent_templates=sent)
    assert found.columns == ["page_id", "url", "html", "_main_text"]
    got = sorted((r.page_id, r._main_text) for r in found.collect())
    whole = "All our shops\nStory {0} of today\nCall us"
    assert got == sorted([*((i, f"Story {i} of today") for i in (0, *range(8))), *((20 + i, whole.format(i)) for i in range(2)),
                          *((30 + i, "The same story") for i in range(9)), (40, ""), (41, "")])
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_pages_without_helpful_tags_are_cleaned_by_recurrence(spark):
    """Menus, notices and footers in plain elements, the same on each page of a site, around text that differs."""
    frame = "<table><tr><td>Home<td>Shop</table><div><span>We bake daily</span></div><div><div>{}</div><div>{}</div></div><div>Call us</div>"
    pages = spark.createDataFrame([(i, f"http://bakery.example/{i}", frame.format(f"Bread {i}", f"Cake {i}")) for i in range(12)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r._main_text for r in html_text.extract_text(pages).collect()}
    assert found == {i: f"Bread {i}\nCake {i}" for i in range(12)}
