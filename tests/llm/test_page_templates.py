"""Main text of pages: markup that authors leave open, names, templates and odd pages."""

from __future__ import annotations

import time

import pytest

from cinelake.llm.pages import extract_main_text, main_text


@pytest.mark.parametrize("page, text", [
    ('<p class="notice">Cookies<p>Story', "Story"),
    ('<ul><li class="ad">Buy<li>One<li>Two</ul>', "One\n\nTwo"),
    ('<table><tr><td class="ad">Buy<td>One<tr><td>Two</table>Three', "One\n\nTwo\n\nThree"),
    ('<article><h2 id="related-work">Related work</h2><p id="search-algorithms">A<p class="ad-hoc">B'
     '</article>', "Related work\n\nA\n\nB"),
    ('<article>A<div class="related-posts">x</div><div class="adSlot2">y</div>'
     '<section id="comments"><article class="comment">z</article></section></article>', "A"),
    ('<nav>Menu<article>Story</article>', "Story"),
    ('<aside><article>Teaser</article></aside><main>Story</main>', "Story"),
    ('<div class="ad">Buy <article>Story</article><div>x</div>', "Story"),
    ('before <span class="share">s<span>t</span>u</span> after<div>c</div>', "before after\n\nc"),
    ("<p title=it's>don't</p><p title='a>b'>x &lt;b&gt;&nbsp; y</p>", "don't\n\nx <b> y"),
    ("a <!-- x --> b <!--> c <script>'</p>'</SCRIPT > d 1 < 2 </3", "a b c d 1 < 2 </3"),
    ("", ""), ("<", "<"), ("<article></article>", ""), ("</div></p>x", "x"),
])
def test_main_text_of_one_page(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", "<div>", "<p>", "</p>", '<a href="', "<!", "<b><i>", "<nav><article>", "<li><ul>"])
def test_time_grows_with_the_length_of_a_page(part):
    start = time.process_time()
    main_text(part * (600_000 // len(part)))
    assert time.process_time() - start < 10


def test_templates_of_hosts(spark):
    # Made-up pages; "Tip" comes in changing order, so it is no part of the template.
    shell = "<body><div>Welcome</div>{}<div><p>Follow <b>us</b></p></div></body>"
    rows = [(i, f"http://two.example/{i}", shell.format(f"<section><p>Story {i}</p></section>")) for i in range(2)]
    rows += [(9, "http://two.example/empty", ""), (10, "http://two.example/null", None)]
    rows += [(20, "http://one.example/", shell.format("<p>Alone</p>"))] * 2
    rows += [(30 + i, f"http://art.example/{i}", shell.format(f"<article><h2>Summary</h2>News {i}</article>"))
             for i in range(3)]
    rows += [(40, None, "<p>No host</p>")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((r.page_id, r.text) for r in extract_main_text(frame).collect())
    alone = (20, "Welcome\n\nAlone\n\nFollow us")
    assert got == [(0, "Story 0"), (1, "Story 1"), (9, ""), (10, ""), alone, alone,
                   *((30 + i, f"Summary\n\nNews {i}") for i in range(3)), (40, "No host")]
    assert extract_main_text(frame.limit(0)).count() == 0
