"""Article text of pages made up for the test."""

from __future__ import annotations

import pytest

from matchlake.llm.main_text import main_text, main_text_of

LONG = "A sentence of the story that is long enough to carry the page. " * 3
ASIDES = ['<nav><ul><li><a href="/a">Home</a></li><li>News</li></ul></nav>', '<div class="ad">Buy two, pay one.</div>',
          '<aside><div>Other <div>stories</div></div></aside>', '<form><p>Your name<input></p></form>',
          '<div id="cookie-notice">We use cookies.</div>', '<script>var t="</p><p>no";</script>',
          '<section class="comments"><p>First!</p></section>', '<p class="sponsored">A word from us',
          '<style>p{}</style>', '<!-- <p>hidden</p> -->', '<ul role="navigation"><li>Up</li></ul>']


@pytest.mark.parametrize("aside", ASIDES)
def test_asides_go_and_the_article_stays(aside):
    body = f"<h1>Title &amp; more</h1><p>One\n two&nbsp;<b>th</b>ree<br>four</p>{aside}<p>{LONG}</p><p>End.</p>"
    want = " ".join(f"Title & more One two three four {LONG} End.".split())
    assert main_text(f"<html><body>{aside}<article>{body}</article>{aside}</body></html>") == want
    assert main_text(f"<html><body>{aside}<div>{body}</div>{aside}<footer>(c) us</footer>") == want


def test_layout_names_and_formulas_stay():
    page = ('<div class="site-header">Site</div><div class="content no-sidebar has-share-buttons"><article class="post no-comments">'
            '<p class="share-price">Shares fell.</p><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</p></article></div>'
            '<div id="page-footer">(c) us</div>')
    assert main_text(page) == "Shares fell. Let x=1."


def test_short_article_and_unclosed_elements():
    assert main_text("<header>Site</header><article><header><h1>Hi</h1></header><p>x &lt; y</article><footer>f") == "Hi x < y"
    assert main_text("<nav><a href=x>menu<article><p>Text") == "Text"


def test_links_of_a_marked_article_stay():
    references = "".join(f"<li><a href=/{i}>Reference {i}</a></li>" for i in range(5))
    page = (f"<nav><a href=/>Home</a></nav><article><h1><a href=/t>Title</a></h1><p>Text</p><ul>{references}</ul>"
            "<p>More</p><p><a href=/s>Source</a></p></article><p><a href=/n>Next</a></p>")
    want = " ".join(["Title Text", *(f"Reference {i}" for i in range(5)), "More Source"])
    assert main_text(page) == want


def test_pages_without_text_are_empty(spark):
    for page in (None, "", " ", "<p></p>", "<script>x", "<a", "<nav>Menu</nav>", '<div class="ad">Buy!</div><footer>f</footer>',
                 "<article><nav>Menu</nav></article>", "<p><a href=/>Home</a></p><p></p>"):
        assert main_text(page) == ""
    frame = spark.createDataFrame([(1, None), (2, "<p>é &eacute;</p>")], "page_id long, html string")
    assert dict(frame.select("page_id", main_text_of("html")).collect()) == {1: "", 2: "é é"}


def test_very_long_page():
    assert len(main_text("<article>" + "<p>word</p>" * 100_000 + "</article>")) == 499_999
