"""What stays of an article's own elements, and what goes; all pages are made up."""

from __future__ import annotations

import re

import pytest

from lendscore.llm.html_text import main_text

PROSE = ("<p>The committee of the town met on Monday to discuss the plans for the new bridge, "
         "and it was decided that the work is to start in spring.</p>")
OFFER = "<p>Buy the best boots of the year in our shop and get a second pair for free until the end of the month.</p>"


def article(element: str) -> str:
    return (f"<html><body><nav><a>Home</a></nav><article><h1>The bridge</h1>{PROSE}{element}{PROSE}</article>"
            "<footer>About us</footer></body></html>")


@pytest.mark.parametrize("element", [
    '<div class="entry-header"><h1>Another title</h1></div>',
    '<div class="header"><h2>Costs</h2></div>',
    f'<section id="related-work"><h2>Related work</h2>{PROSE}<p>None is complete.</p></section>',
    f'<section id="social-history">{PROSE}</section>',
    f'<div class="share-price">{PROSE}</div>',
    '<p><a href="/report">The full report is on the site of the council</a>.</p>',
])
def test_article_text_stays(element):
    lines = re.sub("<[^>]+>", "", re.sub("(</p>|</h.>)", "\n", element)).strip().split("\n")
    own = re.sub("<[^>]+>", "", PROSE)
    assert main_text(article(element)).split("\n") == ["The bridge", own, *lines, own]


@pytest.mark.parametrize("element", [
    f'<div class="ad">{OFFER}</div>', f'<div class="ad-slot">{OFFER}</div>',
    '<div class="share-buttons"><a>Tweet</a> <a>Mail</a></div>', '<ul class="share"><li>Tweet this</li></ul>',
    '<div class="related-posts"><h3>Related posts</h3><ul><li><a>How the old bridge was built</a></li></ul></div>',
    f'<section class="comment-list">{PROSE}</section>',
    '<div class="newsletter-signup"><p>Sign up for the best of our stories in your inbox</p></div>',
    "<form><p>Tell us what you think of the article</p></form>",
    "<p><a>Read more about the river and the town</a></p>",
])
def test_other_elements_go(element):
    assert main_text(article(element)) == main_text(article(""))
