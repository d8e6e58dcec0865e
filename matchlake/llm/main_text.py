"""The article of a web page, found by the distribution of text over its lines.

Markup is stripped so that every block element starts a new line.  Scripts,
styles, menus, page headers and footers, sidebars, notices, adverts, forms and
reader comments leave an empty line.  The characters outside links are summed
over windows of neighbouring lines.  Where the sum rises from nothing and surges
over a threshold, the text up to the point where it dives to nothing again is
kept whole.  Where a page marks its article, only lines of the article count and any
text is a surge, links included, so short articles, linked titles and lists of
references stay whole.

Defined results for odd input: NULL, empty and text-free pages give an empty
string; an element that never closes ends with the page or at the next article.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_WINDOW_LINES = 3
_SURGE_CHARS = 80

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(script|style|noscript|template|svg|textarea|title|iframe|object)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^"'>]|"[^"]*"|'[^']*')*)>"""
    r"""|<[!?/a-z][^<>]*(?:>|\Z)""", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

# elements that do not break a line
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr img picture source "
                    "math mrow mi mn mo ms mtext msub msup msubsup mfrac msqrt mroot".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
# elements, and words of class, id or role, that hold no article text; a name counts if it has no other words
# than these and words of layout, so "site-footer" does, "no-sidebar" and "share-price" don't
_ASIDE = frozenset("nav footer aside form menu dialog button select fieldset".split())
_ASIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar "
    "navigation menu sidebar aside footer masthead breadcrumb breadcrumbs cookie cookies consent gdpr notice notices "
    "notification alert popup modal dialog comment comments disqus respond replies related recommended share sharing "
    "social newsletter subscribe subscription login signup search widget pagination pager toolbar complementary "
    "contentinfo copyright".split())
_LAYOUT_WORDS = frozenset(
    "site page main top bottom left right inner outer area wrap wrapper box container bar block section slot list item "
    "unit header global primary secondary".split())
# a block of these names opens an article even if it is called a header
_TITLE_WORDS = frozenset("article post entry content story title".split())


def _holds_no_article(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or (tag == "header" and not in_article):
        return True
    if tag in _ARTICLE or tag in ("body", "html") or not attributes:
        return False
    if _HIDDEN.search(attributes):
        return True
    names = [set(_WORD.findall(name)) for found in _NAMES.findall(attributes) for name in found.lower().split()]
    words = set().union(*names)
    return (any(name & _ASIDE_WORDS and name <= _ASIDE_WORDS | _LAYOUT_WORDS for name in names)
            or "header" in words and not in_article and not words & _TITLE_WORDS)


def _lines(html: str) -> list[tuple[str, int, bool]]:
    """Every line: its text, its characters (outside an article, without links), and whether an article holds it."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked = at = articles = links = depth = 0
    skipped = ""

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, len(text) if articles else max(0, len(text) - linked), articles > 0))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if links:
            linked += len(text.strip())

    for m in _MARKUP.finditer(html):
        if not skipped and m.start() > at:
            add(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        closing = bool(m[2])
        if skipped:
            if tag in _ARTICLE and not closing and f"</{skipped}" not in html[at:]:
                skipped = ""  # it never closes
            elif skipped == "p" and tag not in _INLINE:
                skipped = ""  # a paragraph ends where the next block begins
                if closing and tag == "p":
                    continue
            else:
                if tag == skipped:
                    depth += -1 if closing else 1
                skipped = skipped if depth else ""
                continue
        if tag in _ARTICLE:
            end_line()
            articles = max(0, articles + (-1 if closing else 1))
        elif not closing and tag not in _VOID and _holds_no_article(tag, m[4], articles > 0):
            end_line()
            lines.append(("", 0, articles > 0))
            skipped, depth = tag, 1
        elif tag == "a":
            links = int(not closing)
        elif tag not in _INLINE:
            links = 0
            end_line()
    if not skipped and at < len(html):
        add(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The article's text: blocks in page order joined by one space."""
    lines = _lines(html or "")
    if any(inside and own for _, own, inside in lines):
        lines, surge = [line for line in lines if line[2]], 0
    else:
        surge = _SURGE_CHARS
    own = [n for _, n, _ in lines]
    sums = [sum(own[i:i + _WINDOW_LINES]) for i in range(len(own))]
    surge = min(surge, max(sums, default=1) - 1)  # a page of short lines has its surge where it is densest
    kept, begun, peak = [], 0, 0
    for i, total in enumerate([*sums, 0]):
        if total:
            begun, peak = (begun, max(peak, total)) if peak else (i, total)
            continue
        if peak > max(surge, 0):
            text = [j for j in range(begun, i) if own[j]]
            kept += [t for t, _, _ in lines[text[0]:text[-1] + 1] if t]
        peak = 0
    return " ".join(kept)


@F.arrow_udf(StringType())
def main_text_of(html: pa.Array) -> pa.Array:
    """The article's text of each page, as a column."""
    return pa.array([main_text(page) for page in html.to_pylist()], pa.string())
