"""The main text of web pages, by two passes of rules over their blocks.

The first pass decides blocks by where they stand, their stop words, length
and links.  The second gives each undecided block the label of the nearest
decided one, so that short lines follow their surroundings.  Texts in languages
without known stop words are judged by length and links.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?][^>]*>"
    r"|</?[a-z][^<>]*\Z", re.S | re.I)   # a tag that the page breaks off in
#: Elements that start or end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary
    table tbody td tfoot th thead tr ul""".split())
#: Elements whose end tags may not be left out, so nesting can be followed.
NESTED = set("article aside blockquote details dialog div fieldset figure footer form header main menu nav ol section table ul".split())
ASIDE = {"nav", "aside", "menu", "dialog", "footer"}
MAIN = {"article", "main"}
#: Words in class, id and role that mark what isn't the page's own text.
MARKED = re.compile(r"""(?:class|id|role)\s*=\s*["']?[^"'>]*(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|
    consent|notice|sidebar|side-bar|comments?|menu|nav|navbar|navigation|breadcrumbs?|footer|header|complementary|
    contentinfo|search|share|social|related|newsletter|popup|modal|widget)(?![a-z])""", re.I | re.X)
#: Names that settle it inside an article too, where parts of other names may be its subject: "share-price", "related-work".
SURE = re.compile(r"""(?:class|id|role)\s*=\s*["']?(?:[^"'>]*(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|comments?|
    newsletter|popup|modal)(?![a-z])|(?:[^"'>]*\s)?(?:banner|notice|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|search|
    share|social|related|widget)(?=["'\s>]|\Z))""", re.I | re.X)
#: Marks of what follows an article and may hold articles of its own.
FOLLOWS = re.compile(r"""(?:class|id)\s*=\s*["']?[^"'>]*(?<![a-z])(?:comments?|related)(?![a-z])""", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Characters of scripts that put no spaces between words; two count as a word.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""a an and are as at be but by for from has he in is it of on or that the this to was with
    au aux avec ce dans de des du elle en est et il la le les ne pas pour que qui sur un une
    als auf das dem den der die ein eine es für im ist mit nicht sich sie und von zu
    al como con del el los las más no para por se su una y""".split())
GOOD, BAD = 1, -1
#: Words from which a block is judged alone.
LONG = 15
#: Long blocks of a page with a smaller share of stop words are in another language.
KNOWN_LANGUAGE = 0.1


@dataclass
class Wrapper:
    """A form or marked element.  It may be an aside or hold the whole page."""

    parent: Wrapper | None
    closed: bool             # an article inside it is a comment or the like
    doubtful: bool = False   # stands in the article under a name that may be part of its subject
    article: bool = False    # holds an article
    prose: bool = False      # holds a paragraph
    short: bool = False      # holds other text than paragraphs and headings
    size: int = 0            # characters inside
    aside: bool = False


@dataclass
class Block:
    """A run of text without block elements, and where it stands."""

    text: str
    linked: int      # characters inside links
    place: int       # GOOD inside the article, BAD inside menus and the like, else 0
    heading: bool = False
    label: int = 0

    def __post_init__(self) -> None:
        words = self.text.lower().split()
        self.words = len(words) + len(UNSPACED.findall(self.text)) // 2
        self.stops = sum(w.strip(".,;:!?") in STOP_WORDS for w in words)
        self.links = self.linked / max(len(self.text), 1)

    def decide(self, known_language: bool) -> None:
        """First pass: label by place, links, length and stop words; 0 leaves it open."""
        stops = self.stops / max(self.words, 1)
        if self.place == BAD:
            self.label = BAD
        elif self.links > 0.5:    # a sentence of the article may be one link up to its full stop
            sentence = self.place == GOOD and self.links < 1 and stops >= 0.15 and self.text[-1] in ".!?"
            self.label = 0 if sentence else BAD
        elif self.place == GOOD and known_language:      # prose is sure; anything else follows its neighbours there
            self.label = GOOD if stops >= 0.1 and not self.heading else 0
        elif self.words >= LONG:
            self.label = GOOD if stops >= 0.15 or not known_language else BAD


def blocks(page: str) -> list[Block]:
    """A page's text blocks in order, with character references decoded and white space reduced."""
    out: list[Block] = []
    inside: list[Wrapper | None] = []         # the wrapper around each block
    wrappers: list[Wrapper] = []
    open_tags: list[tuple[str, int, Wrapper | None]] = []     # element, place of what it holds, wrapper
    parts: list[str] = []
    linked = links = 0
    heading = article = False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, place, wrapper = open_tags[-1] if open_tags else ("", 0, None)
            out.append(Block(text, linked, place, heading))
            inside.append(wrapper)
            if wrapper:
                wrapper.size += len(text)
                prose = out[-1].words >= LONG and out[-1].links <= 0.5
                wrapper.prose |= prose
                wrapper.short |= not prose and not heading
        parts.clear()
        linked = 0

    at = 0
    for m in TOKEN.finditer(page):
        parts.append(page[at:m.start()])
        linked += (m.start() - at) * (links > 0)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            links = 0 if m[2] else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            end_block()
            links = 0
            heading = tag in HEADINGS and not m[2]
            if tag in NESTED and not m[2]:
                _, place, wrapper = open_tags[-1] if open_tags else ("", 0, None)
                in_article = any(t == "article" for t, _, _ in open_tags)
                if tag in ASIDE or tag == "header" and place != GOOD:
                    place = BAD
                elif tag in MAIN and not in_article:     # its own class says what the page has besides it
                    if place != BAD and not (wrapper and wrapper.closed):
                        place, article = GOOD, article or tag == "article"
                        if wrapper:
                            wrapper.article = True
                elif tag == "form" or MARKED.search(m[4]):
                    sure = tag == "form" or bool(SURE.search(m[4]))
                    closed = in_article and sure or article and not in_article and bool(FOLLOWS.search(m[4])) or bool(
                        wrapper and wrapper.closed)
                    wrapper = Wrapper(wrapper, closed, doubtful=place == GOOD and not sure)
                    wrappers.append(wrapper)
                open_tags.append((tag, place, wrapper))
            elif tag in NESTED and any(t == tag for t, _, _ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
    parts.append(page[at:])
    linked += (len(page) - at) * (links > 0)
    end_block()
    size = sum(len(b.text) for b in out)
    for w in reversed(wrappers):
        if w.parent:
            w.parent.size += w.size
            w.parent.article |= w.article
            w.parent.prose |= w.prose
            w.parent.short |= w.short
    for w in wrappers:
        other = w.short and not w.prose if w.doubtful else 2 * w.size <= size
        w.aside = w.closed or not w.article and other or bool(w.parent and w.parent.aside)
    for b, wrapper in zip(out, inside):
        if wrapper and wrapper.aside:
            b.place = BAD
    return out


def follow(found: list[Block]) -> None:
    """Second pass: open blocks take the label of the nearest decided one, headings that of the text below."""
    decided = [i for i, b in enumerate(found) if b.label]
    labels, k = [b.label for b in found], 0
    for i, b in enumerate(found):
        while k + 1 < len(decided) and abs(decided[k + 1] - i) < abs(decided[k] - i):
            k += 1
        if not b.label:
            labels[i] = found[decided[k]].label if decided else BAD
            if k + 1 < len(decided) and decided[k + 1] - i == i - decided[k]:
                labels[i] = max(labels[i], found[decided[k + 1]].label)
    below, under_heading = 0, True
    for i in reversed(range(len(found))):
        if found[i].heading:
            labels[i] = found[i].label or below or labels[i]
        else:
            below = labels[i] if under_heading else max(below, labels[i])
        under_heading = found[i].heading
    for b, label in zip(found, labels):
        b.label = label


def main_text(page: str | None) -> str:
    """The page's own text, one block a line; empty if it has none."""
    found = blocks(page or "")
    prose = [b for b in found if b.place != BAD and b.links <= 0.5 and b.words >= LONG]
    known_language = sum(b.stops for b in prose) >= KNOWN_LANGUAGE * sum(b.words for b in prose)
    for b in found:
        b.decide(known_language)
    # The article's blocks have only each other for neighbours.
    article = [b for b in found if b.place == GOOD]
    if article and not any(b.label for b in article):
        for b in article:
            b.label = GOOD
    follow(article)
    follow(found)
    return "\n".join(b.text for b in found if b.label == GOOD)


def extract_text(page: Column) -> Column:
    """The main text of a column of HTML pages; null and empty pages give an empty text."""
    @F.pandas_udf(T.StringType())
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)
    return extract(page)
