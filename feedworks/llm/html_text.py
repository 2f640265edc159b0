"""The main text of web pages, found by how much text stands between the tags.

A streaming parser turns a page into lines, one for each block of text. Every
line gets its ratio of characters to tags; the ratios are smoothed with a
Gaussian over neighbouring lines, and lines above a threshold mark the content.
The innermost part of the page that holds all marked lines is the content region,
and its text is returned whole, short lines included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.tables import corpus_table

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a new line of text.
BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section "
             "summary table tbody td tfoot th thead tr ul".split())
#: Elements that never hold article text.
SKIPPED = set("aside audio button canvas dialog fieldset footer head header iframe menu nav noscript object "
              "script select style svg template textarea title video".split())
#: Words in class, id or role that mark page furniture, adverts, notices and reader comments.
FURNITURE = set("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
                "consent contentinfo cookie cookies dialog disqus footer header login masthead menu modal nav navbar "
                "navigation newsletter notice notices popup promo promoted recommended related replies reply search "
                "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words beside which those above describe a layout or a topic, not furniture.
LAYOUT = set("category container content format free has label main no page post status tag topic type with without wrap "
             "wrapper".split())
#: Of these, readers may write more than the page's author.
REMARKS = set("comment comments disqus replies reply".split())
#: End tags of these are often left out; a new block ends an open one.
SELF_ENDING = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
               "th": {"td", "th", "tr"}}
SCOPES = {"ul", "ol", "dl", "table"}

#: A form with fewer characters than FORM_TEXT in lines of at least FORM_LINE only asks for input.
FORM_TEXT, FORM_LINE = 300, 40
SPREAD = 1.0
#: A line with at least MENU_LINKS links that make up most of its text is a menu, as is a list item that is one link.
MENU_LINKS = 2
RIGHTS = re.compile(r"(©|\(c\)|copyright\b|all rights reserved)", re.I)
SPACE = re.compile(r"\s+")
MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)[^>]*>")


def _is_hidden(tag: str, attrs: list) -> bool:
    """True for elements that never show article text."""
    if tag in SKIPPED:
        return True
    named = {k: (v or "").lower() for k, v in attrs if k in ("style", "hidden", "aria-hidden")}
    return tag not in ("html", "body", "main") and (
        "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", ""))


def _furniture_share(tag: str, attrs: list) -> float:
    """How much of a page's text an element may hold and still be furniture by its names; 0 if they do not say so.

    A name that is a furniture word says more than one that contains it. Reader comments may hold all text.
    """
    share = 0.0
    if tag not in ("html", "body", "main"):
        for name in " ".join((v or "").lower() for k, v in attrs if k in ("class", "id", "role")).split():
            words = set(re.split(r"[^a-z]+", name))
            if words & FURNITURE and not words & LAYOUT and (tag != "article" or len(words) == 1):
                share = max(share, 1.0 if words & REMARKS else 0.999 if len(words) == 1 else 0.5)
    return share


class PageLines(HTMLParser):
    """Collects (text, tags, path) per line, where path numbers the open elements from the root.

    ``kinds`` has each line's block element and whether it is mostly links.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple]] = []
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.articles: set[int] = set()
        self.forms: set[int] = set()
        self.hinted: dict[int, float] = {}
        self.titled: set[int] = set()
        self.kinds: dict[int, tuple[str, bool]] = {}
        self.links = self.linked = 0
        self.text: list[str] = []
        self.count = self.tags = 0

    def end_line(self):
        text = SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            block = next((name for name, _, _ in reversed(self.open) if name in BLOCKS), "")
            needed = 0.9 if self.links < MENU_LINKS else 0.5
            menu = bool(self.links) and self.linked > needed * len(text) and (block in ("li", "div", "td") or needed < 0.9)
            self.kinds[len(self.lines)] = block, menu
            self.lines.append((text, self.tags, tuple(n for _, n, _ in self.open)))
            self.tags = 0
        self.links = self.linked = 0
        self.text.clear()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
            for at in range(len(self.open) - 1, 0, -1):
                name = self.open[at][0]
                if tag in SELF_ENDING.get(name, ()):
                    del self.open[at:]
                    break
                if name in SCOPES or name in BLOCKS and name not in SELF_ENDING:
                    break
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag not in VOID:
            self.count += 1
            label = tag == "label" and any(name == "form" for name, _, _ in self.open)
            self.open.append((tag, self.count, self.open[-1][2] or label or _is_hidden(tag, attrs)))
            share = _furniture_share(tag, attrs)
            if share:
                self.hinted[self.count] = share
            if tag == "h1":
                self.titled.update(n for _, n, _ in self.open)
            elif tag == "a":
                self.links += 1
            elif tag in ("article", "main"):
                self.articles.add(self.count)
            elif tag == "form":
                self.forms.add(self.count)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("script", "style") or tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in BLOCKS and tag not in BLOCKS:
                return

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.text.append(data)
            if any(name == "a" for name, _, _ in self.open[-3:]):
                self.linked += len(data.strip())


def _furniture(page: PageLines) -> set[int]:
    """The elements that are furniture by name and hold neither the page's title nor too much of its text."""
    size = dict.fromkeys(page.hinted, 0)
    for text, _, path in page.lines:
        for element in page.hinted.keys() & set(path):
            size[element] += len(text)
    total = sum(len(text) for text, _, _ in page.lines)
    return {element for element, share in page.hinted.items() if element not in page.titled and size[element] <= share * total}


def content_lines(page: PageLines) -> tuple[list, list]:
    """The page's lines without furniture and forms that only ask for input, and their kinds.

    The tags of dropped lines count for the next one. A form that holds an article or
    running text stays, as some pages wrap their whole body in one.
    """
    dropped = _furniture(page) if page.hinted else set()
    size = dict.fromkeys(page.forms, 0)
    for text, _, path in page.lines:
        for form in page.forms.intersection(path):
            in_article = any(element > form for element in page.articles.intersection(path))
            size[form] += FORM_TEXT if in_article else len(text) if len(text) >= FORM_LINE else 0
    dropped |= {form for form, length in size.items() if length < FORM_TEXT}
    lines, kinds, tags = [], [], 0
    for number, (text, count, path) in enumerate(page.lines):
        tags += count
        if dropped.isdisjoint(path):
            lines.append((text, max(1, tags), path))
            kinds.append(page.kinds[number])
            tags = 0
    return lines, kinds


def without_edges(lines: list, kinds: list) -> list:
    """Lines of a region without menus, and without thin lines and notices of rights before and after its text.

    Headings and paragraphs are text even if they are short.
    """
    kept = [(line, block) for line, (block, menu) in zip(lines, kinds) if not menu]
    if not kept:
        return lines
    dense = np.mean([len(text) / tags for (text, tags, _), _ in kept]) / 2

    def is_text(line: tuple, block: str) -> bool:
        text, tags, _ = line
        return not (RIGHTS.search(text) and len(text) < FORM_TEXT) and (
            len(text) / tags >= dense or block in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote", "td"))

    places = [i for i, (line, block) in enumerate(kept) if is_text(line, block)]
    return [line for line, _ in kept[places[0]:places[-1] + 1]] if places else lines


def marked_lines(lines: list) -> np.ndarray:
    """Which lines are dense in text after smoothing: at least half the mean ratio."""
    ratio = np.array([len(text) / tags for text, tags, _ in lines])
    reach = np.arange(-3, 4)
    bell = np.exp(-reach**2 / (2 * SPREAD**2))
    smooth = np.convolve(ratio, bell, "full")[3:-3] / np.convolve(np.ones(len(ratio)), bell, "full")[3:-3]
    return smooth >= smooth.mean() / 2


def main_text(html: str | None) -> str:
    """The text of a page's content region, one line for each block; empty if it has none.

    An ``article`` or ``main`` element that holds most of the marked text is the
    region; otherwise it is the innermost element around all marked lines, less the
    menus in it and the thin lines at its edges.
    """
    if not html:
        return ""
    page = PageLines()
    page.feed(MARKED_SECTION.sub("", html))
    page.close()
    page.end_line()
    lines, kinds = content_lines(page)
    if not lines:
        return ""
    marked = [line for line, dense in zip(lines, marked_lines(lines)) if dense]
    weight: dict[int, int] = {}
    for text, _, path in marked:
        for element in path:
            weight[element] = weight.get(element, 0) + len(text)
    total = weight[0]
    articles = [e for e in page.articles if weight.get(e, 0) * 2 > total]
    region = max(articles) if articles else max(e for e, w in weight.items() if w == total)
    if not articles and len(marked) == 1 and len(marked[0][2]) > 2:
        region = marked[0][2][-2]
    inside = [i for i, (_, _, path) in enumerate(lines) if region in path]
    lines, kinds = [lines[i] for i in inside], [kinds[i] for i in inside]
    return "\n".join(text for text, _, _ in (lines if articles else without_edges(lines, kinds)))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every row.

    Null, empty and text-free pages give an empty text; broken markup is read as
    far as a browser would guess it; repeated rows stay; an input column named text
    is replaced.
    """
    @F.pandas_udf("string")
    def text(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(main_text, na_action=None)

    return pages.withColumn("text", text("html"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_text(corpus_table(spark, base, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
