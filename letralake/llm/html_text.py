"""The main text of web pages.

A page becomes a flat list of text blocks, in page order. Each block is
described by its words, the share of them inside links, the same of the
blocks before and after it, and whether it stands inside an element that by
its tag, class or id holds menus, notices or the like, or inside an article.
Further features say whether it is a headline, whether the page has an article
elsewhere, and whether the page's main headline is still to come.
Names say nothing about an article itself, nor about a wrapper around most of
the page's words and its article.
A decision tree trained on a small labelled table of blocks says which are
main text.

Null and empty pages have an empty text. White space inside a block becomes
one space and blocks are joined by one. Rows are read one by one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tags that start a new block of text.
BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol
p pre section summary table tbody td tfoot th thead tr ul
""".split())
# Block tags that hold other blocks, and so can say what these are.
CONTAINERS = frozenset("""
article aside blockquote body details dialog div dl fieldset figure footer form header li main
menu nav ol section table td ul
""".split())
# Tags whose text is never shown as text of the page.
HIDDEN = frozenset("button canvas datalist iframe noscript object script select style svg template textarea title".split())
BESIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words in a class, id or role of elements beside the main text.
BESIDE_WORDS = frozenset("""
ad ads advert advertisement adverts alert author banner banners breadcrumb breadcrumbs byline
comment comments consent contentinfo cookie cookies copyright disclaimer discussion disqus footer
form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices
pagination pager popup promo promotion recommended related replies reply respond search share
sharing sidebar signup social sponsor sponsored subscribe subscription tags teaser toolbar widget
widgets
""".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Those of readers' texts, which can be longer than the article.
READER_WORDS = frozenset("comment comments discussion disqus replies reply respond".split())

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after",
            "beside", "in_article", "headline", "outside", "ahead")
HEADLINES = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

# The labelled table: pages as blocks in order. A block is the elements around
# it, its words, how many of them are linked, and 1 for main text.
LABELLED_PAGES = (
    (("nav li", 1, 1, 0), ("nav li", 2, 2, 0), ("nav li", 1, 1, 0), ("div.ad", 8, 0, 0),
     ("article h1", 7, 0, 1), ("article p", 60, 0, 1), ("article p", 4, 0, 1), ("article p", 110, 3, 1),
     ("footer", 5, 0, 0)),
    (("header", 3, 1, 0), ("nav li", 1, 1, 0), ("article h1", 2, 0, 1), ("article p", 2, 0, 1),
     ("article p", 9, 0, 1), ("article aside", 30, 0, 0), ("article p", 25, 2, 1),
     ("article div.share", 4, 4, 0), ("footer p", 40, 3, 0)),
    (("div.menu li", 2, 2, 0), ("div.menu li", 1, 1, 0), ("div.content h1", 9, 0, 1),
     ("div.content p", 45, 1, 1), ("div.content p", 80, 0, 1), ("div.content li", 6, 0, 1),
     ("div.sidebar p", 35, 0, 0), ("div.comments p", 50, 0, 0), ("div.comments p", 12, 0, 0),
     ("div.footer", 12, 4, 0)),
    (("div li", 2, 2, 0), ("div li", 1, 1, 0), ("div li", 3, 3, 0), ("div h1", 6, 0, 1), ("div p", 70, 0, 1),
     ("div p", 35, 2, 1), ("div p", 90, 0, 1), ("div li", 4, 4, 0), ("div li", 5, 5, 0), ("div p", 3, 2, 0)),
    (("div.cookie p", 40, 1, 0), ("main h1", 5, 0, 1), ("main p", 3, 0, 1), ("main p", 1, 0, 1),
     ("main p", 150, 4, 1), ("main form", 10, 0, 0), ("main section.comments p", 60, 0, 0),
     ("main section.comments p", 3, 0, 0), ("footer li", 2, 2, 0)),
    (("div.banner", 20, 1, 0), ("div p", 55, 0, 1), ("div p", 40, 0, 1), ("div p", 12, 0, 1),
     ("div p", 65, 1, 1), ("div.notice", 25, 0, 0), ("div p", 4, 4, 0), ("div p", 3, 3, 0)),
    (("nav li", 1, 1, 0), ("nav li", 1, 1, 0), ("div.ad", 15, 0, 0), ("article h1", 1, 0, 1),
     ("article p", 1, 0, 1), ("footer", 4, 0, 0)),
    (("article h1", 12, 0, 1), ("article p", 6, 6, 1), ("article p", 20, 12, 1), ("article div.related li", 6, 6, 0),
     ("article p", 33, 0, 1), ("article section.comments p", 33, 0, 0), ("form p", 5, 0, 0)),
    # Names and forms around the whole article.
    (("nav li", 2, 2, 0), ("main.content-has-sidebar h1", 6, 0, 1), ("main.content-has-sidebar p", 70, 1, 1),
     ("main.content-has-sidebar p", 8, 0, 1), ("main.content-has-sidebar div.sidebar p", 20, 2, 0), ("footer", 6, 1, 0)),
    (("form div.menu li", 2, 2, 0), ("form div.menu li", 1, 1, 0), ("form div h1", 5, 0, 1), ("form div p", 60, 0, 1),
     ("form div p", 45, 2, 1), ("form div p", 14, 0, 1), ("form div li", 3, 3, 0), ("form div.footer", 9, 1, 0)),
    # Headlines that are links, as on many blogs, and lists of other articles' headlines.
    (("nav li", 1, 1, 0), ("article h1", 6, 6, 1), ("article p", 50, 1, 1), ("article h2", 4, 4, 1), ("article p", 30, 0, 1),
     ("div h3", 7, 7, 0), ("div h3", 8, 8, 0), ("div h3", 6, 6, 0)),
    (("div li", 1, 1, 0), ("div li", 2, 2, 0), ("div h1", 7, 7, 1), ("div p", 64, 1, 1), ("div p", 38, 0, 1),
     ("div h2", 5, 5, 1), ("div p", 44, 0, 1), ("div h3", 7, 7, 0), ("div h3", 5, 5, 0), ("div h3", 9, 9, 0)),
    # Pages that begin with the article, and menus right before a long block.
    (("article h1", 7, 0, 1), ("article p", 50, 0, 1), ("article p", 28, 3, 1), ("article p", 5, 1, 1)),
    (("div h1", 9, 0, 1), ("div p", 62, 3, 1), ("div p", 7, 0, 1), ("div p", 31, 2, 1), ("div li", 2, 2, 0), ("div li", 1, 1, 0)),
    (("p", 80, 0, 1), ("p", 42, 2, 1), ("p", 15, 0, 1)),
    (("p", 33, 1, 1), ("p", 54, 0, 1), ("p", 4, 0, 1)),
    (("h1", 8, 8, 1), ("p", 47, 0, 1), ("p", 66, 4, 1)),
    (("div li", 1, 1, 0), ("div li", 2, 2, 0), ("div li", 1, 1, 0), ("div p", 90, 2, 1), ("div p", 40, 3, 1), ("div p", 25, 2, 1)),
    (("div li", 2, 2, 0), ("div li", 3, 3, 0), ("div h1", 14, 0, 1), ("div p", 57, 4, 1), ("div p", 35, 3, 1), ("div li", 4, 4, 0)),
    (("div li", 1, 1, 0), ("div li", 1, 1, 0), ("div h1", 16, 16, 1), ("div p", 45, 0, 1), ("div p", 52, 4, 1)),
    # Short linked headlines before short lines, such as a date.
    (("nav li", 1, 1, 0), ("nav li", 3, 3, 0), ("article h1", 3, 3, 1), ("article p", 4, 0, 1), ("article p", 61, 1, 1)),
    (("div li", 2, 2, 0), ("div li", 1, 1, 0), ("div h1", 4, 4, 1), ("div p", 9, 0, 1), ("div p", 30, 0, 1), ("div h2", 3, 3, 1), ("div p", 15, 0, 1)),
    (("main h1", 12, 12, 1), ("main p", 9, 0, 1), ("main p", 120, 1, 1), ("main h2", 3, 3, 1), ("main p", 4, 0, 1), ("main p", 33, 0, 1)),
    (("h1", 5, 5, 1), ("p", 4, 0, 1), ("p", 9, 0, 1), ("p", 60, 2, 1), ("h3", 6, 6, 0), ("h3", 4, 4, 0), ("h3", 9, 9, 0)),
    (("div li", 1, 1, 0), ("div li", 3, 3, 0), ("div h1", 10, 10, 1), ("div p", 15, 0, 1), ("div p", 4, 0, 1), ("div p", 70, 1, 1)),
    # Menus of several words before a long headline.
    (("div li", 3, 3, 0), ("div li", 2, 2, 0), ("main h1", 16, 0, 1), ("main p", 40, 1, 1), ("main p", 4, 0, 1)),
    (("div li", 1, 1, 0), ("div li", 3, 3, 0), ("article h1", 15, 15, 1), ("article p", 60, 2, 1), ("footer", 9, 0, 0)),
    (("div li", 2, 2, 0), ("div li", 3, 3, 0), ("div h1", 16, 0, 1), ("div p", 15, 0, 1), ("div p", 88, 1, 1)),
    (("nav li", 3, 3, 0), ("div h1", 3, 3, 1), ("div p", 30, 0, 1), ("div p", 60, 1, 1)),
    (("nav li", 2, 2, 0), ("div h1", 11, 11, 1), ("div p", 4, 0, 1), ("div p", 77, 1, 1)),
    # Short paragraphs with links in them.
    (("nav li", 2, 2, 0), ("div h1", 6, 6, 1), ("div p", 15, 2, 1), ("div p", 12, 3, 1), ("div p", 15, 2, 1), ("div p", 60, 1, 1)),
    (("div li", 2, 2, 0), ("div li", 1, 1, 0), ("div h1", 7, 0, 1), ("div p", 14, 3, 1), ("div p", 30, 2, 1), ("div p", 11, 2, 1)),
    (("nav li", 1, 1, 0), ("article h1", 8, 8, 1), ("article p", 15, 2, 1), ("article p", 11, 3, 1), ("article p", 45, 0, 1)),
    (("main h1", 5, 5, 1), ("main p", 12, 2, 1), ("main p", 15, 1, 1), ("main p", 30, 2, 1), ("div", 20, 0, 0)),
    # Notices without a telling name.
    (("nav li", 2, 2, 0), ("main h1", 6, 6, 1), ("main p", 55, 1, 1), ("main p", 35, 0, 1), ("div", 15, 2, 0), ("div p", 40, 0, 0), ("div p", 12, 0, 0)),
    (("nav li", 1, 1, 0), ("article h1", 9, 0, 1), ("article p", 81, 2, 1), ("article p", 26, 0, 1), ("div p", 21, 0, 0), ("div p", 60, 1, 0), ("div", 8, 0, 0)),
    (("article h1", 4, 0, 1), ("article p", 44, 0, 1), ("article p", 90, 3, 1), ("div", 33, 1, 0), ("div p", 25, 0, 0)),
    (("div", 24, 1, 0), ("nav li", 1, 1, 0), ("article h1", 5, 0, 1), ("article p", 48, 0, 1), ("article p", 3, 0, 1), ("div", 18, 0, 0)),
    (("div p", 19, 0, 0), ("main h1", 8, 8, 1), ("main p", 75, 2, 1), ("main p", 22, 0, 1), ("div p", 30, 2, 0)),
    (("div", 26, 1, 0), ("div li", 1, 1, 0), ("div li", 1, 1, 0), ("div h1", 6, 0, 1), ("div p", 58, 0, 1), ("div p", 41, 1, 1)),
    (("div", 17, 0, 0), ("div li", 2, 2, 0), ("div h1", 9, 9, 1), ("div p", 49, 0, 1), ("div p", 71, 1, 1)),
)


@dataclass
class _Element:
    """An open or closed container and what it holds, containers inside included."""
    tag: str
    names: str
    parent: int  # place in the page's list of elements, -1 for none
    unlinked: int = 0
    articles: int = 0
    headlines: int = 0


def _is_wrapper(element: _Element, page: _Element, articles_around: int) -> bool:
    """Whether the element holds most of the page's unlinked words, and no
    article or headline stands elsewhere."""
    words = _name_words(element)
    return (2 * element.unlinked > page.unlinked
            and element.articles + articles_around == page.articles
            and (element.headlines == page.headlines or bool(words & ARTICLE_WORDS))
            and (element.headlines > 0 or not words & READER_WORDS))


def _name_words(element: _Element) -> set[str]:
    return set(re.findall(r"[a-z]+", element.names.lower()))


def _stands_for(element: _Element, page: _Element, articles_around: int, inside_article: bool) -> str:
    """What an element says about its text: ``beside``, ``article`` or nothing."""
    tag, words = element.tag, _name_words(element)
    # An article's own header holds its headline.
    headline = inside_article and (tag == "header" or words & {"header"})
    article = tag in ("article", "main")
    if tag in BESIDE_TAGS - {"form"}:
        beside = True
    elif article and not articles_around and not words & READER_WORDS:
        beside = False
    else:
        beside = (tag == "form" or words & BESIDE_WORDS) and not _is_wrapper(element, page, articles_around)
    if beside and not headline:
        return "beside"
    return "article" if article or words & ARTICLE_WORDS else ""


def places(elements: list[_Element], blocks: list[tuple[int, int]]) -> list[tuple[bool, bool]]:
    """Whether each element's text stands beside the main text, and whether in
    an article; the last is for text outside all elements. Elements come after
    their parents. ``blocks`` are elements and their unlinked words."""
    page = _Element("", "", -1)
    for at, unlinked in blocks:
        (elements[at] if at >= 0 else page).unlinked += unlinked
    for e in reversed(elements):
        e.articles += e.tag in ("article", "main")
        above = elements[e.parent] if e.parent >= 0 else page
        above.unlinked += e.unlinked
        # Headlines and articles in menus, page headers and the like aren't the page's.
        if e.tag not in BESIDE_TAGS - {"form"}:
            above.articles += e.articles
            above.headlines += e.headlines
    found, around = [], []
    for e in elements:
        beside, article = found[e.parent] if e.parent >= 0 else (False, False)
        outer = around[e.parent] if e.parent >= 0 else 0
        kind = _stands_for(e, page, outer, article)
        found.append((beside or kind == "beside", article or kind == "article"))
        around.append(outer + (e.tag in ("article", "main")))
    return [*found, (False, False)]


class _Blocks(HTMLParser):
    """Collects ``(text, words, linked words, element, headline)``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self.parts, self.linked = [], [], 0
        self.elements: list[_Element] = []
        self.open: list[int] = []
        self.hidden, self.link, self.headline = "", False, ""

    def close_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)),
                                self.open[-1] if self.open else -1, self.headline))
        self.parts, self.linked, self.headline = [], 0, ""

    def handle_starttag(self, tag, attrs):
        if self.hidden and tag not in ("body", "article", "main"):
            return
        self.hidden = ""
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "a":
            self.link = True
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCK_TAGS:
            self.close_block()
            self.link, self.headline = False, tag if tag in HEADLINES else ""
            if tag in CONTAINERS:
                names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
                self.elements.append(_Element(tag, names if tag != "body" else "", self.open[-1] if self.open else -1))
                self.open.append(len(self.elements) - 1)
            elif tag == "h1" and self.open:
                self.elements[self.open[-1]].headlines += 1

    def handle_startendtag(self, tag, attrs):
        if tag == "br" or tag in BLOCK_TAGS and not self.hidden:
            self.parts.append(" ") if tag == "br" else self.close_block()

    def handle_endtag(self, tag):
        if self.hidden:
            self.hidden = "" if tag == self.hidden else self.hidden
        elif tag == "a":
            self.link = False
        elif tag in BLOCK_TAGS:
            self.close_block()
            if tag in CONTAINERS:
                for i in range(len(self.open) - 1, -1, -1):
                    if self.elements[self.open[i]].tag == tag:
                        del self.open[i:]
                        break

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            if self.link:
                self.linked += len(data.split())


def text_blocks(html: str) -> list[tuple[str, int, int, bool, bool, str]]:
    """``(text, words, linked words, beside, in article, headline)`` of each block;
    ``headline`` is its tag if it is one."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.close_block()
    found = places(parser.elements, [(at, words - linked) for _, words, linked, at, _ in parser.blocks])
    return [(text, words, linked, *found[at], headline) for text, words, linked, at, headline in parser.blocks]


def block_features(blocks: list[tuple[int, int, bool, bool, str]]) -> list[tuple[float, ...]]:
    """FEATURES of each block, from its words, linked words, places and headline."""
    own = [(float(w), linked / w) for w, linked, *_ in blocks]
    around = [(0.0, 0.0), *own, (0.0, 0.0)]
    has_article = any(article and not beside for _, _, beside, article, _ in blocks)
    main_headline = max((i for i, b in enumerate(blocks) if b[4] == "h1" and not b[2]), default=-1)
    return [(*own[i], *around[i], *around[i + 2], float(beside), float(article), float(bool(headline)),
             float(has_article and not article), float(i < main_headline))
            for i, (_, _, beside, article, headline) in enumerate(blocks)]


def labelled_blocks(pages=LABELLED_PAGES) -> list[tuple[int, tuple[float, ...]]]:
    rows = []
    for page in pages:
        elements, known, blocks = [], {}, []
        for path, words, linked, _ in page:
            at, names = -1, path.split()
            for depth, element in enumerate(names, 1):
                tag, _, name = element.partition(".")
                key = tuple(names[:depth])
                if tag in CONTAINERS and key not in known:
                    known[key] = len(elements)
                    elements.append(_Element(tag, name, at))
                elif tag == "h1" and at >= 0:
                    elements[at].headlines += 1
                at = known.get(key, at)
            blocks.append((words, linked, at, tag if tag in HEADLINES else ""))
        found = places(elements, [(at, words - linked) for words, linked, at, _ in blocks])
        blocks = [(words, linked, *found[at], headline) for words, linked, at, headline in blocks]
        rows += [(b[3], f) for b, f in zip(page, block_features(blocks))]
    return rows


def _as_tree(lines: list[str]):
    """The tree behind Spark's description of it: a label, or a feature, its
    threshold, and the trees for values up to it and above."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1]) == 1
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _as_tree(lines)
    lines.pop(0)  # the matching "Else"
    return int(feature), float(threshold), low, _as_tree(lines)


def train_block_tree(spark: SparkSession, pages=LABELLED_PAGES):
    """The decision tree that tells main text from other blocks."""
    rows = [(float(label), Vectors.dense(features)) for label, features in labelled_blocks(pages)]
    table = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=8, minInstancesPerNode=2, impurity="entropy", seed=3).fit(table)
    return _as_tree(model.toDebugString.splitlines()[1:])


def is_main(tree, features: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree


def main_text(html: str | None, tree) -> str:
    blocks = text_blocks(html or "")
    features = block_features([b[1:] for b in blocks])
    return " ".join(b[0] for b, f in zip(blocks, features) if is_main(tree, f))


def extract_text(pages: DataFrame, html_col: str = "html", tree=None) -> DataFrame:
    """``pages`` with their main ``text`` in place of the HTML column. A
    column named ``text`` is replaced."""
    tree = tree if tree is not None else train_block_tree(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(lambda h: main_text(h, tree))

    text: Column = extract(F.col(html_col))
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    return pages.select(*kept, text.alias("text"))
