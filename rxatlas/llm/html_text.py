"""The main text of web pages, by scoring the tree of elements.

Menus, forms, notices and other parts that are no reading matter are left out first, by element, class and
role. Each block of text then gives points for its length and its commas to the elements around it, less to those
farther out. An element's points are discounted by the share of its text that lies in links. The element
with the most points is the article, along with those of its siblings that have many points too.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.llm.frames import add_columns

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+)>|<[/!?]?[a-zA-Z][^<>]*+(?:>|\Z)|<[!?][^<>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PARTS = (
    "ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notice|gdpr|comments?|disqus|replies|respond|sidebar|menu|nav[a-z]*|"
    "breadcrumbs?|footer|masthead|site-?header|page-?header|contentinfo|complementary|search|related|share|sharing|social|newsletter|subscribe|signup|"
    "login|popup|modal|overlay|pagination|pager|widget|toolbar|skip-?link|hidden"
)
_PLACES = (
    "[0-9]+|top|bottom|left|right|main|primary|secondary|site|page|post|global|mobile|desktop|sticky|fixed|area|bar|block|box|buttons?|container|form|"
    "icons?|inner|items?|links?|list|media|policy|posts|articles|section|slot|thread|unit|wrap|wrapper"
)
#: A class, id or role that marks what is not part of an article. All of the name must say so: a wrapper "with-sidebar" is none.
_ASIDE = re.compile(rf"(?<!\S)(?:(?:{_PLACES})[-_]+)*(?:{_PARTS})(?:[-_]+(?:{_PARTS}|{_PLACES}))*(?!\S)", re.I)
_NOT_WITH = "(?!(?:with|without|no|has|have|show|hide)[-_])"
#: Comments and adverts may be anyone's ("reader-comments", "google-ads"), but a wrapper "with-comments" is none.
_COMMENTS = re.compile(rf"(?<!\S){_NOT_WITH}(?:[a-z0-9]+[-_]+)*(?:comments?|disqus|replies)(?:[-_]+(?:{_PARTS}|{_PLACES}))*(?!\S)", re.I)
_ADVERTS = re.compile(rf"(?<!\S)(?:adsby[a-z]+|{_NOT_WITH}(?:[a-z0-9]+[-_]+)*(?:ads?|adverts?)(?:[-_]+(?:{_PARTS}|{_PLACES}))*)(?!\S)", re.I)
_LEFT_OUT = {"nav", "footer", "aside", "form", "button", "select", "iframe", "object", "dialog", "menu", "head"}
_ARTICLE = {"article", "main"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p",
    "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that end where another of the same row begins.
_ENDS = {"p": {"p"}, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
_VOID = {"hr", "br", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
#: Share of the best element's points that a sibling needs, unless it has a sentence and fewer linked characters than this share.
SIBLING, LINKED = 0.2, 0.25
#: Elements nested deeper than this stand beside each other, as in browsers, so that broken pages take linear time.
DEEPEST = 250
_SENTENCE_ENDS = tuple(".!?\u2026\"'\u201d\u2019\u00bb\u3002")


class Element:
    __slots__ = ("tag", "parent", "points", "chars", "linked", "sentences", "out", "depth", "article")

    def __init__(self, tag: str, parent: Element | None, out: bool):
        self.tag, self.parent, self.out = tag, parent, out
        self.points, self.chars, self.linked, self.sentences = 0.0, 0, 0, 0
        self.depth = parent.depth + 1 if parent else 0
        self.article = tag in _ARTICLE or bool(parent and parent.article)

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0


def blocks_of(page: str, by_name: bool = True) -> list[tuple[str, int, Element]]:
    """Text, characters in links, and element of each block of a page, less those that are left out.

    Parts are left out by element and by class, id or role. Without ``by_name``, only names of comments count.
    """
    top = here = Element("", None, False)
    blocks, parts, linked, in_link, at = [], [], 0, False, 0

    def close_block() -> None:
        nonlocal parts, linked
        if parts and not here.out and (text := " ".join("".join(parts).split())):
            blocks.append((text, min(linked, len(text)), here))
        parts, linked = [], 0

    for m in _TAG.finditer(page):
        if m.start() > at:
            text = html.unescape(page[at : m.start()])
            parts.append(text)
            linked += len(text) * in_link
        at = m.end()
        if m.group(3) is None:
            continue
        tag, closing = m.group(3).lower(), bool(m.group(2))
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append("\n")
        if tag in _VOID and tag != "hr":
            continue
        if tag not in _BLOCKS and tag not in _LEFT_OUT:
            continue
        close_block()
        in_link = False
        if tag == "hr":
            continue
        if closing:
            e = here
            while e is not top and e.tag != tag:
                e = e.parent
            here = e.parent if e is not top else here
            continue
        if tag in _ENDS and here.tag in _ENDS[tag]:
            while here.tag in _ENDS[tag]:
                here = here.parent
        elif here.tag == "p":
            here = here.parent
        if tag in _ARTICLE or tag == "body":  # an article ends what was left open before it
            while here.out:
                here = here.parent
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(m.group(4))) if "=" in m.group(4) else ""
        named = bool(names) and any(p.search(names) for p in ((_COMMENTS, _ADVERTS, _ASIDE) if by_name else (_COMMENTS,)))
        aside = tag in _LEFT_OUT or tag == "header" and not here.article or tag not in ("body", "html", "article", "main") and named
        here = Element(tag, here if here.depth < DEEPEST else here.parent, here.out or aside)
    if at < len(page):
        parts.append(html.unescape(page[at:]))
    close_block()
    return blocks


def main_text(page: str | None) -> str:
    """The blocks of the main text, one to a line; empty if there is none.

    If names leave nothing at all, they marked the article itself, and only those of comments are heeded.
    """
    return best_text(blocks_of(page or "")) or best_text(blocks_of(page or "", by_name=False))


def best_text(blocks: list[tuple[str, int, Element]]) -> str:
    """The blocks in and beside the element with the most points."""
    if not blocks:
        return ""
    elements = {}
    for text, linked, element in blocks:
        points = (1 + text.count(",") + len(text) / 100) * (1 - linked / len(text))
        far, e = 1, element if element.tag not in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") else element.parent
        while e is not None:
            e.points += points / far
            e.chars += len(text)
            e.linked += linked
            e.sentences += text.endswith(_SENTENCE_ENDS)
            elements[id(e)] = e
            far, e = far + 1, e.parent
    best = max(elements.values(), key=Element.score)
    e = best
    while e is not None:  # an article is kept whole
        if e.tag in _ARTICLE:
            best = e
        e = e.parent
    kept = {id(best)}
    if best.tag not in _ARTICLE and best.parent is not None and best.tag not in ("body", "html"):
        prose = lambda e: e.sentences and e.linked < LINKED * e.chars
        kept |= {k for k, e in elements.items() if e.parent is best.parent and (e.score() >= SIBLING * best.score() or prose(e))}

    def inside(e: Element | None) -> bool:
        # headings and paragraphs beside the best element count as its siblings too
        if e is not None and e.parent is best.parent and id(e) not in elements and best.tag not in _ARTICLE:
            return True
        while e is not None:
            if id(e) in kept:
                return True
            e = e.parent
        return False

    return "\n".join(text for text, _, element in blocks if inside(element))


def extract_main_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """Add ``text``, the main text, to each row of ``pages``; null and empty pages have an empty one.

    Character references are decoded, white space inside a block becomes one space, and blocks stand in the order
    of the page. A page cut off in the middle gives what is there.
    """
    return add_columns(pages, [F.col(page)], lambda: lambda pages: [[main_text(p) for p in pages]], "text string")


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
