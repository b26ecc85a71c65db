"""Main text of web pages by composite text density.

A page becomes a tree of elements.  Every element has a density: its
characters per tag, lowered by the share that stands in links.  Running text
is dense, and menus and teasers are not.  The element whose children have the
largest sum of densities holds the article.  The lowest density on the path
from there up to the page's body is the threshold: neighbours of the path that
stay below it and consist mostly of links are menus and teasers.  The article
ends below the first element that has such neighbours and little other text to
add: what stands there are adverts, notices and footers, whatever their names.
Up to that place everything beside the path belongs to the article too, bare
text and short blocks included.  If the page itself marks the place as its main part or as an
article, that element is taken whole.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from sparktab.llm.texts import add_columns

#: A comment, declaration or tag, or an element whose content is no markup.  An svg element may close itself, and one
#: that is never closed ends at the next block of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<svg\b(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+(?<!/)>.*?"
    r"(?:</svg\s*>|(?=</?(?:article|body|div|h[1-6]|main|ol|p|section|table|ul)\b)|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>", re.S | re.I)

EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "svg", "time", "tt", "u", "var", "wbr",
          "img"}

#: Opening one of these ends an open element of the same group, up to the nearest element that contains such groups.
ENDS = {**dict.fromkeys(["address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2",
                         "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"],
                        {"p"}),
        "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"body", "div", "article", "section", "main", "table", "ul", "ol", "dl", "blockquote", "aside", "td", "th", "li",
           "form", "nav", "header", "footer"}

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Elements that stand beside the article, and those that do so unless they wrap it.
ASIDES = {"nav", "footer", "aside", "button", "select", "menu"}
FURNITURE = ASIDES | {"form", "dialog", "head"}

#: Whole class, id and role names of page furniture, adverts, notices and reader comments; "related-work" is none of them.
FURNITURE_NAMES = set("""
    ad ads advert adverts advertisement ad-banner ad-container ad-slot banner sponsor sponsored promo cookie cookies
    cookie-banner cookie-bar cookie-consent cookie-notice consent gdpr notice nav navbar navigation nav-menu main-menu
    main-nav site-navigation menu breadcrumb breadcrumbs sidebar left-sidebar right-sidebar footer page-footer site-footer
    masthead share share-buttons social social-links social-share related related-articles related-posts recommended
    newsletter newsletter-signup subscribe popup modal comment comments comment-list comment-section comments-area
    comments-section post-comments user-comments reader-comments advertising cookie-popup cookie-message disqus
    disqus-thread replies search search-form complementary contentinfo""".split())

#: Where menus stand beside an article, other text there belongs to it from this share of its summed densities on.
LEAST_ADDED = 0.25

ATTRIBUTE = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


class Element:
    """An element with the text and elements in it, in page order."""

    __slots__ = ("chars", "density", "furniture", "linked", "links", "name", "parent", "parts", "tags")

    def __init__(self, name: str, parent: Element | None, furniture: bool = False) -> None:
        self.name, self.parent, self.parts, self.furniture = name, parent, [], furniture


def _furniture(name: str, attributes: str, parent: Element) -> bool:
    if name in FURNITURE:
        return True
    if name == "header":
        while parent is not None and parent.name not in ("article", "main"):
            parent = parent.parent
        return parent is None
    # The id of a heading says what its section is about.
    return bool(attributes) and name not in ("article", "main") and name not in HEADINGS and any(
        not FURNITURE_NAMES.isdisjoint("".join(values).lower().replace("_", "-").split())
        for values in ATTRIBUTE.findall(attributes))


def parse(html: str) -> list[Element]:
    """Elements of the page, in page order; the first is the body.

    Unclosed elements end with the one around them.  Stray end tags are ignored.
    """
    here, at = Element("body", None), 0
    elements = [here]
    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            here.parts.append(html[at:mark.start()])
        at, name = mark.end(), (mark[3] or "").lower()
        if not name or name in ("html", "body"):
            continue
        ends = {name} if mark[2] else ENDS.get(name, ())
        node = here
        while node.parent is not None and node.name not in ends and (mark[2] or node.name not in HOLDERS):
            node = node.parent
        if node.parent is not None and node.name in ends:
            here = node.parent
        if mark[2]:
            continue
        node = Element(name, here, _furniture(name, mark[4], here))
        here.parts.append(node)
        elements.append(node)
        if name not in EMPTY and not mark[4].endswith("/"):
            here = node
    here.parts.append(html[at:])
    return elements


def without_furniture(elements: list[Element]) -> list[Element]:
    """Take furniture out of the page, and return the elements that stay.

    Names can mislead, and a form may wrap a whole page.  So an element always
    stays if it holds the main part or the longest article, and one that is no
    furniture by its own tag also if it holds most of the text outside links,
    of that part or else of the page.  Shorter articles do not count: teasers
    and reader comments are often marked as articles, too.
    """
    plain, held = {}, set()
    for node in reversed(elements):
        plain[node] = 0 if node.name == "a" else sum(
            len("".join(x.split())) if isinstance(x, str) else plain[x] for x in node.parts)
    marked = [max(found, key=plain.get) for name in ("article", "main")
              if (found := [x for x in elements if x.name == name and plain[x]])]
    for node in marked:
        while node is not None and node not in held:
            held.add(node)
            node = node.parent
    most = plain[marked[-1] if marked else elements[0]] / 2
    inside, stay = set(marked[-1:] or elements[:1]), {elements[0]}
    for node in elements[1:]:
        if node.parent in inside:
            inside.add(node)
        if node.parent in stay and (not node.furniture or node in held or (
                node in inside and node.name not in ASIDES and plain[node] > most)):
            stay.add(node)
    for node in stay:
        node.parts = [x for x in node.parts if isinstance(x, str) or x in stay]
    return [x for x in elements if x in stay]


def _measure(elements: list[Element]) -> None:
    """Characters, tags, the part of both in links, and the density of every element."""
    for node in reversed(elements):
        inner = [x for x in node.parts if isinstance(x, Element)]
        node.chars = sum(x.chars for x in inner) + sum(
            len("".join(x.split())) for x in node.parts if isinstance(x, str))
        node.tags = len(inner) + sum(x.tags for x in inner)
        node.linked = node.chars if node.name == "a" else sum(x.linked for x in inner)
        node.links = sum(x.links for x in inner) + (node.name == "a")
    share = elements[0].linked / max(elements[0].chars, 1)
    for node in elements:
        chars, tags, linked, links = (max(x, 1) for x in (node.chars, node.tags, node.linked, node.links))
        base = 1 + log(chars / max(node.chars - node.linked, 1) * node.linked + share * node.chars + e)
        node.density = node.chars / tags * log(max(chars / linked * tags / links, 1)) / log(base)


def _composite(node: Element) -> float:
    """Summed densities of the elements right inside this one; a lone line of text has none."""
    return sum(x.density for x in node.parts if isinstance(x, Element))


def _only_article(node: Element) -> Element | None:
    """The one child with blocks of its own, if only menus and single lines, none twice as long, stand beside it.

    Around a short article, adverts and footers can add up to more density than its paragraphs have.
    """
    inner = [x for x in node.parts if isinstance(x, Element) and x.chars]
    texts = [x for x in inner if 2 * x.linked <= x.chars]
    holders = [x for x in texts if any(isinstance(y, Element) and y.name not in INLINE | EMPTY for y in x.parts)]
    alone = len(holders) == 1 and len(texts) < len(inner) and 2 * holders[0].chars >= max(x.chars for x in texts)
    beside = any(x.strip() if isinstance(x, str) else x.name == "p" or x.name in HEADINGS for x in node.parts)
    return holders[0] if alone and not beside else None


def _blocks(parts: list) -> list[str]:
    """Text of each block in page order; an explicit stack, because pages may nest deeply."""
    blocks, stack = [[]], parts[::-1]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            blocks[-1].append(part)
        elif part is None or part.name == "br":
            blocks.append([]) if part is None else blocks[-1].append(" ")
        elif part.name in INLINE:
            stack.extend(part.parts[::-1])
        else:
            blocks.append([])
            stack.extend([None, *part.parts[::-1]])
    return ["".join(b) for b in blocks]


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, parted by one space."""
    elements = without_furniture(parse(html or ""))
    _measure(elements)
    best = max(elements, key=lambda x: (_composite(x), x.chars))
    while (inner := _only_article(best)) is not None:
        best = inner
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    marked = [x for name in ("article", "main") for x in path if x.name == name]
    threshold = min(x.density for x in path)
    whole = marked[-1] if marked else best
    for node, parent in [] if marked else zip(path, path[1:]):
        beside = [x for x in parent.parts if x is not node]
        menus = {x for x in beside if isinstance(x, Element) and x.name not in HEADINGS
                 and x.density < threshold and 2 * x.linked > x.chars}
        added = sum(_composite(x) for x in beside if isinstance(x, Element) and x not in menus)
        ends = bool(menus) and added < LEAST_ADDED * _composite(node)
        parent.parts = [x for x in parent.parts if x is node or x not in menus and (
            not ends or isinstance(x, Element) and x.name in HEADINGS)]
        whole = parent
        if ends:
            break
    return " ".join(filter(None, (" ".join(unescape(block).split()) for block in _blocks([whole]))))


def extract(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of each whole page; NULL, empty and textless pages give an empty string."""
    return add_columns(pages, html, "text string",
                       lambda: lambda column: [pa.array([main_text(x) for x in column.to_pylist()], pa.string())], keep)
