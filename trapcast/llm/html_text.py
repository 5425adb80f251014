"""Extract the main text of web pages by composite text density.

Every element of a page has a density: its characters for each tag in it, lowered by the share of
characters and tags that belong to links. The main text is the element whose children have the
highest sum of densities, widened to the outermost one that has a heading, or an element as dense as
the sparsest on the way from the body, beside that way. What markup or names mark as something else is
taken out before, however long it is, unless it wraps the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|[^<]+|<""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements without content, those whose content is no markup, and those that hold no article text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
OTHER = frozenset("nav footer aside form button select dialog menu".split()) | RAW
# Class names, ids and roles of elements that hold no article text, alone or joined with words of place:
# "site-footer" is one, but "no-sidebar" says something about an element that can hold anything.
_OTHER = (r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav[a-z]*|"
          r"newsletter|notices?|popup|promo[a-z]*|related|repl(?:y|ies)|shar(?:e|ing)|sidebar|social|sponsor[a-z]*|subscri[a-z]+|toolbar|widget)")
_PLACE = r"(?:area|bar|bottom|box|left|links|list|main|page|post|right|section|site|top|[0-9]+)"
OTHER_NAME = re.compile(rf"(?<!\S)(?:{_PLACE}[-_]+)*{_OTHER}(?:[-_]+(?:{_OTHER}|{_PLACE}))*(?!\S)")
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
# Of these, the ones that stand beside an article and never around it, and those of an article's own comments.
BESIDE = re.compile(r"(?<![a-z])(?:breadcrumb|comment|disqus|footer|header|menu|nav|related|repl(?:y|ies)|sidebar)")
COMMENT = re.compile(r"(?<!\S)(?:comments?|repl(?:y|ies))(?:[-_](?:body|box|[0-9]+))?(?!\S)")
# Headings belong to the text beside them, though they are short. Headers outside of articles are taken out.
HEADING = frozenset("h1 h2 header".split())
# An opening tag ends an open element of these kinds, up to the nearest of the last.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "option": ({"option"}, {"select"})}


class Element:
    """An element of a page, its children and texts in order, and sums over all within it."""

    def __init__(self, tag: str, names: str = "", parent: Element | None = None):
        self.tag, self.names, self.parent, self.content = tag, names, parent, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        self.in_article = parent is not None and (parent.in_article or parent.tag in ("article", "main"))
        if parent:
            parent.content.append(self)

    def is_other(self) -> bool:
        """Whether markup says that this is not part of an article."""
        if self.tag in ("html", "body", "main"):
            return False
        if self.tag == "article":
            return bool(COMMENT.search(self.names))
        named = OTHER_NAME.search(self.names)
        return self.tag in OTHER or self.tag == "header" and not self.in_article or bool(named) and not (self.in_article and "header" in named[0])

    def can_wrap(self) -> bool:
        """Whether an element that is marked as something else could still hold the article."""
        named = OTHER_NAME.search(self.names)
        return self.tag not in OTHER - {"form", "dialog"} | {"header", "article"} and not (named and BESIDE.search(named[0]))

    def kind(self) -> tuple[str, str]:
        """Tag and name that elements marked as the same thing have in common."""
        name = OTHER_NAME.search(self.names)
        return self.tag, name[0].rstrip("-_0123456789") if name else ""


def parse(page: str) -> Element:
    """The elements of ``page`` under one root. Tags that aren't closed end with what holds them."""
    root = at = Element("html")
    position, end, last = 0, len(page), page.rfind(">")
    opened: Counter[str] = Counter()

    def leave(up: Element) -> Element:
        """What holds ``up``, which ends with all that is open in it."""
        inner = at
        while inner is not up:
            opened[inner.tag] -= 1
            inner = inner.parent
        opened[up.tag] -= 1
        return up.parent or root

    while position < end:
        if position > last:
            at.content.append(html.unescape(page[position:]))
            break
        m = MARKUP.match(page, position)
        position = m.end()
        closing, tag, rest = m[1], m[2], m[3]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                at.content.append(html.unescape(m[0]))
            continue
        tag = tag.lower()
        if closing:
            if opened[tag] > 0:
                up = at
                while up.tag != tag:
                    up = up.parent
                at = leave(up)
            continue
        if tag == "html":
            continue
        among, within = ENDS.get(tag, ({"p"}, {"body"}) if tag not in INLINE and tag not in VOID | RAW else (set(), set()))
        if any(opened[x] > 0 for x in among):
            up = at
            while up and up.tag not in among and up.tag not in within and (among != {"p"} or up.tag in INLINE):
                up = up.parent
            if up and up.tag in among:
                at = leave(up)
        new = Element(tag, " ".join(x for found in NAMES.findall(rest) for x in found if x).lower(), at)
        if tag in RAW and not rest.endswith("/"):
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, position)
            position = close.end() if close else end
        elif tag not in VOID and not rest.endswith("/"):
            at = new
            opened[tag] += 1
    return root


def _in_order(root: Element) -> list[Element]:
    """``root`` and the elements in it, parents first."""
    found, left = [], [root]
    while left:
        at = left.pop()
        found.append(at)
        left += [x for x in reversed(at.content) if isinstance(x, Element)]
    return found


def _wrappers(root: Element) -> set[Element]:
    """Elements around an article or the page's first heading of the highest rank, if they can wrap one."""
    beside, inner, heads = set(), [], []
    for x in _in_order(root):
        if x.parent in beside or x.is_other() and not x.can_wrap():
            beside.add(x)
        elif x.tag in ("article", "main"):
            inner.append(x)
        elif re.fullmatch("h[1-6]", x.tag):
            heads.append(x)
    found: set[Element] = set()
    for x in [*inner, *sorted(heads, key=lambda x: x.tag)[:1]]:
        while x.parent and x.parent not in found:
            x = x.parent
            found.add(x)
    return found


def _take_out_others(root: Element) -> None:
    """Take out what markup or names mark as something else, but for what wraps the article.

    If no text would be left, the kind of element with the most text stays; one that can wrap an
    article comes first.
    """
    _sum_up(_in_order(root))
    whole, stay, wrappers = root.chars - root.link_chars, set(), _wrappers(root)
    while True:
        others, held, left = set(), Counter(), [root]
        while left:
            for x in left.pop().content:
                if isinstance(x, str):
                    continue
                if x.is_other() and x not in wrappers and x.kind() not in stay:
                    others.add(x)
                    held[x.can_wrap(), x.kind()] += x.chars - x.link_chars
                else:
                    left.append(x)
        if not held.total() or held.total() < whole:
            break
        stay.add(max((k for k in held if held[k]), key=lambda k: (k[0], held[k]))[1])
    for above in {x.parent for x in others}:
        above.content = [x for x in above.content if x not in others]


def _sum_up(elements: list[Element]) -> None:
    """Characters and tags of each element, children before their parents."""
    for at in reversed(elements):
        own = sum(len("".join(x.split())) for x in at.content if isinstance(x, str))
        inner = [x for x in at.content if isinstance(x, Element)]
        at.chars = own + sum(x.chars for x in inner)
        at.tags = sum(1 + x.tags for x in inner)
        at.link_chars = at.chars if at.tag == "a" else sum(x.link_chars for x in inner)
        at.link_tags = at.tags if at.tag == "a" else sum((x.tag == "a") + x.link_tags for x in inner)


def _measure(elements: list[Element]) -> None:
    """Sums and density of each element."""
    _sum_up(elements)
    whole = elements[0]
    share = whole.link_chars / max(whole.chars, 1)
    for at in elements:
        chars, tags, links = at.chars, max(at.tags, 1), max(at.link_chars, 1)
        if chars:
            base = math.log(chars / max(chars - at.link_chars, 1) * at.link_chars + share * chars + math.e)
            adjusted = math.log(max(chars / links * tags / max(at.link_tags, 1), 1.0)) / math.log(max(base, 1.0) + 1)
            at.density = chars / tags * adjusted


def _blocks(element: Element) -> Iterator[str]:
    """Texts between the borders of blocks, white space made one space."""
    words: list[str] = []
    left: list = [element]
    while left:
        at = left.pop()
        if isinstance(at, str):
            words.append(at)
        elif at is None or at.tag not in INLINE:
            text = " ".join("".join(words).split())
            words = []
            if text:
                yield text
            if at is not None:
                left += [None, *reversed(at.content)]
        else:
            left += [*reversed(at.content or [" "] if at.tag == "br" else at.content)]


def _belongs(part: Element | str, above: Element, least: float) -> bool:
    """Whether ``part`` of ``above`` is main text: dense enough, a heading, or a paragraph of an article."""
    if isinstance(part, str):
        return len("".join(part.split())) >= max(least, 1)
    in_article = above.in_article or above.tag in ("article", "main")
    return part.chars > 0 and (part.density >= least or part.tag in HEADING or in_article and part.tag == "p")


def main_text(page: str | None) -> str:
    """The article of an HTML page, one line for each block; empty for null or without text."""
    root = parse(page or "")
    _take_out_others(root)
    elements = _in_order(root)
    _measure(elements)
    sums = [sum(x.density for x in at.content if isinstance(x, Element)) for at in elements]
    best = elements[max(range(len(elements)), key=lambda i: (sums[i], elements[i].tag in ("article", "main"), -i))]
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min(x.density for x in path)
    for at, above in zip(path, path[1:]):
        if at.tag == "body":
            break
        if at is best and at.tag in INLINE or any(x is not at and _belongs(x, above, least) for x in above.content):
            best = above
    return "\n".join(_blocks(best))


def extracted(page: str | Column) -> Column:
    """A column with the main text of the HTML in column ``page``."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(page)
