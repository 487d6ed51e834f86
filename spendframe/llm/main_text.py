"""Extract the main text of web pages by tag-path ratios.

Every block of text hangs on a path of tags from the page's root. Blocks of an article share a few
paths and are long and full of punctuation; menus, notices and adverts hang on others and are short.
For each path the text length and punctuation of all its blocks are averaged, the two are fused into
one score, and the score is smoothed with that of the best path around it, so that a heading or a list
counts with the article it stands in. Paths above a share of the page's best score are the content.
Links do not count outside a marked article.

"Around" is the element that holds the path's blocks and, where the page marks its article, all that is
marked; what is outside the mark is then not compared. Elements that say
what they are (nav, footer, aside, a "cookie-notice" class, ...) are left out before. A class or id can
also tell what an element has around it ("has-sidebar", "comments-open"), so it does not count on an
article, nor on what holds most of the page's, the main element's or the longest article's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Paths that score less than this share of the page's best path are left out.
THRESHOLD = 0.2

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>[^"'>]*+(?:"[^"]*+"[^"'>]*+|'[^']*+'[^"'>]*+)*+)>"""
    r"""|<(?P<end2>/?)(?P<name2>[a-zA-Z][^\s/>]*)(?P<rest2>[^>]*+)(?:>|\Z)""",
    re.DOTALL,
)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_LABEL_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HEADING = re.compile("h[1-6]")
_PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？、؟،।]")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style title textarea noscript iframe template xmp noframes".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr img picture".split()
)
_CLOSED_BY_BLOCK = frozenset(["p"])
_CLOSED_BY_SAME = {
    "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table", "tr"),
    "th": ("table", "tr"), "option": ("select",),
}
_ASIDE_TAGS = frozenset("nav footer aside form menu button select dialog svg object audio video canvas".split())
_ASIDE_LABELS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar"
    " navigation newsletter notice popup promo promotion related replies search share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_TAGS = frozenset(["article", "main"])


@dataclass(eq=False, slots=True)
class _Element:
    name: str
    parent: _Element | None
    path: int  #: number of its tag path
    aside: bool = False
    mark: _Element | None = None  #: the outermost article or main element that it is or stands in
    labelled: bool = False  #: its class, id or role has the words of an aside
    size: int = 0  #: characters of text in it that are not in an aside
    least: int = 0  #: size of the smallest whole around it
    holds: bool = False  #: a whole stands in it


@dataclass(eq=False, slots=True)
class _Block:
    element: _Element
    text: str
    linked: int = 0

    @property
    def path(self) -> int:
        return self.element.path

    @property
    def around(self) -> set[int]:
        """Paths of the elements it is smoothed with: the one above, and the mark, which holds all below it."""
        above, mark = self.element.parent or self.element, self.element.mark
        return {above.path, mark.path} if mark else {above.path}


@dataclass
class _Path:
    blocks: int = 0
    chars: int = 0
    marks: int = 0
    linked: int = 0

    @property
    def score(self) -> float:
        """Mean length of a block outside links, raised by its mean number of punctuation marks."""
        return (self.chars - self.linked) / self.blocks * (1 + self.marks / self.blocks)


def _element(parent: _Element, name: str, attributes: str, paths: dict[tuple[int, str], int]) -> _Element:
    labels = [a or b or c for a, b, c in _LABELS.findall(attributes)]
    words = {w.lower() for label in labels for w in _LABEL_WORDS.findall(label)}
    shown = name + "".join(f".{w}" for w in sorted(words))
    element = _Element(name, parent, paths.setdefault((parent.path, shown), len(paths) + 1), mark=parent.mark)
    if name in _ARTICLE_TAGS:
        element.mark = parent.mark or element
    elif name not in ("html", "body"):
        element.labelled = not words.isdisjoint(_ASIDE_LABELS)
    element.aside = parent.aside or name in _ASIDE_TAGS or name == "header" and not element.mark
    return element


def _settle_labels(elements: list[_Element], blocks: list[_Block]) -> None:
    """Make labelled elements asides, unless they hold most of a whole.

    Wholes are the page, its main elements and its longest article. `elements` come in page order, so one pass
    from the end adds up what is in each of them, and one from the start tells what each of them is in.
    """
    for b in blocks:
        if not b.element.aside:
            b.element.size += len(b.text)
    for e in reversed(elements[1:]):
        e.parent.size += e.size
    longest = max((e for e in elements if e.name == "article"), key=lambda e: e.size, default=None)
    wholes = {e for e in elements if e.size and (e.name == "main" or e is longest or not e.parent)}
    for e in reversed(elements[1:]):
        e.parent.holds |= e.holds or e in wholes
    for e in elements:
        e.least = e.size if e in wholes else e.parent.least if e.parent else 0
        beside = e.labelled and not e.holds and 2 * e.size <= e.least
        e.aside = e.aside or beside or bool(e.parent and e.parent.aside)


def text_blocks(page: str) -> list[_Block]:
    """The page's blocks of text in order, each with its tag path."""
    root = _Element("", None, 0)
    stack, elements, blocks = [root], [root], []
    paths: dict[tuple[int, str], int] = {}
    opened = Counter()  # how many elements of each name are open
    pieces: list[str] = []
    linked, link_depth, at, size = 0, 0, 0, len(page)

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            top = stack[-1]
            blocks.append(_Block(top, text, 0 if top.mark or _HEADING.fullmatch(top.name) else linked))
        pieces.clear()
        linked = 0

    def close(names: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """Close the innermost open element of these names, unless one of `within` is open inside it."""
        if any(opened[name] for name in names):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name in within:
                    break
                if stack[i].name in names:
                    opened.subtract(e.name for e in stack[i:])
                    del stack[i:]
                    break

    while at < size:
        found = _MARKUP.search(page, at)
        text = page[at : found.start() if found else size]
        if text:
            text = html.unescape(text)
            pieces.append(text)
            linked += len(text) if link_depth else 0
        if not found:
            break
        at = found.end()
        name = (found["name"] or found["name2"] or "").lower()
        if not name:
            continue
        end = found["end"] or found["end2"]
        if name == "a":
            link_depth = 0 if end else 1
        if name == "br":
            pieces.append(" ")
        if name in _INLINE or name == "br":
            continue
        if name in _RAW and not end:
            stop = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = stop.end() if stop else size
            continue
        close_block()
        link_depth = 0
        if end:
            close((name,))
            continue
        if stack[-1].name in _CLOSED_BY_BLOCK:
            opened[stack.pop().name] -= 1
        if name in _CLOSED_BY_SAME:
            close(("dt", "dd") if name in ("dt", "dd") else (name,), _CLOSED_BY_SAME[name])
        if name not in _VOID:
            stack.append(_element(stack[-1], name, found["rest"] or found["rest2"] or "", paths))
            elements.append(stack[-1])
            opened[name] += 1
    close_block()
    _settle_labels(elements, blocks)
    return blocks


def content_paths(blocks: list[_Block], threshold: float = THRESHOLD) -> set[int]:
    """Paths whose smoothed score reaches `threshold` of the best."""
    paths: dict[int, _Path] = {}
    around: dict[int, set[int]] = {}
    for b in blocks:
        around[b.path] = b.around
        total = paths.setdefault(b.path, _Path())
        total.blocks += 1
        total.chars += len(b.text)
        total.marks += len(_PUNCTUATION.findall(b.text))
        total.linked += min(b.linked, len(b.text))
    within: dict[int, float] = {}
    for p, total in paths.items():
        for element in around[p]:
            within[element] = max(within.get(element, 0.0), total.score)
    fused = {p: (total.score + max(within[e] for e in around[p])) / 2 for p, total in paths.items()}
    best = max(fused.values(), default=0.0)
    return {p for p, score in fused.items() if score * (1 - paths[p].linked / paths[p].chars) >= threshold * best}


def extract(page: str | None, threshold: float = THRESHOLD) -> str:
    """The main text of one page; empty for a null or empty page or one without content."""
    blocks = [b for b in text_blocks(page or "") if not b.element.aside]
    blocks = [b for b in blocks if b.element.mark] or blocks
    chosen = content_paths(blocks, threshold)
    return " ".join(b.text for b in blocks if b.path in chosen)


def extract_text(pages: DataFrame, page: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each row's page as `into` (replacing a column of that name).

    Null and empty pages give an empty text, and repeated rows each get theirs. A page is read whole however
    long it is, in memory that grows with its length, also where its tags are never closed.
    """

    @F.pandas_udf("string")
    def main_text(pages: pd.Series) -> pd.Series:
        return pages.map(extract, na_action=None)

    return pages.withColumn(into, main_text(F.col(page)))
