"""Main text of web pages by composite text density.

A page becomes a tree of elements. The density of an element is its number of characters outside
links per tag, lowered the more of its text stands in links. Articles are elements whose children
are dense, so the element with the largest sum of child densities marks the main text, and the
lowest density on the way from there to the body is the threshold for what belongs to it.
Elements that by their name or role are never article text are left out from the start.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gelsift.sources.tables import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|(?=<)|\Z)", re.S
)
#: Elements whose content is raw text up to their end tag.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp", "noembed", "noframes"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_SKIPPED = _RAW | set("head nav footer aside button select dialog menu svg math object canvas audio video".split())
_BLOCKS = set(
    "address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
#: Start tags that close an open element of the same group, up to the nearest ``_SCOPE``.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPE = {"ul", "ol", "dl", "table", "select", "body", "html", "article", "section", "main", "div", "blockquote"}
_CLOSES_P = _BLOCKS - {"br", "caption", "legend", "option", "summary", "td", "th", "tr", "tbody", "thead", "tfoot", "body", "html"}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar"}
#: Class names and ids of sections with reader comments.
_COMMENTS = re.compile(
    r"(?:(?:user|reader|post|article)[-_]?)?(?:comments?|replies|respond|disqus)(?:[-_](?:list|area|section|thread|form))?", re.I
)
#: Words in class names and ids of menus, notices, adverts and sidebars, but also of other elements.
_LABELS = set(
    "ad ads adv advert adverts advertisement advertisements adsense banner sponsor sponsored promo promotion menu navbar nav "
    "navigation breadcrumb breadcrumbs sidebar comment comments respond disqus replies footer cookie cookies consent gdpr "
    "notice notification popup modal newsletter subscribe signup login related recommended share sharing social "
    "pagination pager widget masthead toolbar skip".split()
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)))?")
_SPACE = re.compile(r"[ \t\n\r\f\v]+")
#: A labelled element is no article text if more of it stands in links,
MAX_LINK_SHARE = 1 / 3
#: or if its density is a smaller part of the page's,
MIN_DENSITY_SHARE = 1 / 4
#: or if it has fewer characters, as notices and adverts do.
MIN_CHARS = 100


@dataclass(eq=False)
class Element:
    """An element with the text pieces and elements it holds, in order."""

    name: str
    parent: Element | None = None
    parts: list = field(default_factory=list)
    labelled: bool = False
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def _attributes(text: str) -> dict[str, str]:
    """Values by lower-case name; the first of a repeated name counts."""
    return {name.lower(): "".join(value) for name, *value in reversed(_ATTRIBUTE.findall(text))}


def _labelled(name: str, attributes: dict[str, str]) -> bool:
    """Whether a name or label hints at something other than article text."""
    if name in ("body", "html", "article", "main"):
        return False
    labels = re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{attributes.get('class', '')} {attributes.get('id', '')}")
    return name == "form" or not _LABELS.isdisjoint(re.split(r"[^a-z]+", labels.lower()))


def _unwanted(name: str, attributes: dict[str, str], inside: Element) -> bool:
    if name in _SKIPPED:
        return True
    if name == "header":  # the header of a page; that of an article holds its title
        while inside and inside.name not in ("article", "main"):
            inside = inside.parent
        return inside is None
    if not attributes or name in ("body", "html", "article", "main"):
        return False
    if "hidden" in attributes or attributes.get("aria-hidden", "").strip().lower() == "true":
        return True
    if re.search(r"(?:^|;)\s*display\s*:\s*none\b", attributes.get("style", ""), re.I):
        return True
    if not _ROLES.isdisjoint(attributes.get("role", "").lower().split()):
        return True
    return any(map(_COMMENTS.fullmatch, f"{attributes.get('class', '')} {attributes.get('id', '')}".split()))


def _after_raw(page: str, at: int, name: str) -> int:
    """Where the raw text of an element that starts before ``at`` has ended."""
    close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
    return close.end() if close else len(page)


class LaterTags:
    """The tags of a page from ``at`` on, by name: found in one pass, however often they are asked for."""

    def __init__(self, page: str, at: int):
        self.places: dict[str, list[int]] = {}
        self.open: dict[str, list[int]] = {}  # elements opened less those closed, up to each place
        while tag := _TOKEN.search(page, at):
            at, name = tag.end(), (tag[2] or "").lower()
            open_ = self.open.setdefault(name, [0])
            open_.append(open_[-1] + (-1 if tag[1] else 1))
            self.places.setdefault(name, []).append(tag.start())
            if name in _RAW and not tag[1]:
                at = _after_raw(page, at, name)
        self.least = {name: list(accumulate(reversed(n), min))[::-1] for name, n in self.open.items()}

    def close(self, name: str, at: int, depth: int) -> bool:
        """Whether ``depth`` open elements called ``name`` all have an end tag after ``at``."""
        if name not in self.places:
            return False
        before = bisect_left(self.places[name], at)
        return self.least[name][before] <= self.open[name][before] - depth


def parse(page: str) -> Element:
    """The page's tree without unwanted elements; missing and stray end tags are tolerated."""
    root = open_ = Element("html")
    skipped: list[str] = []  # open elements inside an unwanted one, which comes first
    closed: bool | None = None  # whether that one has an end tag, once it matters
    later: LaterTags | None = None
    at = 0
    while at < len(page):
        tag = _TOKEN.search(page, at)
        end = tag.start() if tag else len(page)
        if end > at and not skipped:
            open_.parts.append(html.unescape(page[at:end]))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if skipped:
                if name in skipped:
                    del skipped[len(skipped) - 1 - skipped[::-1].index(name) :]
                elif name in ("body", "html", "article", "main"):
                    skipped.clear()
                continue
            found = open_
            while found.parent and found.name != name:
                found = found.parent
            if found.parent:
                open_ = found.parent
            continue
        if name in _RAW:
            at = _after_raw(page, at, name)
            continue
        if skipped:
            if name in ("article", "main", "body") and closed is None:
                later = later or LaterTags(page, at)
                closed = later.close(skipped[0], at, skipped.count(skipped[0]))
            if name in ("article", "main", "body") and not closed:
                skipped.clear()  # an unclosed menu doesn't swallow the article
            else:
                if name not in _VOID:
                    skipped.append(name)
                continue
        if name in ("html", "body") and (name == "html" or open_ is not root):
            continue
        closes = _CLOSES.get(name, set()) | ({"p"} if name in _CLOSES_P else set())
        found = open_
        while closes and found.parent and found.name not in closes and found.name not in _SCOPE:
            found = found.parent
        if found.name in closes and found.parent:
            open_ = found.parent
        attributes = _attributes(tag[3])
        if _unwanted(name, attributes, open_):
            if name not in _VOID and not tag[3].endswith("/"):
                skipped, closed = [name], None
            continue
        element = Element(name, open_, labelled=_labelled(name, attributes))
        open_.parts.append(element)
        if name not in _VOID:
            open_ = element
    return root


def _in_order(root: Element) -> list[Element]:
    out, todo = [], [root]
    while todo:
        out.append(e := todo.pop())
        todo += [p for p in reversed(e.parts) if isinstance(p, Element)]
    return out


def _density(chars: int, tags: int, link_chars: int, link_tags: int, share: float) -> float:
    """Composite text density; ``share`` is the part of the page's text that stands in links."""
    if not chars:
        return 0.0
    plain = max(chars - link_chars, 1)
    base = math.log(chars * link_chars / plain + share * chars + math.e)
    links = (chars / max(link_chars, 1)) * (max(tags, 1) / max(link_tags, 1))
    return chars / max(tags, 1) * math.log(max(links, 1.0)) / math.log(base + 1)


def measure(root: Element) -> list[Element]:
    """Fill in counts and densities; returns all elements, parents before children."""
    elements = _in_order(root)
    for e in reversed(elements):
        e.chars = e.tags = e.link_chars = e.link_tags = 0
        for part in e.parts:
            if isinstance(part, Element):
                e.chars += part.chars
                e.tags += part.tags + 1
                e.link_chars += part.link_chars
                e.link_tags += part.link_tags + (part.name == "a")
            else:
                e.chars += len(_SPACE.sub("", part))
        if e.name == "a":
            e.link_chars = e.chars
    share = root.link_chars / max(root.chars, 1)
    for e in reversed(elements):
        e.density = _density(e.chars, e.tags, e.link_chars, e.link_tags, share)
        e.density_sum = sum(p.density for p in e.parts if isinstance(p, Element))
        e.density_sum = e.density_sum or e.density
    return elements


def select(root: Element) -> Element:
    """The tree with nothing but the main text."""
    elements = measure(root)
    best = max(elements, key=lambda e: (e.density_sum, e.name in ("article", "main")))
    while best.parent and best.name not in _BLOCKS:
        best = best.parent
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    # What stands beside the way to the body belongs to the text if it is as dense. So do headings
    # and other short parts of the innermost article around it, but not articles inside that one.
    threshold, share = min(e.density for e in path), root.link_chars / max(root.chars, 1)
    article = next((i for i, e in enumerate(path) if e.name == "article"), 0)

    def belongs(part: Element | str, inside: bool) -> bool:
        if isinstance(part, str):
            return inside or _density(len(_SPACE.sub("", part)), 0, 0, 0, share) >= threshold
        return (inside and part.name != "article") or part.density >= threshold

    for i, e in enumerate(path[1:], 1):
        e.parts = [p for p in e.parts if p is path[i - 1] or belongs(p, i <= article)]
    return root


def text_of(root: Element) -> str:
    """Text of an element: white space inside a block is one space, and so are block borders."""
    pieces: list[str] = []
    todo: list = [root]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            pieces.append(part)
            continue
        edge = [" "] if part.name in _BLOCKS else []
        todo += [*edge, *reversed(part.parts), *edge]
    return _SPACE.sub(" ", "".join(pieces)).strip(" ")


def drop_labelled(root: Element) -> None:
    """Remove forms and elements with a telling label if their text is thin or stands in links."""
    elements = _in_order(root)
    if not any(e.labelled for e in elements):
        return
    measure(root)
    for e in elements:
        thin = e.chars < MIN_CHARS or e.density < MIN_DENSITY_SHARE * root.density
        if e.labelled and (thin or e.link_chars > MAX_LINK_SHARE * e.chars):
            e.parent.parts.remove(e)


def main_text(page: str | None) -> str:
    """The article text of one page; empty if there is none."""
    root = parse(page or "")
    drop_labelled(root)
    return text_of(select(root))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (its code points).

    ``pages`` needs page_id, url and html; other columns are ignored. A null or empty html gives
    an empty text; rows are neither dropped nor merged.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(h) for h in b[2].to_pylist()]
            yield pa.record_batch(
                [b[0], b[1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(read_table(spark, root, "pages"))
