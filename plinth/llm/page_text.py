"""Main text of web pages by scoring the containers of the element tree."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp noembed noframes iframe".split())
# Elements that begin and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that never hold the article's text.
SKIPPED = frozenset(
    "script style textarea title noscript template iframe noembed noframes head nav header footer aside form button select input "
    "menu dialog svg object canvas audio video".split()
)
# Words in a class, id or role that mark an element as not part of the article, unless it is a wrapper of the article.
SKIPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "consent cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices notification "
    "popup promo promotion related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Elements that stay whatever their class says: it describes the page's layout.
KEPT = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A marked element with more than this share of the text around it is a wrapper of the article.
_WRAPPER_SHARE = 0.75
# Start tags that end an open element of these names (left to right: new element, elements it ends).
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
    "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
}
_SCOPE = frozenset("ul ol dl table select html body div article section td th".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))|([^\s=/"']+)""")
_WORDS = re.compile(r"[^a-z0-9]+")
_COMMAS = re.compile("[,;،、，]")


class Element:
    """An element, its children in page order (elements and strings), and its points."""

    __slots__ = ("name", "parent", "block", "children", "skipped", "marked", "points", "chars", "link_chars", "items")

    def __init__(self, name: str, parent: Element | None, skipped: bool = False, marked: bool = False):
        self.name, self.parent, self.skipped, self.marked = name, parent, skipped, marked
        #: The nearest block element, itself included.
        self.block: Element = self if name in BLOCK or parent is None else parent.block
        self.children: list[Element | str] = []
        self.points, self.chars, self.link_chars, self.items = 0.0, 0, 0, 0


def _marks(name: str, attributes: str) -> tuple[bool, bool]:
    """Whether the attributes hide an element, and whether their words mark it as not part of the article."""
    hidden = marked = False
    if not attributes or name in KEPT:
        return hidden, marked
    # A heading is the header of its section.
    words = SKIPPED_WORDS - {"header"} if name in HEADINGS else SKIPPED_WORDS
    for m in _ATTRIBUTE.finditer(attributes):
        key, value = (m[1] or m[5] or "").lower(), (m[2] or m[3] or m[4] or "").lower()
        if key in ("class", "id", "role") and not words.isdisjoint(_WORDS.split(value)):
            marked = True
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and "display:none" in value.replace(" ", ""):
            hidden = True
    return hidden, marked


def parse(page: str) -> Element:
    """Build the element tree, repairing missing and surplus end tags."""
    root = at = Element("html", None)
    opened = Counter()
    position = 0
    while m := _TAG.search(page, position):
        if m.start() > position:
            at.children.append(page[position : m.start()])
        position = m.end()
        closing, name, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not name:
            continue
        name = name.lower()
        if closing:
            # An end tag of a name that was never opened needs no search.
            found = at if opened[name] else None
            while found is not None and found.name != name:
                # An inline end tag does not reach out of its block.
                found = None if name not in BLOCK and found.name in BLOCK else found.parent
            if found is not None and found.parent is not None:
                at = found.parent
                opened[name] -= 1
            continue
        if name in ("html", "body") and at.name in ("html", "body"):
            continue
        if name in BLOCK and at.block.name == "p":
            at = at.block.parent
            opened["p"] -= 1
        if name in ENDS:
            at = _end_open(at, ENDS[name], _SCOPE - {name})
        hidden, marked = _marks(name, attributes)
        element = Element(name, at, name in SKIPPED or hidden, marked)
        at.children.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}[^>]*>", re.I).search(page, position)
            position = end.end() if end else len(page)
        elif name not in VOID and not attributes.endswith("/"):
            at = element
            opened[name] += 1
    if position < len(page):
        at.children.append(page[position:])
    return root


def _end_open(at: Element, names: tuple[str, ...], stop: frozenset[str]) -> Element:
    """Step out of the nearest open element in ``names``, looking no further than ``stop``."""
    found = at
    while found.parent is not None:
        if found.name in names:
            outer = found.parent
            return _end_open(outer, names, stop) if outer.name in names else outer
        if found.name in stop:
            break
        found = found.parent
    return at


def _skip_marked(root: Element) -> None:
    """Skip marked elements except wrappers: those around the main element, every article, or most text of their surroundings.

    The surroundings are the nearest marked element around, or the page.
    Inner elements are judged first, so a thread of comments, each of them
    marked, has no weight of its own.
    """
    order: list[tuple[Element, Element]] = []
    work = [(root, root)]
    while work:
        element, around = work.pop()
        order.append((element, around))
        inner = element if element.marked else around
        work.extend((c, inner) for c in element.children if isinstance(c, Element) and not c.skipped)
    if not any(e.marked for e, _ in order):
        return
    n_articles = sum(e.name == "article" for e, _ in order)
    chars, articles, inside = Counter(), Counter(), defaultdict(list)
    holds_main = set()
    for element, around in reversed(order):
        region = element if element.marked else around
        if element.name != "a":
            chars[region] += sum(len(c.strip()) for c in element.children if isinstance(c, str))
        articles[region] += element.name == "article"
        if element.name == "main":
            holds_main.add(region)
        if not element.marked and element is not root:
            continue
        total = chars[element] + sum(chars[e] for e in inside[element])
        for e in inside[element]:
            articles[element] += articles[e]
            if e in holds_main:
                holds_main.add(element)
            e.skipped = not (e in holds_main or 0 < n_articles == articles[e] or chars[e] > _WRAPPER_SHARE * total)
            chars[element] += 0 if e.skipped else chars[e]
        if element is not root:
            inside[around].append(element)


def _blocks(root: Element) -> list[tuple[Element, str, int]]:
    """The page's text blocks in order: the element around each, its text, characters within links."""
    blocks: list[tuple[Element, str, int]] = []
    parts: list[str] = []
    linked = 0
    owner = root

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((owner, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    # Each entry is a string, an element to enter, or an element to leave.
    work: list[tuple[Element | str, int, bool]] = [(root, 0, True)]
    while work:
        item, links, entering = work.pop()
        if isinstance(item, str):
            parts.append(item)
            linked += len(item) if links else 0
            continue
        if not entering:
            end_block()
            owner = item.parent or root
            continue
        if item.skipped:
            if item.name in BLOCK:
                end_block()
            continue
        if item.name == "br":
            parts.append(" ")
            continue
        if item.name in BLOCK:
            end_block()
            owner = item
            work.append((item, links, False))
        inside = links + (item.name == "a")
        work.extend((child, inside, True) for child in reversed(item.children))
    end_block()
    # Text after a child block belongs to the nearest block around it.
    return [(o.block, text, links) for o, text, links in blocks]


#: Elements that take the points of the blocks in them.
CONTAINERS = frozenset("div article section main body html td".split())
#: A list of links with fewer characters an item than this is a menu, unless an article or main element holds it.
_MENU_ITEM_CHARS = 30


def _score(root: Element, blocks: list[tuple[Element, str, int]]) -> list[Element]:
    """Give every element its points, characters and list items, from the innermost out; returns all, outer ones first."""
    for owner, text, links in blocks:
        holder = owner if owner.name in CONTAINERS else owner.parent or owner
        holder.points += 1 + len(_COMMAS.findall(text)) + min(len(text) / 100, 3)
        owner.chars += len(text)
        owner.link_chars += links
    order, work = [], [root]
    while work:
        element = work.pop()
        order.append(element)
        work.extend(c for c in reversed(element.children) if isinstance(c, Element) and not c.skipped)
    for element in reversed(order):
        if (parent := element.parent) is not None:
            parent.points += element.points / 2
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.items += element.name == "li" and element.chars > 0
    return order


def _is_menu(element: Element) -> bool:
    """Whether a list holds little but links with short labels."""
    return element.items > 0 and element.link_chars > 0.8 * element.chars and element.chars < _MENU_ITEM_CHARS * element.items


def main_text(page: str) -> str:
    """The article of a page: its blocks in page order, joined by an empty line.

    Every block gives points for its length and its commas to the elements
    around it: all of them to the nearest container, half to the next, a
    quarter to the one after, and so on.  An element's points are discounted by the
    share of its text that lies in links.  The best container is kept with those
    siblings that score a fifth of it or are plain paragraphs, widened to the
    article or main element around it.  Lists of short links are left out as
    menus where no article or main element holds them.
    """
    root = parse(page)
    _skip_marked(root)
    blocks = _blocks(root)
    if not blocks:
        return ""
    order = _score(root, blocks)
    worth = lambda e: e.points * (1 - e.link_chars / max(e.chars, 1))
    best = max((e for e in order if e.points), key=worth)
    outer = best
    while outer is not None:
        if outer.name in ("article", "main"):
            best = outer
        outer = outer.parent
    keep = {best}
    stated = best.name in ("article", "main")
    if not stated and best.name not in ("body", "html") and best.parent is not None:
        for sibling in best.parent.children:
            if isinstance(sibling, Element) and sibling.chars:
                density = sibling.link_chars / sibling.chars
                plain = sibling.name in ("p", "h1", "h2", "h3", "blockquote", "pre") and density < 0.25
                if plain or worth(sibling) >= 0.2 * worth(best):
                    keep.add(sibling)
    # Outer elements come first, so one pass hands down what is kept.
    kept: set[Element] = set()
    for element in order:
        if (element in keep or element.parent in kept) and (stated or not _is_menu(element)):
            kept.add(element)
    return "\n\n".join(text for owner, text, _ in blocks if owner in kept)


def extract_main_text(page: Column) -> Column:
    """Main text of an HTML column; an empty string where there is none, NULL pages included."""

    @F.pandas_udf("string")
    def texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(lambda page: main_text(page) if page else "").astype(object)

    return texts(page)
