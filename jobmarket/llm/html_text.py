"""Main text of web pages by tag-path ratios.

A page is a sequence of text blocks, each with the path of tags and classes from the
root to it.  Blocks of an article share few paths, hold long text and much
punctuation; menus, adverts and notices do not.  So length and punctuation are summed
per path, the resulting ratios are smoothed along the page and fused, and paths
above a threshold are content (Wu et al., "Extracting Web News Using Tag Path
Patterns").

The article is then the ``article`` or ``main`` element with the most content, or
without one the smallest element that holds nearly all of it.  Tags and roles that
say that an element is something else (navigation, forms) leave it out; a class or id
that says so only lowers its ratio, unless it marks readers' comments.

Every step takes time in proportion to the page, however deep or broken its markup.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote means something only behind an equals sign.  Nothing is tried twice.
_TAG = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_LABEL = re.compile(
    r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?、。，…]")

# Elements whose content is not parsed as markup.
_RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "xmp"}
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr ruby rb rt rp nobr".split())
# Elements that never contain text; each parts words but not blocks.
_VOID = set("br img input link meta area base col embed param source track".split())
_NO_TEXT = set(
    "head script style textarea title iframe noscript xmp template svg math object canvas audio "
    "video select button".split())
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
_ASIDE_ROLES = set(
    "navigation banner contentinfo complementary search dialog alert alertdialog form menu "
    "menubar toolbar".split())
# Words in a class or id for something beside the article, and for readers' comments.
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav "
    "navbar navigation menu breadcrumb breadcrumbs sidebar header footer masthead cookie cookies "
    "consent gdpr notice notices newsletter subscribe signup share sharing social related "
    "recommended popup modal overlay login search pagination pager toolbar".split())
_DISCUSSION_NAMES = set("comment comments disqus respond reply replies feedback discussion".split())
# Words that change nothing about such a name; 'related-work' or 'no-sidebar' is none.
_PLAIN_NAMES = set(
    "area bar block box buttons container content inner item items links list main page panel post "
    "posts section site thread top user reader readers wrap wrapper".split())
_MARKED = ("article", "main")
_TEXT_TAGS = set("h1 h2 h3 h4 h5 h6 p li blockquote pre dd dt tr figcaption caption".split())
# An opening tag closes these if they are open in the same list, table or section.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body"}

# Weights of a block and its neighbours when ratios are smoothed.
_SMOOTHING = (1, 2, 1)
# Content paths reach this share of the mean smoothed ratio per character.
_THRESHOLD = 0.2
# What the ratio of an element is worth whose name says that it is beside the article.
_NAMED_WEIGHT = 0.1
# A marked article holds at least this share of all content, and others this one.
_MARKED_SHARE = 0.25
_ARTICLE_SHARE = 0.9
# An element around the article belongs to it if it adds at most this much text.
_WIDEN = 1.25


@dataclass
class Element:
    """An element that can hold blocks; ``parent`` and ``path`` are numbers.

    ``aside`` and ``named`` also hold for everything inside.
    """

    tag: str
    parent: int
    path: int
    aside: bool = False
    named: str = ""
    # Depth of the closest list item or row that the next one closes.
    item: int = -1


@dataclass
class Block:
    element: int
    text: str
    # Characters that stand in links.
    linked: int


@dataclass
class Page:
    """Elements and blocks in page order; element 0 is the page itself."""

    elements: list[Element] = field(default_factory=lambda: [Element("", 0, 0)])
    blocks: list[Block] = field(default_factory=list)


def _named(value: str) -> str:
    """'aside' or 'discussion' if one of the names in ``value`` says so, else ''."""
    found = ""
    for name in value.split():
        words = {w.lower() for w in _NAME_PART.findall(name)}
        if words & _DISCUSSION_NAMES and words <= _DISCUSSION_NAMES | _PLAIN_NAMES:
            return "discussion"
        if words & _ASIDE_NAMES and words <= _ASIDE_NAMES | _PLAIN_NAMES:
            found = "aside"
    return found


def _describe(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, str]:
    """Label for the tag path, whether the element is no part of an article, and
    what its name says."""
    names = {}
    for found in _LABEL.finditer(attributes):
        names[found[1].lower()] = found[2] or found[3] or found[4] or ""
    label = f"{tag}.{names.get('class', '')}"
    if tag in _NO_TEXT or tag in _ASIDE_TAGS or tag == "header" and not in_article:
        return label, True, ""
    if tag in _MARKED or tag in ("html", "body"):
        return label, False, ""
    aside = names.get("role", "").lower() in _ASIDE_ROLES or bool(_HIDDEN.search(attributes))
    return label, aside, _named(f"{names.get('class', '')} {names.get('id', '')}")


def _tags(html: str) -> Iterator[tuple[str, str, str, str]]:
    """(text before, '/' or '', tag name, attributes), comments and raw text left out.

    The last item has no name.  A tag that never ends hides the rest of the page, as
    in a browser.
    """
    at, text = 0, []
    while (start := html.find("<", at)) >= 0:
        text.append(html[at:start])
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            continue
        following = html[start + 1:start + 3]
        if following[:1] in ("!", "?") or following[:1] == "/" and not following[1:].isalpha():
            end = html.find(">", start)
            at = end + 1 if end >= 0 else len(html)
            continue
        if not (following[:1].isascii() and following[:1].isalpha() or following[:1] == "/"):
            text.append("<")
            at = start + 1
            continue
        found = _TAG.match(html, start)
        if not found:
            at = len(html)
            break
        name, at = found[2].lower(), found.end()
        yield "".join(text), found[1], name, found[3]
        text = []
        if name in _RAW and not found[1]:
            closing = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            at = closing.end() if closing else len(html)
    yield "".join(text) + html[at:], "", "", ""


def read_page(html: str) -> Page:
    """Text blocks of a page and the elements around them."""
    page = Page()
    elements, paths = page.elements, {}
    stack, open_ = [0], Counter()
    text: list[str] = []
    linked = in_link = 0
    # An inline element that is set apart from the text, and how often it is open.
    skipped, depth = "", 0

    def end_block() -> None:
        nonlocal linked, in_link
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            page.blocks.append(Block(stack[-1], joined, linked))
        text.clear()
        linked = in_link = 0

    def close(to: int) -> None:
        for number in stack[to:]:
            open_[elements[number].tag] -= 1
        del stack[to:]

    for piece, closing, tag, attributes in _tags(html):
        if not depth and not elements[stack[-1]].aside:
            text.append(piece)
            linked += len(piece) if in_link else 0
        if tag in _VOID or tag in ("td", "th"):
            text.append(" ")
        elif tag in _INLINE:
            if tag == "a":
                in_link = not closing
            if depth:
                depth += (-1 if closing else 1) if tag == skipped else 0
            elif not closing:
                _, aside, named = _describe(tag, attributes, True)
                if aside or named:
                    skipped, depth = tag, 1
        elif tag:
            end_block()
            depth = 0
            if closing:
                if open_[tag]:
                    to = len(stack) - 1
                    while elements[stack[to]].tag != tag:
                        to -= 1
                    close(to)
                continue
            if tag in _RAW or tag == "hr":
                continue
            if tag == "body" and open_["head"]:
                close(1)
            if elements[stack[-1]].tag == "p":
                close(len(stack) - 1)
            item = elements[stack[-1]].item
            if item >= 0 and elements[stack[item]].tag in _CLOSES.get(tag, ()):
                close(item)
            parent = elements[stack[-1]]
            label, aside, named = _describe(tag, attributes, bool(open_["article"] or open_["main"]))
            path = paths.setdefault((parent.path, label), len(paths) + 1)
            inherited = "" if tag in _MARKED and parent.named == "aside" else parent.named
            item = len(stack) if tag in _CLOSES else -1 if tag in _SCOPES else parent.item
            stack.append(len(elements))
            open_[tag] += 1
            elements.append(Element(tag, stack[-2], path, aside or parent.aside,
                                    inherited or named, item))
    end_block()
    return page


def _smooth(values: list[float]) -> list[float]:
    n = len(values)
    out = []
    for i in range(n):
        near = [(w, values[i + d]) for d, w in zip((-1, 0, 1), _SMOOTHING) if 0 <= i + d < n]
        out.append(sum(w * v for w, v in near) / sum(w for w, _ in near))
    return out


def content_paths(page: Page) -> set[int]:
    """Tag paths whose fused text and punctuation ratios are above the threshold."""
    paths = [page.elements[b.element].path for b in page.blocks]
    size, marks, count = defaultdict(int), defaultdict(int), Counter(paths)
    for path, block in zip(paths, page.blocks):
        size[path] += len(block.text) - min(block.linked, len(block.text))
        marks[path] += len(_PUNCTUATION.findall(block.text))
    lengths = _smooth([size[p] / count[p] for p in paths])
    points = _smooth([marks[p] / count[p] for p in paths])
    fused = [length * (1 + point) * (_NAMED_WEIGHT if page.elements[b.element].named else 1)
             for length, point, b in zip(lengths, points, page.blocks)]
    total = sum(len(b.text) for b in page.blocks)
    mean = sum(f * len(b.text) for f, b in zip(fused, page.blocks)) / max(total, 1)
    best: dict[int, float] = defaultdict(float)
    for path, value in zip(paths, fused):
        best[path] += value / count[path]
    return {path for path, value in best.items() if value >= _THRESHOLD * mean}


def find_article(page: Page, content: list[bool]) -> int:
    """Number of the element that is the article; 0 stands for the whole page.

    Text that is named as something else has no say in it.
    """
    elements = page.elements
    held, whole = [0] * len(elements), [0] * len(elements)
    for block, is_content in zip(page.blocks, content):
        if not elements[block.element].named:
            held[block.element] += len(block.text) * is_content
            whole[block.element] += len(block.text)
    # Elements are numbered in page order, so children come before their parents here.
    for number in range(len(elements) - 1, 0, -1):
        held[elements[number].parent] += held[number]
        whole[elements[number].parent] += whole[number]
    for tag in _MARKED:
        marked = [n for n, e in enumerate(elements) if e.tag == tag and not e.named and not e.aside]
        # An article around another one holds as much, and comes first.
        best = max(marked, key=lambda n: whole[n], default=0)
        if best and held[best] >= _MARKED_SHARE * held[0]:
            return best
    number = max((n for n, e in enumerate(elements) if e.tag not in _TEXT_TAGS
                  and held[n] >= _ARTICLE_SHARE * held[0]), default=0)
    widest = _WIDEN * whole[number]
    while (around := elements[number].parent) and elements[around].tag not in ("html", "body") and (
            whole[around] <= widest):
        number = around
    return number


def main_text(html: str | None) -> str:
    """Blocks of the page's article, one per line; empty if there are none.

    All of a marked article belongs to it but what is named as something else and has
    no content path.  In other elements a block must have one, or be a heading,
    paragraph or list item that is more than a link.
    """
    page = read_page(html or "")
    without_comments = [b for b in page.blocks if page.elements[b.element].named != "discussion"]
    if without_comments:
        page.blocks = without_comments
    chosen = content_paths(page)
    content = [page.elements[b.element].path in chosen for b in page.blocks]
    article = find_article(page, content)
    inside = [article == 0] * len(page.elements)
    inside[article] = True
    for number in range(article + 1, len(page.elements)):
        inside[number] = inside[page.elements[number].parent]
    marked = page.elements[article].tag in _MARKED
    kept = []
    for block, is_content in zip(page.blocks, content):
        element = page.elements[block.element]
        belongs = not element.named and (
            marked or element.tag in _TEXT_TAGS and 2 * block.linked <= len(block.text))
        if inside[block.element] and (is_content or belongs):
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(html: Column) -> Column:
    """Main text of an html column.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a newline in page order.  NULL, empty and
    text-free pages give an empty string.
    """

    @F.arrow_udf("string")
    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([main_text(page.as_py()) for page in column], pa.string())

    return extract.asNondeterministic()(html)
