"""The parse pass: stored HTML to a record of page facts.

This is the only place page markup is read.  A small lenient tree builder on
Python's standard ``html.parser`` (unclosed tags tolerated, end tags without
an open element ignored, script and style contents kept as raw text, entities
decoded) runs once per page inside ``mapInArrow`` and emits the facts that the
caller asks for:

* ``h1``          tight text of the first h1 (text nodes trimmed, joined with '')
* ``main_text``   spaced text (trimmed nodes joined by one space, script and
                  style dropped) of the first main, else the first article,
                  else the first div whose class attribute, lowercased,
                  contains 'content', else of the whole document, nothing dropped
* ``clean_text``  spaced text of the whole document without script and style
* ``page_text``   all text without script and style, joined as is
* ``headers``     h2/h3/h4/label elements: lowercased text and the tight text
                  of the next div, p or span starting after them
* ``tight_text``  tight text of the whole document
* ``blocks``      where each p, div and span lies in ``tight_text`` (1-based
                  start and length), in document order; an element that holds
                  just what an earlier one does is left out
* ``registry``    for each text node mentioning 'y-tunnus' (any case), the
                  tight text of the next sibling element of its parent
* ``links``       href of every a element that has one, in document order

Blocks are positions, not text, so a page's record grows with the page and not
with how deeply its elements are nested.  The rules that pick a value (which
label, which pattern) are Spark expressions over these facts in
``operators.pages``.  The module imports nothing from the package so that it
can be shipped to Python workers by value.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr basefont bgsound "
    "command frame image isindex keygen menuitem nextid spacer".split()
)
DROPPED = frozenset(["script", "style"])
HEADER_TAGS = frozenset(["h2", "h3", "h4", "label"])
BLOCK_TAGS = frozenset(["p", "div", "span"])

class _Element:
    __slots__ = ("tag", "attrs", "parent", "children", "first_text", "end_text")

    def __init__(self, tag: str, attrs: dict, parent: int) -> None:
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children: list[int] = []
        self.first_text = 0
        self.end_text = 0


class _TreeBuilder(HTMLParser):
    """Elements in start order, each with the range of text nodes it holds.

    Character data is buffered and becomes one text node at the next markup
    event, so 'a < b' (three data callbacks) is one node.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements: list[_Element] = []
        self.texts: list[str] = []
        self.text_parent: list[int] = []
        self.text_dropped: list[bool] = []
        self.stack: list[int] = []
        self.top_children: list[int] = []
        self._dropped_depth = 0
        self._pending: list[str] = []

    def _flush(self) -> None:
        if self._pending:
            self.texts.append("".join(self._pending))
            self.text_parent.append(self.stack[-1] if self.stack else -1)
            self.text_dropped.append(self._dropped_depth > 0)
            self._pending = []

    def _open(self, tag: str, attrs: list) -> int:
        self._flush()
        parent = self.stack[-1] if self.stack else -1
        idx = len(self.elements)
        el = _Element(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        el.first_text = el.end_text = len(self.texts)
        self.elements.append(el)
        (self.elements[parent].children if parent >= 0 else self.top_children).append(idx)
        return idx

    def handle_starttag(self, tag: str, attrs: list) -> None:
        idx = self._open(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(idx)
            if tag in DROPPED:
                self._dropped_depth += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self._open(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        for pos in range(len(self.stack) - 1, -1, -1):
            if self.elements[self.stack[pos]].tag == tag:
                while len(self.stack) > pos:
                    self._close(self.stack.pop())
                return

    def _close(self, idx: int) -> None:
        el = self.elements[idx]
        el.end_text = len(self.texts)
        if el.tag in DROPPED:
            self._dropped_depth -= 1

    def handle_data(self, data: str) -> None:
        self._pending.append(data)

    def handle_comment(self, data: str) -> None:
        self._flush()

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    def unknown_decl(self, data: str) -> None:
        self._flush()

    def close(self) -> None:
        super().close()
        self.finish()

    def finish(self) -> None:
        """Close every open element; safe to call after a parse error."""
        self._flush()
        while self.stack:
            self._close(self.stack.pop())

    # -- text of a range of nodes --------------------------------------------

    def tight(self, el: _Element) -> str:
        return "".join(t.strip() for t in self.texts[el.first_text:el.end_text])

    def spaced(self, lo: int, hi: int, drop: bool) -> str:
        parts = []
        for i in range(lo, hi):
            if drop and self.text_dropped[i]:
                continue
            s = self.texts[i].strip()
            if s:
                parts.append(s)
        return " ".join(parts)


def _first(page: _TreeBuilder, tag: str, in_class: str = "") -> _Element | None:
    return next((e for e in page.elements
                 if e.tag == tag and in_class in e.attrs.get("class", "").lower()), None)


def _h1(page: _TreeBuilder) -> str | None:
    h1 = _first(page, "h1")
    return page.tight(h1) if h1 is not None else None


def _main_text(page: _TreeBuilder) -> str:
    for found in [("main",), ("article",), ("div", "content")]:
        el = _first(page, *found)
        if el is not None:
            return page.spaced(el.first_text, el.end_text, True)
    return page.spaced(0, len(page.texts), False)


def _clean_text(page: _TreeBuilder) -> str:
    return page.spaced(0, len(page.texts), True)


def _page_text(page: _TreeBuilder) -> str:
    return "".join(t for t, dropped in zip(page.texts, page.text_dropped) if not dropped)


def _headers(page: _TreeBuilder) -> list[dict]:
    # One reverse pass finds the block after each header, so pages with many
    # headers stay linear.
    headers = []
    following = None
    for el in reversed(page.elements):
        if el.tag in HEADER_TAGS:
            headers.append({
                "tag": el.tag,
                "label": "".join(page.texts[el.first_text:el.end_text]).lower(),
                "next_text": page.tight(following) if following is not None else None})
        if el.tag in BLOCK_TAGS:
            following = el
    return headers[::-1]


def _tight_text(page: _TreeBuilder) -> str:
    return "".join(t.strip() for t in page.texts)


def _blocks(page: _TreeBuilder) -> list[dict]:
    ends = list(accumulate((len(t.strip()) for t in page.texts), initial=0))
    spans = dict.fromkeys((ends[e.first_text], ends[e.end_text])
                          for e in page.elements if e.tag in BLOCK_TAGS)
    return [{"start": lo + 1, "size": hi - lo} for lo, hi in spans if hi > lo]


def _registry(page: _TreeBuilder) -> list[str | None]:
    following = {}
    for family in [page.top_children, *(e.children for e in page.elements)]:
        following.update(zip(family, family[1:]))
    siblings = [following.get(parent) for text, parent in zip(page.texts, page.text_parent)
                if "y-tunnus" in text.lower()]
    return [page.tight(page.elements[i]) if i is not None else None for i in siblings]


def _links(page: _TreeBuilder) -> list[str]:
    return [e.attrs["href"] for e in page.elements if e.tag == "a" and "href" in e.attrs]


_TEXTS = pa.list_(pa.string())

# Each fact: how to read it from a parsed page, its Arrow type and its Spark type.
FACTS = {
    "h1": (_h1, pa.string(), "string"),
    "main_text": (_main_text, pa.string(), "string"),
    "clean_text": (_clean_text, pa.string(), "string"),
    "page_text": (_page_text, pa.string(), "string"),
    "headers": (
        _headers,
        pa.list_(pa.struct([("tag", pa.string()), ("label", pa.string()),
                            ("next_text", pa.string())])),
        "array<struct<tag: string, label: string, next_text: string>>"),
    "tight_text": (_tight_text, pa.string(), "string"),
    "blocks": (_blocks, pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32())])),
               "array<struct<start: int, size: int>>"),
    "registry": (_registry, _TEXTS, "array<string>"),
    "links": (_links, _TEXTS, "array<string>"),
}


def facts_type(names: list[str]) -> str:
    """The Spark type of a record of these facts."""
    return f"struct<{', '.join(f'{n}: {FACTS[n][2]}' for n in names)}>"


def page_facts_of(html: str | None, names: list[str]) -> dict | None:
    """The named facts of one page; None for NULL html."""
    if html is None:
        return None
    page = _TreeBuilder()
    try:
        page.feed(html)
        page.close()
    except Exception:
        # Lenient to the end: a page the tokenizer cannot finish keeps
        # everything read before the fault rather than failing the job.
        page.finish()
    return {name: FACTS[name][0](page) for name in names}


# Pages parsed per output batch: the facts of a slice are built and handed
# back before the next slice starts, so worker memory stays bounded however
# many pages an input batch carries.
SLICE_ROWS = 256


def parse_batches(batches: Iterator[pa.RecordBatch], html_col: str, keep: list[str],
                  names: list[str]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: key columns plus one struct of the named facts per row."""
    record = pa.struct([(name, FACTS[name][1]) for name in names])
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            htmls = part.column(part.schema.get_field_index(html_col)).to_pylist()
            facts = pa.array([page_facts_of(h, names) for h in htmls], type=record)
            cols = [part.column(part.schema.get_field_index(k)) for k in keep]
            yield pa.RecordBatch.from_arrays(cols + [facts], names=keep + ["facts"])
