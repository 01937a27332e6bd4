"""Flatten lenient HTML into an element table, one row per element.

Parsing uses the standard library's ``html.parser``. The tree follows a simple stack
model: an end tag closes every element opened after its match (so unclosed tags
close at their parent's end), a stray end tag is ignored, void elements never hold
children, comments are dropped, and the content of script and style elements is
neither parsed into elements nor counted as text. Entities are decoded.

Each element gets its pre-order index ``idx`` and the index ``last`` of its last
descendant, so "e is inside c" is ``c.idx < e.idx <= c.last``: the selection logic
stays in Spark as joins and aggregates over this table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}
RAW_TEXT = {"script", "style"}

ELEMENT_SCHEMA = (
    "page_id bigint, idx int, last int, depth int, tag string, cls string, classes array<string>, text string"
)


class _Flattener(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes: list[dict] = []
        self.stack: list[dict] = []

    def _open(self, tag: str, attrs) -> dict:
        cls = None
        for k, v in attrs:
            if k == "class":
                cls = v or ""
        node = {"tag": tag, "cls": cls, "idx": len(self.nodes), "depth": len(self.stack), "parts": [], "last": None}
        self.nodes.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._open(tag, attrs)
        if tag in VOID:
            node["last"] = node["idx"]
        else:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = self._open(tag, attrs)
        node["last"] = node["idx"]

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] == tag:
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                return

    def _close(self, node):
        node["last"] = len(self.nodes) - 1

    def handle_data(self, data):
        if self.stack and self.stack[-1]["tag"] in RAW_TEXT:
            return
        for node in self.stack:
            if node["tag"] in RAW_TEXT:
                return
        for node in self.stack:
            node["parts"].append(data)

    def finish(self):
        self.close()
        while self.stack:
            self._close(self.stack.pop())
        return self.nodes


def flatten(page_id: int, html: str | None) -> list[tuple]:
    """Rows of the element table for one page."""
    if html is None:
        return []
    p = _Flattener()
    p.feed(html)
    rows = []
    for n in p.finish():
        cls = n["cls"]
        rows.append(
            (
                page_id, n["idx"], n["last"] if n["last"] is not None else n["idx"], n["depth"], n["tag"], cls,
                cls.split() if cls is not None else [], "".join(n["parts"]).strip(),
            )
        )
    return rows


def flatten_pages(pages: Iterable[tuple[int, str | None]], elements: int = 10_000, chars: int = 4_000_000) -> Iterator[list[tuple]]:
    """Rows of the element table for many pages, passed on once they are so many or hold so much text."""
    rows, held = [], 0
    for page_id, html in pages:
        made = flatten(page_id, html)
        rows.extend(made)
        held += sum(len(row[-1]) for row in made)
        if len(rows) >= elements or held >= chars:
            yield rows
            rows, held = [], 0
    if rows:
        yield rows
