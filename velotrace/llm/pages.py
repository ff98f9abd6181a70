"""Text of web pages as a reader sees it: blocks apart, lists marked, table columns aligned."""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from velotrace.shipping import ship_with_tasks

ship_with_tasks(__name__)

# A quote only counts behind an equals sign, and an open one runs to the end.  Possessive quantifiers never
# go back, so the time is linear in the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"?+|'[^']*+'?+)?+)*+)>?", re.S
)
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
SPACES = re.compile(r"[ \t\n\r\f]+")
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)

# Elements without content, elements whose raw text is never shown, and other unseen ones.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe noembed noframes template xmp".split())
UNSEEN = frozenset("head script style template noscript iframe noembed noframes title datalist object canvas audio video desc defs metadata symbol".split())
# Blocks that stand apart by an empty line, and blocks that only begin a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr fieldset".split())
BLOCKS = SPACED | frozenset(
    "html body div section article header footer nav aside main address li dt dd tr thead tbody tfoot caption form details summary figcaption legend center option".split()
)
# A start tag closes the open element that it cannot stand in, up to the nearest boundary.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
CLOSES_P = BLOCKS - {"html", "body", "tr", "thead", "tbody", "tfoot", "caption", "option"}
LIMITS = {"table", "td", "th", "caption", "html"}  # an end tag never closes what lies outside these
HEAD_ONLY = frozenset("head title meta link base style script noscript template html".split())


class Node:
    """An element with its children; text is a plain string among them.

    A ``hidden`` element isn't displayed with all that is in it.  ``seen`` is inherited, but an element may
    show itself again inside an invisible one.
    """

    __slots__ = ("tag", "hidden", "seen", "children", "start", "lines")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.children, self.start, self.seen, self.lines = tag, [], 1, None, []
        self.hidden = tag in UNSEEN
        if attributes.strip(" /"):
            found = {k.lower(): html.unescape(v.strip("\"'")) for k, v in ATTRIBUTE.findall(attributes)}
            style = found.get("style", "")
            self.hidden |= "hidden" in found or bool(NOT_DISPLAYED.search(style))
            if visibility := VISIBILITY.findall(style):
                self.seen = visibility[-1].lower() not in ("hidden", "collapse")
            self.hidden |= tag == "input" or (tag == "dialog" and "open" not in found)
            if tag == "ol" and found.get("start", "").lstrip("-").isdigit():
                self.start = int(found["start"])


class Stack:
    """The open elements, with the places of each tag, so that closing never walks through deep pages."""

    def __init__(self, root: Node):
        self.nodes, self.places = [root], {}

    def push(self, node: Node) -> None:
        self.places.setdefault(node.tag, []).append(len(self.nodes))
        self.nodes.append(node)

    def last(self, tags: set | frozenset) -> int:
        """Where the innermost open element with one of these tags is; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def cut(self, at: int) -> None:
        while len(self.nodes) > at:
            self.places[self.nodes.pop().tag].pop()

    def close(self, tags: set, limits: set) -> None:
        """End all elements with these tags that are inside the innermost one of ``limits``."""
        limit = self.last(limits)
        inside = [places[bisect_right(places, limit)] for t in tags if (places := self.places.get(t)) and places[-1] > limit]
        if inside:
            self.cut(min(inside))


def parse(page: str) -> Node:
    """The tree of a page, with the end tags that HTML lets authors leave out."""
    root = Node("html")
    stack, at = Stack(root), 0
    lower = None

    while match := TOKEN.search(page, at):
        if match.start() > at:
            stack.nodes[-1].children.append(page[at : match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag or tag == "html":
            continue
        if closing:
            begun = stack.last({tag})
            if begun and (begun >= stack.last(LIMITS) or tag in ("table", "tr", "tbody", "thead", "tfoot")):
                stack.cut(begun)
            continue
        if tag not in HEAD_ONLY and any(n.tag == "head" for n in stack.nodes[:3]):
            stack.close({"head"}, set())
        if tag in IMPLIED_END:
            stack.close(*IMPLIED_END[tag])
        if tag in CLOSES_P:
            stack.close({"p"}, LIMITS)
        node = Node(tag, attributes)
        stack.nodes[-1].children.append(node)
        if tag in RAW:
            lower = lower or page.lower()
            end = lower.find(f"</{tag}", at)
            end = len(page) if end < 0 or len(lower) != len(page) and not page[end:].lower().startswith(f"</{tag}") else end
            if tag == "textarea":
                node.children.append(page[at:end])
            at = page.find(">", end) + 1 or len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            stack.push(node)
    stack.nodes[-1].children.append(page[at:])
    return root


class Lines:
    """Text laid out so far: finished lines, the open line and the space that is due."""

    def __init__(self):
        self.done: list[str] = []
        self.line, self.gap, self.mark = "", 0, ""

    def text(self, text: str, keep: bool) -> None:
        if keep:
            first, *rest = text.split("\n")
            self._add(first)
            for line in rest:
                self.end_line(force=True)
                self._add(line)
            return
        text = SPACES.sub(" ", text)
        if not self.line or self.line.endswith(" "):
            text = text.lstrip(" ")
        self._add(text)

    def _add(self, text: str) -> None:
        if text:
            if not self.line:
                if self.gap and self.done:
                    self.done.append("")
                self.gap, text, self.mark = 0, self.mark + text, ""
            self.line += text

    def end_line(self, force: bool = False) -> None:
        if self.line.strip() or force:
            self.done.append(self.line.rstrip())
        self.line = ""

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.gap |= spaced

    def result(self) -> str:
        self.end_line()
        return "\n".join(self.done).strip("\n")


def _table(node: Node) -> list[str]:
    """The rows of a table, its cells padded to the width of their column."""
    rows, rest = [], [(node, c) for c in reversed(node.children)]
    while rest:
        parent, child = rest.pop()
        if isinstance(child, str):
            if parent.seen and child.strip():
                rows.append([SPACES.sub(" ", html.unescape(child)).strip()])
        elif child.hidden:
            continue
        elif child.tag == "tr":
            cells = [c for c in child.children if (child.seen and c.strip() if isinstance(c, str) else not c.hidden)]
            rows.append([render(c).replace("\n", " ") for c in cells])
        elif child.tag in ("thead", "tbody", "tfoot"):
            rest += [(child, c) for c in reversed(child.children)]
        else:
            rows.append([render(child).replace("\n", " ")])
    widths = [max((len(r[i]) for r in rows if len(r) > max(i, 1)), default=0) for i in range(max(map(len, rows), default=0))]
    return ["  ".join(c.ljust(w) for c, w in zip(r, widths)).rstrip() if len(r) > 1 else "".join(r) for r in rows]


def render(root: Node | str) -> str:
    """All visible text below a node.  A stack instead of recursion lets pages nest at any depth."""
    out, work = Lines(), [(root, "", False)]
    while work:
        node, prefix, keep = work.pop()
        if callable(node):
            node()
        elif isinstance(node, str):
            out.text(html.unescape(node).replace("\xa0", " "), keep)
        elif node.hidden:
            continue
        elif node.tag == "br":
            out.end_line(force=True)
        elif node.tag == "table":
            out.block(True)
            for line in node.lines:
                out.text(line, True)
                out.end_line()
            out.block(True)
        else:
            keep = keep or node.tag in ("pre", "textarea")
            block = node.tag in BLOCKS
            nested = node.tag in ("ul", "ol") and bool(prefix)
            if block:
                out.block(node.tag in SPACED and not nested)
            if node.tag == "li":
                out.mark = prefix
            if block:
                work.append((lambda spaced=node.tag in SPACED and not nested: out.block(spaced), "", False))
            number = node.start
            inner = []
            for child in node.children:
                if isinstance(child, str) and not node.seen:
                    continue
                mark = prefix
                if node.tag in ("ul", "ol") and isinstance(child, Node) and child.tag == "li":
                    indent = " " * (len(prefix) - len(prefix.lstrip(" ")) + 2) if prefix else ""
                    mark = f"{indent}{number}. " if node.tag == "ol" else f"{indent}- "
                    number += 1
                inner.append((child, mark, keep))
            work += reversed(inner)
    return out.result()


def visible_text(page: str | None) -> str:
    if not page:
        return ""
    root = parse(page)
    root.seen, work, tables = True, [root], []
    while work:
        node = work.pop()
        if node.tag == "table":
            tables.append(node)
        for child in node.children:
            if isinstance(child, Node) and not child.hidden:
                child.seen = node.seen if child.seen is None else child.seen
                work.append(child)
    # Inner tables come after those around them, so going back each finds the tables in its cells laid out.
    for table in reversed(tables):
        table.lines = _table(table)
    return render(root)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, everything a reader of the page sees.

    Null and empty pages give an empty text.  All other columns are kept; an older ``text`` column
    is replaced.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = [visible_text(page.as_py()) for page in part.column(len(kept))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*kept, "text"])

    schema = pages.select(*kept).schema.add("text", "string")
    return pages.select(*kept, "html").mapInArrow(run, schema)
