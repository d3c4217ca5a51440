"""Parse HTML into a well-formed tree of block elements and text nodes, stored as nested lists.

An element is `[label, children]`, and a text node is `[TEXT, text, link character count]`. A label
is the tag plus names from attributes such as class and id, e.g. `div.post-body`. Inline markup is
flattened into the surrounding text, and missing end tags are inferred.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

TEXT = "#text"

_MAX_DEPTH = 100

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>|\Z)"
    r"|<[!?][^>]*>?"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME = re.compile(r"[a-z]+(?:[-_]+[a-z]+)*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#0*+([0-9]{1,8})[0-9]*")

# Inline tags do not end a text block. Break tags end the block without creating an element.
_INLINE_TAGS = frozenset(
    "a abbr acronym area b base bdi bdo big cite code data del dfn em font i img input ins kbd link"
    " mark meta nobr param picture q rp rt ruby s samp small source span strike strong sub sup time"
    " track tt u var wbr".split()
)
_BREAK_TAGS = frozenset("body col embed frame head hr html".split())

# Open tags that each start tag implicitly closes, in addition to `p`.
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "option": ("option",),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    **dict.fromkeys(("tbody", "tfoot"), ("td", "th", "tr", "thead", "tbody")),
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}


def _build_element_label(tag: str, attributes: str) -> str:
    """Build a label from a tag and its template attributes, dropping digits, which vary by page."""
    names = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            names.update(_NAME.findall(_CAMEL_CASE_BOUNDARY.sub("-", value).lower()))
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            names.add("hidden")
    return ".".join([tag, *sorted(names)])


class _TokenCollector:
    """Collects the tokens of one page."""

    def __init__(self) -> None:
        self.children: list[list] = []
        self._open = [("", self.children)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_line_break = False

    def text(self, fragment: str) -> None:
        if "&" in fragment:
            fragment = unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", fragment))
        self._pieces.append(fragment)
        self._linked += len(fragment.strip()) if self._in_link else 0
        self._after_line_break &= fragment.isspace()

    def tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif tag == "br":
            self._line_break()
        elif tag not in _INLINE_TAGS:
            self.end_block()
            if is_end:
                self._close(tag)
            elif tag not in _BREAK_TAGS and not attributes.endswith("/"):
                self._start(tag, attributes)

    def end_block(self) -> None:
        if block_text := " ".join("".join(self._pieces).split()):
            self._open[-1][1].append(
                [TEXT, block_text, min(self._linked, len(block_text))]
            )
        self._pieces, self._linked, self._after_line_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as the end of a block."""
        if self._after_line_break:
            self.end_block()
        self._pieces.append(" ")
        self._after_line_break = True

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._close(self._open[-1][0])
        children = self._open[-1][1]

        # Real layouts stay within _MAX_DEPTH. Flatten deeper elements into the nearest ancestor.
        if len(self._open) <= _MAX_DEPTH:
            children.append(
                [
                    _build_element_label(tag, attributes) if attributes else tag,
                    children := [],
                ]
            )
        self._open.append((tag, children))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        self._in_link = False
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._open_tags[closed_tag] -= 1


def tokenize(html: str) -> list:
    """Parse a page into a single root element, dropping scripts, styles, comments and the title."""
    collector, position = _TokenCollector(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            collector.text(html[position : markup.start()])
        position = markup.end()
        if tag := markup["tag"]:
            collector.tag(tag.lower(), markup["rest"], bool(markup["end"]))
    collector.text(html[position:])
    collector.end_block()
    return ["html", collector.children]


def texts(element: list) -> Iterator[str]:
    """Yield all text blocks in an element, in document order."""
    for child in element[1]:
        if child[0] == TEXT:
            yield child[1]
        else:
            yield from texts(child)
