"""A lenient HTML parser that produces an element tree and a list of text blocks.

The parser never recurses or scans the stack of open elements, so it runs in linear time on any
page. The standard library parser makes no such guarantee and rejects some malformed declarations.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
TEXT_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure hgroup ol ul".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "article aside body center details dialog div fieldset footer form header hr legend main menu "
    "nav search section table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
_IGNORED_TAGS = frozenset(("html", "head", "body"))

# Start tag -> (tags it implicitly closes, scope boundary tags that prevent this if in between).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z)
      | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)
            (?P<rest>(?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>=]++ | = )*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
# Inside raw text elements, only the matching end tag is treated as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
_WHITESPACE = re.compile(r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")
# Python rejects integer strings with thousands of digits, and no valid code point is that large.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element. ``number`` is its index in document order.

    ``block`` is the nearest block-level ancestor, including the element itself, and ``container``
    is the nearest such block whose tag is not in ``TEXT_BLOCK_TAGS``.
    """

    __slots__ = (
        "tag",
        "attributes",
        "parent",
        "number",
        "block",
        "container",
        "in_link",
    )

    def __init__(
        self, tag: str, attributes: dict, parent: "Element | None", number: int
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.number = number
        self.block = self if tag in BLOCK_TAGS else parent.block
        self.container = (
            self
            if tag in BLOCK_TAGS and tag not in TEXT_BLOCK_TAGS
            else parent.container
        )
        self.in_link = (
            tag == "a" and "href" in attributes or bool(parent and parent.in_link)
        )


@dataclass(frozen=True)
class Page:
    """A page's elements in document order (root first) and text runs between block boundaries."""

    elements: list[Element]
    runs: list[list[tuple[Element, str]]]


def parse(html: str) -> Page:
    """Parse any string as HTML, decoding entities and tolerating missing or unmatched end tags."""
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        is_end, tag, attr_text = markup.groups("")
        pos, tag = markup.end(), tag.lower()
        if tag and not is_end:
            attr_pairs = _ATTRIBUTE.findall(attr_text)
            attributes = {
                name.lower(): value.strip("\"'") for name, value in attr_pairs
            }
            builder.start(tag, attributes)
        if is_end or _SELF_CLOSING.search(attr_text):
            builder.end(tag)
        elif tag in _RAW_TEXT_ENDS:
            pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
    builder.add_text(html[pos:])
    return Page(builder.elements, [run for run in builder.runs if run])


def collapse_whitespace(text: str) -> str:
    """Collapse consecutive ASCII whitespace to a single space and trim both ends."""
    return _WHITESPACE.sub(" ", text).strip(" ")


class _TreeBuilder:
    def __init__(self):
        self._current = Element("body", {}, None, 0)
        self._open = defaultdict(list)
        self.elements, self.runs = [self._current], [[]]

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _IGNORED_TAGS:
            return
        if tag in BLOCK_TAGS and self._current.block.tag == "p":
            self._close(self._current.block)
        if tag in PARAGRAPH_TAGS and self._current.block.tag in HEADING_TAGS:
            self._close(self._current.block)
        if tag == "a" and self._current.tag == "a":
            self._close(self._current)
        if tag in _IMPLIED_END_TAGS:
            open_idx, boundary_idx = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if open_idx > boundary_idx:
                self.end(self.elements[open_idx].tag)
        if tag in BLOCK_TAGS or tag == "br":
            self._break()
        if tag not in _VOID_TAGS:
            self._current = Element(tag, attributes, self._current, len(self.elements))
            self.elements.append(self._current)
            self._open[tag].append(self._current)

    def end(self, tag: str) -> None:
        if self._open[tag]:
            element = self._open[tag][-1]
            # A formatting element's end tag must not close a block opened inside it.
            if tag not in _FORMATTING_TAGS or element.block is self._current.block:
                self._close(element)
        elif tag in ("p", "br"):
            self._break()

    def add_text(self, text: str) -> None:
        if text:
            decoded = (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self.runs[-1].append((self._current, decoded))

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._open[tag][-1].number for tag in tags if self._open[tag]), default=0
        )

    def _close(self, element: Element) -> None:
        if self._current.block is not element.parent.block:
            self._break()
        while self._current is not element.parent:
            self._current = self._open[self._current.tag].pop().parent

    def _break(self) -> None:
        if self.runs[-1]:
            self.runs.append([])
