"""Parse possibly malformed HTML into block-level elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple, Self

from xxhash import xxh3_64_intdigest

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout elements. Their sibling position is included in the node hash.
LAYOUT_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section table td tr".split()
)
_BLOCK_TAGS = (
    LAYOUT_TAGS
    | HEADINGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre summary th ul".split()
    )
)
# Void elements and elements that add no structure.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
# A block-level start tag implicitly closes any open paragraph or heading, and the preceding item, cell or row.
_ITEM_TAG_GROUPS = [{"li"}, {"dd", "dt"}, {"td", "th"}]
_AUTO_CLOSED_ITEMS = {tag: group for group in _ITEM_TAG_GROUPS for tag in group} | {
    "tr": {"td", "th", "tr"}
}
_AUTO_CLOSED_TAGS = {
    tag: HEADINGS | {"p"} | _AUTO_CLOSED_ITEMS.get(tag, set()) for tag in _BLOCK_TAGS
}
# Above this count, siblings with the same label are treated as list items and share one node hash.
_MAX_DISTINCT_SIBLINGS = 6

_MARKUP = re.compile(
    r"""<(?: (script|style|textarea|title) (?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | !--.*?(?:-->|\Z)
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. `names` holds the words in its id, class and role; `node` is a hash of its DOM path."""

    tag: str
    names: str
    parent: Self | None
    children: list[Self] = field(default_factory=list)
    node: int = 0

    @property
    def label(self) -> str:
        return f"{self.tag} {self.names}"


class Block(NamedTuple):
    """A run of text directly inside an element, with its link density (the fraction of text inside links)."""

    element: Element
    text: str
    link_share: float


class Page:
    """A parsed page with its `elements` (root first) and text `blocks`, both in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body", "", None)]
        self.blocks = []
        # Stack of open tags: (tag name, own or enclosing block element, whether the content is visible).
        self._open = [("body", self.elements[0], True)]
        self._open_count = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False
        parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        for text, closing, tag, attributes in zip(
            parts[0::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if tag and closing:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(parts[-1])
        self._end_block()
        self._name_nodes()

    def _add_text(self, text: str) -> None:
        if self._open[-1][2]:
            text = (
                unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._link_chars += len(text.strip()) if self._open_count.get("a") else 0
            self._after_break = self._after_break and text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _IGNORED_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            if tag in _BLOCK_TAGS and self._open[-1][2]:
                self._end_block()
            while (innermost_tag := self._open[-1][1].tag) in _AUTO_CLOSED_TAGS.get(
                tag, ()
            ):
                self._close(innermost_tag)
            _, element, is_visible = self._open[-1]
            names, is_hidden = (
                _read_attributes(attributes)
                if attributes and tag != "a"
                else ("", False)
            )
            if tag in _BLOCK_TAGS:
                element = Element(tag, names, element)
                element.parent.children.append(element)
                self.elements.append(element)
            self._open.append(
                (tag, element, is_visible and not is_hidden and tag not in _HIDDEN_TAGS)
            )
            self._open_count[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_count.get(tag):
            if self._open[-1][0] in _BLOCK_TAGS and self._open[-2][2]:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._open_count[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._open[-1][1], text, min(self._link_chars / len(text), 1))
                )
            self._pieces, self._link_chars, self._after_break = [], 0, False

    def _name_nodes(self) -> None:
        for parent in self.elements:
            children_by_label = {}
            for child in parent.children:
                children_by_label.setdefault(child.label, []).append(child)
            for label, siblings in children_by_label.items():
                use_position = (
                    siblings[0].tag in LAYOUT_TAGS
                    and len(siblings) <= _MAX_DISTINCT_SIBLINGS
                )
                for position, child in enumerate(siblings):
                    child.node = hash_text(
                        f"{parent.node} {label} {(position, len(siblings)) if use_position else ''}"
                    )


def hash_text(text: str) -> int:
    """Hash text to a value that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(text) >> 1


def _read_attributes(attributes: str) -> tuple[str, bool]:
    """Return the id, class and role words and a hidden flag. Digits are dropped because they often vary by page."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _NAME_PART.findall(
        " ".join(values.get(name, "") for name in ("id", "class", "role"))
    )
    return " ".join(names).lower(), "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", "").lower())
    )
