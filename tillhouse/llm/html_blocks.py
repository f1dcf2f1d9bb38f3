"""Lenient HTML parser that splits a page into text blocks, each linked to its enclosing block-level elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements. All other tags, including unknown ones, are treated as inline.
_BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Raw text elements, whose content is neither parsed as markup nor included in the page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. The root element represents the page and has no parent."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"


class TextBlock(NamedTuple):
    """A run of text with character references decoded and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


def parse_blocks(page: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's block-level elements and visible text blocks in document order. Runs in linear time."""
    parser, position = _BlockParser(), 0
    while match := _MARKUP_PATTERN.search(page, position):
        parser.add_text(page[position : match.start()])
        position = match.end()
        is_end_tag, tag, raw_attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            parser.open(tag, raw_attributes)
        elif not raw_attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, position)
            position = end_match.end() if end_match else len(page)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.elements, parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_unseen: bool


class _BlockParser:
    def __init__(self):
        self.elements = [Element("", {}, None)]
        self.blocks = []
        self._stack = [_OpenElement("", self.elements[0], False)]
        self._open_tags = Counter()
        self._texts, self._link_chars = [], 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_unseen:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text))
            self._texts.append(text)
            if self._open_tags["a"]:
                self._link_chars += len(text)

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    TextBlock(
                        self._stack[-1].element, text, min(self._link_chars, len(text))
                    )
                )
            self._texts, self._link_chars = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag in _NON_TEXT_TAGS and raw_attributes.endswith("/"))
        ):
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if tag == "a":
            self.close("a")
            if "href" not in attributes:
                return
        if tag in _BLOCK_TAGS:
            while (
                current_tag := self._stack[-1].element.tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(current_tag)
        _, element, is_hidden = self._stack[-1]
        is_hidden = is_hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS and not is_hidden:
            self.end_block()
            element = Element(tag, attributes, element)
            self.elements.append(element)
        self._stack.append(_OpenElement(tag, element, is_hidden))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. Unmatched end tags are ignored."""
        if tag in HEADING_TAGS and self._stack[-1].element.tag in HEADING_TAGS:
            tag = self._stack[-1].element.tag
        while self._open_tags[tag]:
            if self._stack[-1].element is not self._stack[-2].element:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
