"""Strip HTML markup from a page while preserving its layout as lines.

Each text block becomes a line and each container boundary becomes a blank line, regardless of the line breaks in the
source. Elements marked up as boilerplate are removed along with their content, unless they turn out to wrap the whole
article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<opaque>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=opaque)\s*>|\Z)
      | <!\[CDATA\[.*?(?:\]\]>|\Z)
      | <[!?][^>]*>?
      | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)
_MAIN_ROLE_PATTERN = re.compile(r"""\srole\s*=\s*["']?main\b""", re.IGNORECASE)

# Tags grouped by their effect on layout: containers, text blocks and void elements.
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Boilerplate is detected by tag, by ARIA role, and by the first or last word of a class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar signup social sponsor sponsored subscribe toolbar".split()
)
_MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")

# Boilerplate kinds a wrapper can be misclassified as: a page-wide form, 'layout-right-sidebar', or a generated name
# like 'adKxq'.
_WRAPPER_KINDS = frozenset(
    "ad ads comments footer form menu nav navbar navigation share sidebar social toolbar".split()
)
_MIN_WRAPPED_CHARS = 160


class Line(NamedTuple):
    """A text block. ``own_chars`` excludes link text, and ``box`` is the id of the enclosing container or article."""

    text: str = ""
    own_chars: int = 0
    box: int = 0
    in_article: bool = False
    is_headline: bool = False


class Container(NamedTuple):
    """A container's tag name and the id of its parent container. The page root has id 0."""

    name: str = ""
    parent: int = 0


@dataclass
class _Element:
    name: str = ""
    attributes: str = ""
    box: int = 0
    stripped_as: str = ""
    in_article: bool = False
    has_blocks: bool = False
    position: int = 0
    chars_before: int = 0


def extract_text_lines(page: str) -> tuple[list[Line], dict[int, Container]]:
    """Return a page's lines and its containers keyed by id, with parents before children.

    Unclosed and unmatched tags are tolerated, and character references are decoded.

    If boilerplate removal leaves neither a headline nor an article, the elements that contained a headline and most of
    the page's text are treated as wrappers, and the page is parsed again.
    """
    layout = _parse_layout(page, set())
    wrapper_positions = {
        position
        for position, num_chars in layout.stripped_with_headline.items()
        if 2 * num_chars > layout.chars
    }
    if wrapper_positions and not any(
        line.is_headline or line.in_article for line in layout.lines
    ):
        layout = _parse_layout(page, wrapper_positions)
    return layout.lines, layout.boxes


def _parse_layout(page: str, wrapper_positions: set[int]) -> _Layout:
    layout, offset = _Layout(wrapper_positions), 0
    for match in _MARKUP_PATTERN.finditer(page):
        layout.add_text(page[offset : match.start()])
        offset = match.end()
        if match["closes"]:
            layout.close(match["name"].lower())
        elif match["name"]:
            layout.open(match["name"].lower(), match["attributes"], offset)
    layout.add_text(page[offset:])
    layout.end_page()
    return layout


class _Layout:
    """Parser state. ``chars`` counts all non-link text, including boilerplate. Elements are identified by page offset."""

    def __init__(self, wrapper_positions: set[int]):
        self.lines: list[Line] = []
        self.boxes = {0: Container()}
        self.chars = 0
        self.stripped_with_headline: dict[int, int] = {}
        self._wrappers = wrapper_positions
        self._last_headline = 0
        self._open = [_Element()]
        self._open_names: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._just_closed: list[_Element] = []
        self._provisional: _Element | None = None

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not self._open_names["a"]:
            self.chars += len(text.strip())
        is_title = (
            self._open_names["h1"]
            and element.in_article
            and element.stripped_as == "header"
        )
        if text and (not element.stripped_as or is_title):
            self._parts.append(_unescape(text))
            if self._open_names["a"] and not self._open_names["h1"]:
                self._link_chars += len(" ".join(self._parts[-1].split()))

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            non_link_chars = len(text) - self._link_chars
            self.lines.append(
                Line(
                    text,
                    non_link_chars,
                    element.box,
                    element.in_article,
                    self._open_names["h1"] > 0,
                )
            )
            self._just_closed, self._provisional = [], None
        self._parts, self._link_chars = [], 0

    def end_page(self) -> None:
        self.end_line()
        for element in self._open:
            self._note_if_wrapper(element)

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br" and self._open_names["p"]:
                self.close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1].name == tag:
            self.close(tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return

        parent = self._open[-1]
        parent.has_blocks |= tag in _BLOCK_TAGS
        if tag in _BLOCK_TAGS and self._provisional is parent:
            self._part_from_box_before(parent, position)
        element = _Element(
            tag,
            attributes,
            parent.box,
            "" if tag == "main" else parent.stripped_as,
            parent.in_article,
        )
        element.position, element.chars_before = position, self.chars
        if tag == "h1":
            self._last_headline = position
        if element.stripped_as in ("", "header") and (
            kind := _classify_boilerplate(tag, attributes)
        ):
            if kind not in _WRAPPER_KINDS or position not in self._wrappers:
                element.stripped_as = kind
        if tag in _CONTAINER_TAGS and not parent.in_article:
            element.box, element.in_article = position, tag == "article"
            self._open_box(element)
            self.boxes.setdefault(
                element.box,
                Container(
                    "main" if _MAIN_ROLE_PATTERN.search(attributes) else tag, parent.box
                ),
            )
        self._open.append(element)
        self._open_names[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        remaining = self._open_names[tag] - 1
        while 0 <= remaining < self._open_names[tag]:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            self._note_if_wrapper(element)
            if element.box != self._open[-1].box:
                self.lines.append(Line())
                self._just_closed.append(element)

    def _note_if_wrapper(self, element: _Element) -> None:
        if (
            element.stripped_as in _WRAPPER_KINDS
            and element.position < self._last_headline
        ):
            if (num_chars := self.chars - element.chars_before) >= _MIN_WRAPPED_CHARS:
                self.stripped_with_headline[element.position] = num_chars

    def _open_box(self, element: _Element) -> None:
        """Add a blank line, or merge with the previous container if its tag and attributes match (e.g. a div per paragraph)."""
        previous = self._just_closed.pop() if self._just_closed else _Element()
        matches_previous = (previous.name, previous.attributes) == (
            element.name,
            element.attributes,
        ) and not element.in_article
        is_anonymous = element.name != "section" and not element.attributes.strip()
        if matches_previous and not (is_anonymous and previous.has_blocks):
            self.lines.pop()
            element.box, self._provisional = previous.box, (
                element if is_anonymous else None
            )
        else:
            self.lines.append(Line())
            self._just_closed = []

    def _part_from_box_before(self, element: _Element, position: int) -> None:
        """Undo a provisional merge: an anonymous container with block children is not a paragraph, so restore its boundaries."""
        self.lines += [Line(), Line()]
        element.box, self._just_closed, self._provisional = position, [], None
        self.boxes[position] = Container(element.name, self._open[-2].box)


def _unescape(text: str) -> str:
    # Truncate numeric references: Python rejects integers with thousands of digits, and code points have at most seven.
    return (
        html.unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
        if "&" in text
        else text
    )


def _classify_boilerplate(tag: str, attributes: str) -> str:
    """Return the boilerplate kind indicated by an element's markup, or '' if it may be article content."""
    if tag in _BOILERPLATE_TAGS:
        return tag
    if not attributes or tag in ("html", "body", "main"):
        return ""
    attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in attrs or re.search(
        r"(?i)display\s*:\s*none|visibility\s*:\s*hidden", attrs.get("style", "")
    ):
        return "hidden"
    if attrs.get("role", "").lower() in _BOILERPLATE_ROLES:
        return "role"
    for (
        label
    ) in f"{attrs.get('class', '')} {attrs.get('id', '') if tag in _CONTAINER_TAGS else ''}".split():
        # Try both tokenizations, since a capital may start a new word ('shareButtons') or not ('sideBar').
        words, camel_words = (
            re.findall("[a-z]+", variant.lower())
            for variant in (label, _CAMEL_CASE_BOUNDARY.sub(" ", label))
        )
        if words and _MODIFIER_KEYWORDS.isdisjoint(camel_words):
            for word in (words[0], words[-1], camel_words[0], camel_words[-1]):
                if word in _BOILERPLATE_KEYWORDS:
                    return word
            if camel_words[-1] == "header" and tag in _CONTAINER_TAGS:
                return "header"
    return ""
