"""Parse HTML into a DOM tree, with browser-style recovery from unclosed and unmatched tags."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser


def tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, following the HTML standard.
HEADING_TAGS = tags("h1 h2 h3 h4 h5 h6")
BLOCKS = HEADING_TAGS | tags(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul"""
)
_VOID_TAGS = tags(
    "area base br col embed hr img input link meta param source track wbr"
)
_CELL_TAGS = tags("td th caption")
_FORMATTING_TAGS = tags("b big code em font i s small span strike strong tt u")

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": (tags("a"), _CELL_TAGS),
    "li": (tags("li"), tags("ul ol menu")),
    "dd": (tags("dd dt"), tags("dl")),
    "dt": (tags("dd dt"), tags("dl")),
    "td": (_CELL_TAGS, tags("table")),
    "th": (_CELL_TAGS, tags("table")),
    "tr": (tags("tr"), tags("table")),
}

_MARKUP_START_PATTERN = re.compile("<[a-zA-Z/!?]")
# Numeric character references too long to be a code point, which Python may refuse to convert.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = field(default=None, repr=False)
    children: "list[Element | str]" = field(default_factory=list, repr=False)

    def attribute(self, name: str) -> str:
        return self.attributes.get(name) or ""

    def own_chars(self) -> int:
        """Return the total stripped length of this element's direct text nodes."""
        return sum(len(child.strip()) for child in self.children if type(child) is str)

    def elements(self) -> "list[Element]":
        """Return the child elements, excluding text nodes."""
        return [child for child in self.children if type(child) is Element]

    def subtree(self) -> "list[Element]":
        """Return this element and its descendants in document order, with no recursion limit."""
        visited, stack = [], [self]
        while stack:
            visited.append(stack.pop())
            stack += reversed(visited[-1].elements())
        return visited

    def path(self) -> "Iterator[Element]":
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.body = Element("body", {})
        self._open = [self.body]
        # Index the open-element stack by tag, so that lookup cost is independent of nesting depth.
        self._depths: dict[str, list[int]] = defaultdict(list)

    def _innermost(self, tag_names: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tag_names if self._depths[tag]), default=0
        )

    def _end(self, tag_names: Iterable[str], boundary_tags: Iterable[str] = ()) -> None:
        if (depth := self._innermost(tag_names)) and depth > self._innermost(
            boundary_tags
        ):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCKS:
            self._end(["p"], _CELL_TAGS)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end(*_IMPLICIT_CLOSE_RULES[tag])
        element = Element(tag, dict(attrs), self._open[-1])
        self._open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS:
            self._end(HEADING_TAGS)
        elif tag == self._open[-1].tag or tag not in _FORMATTING_TAGS:
            self._end([tag])
        else:
            self._end([tag], BLOCKS)

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing without emitting a truncated trailing tag or comment as text."""
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            super().close()


def parse(html: str) -> Element:
    """Parse HTML into a body element, including head content and decoding character references."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    builder.close()
    return builder.body
