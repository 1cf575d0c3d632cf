"""Parse HTML into text lines and markup metadata with the standard library's event-based parser.

No DOM tree is built. Lines are split at block-level tags and `br`, regardless of line breaks in the
source, so minified and indented pages produce the same lines.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that group blocks and may therefore contain the main content.
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
# Semantic elements that are not part of the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (HEADING_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS).union(
    """address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend
       li ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
       textarea title video""".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "li": ("li",),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
       breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
       dialog disclaimer discussion disqus foot footer gdpr header login masthead menu modal nav
       navbar navigation newsletter notice pager pagination popup promo related replies reply search
       share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
       widget""".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_QUALIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
# These are not valid code points, and Python rejects integer strings with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ElementSignature(NamedTuple):
    """The tag and CSS classes shared by elements with the same role on a page."""

    tag: str = ""
    classes: str = ""


@dataclass(slots=True)
class Line:
    """A block's text with its link character count, tag count and element signature."""

    text: str
    link_chars: int
    tags: int
    kind: ElementSignature


@dataclass(slots=True)
class Element:
    """A block-level element spanning the lines from `start` to `end` (exclusive)."""

    kind: ElementSignature
    furniture_names: frozenset[str]
    start: int
    end: int = 0

    @property
    def tag(self) -> str:
        return self.kind.tag


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines = []
        self.elements = []
        self.open = []
        self.open_tags = Counter()
        self.parts = []
        self.link_chars = 0
        self.tags = 0
        self.in_link = False
        self.unseen_tag = None
        self.unseen_open = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen_tag in ("p", *_IMPLIED_END_TAGS) and tag == self.unseen_tag:
            self.unseen_tag = None
        if self.unseen_tag:
            self.unseen_open[tag] += 1
            return
        if tag in _BLOCK_TAGS:
            self.end_line()
        self.tags += 1
        if tag in _VOID_TAGS:
            return
        if tag in _IGNORED_TAGS or (
            attrs and tag not in ("html", "body") and _is_hidden(dict(attrs))
        ):
            self.unseen_tag, self.unseen_open = tag, Counter([tag])
        elif tag == "a":
            self.in_link = any(name == "href" for name, _ in attrs)
        elif tag in _BLOCK_TAGS:
            while self.open and self.open[-1].tag in (
                "p",
                *HEADING_TAGS,
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close_element()
            signature = ElementSignature(tag, dict(attrs).get("class") or "")
            self.open.append(
                Element(signature, _boilerplate_markers(tag, attrs), len(self.lines))
            )
            self.elements.append(self.open[-1])
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.unseen_tag:
            if self.unseen_open[tag]:
                self.unseen_open[tag] -= 1
                if not self.unseen_open[self.unseen_tag]:
                    self.unseen_tag = None
                return
            if not self.open_tags[tag]:
                return
            self.unseen_tag = None
        if tag == "a" or tag in _BLOCK_TAGS:
            self.in_link = False
        if tag in _BLOCK_TAGS:
            self.end_line()
            target_depth = self.open_tags[tag] - 1
            while self.open_tags[tag] > target_depth >= 0:
                self.close_element()

    def handle_data(self, data: str) -> None:
        if not self.unseen_tag:
            self.parts.append(data)
            self.link_chars += len(" ".join(data.split())) if self.in_link else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        # Browsers parse "<![" as a comment, but some versions of the base class raise an error.
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            signature = self.open[-1].kind if self.open else ElementSignature()
            self.lines.append(Line(text, self.link_chars, self.tags, signature))
            self.tags = 0
        self.parts, self.link_chars = [], 0

    def close_element(self) -> None:
        element = self.open.pop()
        element.end = len(self.lines)
        self.open_tags[element.tag] -= 1


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and non-empty block-level elements, in document order."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
    parser.close()
    parser.end_line()
    while parser.open:
        parser.close_element()
    return parser.lines, [
        element for element in parser.elements if element.end > element.start
    ]


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style") or ""))


def _boilerplate_markers(
    tag: str, attrs: list[tuple[str, str | None]]
) -> frozenset[str]:
    markers = BOILERPLATE_TAGS & {tag}
    if attrs and tag not in ("body", "html", "main"):
        attr_values = " ".join(
            value or "" for name, value in attrs if name in ("class", "id", "role")
        )
        words = _NAME_WORD.findall(_QUALIFIER.sub("", attr_values))
        markers |= _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    return markers
