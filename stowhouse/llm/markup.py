"""Fault-tolerant HTML parser that builds a well-nested tree of block elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Elements nested deeper than this are flattened into siblings, as in browsers. No text is lost.
MAX_DEPTH = 64

# Labels for a regular text block and for a block that is mostly links.
TEXT, LINKS = "#text", "#links"
# Roles inferred from an element's markup: boilerplate, likely boilerplate, or likely content.
FURNITURE = "furniture"
SUSPECT = "suspect"
CONTENT = "content"

# HTML tag names, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section td".split()
)
_FLOW_TAGS = "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table th tr ul"
_BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | frozenset(_FLOW_TAGS.split())
_BREAK_TAGS = frozenset("body br hr".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Maps a start tag to the open tags it implicitly closes and the ancestor tags that limit the search scope.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# ARIA roles that mark boilerplate, and keywords in class names and ids that suggest boilerplate or content.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_KEYWORDS = frozenset("article body content entry main post story".split())
# Class names that describe a property or topic (e.g. has-sidebar) rather than the element's role.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")

_TOKEN_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))                       # a comment
      | <[!?][^>]*+>?                                   # a declaration
      | <(/?)([a-z][^\s/>]*+)                           # a tag,
        ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?  # whose quoted values may hold a >
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d{3,}")
# Used to truncate numeric references: int() rejects thousands of digits, and no valid code point has eight.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{8})0*(\d{1,8})\d*")


@dataclass(slots=True)
class Element:
    """A block element. ``label`` is (tag, name, role); ``children`` holds child elements and text block indices."""

    label: tuple[str, str, str]
    children: list["Element | int"] = field(default_factory=list)


class Page:
    """A parsed page with its ``root`` element, text ``blocks``, and per-block link text lengths (``link_chars``).

    Inline markup is flattened into the text of its block. Scripts, styles, comments, controls and hidden inline
    elements are dropped. Character references are decoded, and whitespace is collapsed to single spaces.
    """

    def __init__(self, html: str | None):
        self.root = Element(("div", "", ""))
        self.blocks = []
        self.link_chars = []
        self._open, self._depths = [self.root], {}
        self._pieces = []
        self._linked = 0
        self._link_depth = 0
        self._inline, self._muted = Counter(), None
        html, pos = (html or "").removeprefix("\ufeff"), 0
        while token := _TOKEN_PATTERN.search(html, pos):
            self._text(html[pos : token.start()])
            pos = token.end()
            closing, tag, attributes = token.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        self._text(html[pos:])
        self._end_block()

    def _text(self, raw: str) -> None:
        if raw and not self._muted:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            if self._link_depth:
                self._linked += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            # bytes.split() only splits on ASCII whitespace, so non-breaking spaces within a block are preserved.
            if (
                block := b" ".join("".join(self._pieces).encode().split())
                .decode()
                .strip()
            ):
                self._open[-1].children.append(len(self.blocks))
                self.blocks.append(block)
                self.link_chars.append(min(self._linked, len(block)))
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if not self._muted and (
                self._open[-1].label[0] == "p"
                or self._open[-1].label[0] in HEADING_TAGS
            ):
                self._close(len(self._open) - 1)
            if tag in _IMPLIED_END_TAGS:
                close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
                if close_depth > scope_depth:
                    self._close(close_depth)
            element = Element(_build_label(tag, attributes))
            self._open[min(len(self._open), MAX_DEPTH) - 1].children.append(element)
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            if not self._muted and (
                tag in _NON_TEXT_TAGS
                or attributes
                and _build_label(tag, attributes)[2] == FURNITURE
            ):
                self._muted = (tag, self._inline[tag], len(self._open))
            self._inline[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if depth := self._innermost(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,)
            ):
                self._close(depth)
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self._link_depth = 0
        elif self._inline[tag]:
            self._inline[tag] -= 1
            if self._muted and self._muted[:2] == (tag, self._inline[tag]):
                self._muted = None

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, depth: int) -> None:
        """Close the elements at ``depth`` and deeper, including any unclosed link or hidden element inside them."""
        while len(self._open) > depth:
            self._depths[self._open.pop().label[0]].pop()
        if self._link_depth > depth:
            self._link_depth = 0
        if self._muted and self._muted[2] > depth:
            self._muted = None


def _build_label(tag: str, attributes: str) -> tuple[str, str, str]:
    """Return an element's tag, a normalized class or id for matching it across pages, and its inferred role."""
    if not attributes:
        return tag, "", _infer_role(tag, {})
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "").split()
    return (
        tag,
        (
            _NUMERIC_SUFFIX_PATTERN.sub("", classes[0])
            if classes
            else re.sub(r"\d+", "", attrs.get("id", ""))
        ),
        _infer_role(tag, attrs),
    )


def _infer_role(tag: str, attrs: dict[str, str]) -> str:
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    words = set()
    if attrs:
        is_hidden = (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
        if is_hidden or attrs.get("role") in _BOILERPLATE_ROLES:
            return FURNITURE
        # Ignore heading ids, which are usually generated from the heading text.
        attr_values = [
            attrs.get(name, "")
            for name in (
                "class",
                "role",
                "itemprop",
                "" if tag in HEADING_TAGS else "id",
            )
        ]
        words = {
            word.lower()
            for word in re.findall(
                r"[A-Z]*[a-z0-9]+|[A-Z]+",
                _QUALIFIER_PATTERN.sub("", " ".join(attr_values)),
            )
        }
    if tag == "form" or words & _BOILERPLATE_KEYWORDS:
        return SUSPECT
    return CONTENT if tag in ("article", "main") or words & _CONTENT_KEYWORDS else ""
