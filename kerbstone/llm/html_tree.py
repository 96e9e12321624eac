"""Parse HTML into a flattened element tree and classify each element by its markup.

Real pages have unclosed tags and duplicate end tags, so the parser follows the main HTML error
recovery rules. It accepts any input, runs in linear time and handles nesting without recursion.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories.
VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
METADATA_TAGS = _parse_name_set("base link meta noscript script style template title")
NON_TEXT_TAGS = METADATA_TAGS | _parse_name_set(
    "audio button canvas datalist dialog head iframe object select svg textarea video"
)
HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
SECTION_TAGS = _parse_name_set("article body center div form main section td")
LIST_TAGS = _parse_name_set("dl menu ol table ul")
BLOCK_TAGS = (HEADING_TAGS | SECTION_TAGS | LIST_TAGS) | _parse_name_set(
    "address aside blockquote caption dd details dt fieldset figcaption figure footer header "
    "hgroup hr li nav p pre summary tbody tfoot th thead tr"
)
# Maps a list or table item's start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class or id keywords that commonly indicate boilerplate.
BOILERPLATE_TAGS = _parse_name_set("aside footer form menu nav")
BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
BOILERPLATE_KEYWORDS = _parse_name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
# A class name containing one of these tokens, such as "has-sidebar", describes another element.
QUALIFIERS = _parse_name_set("category has no tag with without")

# Matches a comment, declaration or tag, even if it is truncated at the end of the input.
MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"""|<(?P<closes>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python's int() rejects strings with thousands of digits, which are not valid code points anyway.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")

HIDDEN = "hidden"
FURNITURE = "furniture"
HEADER = "header"
MAIN = "main"


@dataclass(eq=False)
class Element:
    """An HTML element with an optional ``purpose`` inferred from its markup."""

    tag: str
    parent: "Element | None"
    purpose: str | None = None


class Page:
    """A parsed page: its ``elements`` in document order, body first, and its text ``runs``.

    Each run pairs an element with a decoded child text node, or with None at a block boundary.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", None)]
        self.runs: list[tuple[Element, str | None]] = []
        self._open = [self.elements[0]]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._after_line_break = False

        html = OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff"))
        pos = 0
        while markup := MARKUP_PATTERN.search(html, pos):
            self._text(html[pos : markup.start()])
            tag = (markup["tag"] or "").lower()
            pos = markup.end()
            if markup["closes"]:
                self._end_tag(tag)
            elif tag:
                self._start_tag(tag, markup["rest"])
                if markup["rest"][-2:] in SELF_CLOSING_SUFFIXES:
                    self._end_tag(tag)
                elif tag in RAW_TEXT_END_PATTERNS:
                    pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        self._text(html[pos:])

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag not in METADATA_TAGS and self._open[-1].tag == "head":
            self._end("head")
        if tag in ("html", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end("p")
            for implied_tag in IMPLIED_END_TAGS.get(tag, ()):
                if self._depth(implied_tag) > max(map(self._depth, LIST_TAGS)):
                    self._end(implied_tag)
            self.runs.append((self._open[-1], None))
        elif tag == "br":
            self.runs.append((self._open[-1], None if self._after_line_break else " "))
            self._after_line_break = True
        elif tag == "a":
            self._end("a")
        self.elements.append(
            Element(tag, self._open[-1], _classify_element(tag, raw_attrs))
        )
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(self.elements[-1])

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.runs.append((self._open[-1], None))
        if (
            tag in BLOCK_TAGS
            or tag in NON_TEXT_TAGS
            or tag == "a"
            or self._open[-1].tag not in BLOCK_TAGS
        ):
            self._end(tag)

    def _text(self, text: str) -> None:
        if not text:
            return
        if not text.isspace():
            self._after_line_break = False
            if self._open[-1].tag == "head":
                self._end("head")
        self.runs.append((self._open[-1], unescape(text) or " "))

    def _depth(self, tag: str) -> int:
        return self._depths[tag][-1] if self._depths[tag] else 0

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        depth = self._depth(tag)
        while 0 < depth < len(self._open):
            self._depths[self._open.pop().tag].pop()


def _classify_element(tag: str, raw_attrs: str) -> str | None:
    if tag in NON_TEXT_TAGS:
        return HIDDEN
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    role, keywords = attrs.get("role"), set()
    if attrs:
        is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        if is_hidden or HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
            return HIDDEN
        # Classes and ids on headings and inline elements describe their topic, not their purpose.
        if tag in BLOCK_TAGS and tag not in HEADING_TAGS:
            for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
                tokens = {token.lower() for token in NAME_TOKEN_PATTERN.findall(name)}
                keywords |= tokens if tokens.isdisjoint(QUALIFIERS) else set()
    if "main" in (tag, role):
        return MAIN
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or keywords & BOILERPLATE_KEYWORDS
    ):
        return FURNITURE
    return HEADER if tag == "header" or "header" in keywords else None
