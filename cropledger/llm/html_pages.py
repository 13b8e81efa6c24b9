"""A lenient HTML parser that extracts text blocks and the tree of their enclosing elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe|noembed|noframes)(?=[\s/>])
        .*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_STATE_NAME = re.compile(r"(?<!\S)(?:has|no|with|is|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address blockquote caption dd details dl dt figcaption figure hgroup legend li ol p pre
    summary table td th tr ul""".split()
    )
)
LINE_BREAK_TAGS = frozenset(["br", "hr"])
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
PAGE_TAGS = frozenset(["html", "head", "body"])

# Open elements that each start tag implicitly closes. Other block tags close an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Tags, roles and class or ID tokens that identify the boilerplate around an article.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
ADVERT_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_NAMES = (
    COMMENT_NAMES
    | ADVERT_NAMES
    | frozenset(
        """aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies
    copyright dialog foot footer form gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup related share sharing sidebar signup social subscribe
    toolbar topbar widget""".split()
    )
)


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's blocks from ``first`` to ``end`` (exclusive).

    ``names`` contains its tag and the tokens in its class, id, role and itemprop attributes.
    """

    tag: str
    names: frozenset[str]
    first: int
    end: int = 0

    @property
    def span(self) -> range:
        """The indices of the element's blocks."""
        return range(self.first, self.end)


@dataclass
class Block:
    """A run of ``text``, its enclosing ``tag``, and the number of characters inside links."""

    text: str
    tag: str
    link_chars: int


@dataclass
class Page:
    """Text blocks in document order, and non-empty elements in post-order (children first)."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse any string as HTML, in linear time and without recursion.

    Text in scripts, styles, comments, controls and hidden elements is skipped. Character references
    are decoded, and each run of whitespace within a block is collapsed to a single space.
    """
    builder, position = _PageBuilder(), 0
    for token in _TOKEN.finditer(markup):
        if token.start() > position:
            builder.add_text(markup[position : token.start()])
        position = token.end()
        _, slash, tag, attributes = token.groups()
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(markup[position:])
    builder.close("")
    return builder.page


class _PageBuilder:
    """Tracks the stack of open block elements. Only links and hidden inline elements matter."""

    def __init__(self):
        self.page = Page()
        self._open = [Element("", frozenset(), 0)]
        self._open_tags = Counter([""])
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        # The outermost hidden element's tag, block stack depth and same-tag nesting depth.
        self._unseen_tag = None
        self._unseen_level = 0
        self._unseen_depth = 0

    def add_text(self, raw: str) -> None:
        if not self._unseen_depth:
            self._parts.append(text := _unescape_html(raw))
            self._link_chars += len(text.strip()) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in LINE_BREAK_TAGS:
            self._end_block()
        elif tag not in VOID_TAGS and tag not in PAGE_TAGS:
            names, is_hidden = _parse_element_attributes(tag, attributes)
            if tag in BLOCK_TAGS:
                while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, {"p"}):
                    self._pop()
                self._end_block()
                self._open.append(Element(tag, names, len(self.page.blocks)))
                self._open_tags[tag] += 1
            elif tag != "a" and attributes.endswith("/"):
                return
            else:
                self._in_link |= tag == "a" and "href" in attributes.lower()
                self._unseen_depth += tag == self._unseen_tag
                is_hidden = (
                    is_hidden
                    or tag in CONTROL_TAGS
                    or not names.isdisjoint(ADVERT_NAMES)
                )
            if is_hidden and not self._unseen_depth:
                self._unseen_tag, self._unseen_level, self._unseen_depth = (
                    tag,
                    len(self._open),
                    1,
                )

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()
        else:
            self._in_link &= tag != "a"
            if tag == self._unseen_tag:
                self._unseen_depth -= 1
                self._unseen_tag = tag if self._unseen_depth else None

    def _pop(self) -> str:
        if len(self._open) <= self._unseen_level:
            self._unseen_tag, self._unseen_level, self._unseen_depth = None, 0, 0
        self._end_block()
        self._in_link = False
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self.page.blocks)
        if element.end > element.first:
            self.page.elements.append(element)
        return element.tag

    def _end_block(self) -> None:
        if self._parts and not self._unseen_depth:
            if text := " ".join("".join(self._parts).lstrip("\ufeff").split()):
                self.page.blocks.append(
                    Block(text, self._open[-1].tag, self._link_chars)
                )
            self._parts, self._link_chars = [], 0


def _unescape_html(raw: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Python rejects integers with thousands of digits, and eight already exceed every code point.
    """
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", raw)) if "&" in raw else raw


def _parse_element_attributes(tag: str, attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's names and whether it is hidden.

    Labels on headings and table rows are ignored because they describe the text, not the layout.
    """
    if not attributes:
        return frozenset([tag]), False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(
        filter(None, map(values.get, ("class", "id", "role", "itemprop")))
    )
    labels = (
        ""
        if tag in HEADING_TAGS or tag in ("tr", "th")
        else _STATE_NAME.sub("", labels)
    )
    names = map(str.lower, _NAME_PART.findall(labels))
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return frozenset([tag, *names]), is_hidden
