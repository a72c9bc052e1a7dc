"""Parse an HTML page into a flat list of text blocks, tolerating malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones, inferred from the markup of a block's ancestors. FURNITURE marks boilerplate.
UNMARKED, ARTICLE, FURNITURE = 0, 1, 2

# Elements grouped by their role in the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rb ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer header label menu nav search".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words that page authors commonly use in class names and ids.
ARTICLE_NAMES = frozenset("article content entry main post prose story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply share sharing side sidebar "
    "signup social sponsor sponsored subscribe topbar widget".split()
)
LAYOUT_NAMES = frozenset("category has layout no tag with".split())
NAME_HINT_EXCLUDED_TAGS = frozenset("html body h1 h2 h3 h4 h5 h6".split())

NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# The parser cannot convert a numeric character reference with thousands of digits; eight are already out of range.
OVERLONG_CHAR_REF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Match only unambiguous syntax. Everything else falls back to the standard parser's error recovery.
ATTRIBUTE = re.compile(r"""([-\w:.]++)(?:=(?:"([^"]*+)"|'([^']*+)'|([^\s"'=>]++)))?""")
TEXT_AND_TAG = re.compile(
    r"""
    (?P<text> [^<]*+ )
    (?: </ (?P<closed> [a-zA-Z][-a-zA-Z0-9]*+ ) >
      | <  (?P<opened> [a-zA-Z][-a-zA-Z0-9]*+ )
           (?P<attributes> (?: [ \t\r\n]++ [-\w:.]++ (?: = (?: "[^"]*+" | '[^']*+' | [^\s"'=>]++ ) )? )*+ )
           [ \t\r\n]*+ (?P<self_closing> /? ) >
    )
    """,
    re.VERBOSE,
)


class Block(NamedTuple):
    """A run of text between block-level tags, with whitespace collapsed."""

    text: str
    words: int
    link_density: float
    zone: int
    tag: str


@dataclass(slots=True)
class _Element:
    """An open element and the state its children inherit."""

    tag: str = ""
    block_tag: str = ""
    is_block: bool = True
    zone: int = UNMARKED
    in_form: bool = False
    in_link: bool = False
    unseen: bool = False


def _parse_attributes(markup: str) -> list[tuple[str, str]]:
    matches = ATTRIBUTE.findall(markup)
    return [
        (name.lower(), unescape(double or single or unquoted))
        for name, double, single, unquoted in matches
    ]


def _name_words(attributes: dict) -> set[str]:
    """Tokenize an element's classes and id, skipping names like ``has-sidebar`` that describe the page instead."""
    tokens = set()
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [word.lower() for word in NAME_WORD.findall(name)]
        if LAYOUT_NAMES.isdisjoint(words):
            tokens.update(words)
    return tokens


def _classify_zone(tag: str, attributes: dict, parent_zone: int) -> int:
    """Return an element's zone. Only ``main`` overrides inherited boilerplate; an ``article`` in comments does not."""
    role = attributes.get("role")
    if tag == "main" or role == "main":
        return ARTICLE
    if parent_zone == FURNITURE or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return FURNITURE
    if (
        "class" in attributes or "id" in attributes
    ) and tag not in NAME_HINT_EXCLUDED_TAGS:
        names = _name_words(attributes)
        if names & BOILERPLATE_NAMES:
            return FURNITURE
        if names & ARTICLE_NAMES:
            return ARTICLE
    return ARTICLE if tag == "article" or role == "article" else parent_zone


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._n_open = defaultdict(int)
        self._parts, self._link_words = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if (
            tag not in INLINE_TAGS
            and tag not in INVISIBLE_TAGS
            and not self._open[-1].unseen
        ):
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in CLOSED_BY_SIBLING.get(tag, ()):
                self.handle_endtag(open_tag)

        parent, attributes = self._open[-1], dict(attrs)
        is_code = self._n_open["pre"] or self._n_open["code"]
        is_article_header = tag == "header" and self._n_open["article"]
        zone = (
            parent.zone
            if is_code or is_article_header
            else _classify_zone(tag, attributes, parent.zone)
        )
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
        is_invisible = parent.unseen or is_hidden or tag in INVISIBLE_TAGS
        is_block = not is_invisible and (
            tag not in INLINE_TAGS or (zone == FURNITURE and parent.zone != FURNITURE)
        )
        if self._parts and is_block:
            self.end_block()
        # Some sites wrap the whole page in a form, so an article nested in one is not treated as form content.
        in_form = tag == "form" or (parent.in_form and zone == parent.zone)
        block_tag = parent.block_tag if tag in INLINE_TAGS else tag
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._open.append(
            _Element(tag, block_tag, is_block, zone, in_form, in_link, is_invisible)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            self.handle_data(" " if tag in ("p", "br") else "")
            return
        while True:
            if self._parts and self._open[-1].is_block:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._link_words += self._open[-1].in_link and len(data.split())

    def parse_starttag(self, i: int) -> int:
        """Parse consecutive well-formed tags with one regex match each, where the base class needs several.

        Comments, malformed tags and raw text elements fall back to the base class.
        """
        pos = i
        while token := TEXT_AND_TAG.match(self.rawdata, pos):
            text, end_tag, start_tag, attributes, self_closing = token.groups()
            tag = (start_tag or end_tag).lower()
            if tag in RAW_TEXT_TAGS:
                break
            if text:
                self.handle_data(unescape(text))
            if start_tag:
                self.handle_starttag(
                    tag, _parse_attributes(attributes) if attributes else []
                )
            if end_tag or self_closing:
                self.handle_endtag(tag)
            pos = token.end()
        return pos if pos > i else super().parse_starttag(i)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            element = self._open[-1]
            zone = FURNITURE if element.in_form else element.zone
            link_density = min(self._link_words / len(words), 1.0)
            self.blocks.append(
                Block(
                    " ".join(words), len(words), link_density, zone, element.block_tag
                )
            )
        self._parts, self._link_words = [], 0


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded. A truncated final tag is dropped."""
    parser = _BlockParser()
    parser.feed(OVERLONG_CHAR_REF.sub(r"&#\1", html.removeprefix("\ufeff")) + "\n")
    parser.end_block()
    return parser.blocks
