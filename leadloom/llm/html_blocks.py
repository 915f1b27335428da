"""Parse a web page into a flat list of text blocks in a single pass, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import count
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd mark "
    "nobr q rp rt ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Keywords commonly used in class, id and role attributes to identify page sections.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related share sidebar social "
    "sponsor sponsored subscribe toolbar".split()
)
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<gap>br\s*+/?>(?:\s*+<br\s*+/?>)++)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

_LINK, _TITLE, _ARTICLE, _FURNITURE, _HIDDEN = (1 << bit for bit in range(5))
_NO_CONTAINER = 0


class Block(NamedTuple):
    """Contiguous text between block-level tags, with features derived from its enclosing markup."""

    text: str
    words: int
    link_density: float
    is_title: bool
    in_article: bool
    in_furniture: bool


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace normalised."""
    parser, pos = _PageParser(), 0
    html = _OVERLONG_CHARREF_PATTERN.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\ufeff")
    )
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > pos:
            parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        _, paragraph_break, closing_slash, tag, attributes = markup.groups()
        if paragraph_break:
            parser.end_block()
        elif closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[pos:])
    parser.end_block()
    return _unflag_article_wrapper(parser.blocks, parser.holders)


def _unflag_article_wrapper(
    blocks: list[Block], container_ids: list[int]
) -> list[Block]:
    """Clear the boilerplate flag for a container that actually wraps the page's article.

    Examples are a page-wide form or a ``content-sidebar-wrap``. This applies only if the page has
    no other marked article. The container must hold an article title and more non-link words than
    the page has outside boilerplate.
    """
    if any(block.in_article and not block.in_furniture for block in blocks):
        return blocks
    word_counts = Counter()
    for block, container_id in zip(blocks, container_ids):
        word_counts[container_id] += block.words * (1 - block.link_density)
    candidate_ids = [
        container_id
        for block, container_id in zip(blocks, container_ids)
        if block.is_title and block.in_article
    ]
    wrapper_id = max(
        [_NO_CONTAINER, *candidate_ids],
        key=lambda container_id: word_counts[container_id],
    )
    return [
        block._replace(in_furniture=False) if container_id == wrapper_id else block
        for block, container_id in zip(blocks, container_ids)
    ]


class _PageParser:
    """Tracks the stack of open elements and accumulates the current text block.

    Each stack entry holds a tag, its context flags and the id of the innermost enclosing
    boilerplate container. ``holders`` records that container id for each completed block.
    """

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.holders: list[int] = []
        self._elements = [("", 0, _NO_CONTAINER)]
        self._furniture = count(_NO_CONTAINER + 1)
        self._open = Counter()
        self._texts: list[str] = []
        self._linked = self._block_zone = self._block_holder = 0

    def add_text(self, raw_text: str) -> None:
        _, flags, container_id = self._elements[-1]
        if not flags & _HIDDEN:
            self._texts.append(unescape(raw_text))
            self._block_zone, self._block_holder = flags, container_id
            if flags & _LINK:
                self._linked += len(self._texts[-1].split())

    def end_block(self) -> None:
        if words := "".join(self._texts).split():
            flags = [
                bool(self._block_zone & flag) for flag in (_TITLE, _ARTICLE, _FURNITURE)
            ]
            link_density = min(1.0, self._linked / len(words))
            self.blocks.append(Block(" ".join(words), len(words), link_density, *flags))
            self.holders.append(self._block_holder)
        self._texts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif self._breaks_text(tag):
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._elements[-1][0] == tag:
            self.close(tag)
        if tag not in _VOID_TAGS and not (
            tag in _SKIPPED_TAGS and attributes.endswith("/")
        ):
            _, parent_flags, container_id = self._elements[-1]
            flags, is_boilerplate = _zone(parent_flags, tag, attributes)
            if is_boilerplate:
                container_id = next(self._furniture)
            self._elements.append(
                (tag, flags, container_id if flags & _FURNITURE else _NO_CONTAINER)
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if self._breaks_text(tag):
            self.end_block()
        target_count = self._open[tag] - 1
        while self._open[tag] > target_count >= 0:
            self._open[self._elements.pop()[0]] -= 1

    def _breaks_text(self, tag: str) -> bool:
        return tag not in _INLINE_TAGS and not self._open["svg"]


def _zone(parent_flags: int, tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's context flags and whether the element itself is boilerplate."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    style = attrs.get("style", "").lower().replace(" ", "")
    if tag in _SKIPPED_TAGS or "hidden" in attrs or "display:none" in style:
        return parent_flags | _HIDDEN, False
    if tag in _INLINE_TAGS or tag in ("html", "body"):
        return parent_flags | (_LINK if "href" in attrs else 0), False
    if tag == "main" or attrs.get("role", "").lower() == "main":
        return parent_flags & ~_FURNITURE | _ARTICLE, False

    keywords = {tag} & {"article", "header"}
    for name in " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split():
        tokens = [token.lower() for token in (name, *_NAME_WORD_PATTERN.findall(name))]
        if _LAYOUT_WORDS.isdisjoint(tokens):
            keywords.update(tokens)
    is_site_header = "header" in keywords and not parent_flags & _ARTICLE
    if tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS or is_site_header:
        return parent_flags | _FURNITURE | (_ARTICLE if tag == "article" else 0), True
    element_flags = (_ARTICLE if keywords & _ARTICLE_WORDS else 0) | (
        _TITLE if tag == "h1" else 0
    )
    return parent_flags | element_flags, False
