"""Parse an HTML page into a sequence of tags and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Zones inferred from markup, from least to most likely to be main content. FURNITURE is boilerplate.
HIDDEN, FURNITURE, UNMARKED, MAIN, ARTICLE = range(5)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_SIBLING_CLOSING_TAGS = frozenset("dd dt li td th tr".split())
_HIDDEN_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# ARIA roles, and keywords in class names and ids, that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_COMMENT_NAMES = frozenset("comment comments replies reply".split())
_BOILERPLATE_NAMES = _COMMENT_NAMES | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "footer masthead menu nav navbar navigation newsletter notice pagination popup promo related "
    "share sidebar social sponsor sponsored subscribe".split()
)
# Layout words that may accompany a boilerplate keyword. A name with any other word, such as
# has-sidebar or related-work, is ignored, so detection relies on repetition alone.
_LAYOUT_NAMES = frozenset(
    "area article articles bar block body bottom box button buttons col column container form "
    "global icon icons inner item items js left link links list main media mobile outer page panel "
    "post posts primary reader right secondary section signup site slot stories text thread top "
    "unit user widget widgets wrap wrapper".split()
)
_MAIN_TAGS = frozenset("article main h1".split())
# A form with more text than this is likely a page wrapper rather than an input form.
_MAX_FORM_LENGTH = 500
_NAME_WORD_PATTERN = re.compile(r"[a-z]+")


class TextBlock(NamedTuple):
    """A block's ``text`` and ``zone``, with the ``tags`` seen since the previous block."""

    tags: list[str]
    text: str
    zone: int


def extract_page_blocks(html: str) -> list[TextBlock]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    A form tag, class name or id is only a boilerplate hint. If the page has no article elsewhere
    and a hinted element wraps the main content, the page is parsed again with that hint ignored.
    """
    parser = _parse_html(html, frozenset())
    if any(block.zone == ARTICLE for block in parser.blocks):
        return parser.blocks
    n_content_chars = sum(
        len(block.text) for block in parser.blocks if block.zone >= UNMARKED
    )
    wrapper_indices = frozenset(
        index
        for index, n_chars in parser.possible_wrappers
        if n_chars > n_content_chars
    )
    return (
        _parse_html(html, wrapper_indices).blocks if wrapper_indices else parser.blocks
    )


def select_main_zone(blocks: list[TextBlock]) -> int:
    """Return the zone containing the main content, based on weighted text length.

    Text in marked zones has 4x weight. ``ARTICLE`` always wins if it has an h1 and ``MAIN`` has none.
    """
    if {b.zone for b in blocks if b.zone >= MAIN and "<h1>" in b.tags} == {ARTICLE}:
        return ARTICLE
    zone_scores: Counter = Counter()
    for block in blocks:
        zone_scores[block.zone] += len(block.text) * (
            1 if block.zone == UNMARKED else 4
        )
    return max((ARTICLE, MAIN, UNMARKED), key=zone_scores.__getitem__)


def _parse_html(html: str, wrapper_indices: frozenset[int]) -> _BlockParser:
    parser = _BlockParser(wrapper_indices)
    # HTMLParser rejects marked sections that browsers treat as comments.
    parser.feed(html.replace("<![", "<!_"))
    parser.close()
    return parser


class _BoilerplateHint(NamedTuple):
    """A suspected boilerplate element's index and the parser's counters at its start tag."""

    number: int
    n_chars: int
    n_main_tags: int


class _BlockParser(HTMLParser):
    def __init__(self, wrapper_indices: frozenset[int]) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        # Index and text length of each hinted element that may wrap the main content.
        self.possible_wrappers: list[tuple[int, int]] = []
        self._wrappers = wrapper_indices
        self._n_elements = self._n_chars = self._n_main_tags = 0
        # Stack of open elements: (tag, zone, enclosing block tag, boilerplate hint).
        self._open: list[tuple[str, int, str, _BoilerplateHint | None]] = [
            ("", UNMARKED, "", None)
        ]
        self._n_open: Counter = Counter()
        self._tags: list[str] = []
        self._parts: list[str] = []
        self._zone = UNMARKED
        self._only_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        enclosing_tag = self._open[-1][2]
        if tag in _BLOCK_TAGS:
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in _SIBLING_CLOSING_TAGS
            ):
                self.handle_endtag(enclosing_tag)
            self.end_block()
        elif tag == "br":
            self.handle_data(" ")
        self._tags.append(f"<{tag}>")
        if tag not in _VOID_TAGS:
            _, parent_zone, enclosing_tag, _ = self._open[-1]
            zone, has_hint = _classify_element(tag, dict(attrs), parent_zone)
            self._n_elements += 1
            self._n_main_tags += tag in _MAIN_TAGS
            hint = None
            if has_hint and self._n_elements not in self._wrappers:
                zone = FURNITURE
                hint = _BoilerplateHint(
                    self._n_elements, self._n_chars, self._n_main_tags
                )
            self._open.append(
                (tag, zone, tag if tag in _BLOCK_TAGS else enclosing_tag, hint)
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._tags.append(f"</{tag}>")
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self._close_element()

    def close(self) -> None:
        super().close()
        self.end_block()
        while len(self._open) > 1:
            self._close_element()

    def _close_element(self) -> str:
        tag, _, _, hint = self._open.pop()
        self._n_open[tag] -= 1
        if hint:
            n_chars = self._n_chars - hint.n_chars
            if self._n_main_tags > hint.n_main_tags or (
                tag == "form" and n_chars > _MAX_FORM_LENGTH
            ):
                self.possible_wrappers.append((hint.number, n_chars))
        return tag

    def handle_data(self, data: str) -> None:
        zone = self._open[-1][1]
        if zone == HIDDEN:
            return
        if not data.isspace():
            self._n_chars += len(data)
            if zone < self._zone and self._parts:
                return
            if zone != self._zone:
                self.end_block()
            self._zone = zone
            self._only_links &= self._n_open["a"] > 0
        elif not self._parts:
            return
        self._parts.append(data)

    def end_block(self) -> None:
        """Flush the current block, treating unmarked link-only text as a navigation menu."""
        if text := " ".join("".join(self._parts).split()):
            is_menu = self._only_links and self._zone == UNMARKED
            self.blocks.append(
                TextBlock(self._tags, text, FURNITURE if is_menu else self._zone)
            )
            self._tags = []
        self._parts, self._only_links = [], True


def _classify_element(
    tag: str, attrs: dict[str, str | None], parent_zone: int
) -> tuple[int, bool]:
    """Return the element's zone from definitive markup, and whether it has a boilerplate hint."""
    if parent_zone == HIDDEN or tag in _HIDDEN_TAGS or "hidden" in attrs:
        return HIDDEN, False
    role = (attrs.get("role") or "").lower()
    if tag == "main" or role == "main":
        return max(parent_zone, MAIN), False
    if tag in ("html", "body"):
        return parent_zone, False
    keywords = _extract_name_keywords(
        f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
    )
    if (
        not _COMMENT_NAMES.isdisjoint(keywords)
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
    ):
        return FURNITURE, False
    if tag == "article" or role == "article":
        return FURNITURE if parent_zone == FURNITURE else ARTICLE, False
    if parent_zone < MAIN and (tag == "header" or "header" in keywords):
        return FURNITURE, False
    return parent_zone, tag == "form" or not _BOILERPLATE_NAMES.isdisjoint(keywords)


@lru_cache(maxsize=4096)
def _extract_name_keywords(names: str) -> frozenset[str]:
    """Extract boilerplate and header keywords from classes and ids with no other non-layout words."""
    word_sets = (
        set(_NAME_WORD_PATTERN.findall(name)) - _LAYOUT_NAMES
        for name in names.lower().split()
    )
    keyword_sets = (
        words for words in word_sets if words - {"header"} <= _BOILERPLATE_NAMES
    )
    return frozenset().union(*keyword_sets)
