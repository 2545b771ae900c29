"""Split an HTML page into text blocks, excluding elements marked up as boilerplate, hidden or non-text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# HTML tags, grouped by how the parser handles them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure header "
    "hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
OPTIONAL_END_TAGS = frozenset("dd dt li td th".split())

# Keywords that mark a class, id or role as boilerplate, and prefixes that only describe layout ("has-sidebar").
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe".split()
)
LAYOUT_KEYWORDS = frozenset("category has no tag with without".split())

_ARTICLE = "article"
_MAIN = "main"
_FURNITURE = "furniture"
_HIDDEN = "hidden"
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """The text between two block-level tags."""

    text: str
    link_length: int
    is_heading: bool


class _Element(NamedTuple):
    tag: str
    part: str | None
    first_block: int
    landmarks_before: int


class _Region(NamedTuple):
    """An element's block range ``[first, last)`` and whether it contains a landmark (``h1`` or ``main``)."""

    part: str
    first: int
    last: int
    has_landmark: bool


def extract_content_blocks(html: str) -> tuple[list[Block], bool]:
    """Return the candidate content blocks and whether the markup identifies them as the page's article.

    Markup can be misleading. A boilerplate element that contains a landmark and most of the text, such as a
    form around the whole page, is treated as a wrapper and kept. Untitled articles with only a small share
    of the text are treated as teasers rather than the main article.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    blocks, regions = parser.blocks, parser.regions
    text_offsets = [0, *accumulate(len(block.text) for block in blocks)]

    def get_block_indices(predicate: Callable[[_Region], bool]) -> set[int]:
        depth_deltas = [0] * (len(blocks) + 1)
        for region in filter(predicate, regions):
            depth_deltas[region.first] += 1
            depth_deltas[region.last] -= 1
        return {index for index, depth in enumerate(accumulate(depth_deltas)) if depth}

    def is_boilerplate(region: _Region) -> bool:
        contains_most_text = (
            2 * (text_offsets[region.last] - text_offsets[region.first])
            > text_offsets[-1]
        )
        return region.part == _FURNITURE and not (
            region.has_landmark and contains_most_text
        )

    def text_length(indices: Iterable[int]) -> int:
        return sum(len(blocks[index].text) for index in indices)

    candidate_indices = set(range(len(blocks))) - get_block_indices(is_boilerplate)
    article_indices = candidate_indices & get_block_indices(
        lambda region: region.part == _ARTICLE
    )
    main_indices = (
        candidate_indices
        & get_block_indices(
            lambda region: region.part == _ARTICLE and region.has_landmark
        )
        or (
            article_indices
            if 4 * text_length(article_indices) >= text_length(candidate_indices)
            else None
        )
        or candidate_indices & get_block_indices(lambda region: region.part == _MAIN)
    )
    return [blocks[index] for index in sorted(main_indices or candidate_indices)], bool(
        main_indices
    )


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks and the article, main and boilerplate regions spanning them."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.regions: list[_Region] = []
        self._stack: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self._open_parts: Counter[str | None] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._landmarks = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._ends_block(tag):
            self._end_block()
            self._close("p")
        if (
            tag == "a"
            or tag in OPTIONAL_END_TAGS
            and self._stack
            and self._stack[-1].tag == tag
        ):
            self._close(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            part = self._part_of(tag, {name: value or "" for name, value in attrs})
            self._stack.append(_Element(tag, part, len(self.blocks), self._landmarks))
            self._open_tags[tag] += 1
            self._open_parts[part] += 1
            in_page_header = (
                self._open_tags["header"] and not self._open_tags["article"]
            )
            self._landmarks += tag in ("h1", "main") and not in_page_header

    def handle_endtag(self, tag: str) -> None:
        if self._ends_block(tag):
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open_parts[_HIDDEN]:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_length += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Discard an incomplete tag or comment at the end of a truncated page so it is not emitted as text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        while self._stack:
            self._close(self._stack[-1].tag)

    def _ends_block(self, tag: str) -> bool:
        in_non_text_element = self._open_parts[_HIDDEN] and any(
            map(self._open_tags.get, NON_TEXT_TAGS)
        )
        return (
            tag in BLOCK_TAGS or tag in BOILERPLATE_TAGS
        ) and not in_non_text_element

    def _part_of(self, tag: str, attrs: dict[str, str]) -> str | None:
        if (
            tag in NON_TEXT_TAGS
            or "hidden" in attrs
            or "style" in attrs
            and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
        ):
            return _HIDDEN
        if (
            tag == "main"
            or attrs.get("role") == "main"
            or attrs.get("itemprop") == "articleBody"
        ):
            return _MAIN
        # Per the HTML standard, a nested article represents a comment on the outer article.
        if tag == "article" and self._open_tags["article"]:
            return _FURNITURE
        boilerplate_hints = {tag} & BOILERPLATE_TAGS
        if attrs and tag not in ("html", "body"):
            for name in " ".join(
                attrs.get(key, "") for key in ("class", "id", "role")
            ).split():
                words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
                if LAYOUT_KEYWORDS.isdisjoint(words[:-1]):
                    boilerplate_hints |= BOILERPLATE_KEYWORDS.intersection(words)
        # A header inside an article contains its title, so it is not boilerplate.
        if (
            boilerplate_hints - {"header"}
            or boilerplate_hints
            and not self._open_tags["article"]
        ):
            return (
                _FURNITURE if tag in BLOCK_TAGS or tag in BOILERPLATE_TAGS else _HIDDEN
            )
        return _ARTICLE if tag == "article" else None

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        while self._open_tags[tag]:
            element = self._stack[-1]
            if element.part in (_ARTICLE, _MAIN, _FURNITURE):
                self._end_block()
                has_landmark = self._landmarks > element.landmarks_before
                span = element.first_block, len(self.blocks)
                self.regions.append(_Region(element.part, *span, has_landmark))
            self._stack.pop()
            self._open_tags[element.tag] -= 1
            self._open_parts[element.part] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(
                    text, self._link_length, any(map(self._open_tags.get, HEADING_TAGS))
                )
            )
        self._pieces, self._link_length = [], 0
