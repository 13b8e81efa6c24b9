"""Heuristics for extracting the article from a single page.

Site-wide frequency counts cannot detect reader comments, one-off ads, or any boilerplate on a site
with only one or two pages. This module detects them from the markup instead.
"""

from collections.abc import Collection, Iterable
from itertools import accumulate
from typing import NamedTuple

from cropledger.llm.html_pages import (
    BOILERPLATE_NAMES,
    COMMENT_NAMES,
    HEADING_TAGS,
    Element,
    Page,
)

# Element names that mark an article, in priority order.
ARTICLE_MARKERS = ({"article"}, {"main", "content", "entry", "post", "story"})

# Tags treated as boilerplate regardless of their content.
_BOILERPLATE_TAGS = frozenset(["aside", "dialog", "footer", "header", "menu", "nav"])


class Article(NamedTuple):
    """An article's block indices, and whether the markup explicitly identifies it."""

    numbers: list[int]
    is_marked: bool


class BlockPrefixSum:
    """Prefix sums of per-block values, for summing over any element in constant time."""

    def __init__(self, values: Iterable[int]):
        self._sums = [0, *accumulate(values)]
        self.total = self._sums[-1]

    def of(self, element: Element) -> int:
        """Return the sum over the element's blocks."""
        return self._sums[element.end] - self._sums[element.first]


def get_block_mask(page: Page, elements: Iterable[Element]) -> list[bool]:
    """Return a boolean mask of the blocks contained in any of the elements."""
    deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def find_article(page: Page, excluded: Collection[Element] = ()) -> Article:
    """Find the article among the blocks outside the ``excluded`` elements.

    Remove boilerplate, then select the elements with an article marker if they contain the title
    or a third of the remaining prose. Otherwise, fall back to the smallest element with the title
    and most of the prose. Link-heavy blocks are dropped unless the marker is ``article`` itself.
    """
    is_removed = get_block_mask(page, [*excluded, *_find_boilerplate(page)])
    blocks = [(block, not removed) for block, removed in zip(page.blocks, is_removed)]
    prose_chars = BlockPrefixSum(
        keep * max(len(block.text) - block.link_chars, 0) for block, keep in blocks
    )
    title_counts = BlockPrefixSum(keep and block.tag == "h1" for block, keep in blocks)

    for markers in ARTICLE_MARKERS:
        candidates = [
            e for e in page.elements if e.names & markers and prose_chars.of(e)
        ]
        articles = [e for e in candidates if e.tag == "article"]
        titled_articles = [e for e in articles if title_counts.of(e)]
        is_selected = get_block_mask(page, titled_articles or candidates)
        indices = [i for i, (_, keep) in enumerate(blocks) if keep and is_selected[i]]
        n_chars = sum(len(page.blocks[i].text) for i in indices)
        if indices and (
            titled_articles or len(articles) == 1 or 3 * n_chars >= prose_chars.total
        ):
            if "article" not in markers:
                indices = _drop_link_rows(page, indices)
            return Article(_prepend_title(page, indices, is_removed), True)

    with_title = (e for e in page.elements if title_counts.of(e) and len(e.span) > 1)
    span = next(
        (e.span for e in with_title if 2 * prose_chars.of(e) > prose_chars.total),
        range(len(blocks)),
    )
    indices = [i for i in span if not is_removed[i]]
    return Article(_drop_link_rows(page, indices), False)


def _find_boilerplate(page: Page) -> list[Element]:
    """Find elements with boilerplate names, excluding page wrappers and article headings."""
    char_counts = BlockPrefixSum(len(block.text) for block in page.blocks)
    title_counts = BlockPrefixSum(block.tag == "h1" for block in page.blocks)
    in_article = BlockPrefixSum(
        get_block_mask(page, (e for e in page.elements if e.tag in ("article", "main")))
    )

    boilerplate = []
    for element in page.elements:
        if not (names := element.names & BOILERPLATE_NAMES):
            continue
        has_article = title_counts.of(element) or 0 < in_article.total == in_article.of(
            element
        )
        may_be_wrapper = element.tag not in _BOILERPLATE_TAGS and (
            title_counts.of(element) or names - COMMENT_NAMES
        )
        if (
            may_be_wrapper
            and has_article
            and 2 * char_counts.of(element) > char_counts.total
        ):
            continue
        if names == {"header"} and in_article.of(element):
            bylines = [
                i for i in element.span if page.blocks[i].tag not in HEADING_TAGS
            ]
            boilerplate += [Element("header", names, i, i + 1) for i in bylines]
        else:
            boilerplate.append(element)
    return boilerplate


def _drop_link_rows(page: Page, indices: list[int]) -> list[int]:
    def is_link_heavy(index: int) -> bool:
        block = page.blocks[index]
        is_prose = block.tag == "p" or block.tag in HEADING_TAGS
        return not is_prose and 2 * block.link_chars > len(block.text)

    return [i for i in indices if not is_link_heavy(i)]


def _prepend_title(page: Page, indices: list[int], is_removed: list[bool]) -> list[int]:
    """Prepend a missing title, which some pages place just before the marked content."""
    prev_idx = indices[0] - 1 if indices else -1
    has_title = any(page.blocks[i].tag == "h1" for i in indices)
    if (
        prev_idx >= 0
        and not has_title
        and not is_removed[prev_idx]
        and page.blocks[prev_idx].tag == "h1"
    ):
        return [prev_idx, *indices]
    return indices
