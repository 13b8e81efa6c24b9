"""Main text extraction from web pages by removing site-level boilerplate.

Every element subtree is hashed, the hashes are counted per host, and the subtrees that appear on
many pages are removed. Markup rules then remove the boilerplate that frequency counts miss.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    lower,
    regexp_extract,
    when,
    xxhash64,
)

from cropledger.llm import ragged
from cropledger.llm.columns import sanitize_text
from cropledger.llm.html_articles import BlockPrefixSum, get_block_mask, find_article
from cropledger.llm.html_pages import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Page,
    parse_page,
)
from cropledger.operators.joins import lookup_join
from cropledger.sources.scratch import materialize, passing_tables

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"

# The low bits of a subtree hash encode which frequency threshold applies to it.
_OUTSIDE = 0
_CENTRAL = 1
_INSET = 2
_RULE_BITS = 3

# Text in these tags is article content, even when wrapped in a container.
_CONTENT_TAGS = HEADING_TAGS | {"blockquote", "figure", "pre", "table"}


def extract_main_text(
    pages_df: DataFrame,
    min_pages: int = 3,
    core_share: float = 0.6,
    inset_pages: int = 10,
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_chars`` and removed block counts per row.

    A subtree is a template if it appears on at least ``min_pages`` pages of a host; duplicate
    articles count as one page. Inside an article, where quotations also recur, it must additionally
    appear on ``core_share`` of the host's pages, and the plain paragraphs of an explicitly marked
    article are always kept. An inset (a container set apart from those paragraphs) is also removed
    if it appears in ``inset_pages`` articles, regardless of host size. That threshold is higher
    than ``min_pages`` so that a few versions of one article keep their lead. ``n_template_blocks``
    counts the blocks removed as templates, and ``n_markup_blocks`` those then removed by markup
    rules.

    Null or empty HTML yields empty text, and long pages are not truncated. A page whose URL is null
    or has no host matches no templates. Duplicate rows and null ids are preserved, and empty input
    yields empty output. Other columns are ignored.
    """
    pages_df = pages_df.select("page_id", "url", sanitize_text("html").alias("html"))
    pages_df = pages_df.withColumn("page", xxhash64("page_id", "url", "html"))

    with passing_tables(pages_df.sparkSession) as store:
        with_host_df = pages_df.withColumn("host", extract_host(col("url"))).filter(
            "host != ''"
        )
        hashed_df = with_host_df.withColumn("outline", _compute_outline(col("html")))
        outlines_df = store(
            hashed_df.select("page", xxhash64("host").alias("site"), "outline.*")
        )
        templates_df = store(
            _find_templates(outlines_df, min_pages, core_share, inset_pages)
        )

        subtrees_df = outlines_df.select(
            "page", "site", explode("subtrees").alias("subtree")
        )
        matches_by_page = lookup_join(
            subtrees_df, templates_df, ["site", "subtree"], "semi"
        ).groupBy("page")
        deletions_df = materialize(
            matches_by_page.agg(collect_set("subtree").alias("deleted"))
        )

    joined_df = lookup_join(pages_df, deletions_df, ["page"])
    extracted_df = joined_df.withColumn(
        "main", _strip_templates(col("html"), col("deleted"))
    )
    return extracted_df.select("page_id", "url", "main.*")


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or an empty string if there is none."""
    return regexp_extract(lower(url), _HOST_PATTERN, 1)


def _find_templates(
    outlines_df: DataFrame, min_pages: int, core_share: float, inset_pages: int
) -> DataFrame:
    """Return the subtrees of each site that are frequent enough to be templates.

    Both counts use map-side aggregation, so very large hosts do not cause skew.
    """
    deduped_df = outlines_df.groupBy("site", "core").agg(
        F.min("subtrees").alias("subtrees")
    )
    site_sizes_df = deduped_df.groupBy("site").agg(count("*").alias("site_pages"))
    subtrees_df = deduped_df.select("site", explode("subtrees").alias("subtree"))
    frequent_df = (
        subtrees_df.groupBy("site", "subtree").count().filter(col("count") >= min_pages)
    )

    rule = col("subtree").bitwiseAND(_RULE_BITS)
    threshold = when(rule == _CENTRAL, core_share * col("site_pages"))
    is_template = col("count") >= threshold.when(rule == _INSET, inset_pages).otherwise(
        min_pages
    )
    return (
        lookup_join(frequent_df, site_sizes_df, ["site"])
        .filter(is_template)
        .select("site", "subtree")
    )


def _compute_outline(markup: Column) -> Column:
    """Return a struct of a page's ``core`` text hash and the hashes of its ``subtrees``."""

    @arrow_udf("core bigint, subtrees array<bigint>")
    def hash_subtrees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in ragged.iter_text_chunks(batches):
            core_hashes, subtree_hashes = [], []
            for page in map(parse_page, texts.to_pylist()):
                core_indices, hashes = compute_subtree_hashes(page)
                core_hashes.append(
                    _hash_text("\n".join(page.blocks[i].text for i in core_indices))
                )
                subtree_hashes.append(sorted({digest for _, digest in hashes}))
            yield ragged.to_struct_array(
                core=pa.array(core_hashes, pa.int64()),
                subtrees=pa.array(subtree_hashes, pa.list_(pa.int64())),
            )

    return hash_subtrees(markup)


def _strip_templates(markup: Column, template_hashes: Column) -> Column:
    @arrow_udf(
        "text string, n_chars bigint, n_template_blocks bigint, n_markup_blocks bigint"
    )
    def delete_subtrees(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, deletions in batches:
            for rows in ragged.iter_text_slices(texts):
                yield pa.array(
                    map(main_text, texts[rows].to_pylist(), deletions[rows].to_pylist())
                )

    return delete_subtrees(markup, template_hashes)


def main_text(markup: str, template_hashes: list[int] | None = None) -> dict:
    """Return a page's main text without the given template subtrees, plus removed block counts."""
    page = parse_page(markup)
    excluded_hashes = set(template_hashes or ())
    deleted = [
        element
        for element, digest in compute_subtree_hashes(page)[1]
        if digest in excluded_hashes
    ]
    block_indices = find_article(page, deleted).numbers
    text = "\n".join(page.blocks[i].text for i in block_indices)
    n_template_blocks = sum(get_block_mask(page, deleted))
    return {
        "text": text,
        "n_chars": len(text),
        "n_template_blocks": n_template_blocks,
        "n_markup_blocks": len(page.blocks) - n_template_blocks - len(block_indices),
    }


def compute_subtree_hashes(page: Page) -> tuple[list[int], list[tuple[Element, int]]]:
    """Return the page's core block indices and a hash of each candidate template subtree.

    Hashes cover tags and text but not attributes, which vary with the active menu item. The low
    bits encode whether the subtree overlaps the core. Insets get a second hash tagged ``_INSET``.
    """
    block_indices, is_marked = find_article(page)
    sizes = _sum_block_sizes(page, block_indices)
    if not is_marked:
        enclosing = [
            e
            for e in page.elements
            if 2 * sizes.of(e) > sizes.total and len(e.span) > 1
        ]
        block_indices = [
            i for i in block_indices if not enclosing or i in enclosing[0].span
        ]
        sizes = _sum_block_sizes(page, block_indices)

    hashes = []
    insets = _find_insets(page, block_indices, sizes) if is_marked else set()
    for element, digest in _compute_merkle_hashes(page):
        is_small_container = (
            element.tag in CONTAINER_TAGS and 2 * sizes.of(element) < sizes.total
        )
        if not (is_marked and sizes.of(element)) or is_small_container:
            rule = _CENTRAL if sizes.of(element) else _OUTSIDE
            hashes.append((element, digest & ~_RULE_BITS | rule))
        if element in insets:
            hashes.append((element, digest & ~_RULE_BITS | _INSET))
    return block_indices, hashes


def _find_insets(
    page: Page, block_indices: list[int], sizes: BlockPrefixSum
) -> set[Element]:
    """Return the containers in an article, excluding those that only wrap article content.

    A container is a wrapper if it holds only headings, quotations and similar content, or if
    containers with the same ``names`` together hold most of the text.
    """
    candidates = [
        element for element in page.elements if 0 < 2 * sizes.of(element) < sizes.total
    ]
    containers = [element for element in candidates if element.tag in CONTAINER_TAGS]
    if not containers:
        return set()

    size_by_names, last_start_by_names = Counter(), {}
    for element in reversed(containers):
        if element.end <= last_start_by_names.get(element.names, element.end):
            size_by_names[element.names] += sizes.of(element)
            last_start_by_names[element.names] = element.first
    is_content = get_block_mask(
        page, (element for element in candidates if element.tag in _CONTENT_TAGS)
    )
    other_sizes = _sum_block_sizes(
        page, [i for i in block_indices if not is_content[i]]
    )
    return {
        e
        for e in containers
        if other_sizes.of(e) and 2 * size_by_names[e.names] <= sizes.total
    }


def _compute_merkle_hashes(page: Page) -> Iterator[tuple[Element, int]]:
    """Yield each element with a hash of its tag, its own blocks and its children's hashes."""
    parts_by_start = {
        index: (block.text, index + 1) for index, block in enumerate(page.blocks)
    }
    for element in page.elements:
        contents, index = [element.tag], element.first
        while index < element.end:
            content, index = parts_by_start[index]
            contents.append(content)
        digest = _hash_text("\n".join(contents))
        parts_by_start[element.first] = (f" {digest}", element.end)
        yield element, digest


def _sum_block_sizes(page: Page, block_indices: list[int]) -> BlockPrefixSum:
    selected = set(block_indices)
    return BlockPrefixSum(
        len(block.text) * (i in selected) for i, block in enumerate(page.blocks)
    )


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63
