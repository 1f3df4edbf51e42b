"""Main content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Prose has a high text-to-tag ratio and navigation has a low one. Each line's ratio is smoothed over
its neighbours, and 2-means clustering of the smoothed values gives the content threshold. Smoothing
blurs a region's boundaries, so they are then snapped to those of the enclosing element.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.corpus import ensure_parallelism, text_or_empty
from claimsift.llm.html_lines import HEADING_TAGS, Block, Line, parse_lines

DEFAULT_SMOOTHING_SIGMA = 1.0

_CONTAINER_TAGS = frozenset("article center div form html main section td".split())
_HEADLINE_BONUS = 4


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted mean of each value's neighbourhood."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(values)), kernel)
    return (np.convolve(values, kernel) / weights)[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper 2-means cluster, with the lower centroid fixed at 0.

    Fixing that centroid avoids splitting a page that is entirely prose.
    """
    descending = np.sort(values)[::-1]
    explained_sum_squares = descending.cumsum() ** 2 / np.arange(1, len(values) + 1)
    return descending[explained_sum_squares.argmax()]


def _prefix_sums(values) -> list:
    return [0, *np.cumsum(values).tolist()]


def _within(prefix_sums: list, block: Block):
    return prefix_sums[block.end] - prefix_sums[block.first]


def _boilerplate_mask(
    lines: list[Line], blocks: list[Block], prose_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines marked up as boilerplate, such as menus, adverts and comments."""
    char_sums = _prefix_sums(prose_chars)
    headline_sums = _prefix_sums([line.block.tag == "h1" for line in lines])
    depth_deltas = np.zeros(len(lines) + 1, int)
    in_article = {None: False}
    for block in blocks:
        in_article[block] = in_article[block.parent] or block.tag in ("article", "main")
        if not block.furniture:
            continue
        is_header = block.furniture == {"header"}
        has_headline = _within(headline_sums, block) > 0
        has_most_text = (
            block.end - block.first > 2
            and _within(char_sums, block) > char_sums[-1] / 2
        )
        if has_headline and has_most_text and not is_header:
            # Keep elements that wrap the whole page, such as a form or a "layout-sidebar".
            continue
        depth_deltas[block.first] += 1
        depth_deltas[block.end] -= 1
        is_nested = block.parent.parent is not None and block.names not in (
            "",
            "header",
        )
        if is_header and (in_article[block] or is_nested and "site" not in block.names):
            # Keep the headings in an article's own header, since they include its title.
            for line_idx in range(block.first, block.end):
                if lines[line_idx].block.tag in HEADING_TAGS:
                    depth_deltas[line_idx] -= 1
                    depth_deltas[line_idx + 1] += 1
    return depth_deltas[:-1].cumsum() > 0


def _contains_block(outer: Block, inner: Block) -> bool:
    return outer.first <= inner.first and inner.end <= outer.end


def _find_content_regions(
    lines: list[Line],
    blocks: list[Block],
    prose_chars: np.ndarray,
    is_dense: np.ndarray,
) -> list[Block]:
    """Return the main text-dense element and all other candidates in its headline's container."""
    container_of, article_of = {}, {None: None}
    for block in blocks:
        is_content_root = block.tag in ("article", "html", "main")
        is_container = (
            is_content_root
            or block.tag in _CONTAINER_TAGS
            and block.end - block.first > 1
        )
        article_of[block] = (
            block if block.tag == "article" else article_of[block.parent]
        )
        container_of[block] = article_of[block] or (
            block if is_container else container_of[block.parent]
        )
    is_headline = np.array([line.block.tag == "h1" for line in lines]) & (
        prose_chars > 0
    )
    headline_sums = _prefix_sums(is_headline)
    scores = Counter()
    for line_idx in np.flatnonzero(is_dense | is_headline):
        scores[container_of[lines[line_idx].block]] += prose_chars[line_idx]

    def score_candidate(block: Block) -> tuple:
        has_headline = _within(headline_sums, block) > 0
        follows_headline = block.first > 0 and is_headline[block.first - 1]
        bonus = _HEADLINE_BONUS if has_headline or follows_headline else 1
        return has_headline and block.tag == "article", scores[block] * bonus

    region = max(scores, key=score_candidate)
    # An article may be split across similar sibling elements, with its title just before them.
    body_sums = _prefix_sums(
        prose_chars * [line.block.tag not in HEADING_TAGS for line in lines]
    )
    sibling_chars = Counter()
    for block in blocks[1:]:
        if block.names or block.tag == "section":
            sibling_chars[block.parent, block.tag, block.names] += _within(
                body_sums, block
            )
    while region.parent and region.tag not in ("article", "main"):
        region_chars = max(
            _within(body_sums, region),
            sibling_chars[region.parent, region.tag, region.names],
        )
        if region_chars < _within(body_sums, region.parent):
            break
        region = region.parent

    headline_indices = np.flatnonzero(is_headline[: region.end])
    if not len(headline_indices):
        return [region]
    container = container_of[lines[headline_indices[-1]].block]
    if region.tag in ("article", "main"):
        # The article is explicitly delimited, so a headline further out belongs to the site.
        if container is not region.parent or container.parent is None:
            return [region]
    else:
        # A headline may share a wrapper with a byline or lead, apart from the higher-scoring body.
        max_subtree_score = Counter()
        for block in reversed(blocks[1:]):
            max_subtree_score[block] = max(max_subtree_score[block], scores[block])
            max_subtree_score[block.parent] = max(
                max_subtree_score[block.parent], max_subtree_score[block]
            )
        ancestor = container.parent
        while ancestor and _contains_block(container, ancestor):
            ancestor = ancestor.parent
        is_wrapper = (
            ancestor and ancestor.parent and container.tag not in ("article", "main")
        )
        if is_wrapper and max_subtree_score[ancestor] > max_subtree_score[container]:
            container = ancestor
    if not _contains_block(container, region):
        return [region]
    return [
        region,
        *(candidate for candidate in scores if _contains_block(container, candidate)),
    ]


def extract_article_text(html: str, sigma: float = DEFAULT_SMOOTHING_SIGMA) -> str:
    """Return a page's article text in document order, one block per line."""
    lines, blocks = parse_lines(html)
    line_chars = np.array([len(line.text) for line in lines], int)
    prose_chars = line_chars - np.array([line.link_chars for line in lines], int)
    is_boilerplate = _boilerplate_mask(lines, blocks, prose_chars)
    prose_chars[is_boilerplate] = 0
    if not prose_chars.any():
        return ""
    ratio = prose_chars / np.maximum([line.n_tags for line in lines], 1)
    smoothed = gaussian_smooth(np.log1p(ratio), sigma)
    in_content = smoothed >= two_means_threshold(np.where(prose_chars > 0, smoothed, 0))
    is_dense = in_content & (prose_chars > 0)

    regions = _find_content_regions(lines, blocks, prose_chars, is_dense)
    indices = np.arange(len(lines))
    tags = np.array([line.block.tag for line in lines])
    is_paragraph = np.isin(tags, ["p", *HEADING_TAGS])
    spans = [(region.first, region.end) for region in regions if region.parent]
    if len(spans) < len(regions):
        # No element delimits the article, so use the span of the dense lines and paragraphs.
        content_indices = np.flatnonzero(
            is_dense | is_paragraph & (2 * prose_chars > line_chars)
        )
        spans.append((content_indices[0], content_indices[-1] + 1))
    start, end = np.min(spans), np.max(spans)
    in_article = (indices >= start) & (indices < end) | (indices == start - 1) & (
        tags == "h1"
    )
    in_article &= ~is_boilerplate
    is_text = in_article & (
        (2 * prose_chars > line_chars) | is_paragraph & is_dense | (tags == "h1")
    )
    # Keep link-only subheadings, such as anchored ones, when article text follows them.
    precedes_text = np.append((is_text & (tags != "h1"))[1:], False)
    is_text |= in_article & np.isin(tags, [*HEADING_TAGS]) & precedes_text
    return "\n".join(lines[i].text for i in np.flatnonzero(is_text))


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    text_col: str = "text",
    sigma: float = DEFAULT_SMOOTHING_SIGMA,
) -> DataFrame:
    """Add each page's article text as ``text_col``, smoothing over about ``sigma`` lines.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Pages are independent, so extraction needs no shuffle.

    Null or empty HTML and pages without an article yield an empty string. Malformed HTML is parsed
    on a best-effort basis, and long pages are not truncated. All rows, including duplicates, and
    all columns are preserved; an existing ``text_col`` is overwritten. Empty input yields no rows.
    """
    if sigma <= 0:
        raise ValueError(f"sigma must be positive, not {sigma}")

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        decoded = (page.as_py().decode(errors="replace") for page in html_batch)
        return pa.array(
            (extract_article_text(page, sigma) for page in decoded),
            pa.string(),
            size=len(html_batch),
        )

    return ensure_parallelism(pages).withColumn(
        text_col, extract(text_or_empty(html_col).cast("binary"))
    )
