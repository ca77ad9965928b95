"""Main text extraction from web pages, using a minimum cut over a graph of text blocks.

A logistic classifier gives each block the log-odds of being content, which become its edge capacity from the source or
to the sink. Smoothness edges connect consecutive blocks and siblings. As a result, the minimum cut keeps a short line
or a link inside an article, and drops an isolated sentence inside a menu.

The classifier is weakly supervised and needs no manual labels. It is trained on a bounded sample of pages, with labels
derived from their article and boilerplate markup, and generalizes to pages without semantic markup.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from ranktide.llm.batches import map_records
from ranktide.llm.expressions import encode_utf8
from ranktide.llm.html_blocks import Block, Element, parse_page
from ranktide.llm.html_features import (
    MARKUP_FEATURES,
    BlockFeatures,
    extract_block_features,
)
from ranktide.llm.min_cut import minimum_cut
from ranktide.llm.tables import bounded_sample

# Default classifier weights. Training starts from these and regularizes towards them.
PRIOR_WEIGHTS = BlockFeatures(
    in_furniture=-16.0,
    in_article=6.0,
    in_main=1.5,
    beside_content=-5.0,
    constant=-2.5,
    link_share=-6.0,
    log_length=0.8,
    ends_sentence=0.5,
    is_prose=1.0,
    is_heading=1.5,
    family_share=3.0,
    short_member_share=1.5,
    in_thread=-2.0,
)

# Scale log-odds to integer capacities so that flow arithmetic is exact.
_CAPACITY_UNITS = 100
_L2_PENALTY = 0.05
_NEWTON_STEPS = 25
# Elements with no common ancestor within this many levels are all assigned the maximum distance.
_MAX_ANCESTOR_DEPTH = 4


def train_block_classifier(
    pages: DataFrame, max_pages: int = 500, max_blocks: int = 20_000
) -> BlockFeatures:
    """Fit weights on up to ``max_blocks`` blocks from a sample of up to ``max_pages`` rows of ``pages`` (html).

    Blocks in boilerplate markup are negative examples, and blocks with low link density in a page's largest article
    are positive. Each is used twice: once unchanged and once with its markup features zeroed. Returns
    ``PRIOR_WEIGHTS`` if there are no examples.
    """
    sample_df = bounded_sample(
        pages.select(encode_utf8("html").alias("html")), max_pages
    )
    labelled_df = map_records(
        sample_df, _labelled_blocks, "features array<double>, is_content boolean"
    )
    examples = labelled_df.orderBy(xxhash64("features")).limit(max_blocks).collect()
    if not examples:
        return PRIOR_WEIGHTS
    features, labels = (np.array(column * 2, float) for column in zip(*examples))
    features[len(examples) :, :MARKUP_FEATURES] = 0
    return BlockFeatures(
        *_fit_logistic(features, labels, np.array(PRIOR_WEIGHTS)).tolist()
    )


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = PRIOR_WEIGHTS, smoothness: float = 2.0
) -> DataFrame:
    """The content of each row of ``pages`` (page_id, url, html): page_id, url, text, n_blocks, n_kept_blocks.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by line
    feeds in page order. ``<br>`` ends a block. ``smoothness`` is the cost, in log-odds, of parting two adjacent
    siblings. Pages are read whole and where they lie, without a shuffle.

    Null html, or a page without content, gives an empty text. A block that costs the same either way is dropped.
    Every row gets a result, also with a null or repeated id or URL, and an empty table none. Other columns are ignored.
    """

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            elements, blocks = parse_page(html.decode("utf-8-sig", errors="replace"))
            content_texts = [
                block.text
                for block in select_content_blocks(
                    elements, blocks, weights, smoothness
                )
            ]
            yield page_id, url, "\n".join(content_texts), len(blocks), len(
                content_texts
            )

    input_df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        encode_utf8("html").alias("html"),
    )
    return map_records(
        input_df,
        extract_partition,
        "page_id bigint, url string, text string, n_blocks int, n_kept_blocks int",
    )


def select_content_blocks(
    elements: Sequence[Element],
    blocks: Sequence[Block],
    weights: BlockFeatures,
    smoothness: float,
) -> list[Block]:
    """Return the blocks of a page that the minimum cut labels as content."""
    if not blocks:
        return []
    log_odds = np.array(extract_block_features(elements, blocks), float) @ np.array(
        weights
    )
    edges = (
        (u, v, round(smoothness * affinity * _CAPACITY_UNITS))
        for u, v, affinity in _smoothness_edges(blocks)
    )
    content_mask = minimum_cut(
        np.rint(log_odds * _CAPACITY_UNITS).astype(int).tolist(), edges
    )
    return [block for block, is_content in zip(blocks, content_mask) if is_content]


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield index pairs of blocks that tend to share a label, each with an affinity of at most 1.

    Each block is connected to the preceding block, with an affinity that decreases with tree distance. It is also
    connected to its previous sibling when other blocks lie between them.
    """
    last_index_by_parent: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, 2 / max(
                _tree_distance(blocks[index - 1].element, block.element), 2
            )
        if (
            sibling_index := last_index_by_parent.get(block.element.parent, index - 1)
        ) != index - 1:
            yield sibling_index, index, 0.5
        last_index_by_parent[block.element.parent] = index


def _tree_distance(first: Element, second: Element) -> int:
    if first.parent is second.parent:
        return 2
    steps_from_first = {
        element: steps
        for steps, element in enumerate(
            islice(_iter_ancestors(first), _MAX_ANCESTOR_DEPTH)
        )
    }
    for steps, element in enumerate(
        islice(_iter_ancestors(second), _MAX_ANCESTOR_DEPTH)
    ):
        if element in steps_from_first:
            return steps + steps_from_first[element]
    return 2 * _MAX_ANCESTOR_DEPTH


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _labelled_blocks(pages: Iterator[tuple]) -> Iterator[tuple]:
    for (html,) in pages:
        for features in extract_block_features(
            *parse_page(html.decode("utf-8-sig", errors="replace"))
        ):
            if (
                features.in_furniture
                or features.in_article == 1
                and features.link_share < 0.5
            ):
                yield list(map(float, features)), not features.in_furniture


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Minimize the mean log loss plus an L2 penalty towards ``prior``, using Newton steps with a fixed Hessian bound."""
    hessian_bound = features.T @ features / (4 * len(labels)) + _L2_PENALTY * np.eye(
        len(prior)
    )
    weights = prior
    for _ in range(_NEWTON_STEPS):
        residuals = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        gradient = features.T @ residuals / len(labels) + _L2_PENALTY * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights
