"""Extract the main text of web pages using minimum-cut labelling.

A classifier scores each text block with its log-odds of being content. The score sets the capacity of an edge from the
source if positive, or to the sink if negative. Consecutive blocks and DOM siblings are joined by smoothness edges,
weighted more heavily the closer the blocks are. The minimum cut then gives the optimal labelling: a short line inside
an article is kept, while a long notice inside a footer is dropped.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from plantbook.llm.flows import FlowNetwork
from plantbook.llm.html_blocks import Page, TextBlock, read_page
from plantbook.llm.page_layout import PageRegion, classify_block_regions, tree_distance
from plantbook.llm.tasks import Result, map_batches, sanitise_text

# Weights for the intercept, log text length, link density and terminal punctuation. Also used to initialise fitting.
PRIOR_WEIGHTS = (-3.0, 0.8, -8.0, 1.0)

# Log-odds adjustment for each page region, and the cap on the log-odds from text features alone.
_REGION_LOG_ODDS = {
    PageRegion.ARTICLE: 5.0,
    PageRegion.ELSEWHERE: -3.5,
    PageRegion.FURNITURE: -12.0,
}
_MAX_TEXT_LOG_ODDS = 4.0
_HEADLINE_LOG_ODDS = 4.0

# Penalty, in log-odds, for labelling adjacent siblings differently. It decays with the square of the tree distance.
_SMOOTHNESS = 1.5
_MAX_TREE_DISTANCE = 12

# Scale factor for converting log-odds to integer capacities.
_CAPACITY_SCALE = 100

# Strength of the L2 regularisation towards the prior weights, and the number of Newton iterations.
_PRIOR_STRENGTH = 0.1
_NEWTON_ITERATIONS = 12


def fit_block_weights(
    pages: DataFrame, sample_pages: int = 1_000, sample_blocks: int = 20_000
) -> tuple[float, ...]:
    """Fit the block classifier by logistic regression, using weak labels from pages with informative markup.

    No manual labels are needed: ARTICLE blocks are labelled as content and FURNITURE blocks as boilerplate. About
    `sample_pages` pages are sampled by a hash of page_id, and at most `sample_blocks` distinct examples from them are
    used. Returns the prior weights unless the sample contains both classes.
    """

    def extract_examples(batch: pa.RecordBatch) -> Result:
        return [
            {
                "features": _extract_block_features(block),
                "is_content": region is PageRegion.ARTICLE,
            }
            for page in map(read_page, batch["html"].to_pylist())
            for block, region in zip(page.blocks, classify_block_regions(page))
            if region is not PageRegion.ELSEWHERE
        ]

    sampled_df = pages.filter(
        f"pmod(xxhash64(page_id), {max(pages.count() // sample_pages, 1)}) = 0"
    )
    schema = "features array<double>, is_content boolean"
    examples_df = map_batches(
        sampled_df.select(sanitise_text("html")), extract_examples, schema, "html"
    )
    counts_df = examples_df.groupBy("features", "is_content").count()
    sample = counts_df.orderBy(xxhash64("features", "is_content")).take(sample_blocks)
    if len({row.is_content for row in sample}) < 2:
        return PRIOR_WEIGHTS
    return _fit_logistic_regression(*map(np.array, zip(*sample)))


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Extract the main text from each row of `pages` (page_id, url, html), returning (page_id, url, text).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    page order. Null or empty pages, and pages with no content, yield an empty string. No shuffle is required.
    """

    def extract_batch(batch: pa.RecordBatch) -> Result:
        texts = [extract_page_text(html, weights) for html in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    input_df = pages.select("page_id", col("url").cast("string"), sanitise_text("html"))
    return map_batches(
        input_df, extract_batch, "page_id bigint, url string, text string", "html"
    )


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Extract the main text from a single HTML page."""
    page = read_page(html)
    if not page.blocks:
        return ""
    return "\n".join(
        page.blocks[idx].text
        for idx in label_blocks(
            _compute_block_log_odds(page, weights), _build_block_edges(page.blocks)
        )
    )


def label_blocks(
    log_odds: Sequence[float], edges: Iterable[tuple[int, int, float]]
) -> list[int]:
    """Return the content block indices of the labelling that minimises unary (log-odds) plus pairwise (edge) costs."""
    network = FlowNetwork(len(log_odds))
    for idx, score in enumerate(log_odds):
        tail, head = (network.source, idx) if score > 0 else (idx, network.sink)
        network.connect(tail, head, round(abs(score) * _CAPACITY_SCALE))
    for left, right, weight in edges:
        network.connect(left, right, round(weight * _CAPACITY_SCALE), both_ways=True)
    return network.minimum_cut()


def _extract_block_features(block: TextBlock) -> tuple[float, ...]:
    return (
        1.0,
        log1p(len(block.text)),
        block.link_share,
        float(block.text[-1] in ".!?…。"),
    )


def _compute_block_log_odds(page: Page, weights: Sequence[float]) -> list[float]:
    text_scores = np.minimum(
        np.array([_extract_block_features(block) for block in page.blocks]) @ weights,
        _MAX_TEXT_LOG_ODDS,
    )
    return [
        score
        + _REGION_LOG_ODDS[region]
        + _HEADLINE_LOG_ODDS
        * (region is PageRegion.ARTICLE and block.element.tag == "h1")
        for block, score, region in zip(
            page.blocks, text_scores.tolist(), classify_block_regions(page)
        )
    ]


def _build_block_edges(blocks: Sequence[TextBlock]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges between consecutive blocks, and between non-adjacent siblings of the same kind."""
    for idx, (left, right) in enumerate(pairwise(blocks)):
        distance = max(
            tree_distance(left.element, right.element, _MAX_TREE_DISTANCE), 2
        )
        yield idx, idx + 1, _SMOOTHNESS * (2 / distance) ** 2
    last_seen: dict[tuple, int] = {}
    for idx, block in enumerate(blocks):
        sibling_key = block.element.parent, block.element.kind
        if last_seen.get(sibling_key, idx) < idx - 1:
            yield last_seen[sibling_key], idx, _SMOOTHNESS / 2
        last_seen[sibling_key] = idx


def _fit_logistic_regression(
    features: np.ndarray, is_content: np.ndarray, counts: np.ndarray
) -> tuple[float, ...]:
    """Minimise a class-balanced logistic loss using Newton's method."""
    sample_weights = (
        counts
        / np.where(is_content, counts[is_content].sum(), counts[~is_content].sum())
        / 2
    )
    weights = np.array(PRIOR_WEIGHTS)
    for _ in range(_NEWTON_ITERATIONS):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (
            sample_weights * (probs - is_content)
        ) + _PRIOR_STRENGTH * (weights - PRIOR_WEIGHTS)
        # Use an upper bound on the Hessian so that every step decreases the loss.
        hessian_bound = (
            features.T * sample_weights / 4 @ features
            + _PRIOR_STRENGTH * np.eye(len(weights))
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return tuple(weights.tolist())
