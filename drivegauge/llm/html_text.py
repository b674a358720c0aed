"""Main-text extraction from web pages using a minimum cut over their text blocks.

A logistic classifier scores each block with its log odds of being content. The score becomes the
block's capacity from the source (content) or to the sink (boilerplate). Consecutive and sibling
blocks are connected by edges whose weight decreases with DOM tree distance. The minimum cut is the
labelling that best fits both scores and edges, so a bare link or a one-word line stays with its
article. Extraction is a scan and needs no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivegauge.llm.frames import bounded_sample, sanitize_text
from drivegauge.llm.html_blocks import Block, Element, is_landmark, parse_blocks
from drivegauge.llm.min_cut import find_source_side
from drivegauge.llm.tasks import Columns, annotate_texts, map_texts
from drivegauge.schema import column

# Feature weights, in log odds of being content. Shape weights are adjusted by training; markup
# weights apply to the page author's own markup and stay fixed.
_SHAPE_WEIGHTS = {
    "bias": -2.5,
    "log_words": 0.6,
    "link_share": -8.0,
    "ends_sentence": 0.7,
    "paragraph": 0.8,
    "heading": 1.5,
    "notice_words": -2.5,
    "in_densest": 3.0,
}
_MARKUP_WEIGHTS = {
    "in_article": 4.5,
    "beside_article": -4.0,
    "other_article": -12.0,
    "beside_headline": -2.5,
    "in_main": 1.0,
    "beside_main": -4.0,
    "furniture": -40.0,
}
PRIOR_WEIGHTS = _SHAPE_WEIGHTS | _MARKUP_WEIGHTS

_PARAGRAPHS = frozenset(("p", "blockquote", "pre"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_NOTICE = re.compile(
    "©|cookies|rights reserved|privacy policy|subscribe|sign up|advertisement"
)
_COPYRIGHT_LINE = re.compile(r"©|copyright (©|\(c\)|\d{4})", re.IGNORECASE)
_MAX_NOTICE_CHARS = 300
# Titles of sections that follow an article but are not part of it.
_BOILERPLATE_TITLE = re.compile(
    r"(\d+ |reader )?(comments?|responses|replies)( \(\d+\))?:?|leave a (comment|reply)"
    r"|related (articles|links|posts|stories)|most (popular|read)",
    re.IGNORECASE,
)
_MAX_TREE_DISTANCE = 8
_UNITS_PER_LOG_ODDS = 1000
_NEWTON_STEPS = 25


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = PRIOR_WEIGHTS,
    smoothness: float = 2.0,
    html_col: str = "html",
) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with newlines. ``smoothness`` is the penalty, in log odds, for labelling two adjacent
    siblings differently. Null HTML and pages without an article yield an empty string. Pages are
    never truncated, and each row is processed independently. Ties are resolved as boilerplate.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        texts = [
            extract_page_text(html, weights, smoothness)
            for html in html_batch.to_pylist()
        ]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return annotate_texts(pages, html_col, extract_batch, "text string, n_chars long")


def extract_page_text(
    html: str, weights: Mapping[str, float] = PRIOR_WEIGHTS, smoothness: float = 2.0
) -> str:
    """Extract the main text of a single page."""
    blocks = parse_blocks(html)
    scores = [
        round(
            _UNITS_PER_LOG_ODDS
            * sum(weights[name] * value for name, value in row.items())
        )
        for row in _extract_features(blocks)
    ]
    is_content = find_source_side(
        scores, _build_edges(blocks, _UNITS_PER_LOG_ODDS * smoothness)
    )
    return "\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def fit_block_classifier(
    pages: DataFrame,
    sample_pages: int = 500,
    blocks_per_page: int = 64,
    prior_weight: float = 0.02,
    seed: int = 0,
    id_col: str = "page_id",
    html_col: str = "html",
) -> dict[str, float]:
    """Fit the block classifier on pages with semantic markup, for use on pages without it.

    Blocks in an ``article`` element and blocks flagged as boilerplate are the training examples,
    and the logistic regression uses only their shape features. Samples at most ``sample_pages``
    pages and at most ``blocks_per_page`` evenly spaced blocks from each. Returns ``PRIOR_WEIGHTS``
    if either class has no examples.
    """
    html_df = pages.select(
        column(id_col).alias("id"), sanitize_text(html_col).alias("text")
    )

    def extract_examples(batch: pa.RecordBatch) -> Iterator[Columns]:
        sampled_rows = []
        for html in batch["text"].to_pylist():
            feature_rows = _extract_features(parse_blocks(html))
            labelled_rows = [
                row for row in feature_rows if row["in_article"] or row["furniture"]
            ]
            sampled_rows += labelled_rows[
                :: math.ceil(len(labelled_rows) / blocks_per_page) or 1
            ]
        yield {
            "shape": [
                [float(row[name]) for name in _SHAPE_WEIGHTS] for row in sampled_rows
            ],
            "is_content": [not row["furniture"] for row in sampled_rows],
        }

    sample = bounded_sample(html_df, F.col("id"), sample_pages, seed)
    examples = map_texts(
        sample, extract_examples, "shape array<double>, is_content boolean"
    ).toArrow()
    if len(examples["is_content"].unique()) < 2:
        return dict(PRIOR_WEIGHTS)
    features = np.array(examples["shape"].to_pylist())
    labels = examples["is_content"].to_numpy()
    weights = prior = np.array([*_SHAPE_WEIGHTS.values()])
    # The logistic loss has curvature at most 1/4, so steps with this Hessian bound never overshoot.
    hessian_bound = features.T @ features / (4 * len(labels)) + prior_weight * np.eye(
        len(prior)
    )
    for _ in range(_NEWTON_STEPS):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        gradient = features.T @ errors / len(labels) + prior_weight * (weights - prior)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return PRIOR_WEIGHTS | dict(zip(_SHAPE_WEIGHTS, weights.tolist()))


def _extract_features(blocks: Sequence[Block]) -> list[dict[str, float]]:
    is_boilerplate = _flag_boilerplate(blocks)
    unflagged = [block for block, flagged in zip(blocks, is_boilerplate) if not flagged]
    articles = _find_main_articles(unflagged)
    candidates = [
        block
        for block in unflagged
        if not block.box.article or block.box.article in articles
    ]
    main_blocks = [block for block in candidates if block.box.in_declared_main]
    has_article = bool(articles)
    has_main = bool(main_blocks)
    densest = _find_densest_range(main_blocks or candidates)
    has_headline = (
        any(blocks[index].box.tag == "h1" for index in densest) and len(densest) > 1
    )
    return [
        {
            "bias": 1,
            "log_words": min(math.log1p(len(block.text) / 6), 5),
            "link_share": block.link_share,
            "ends_sentence": block.text[-1] in '.!?…。"”',
            "paragraph": block.box.tag in _PARAGRAPHS,
            "heading": block.box.tag in _HEADINGS,
            "notice_words": not block.box.article and _is_notice(block.text),
            "in_densest": index in densest,
            "in_article": block.box.article in articles,
            "beside_article": has_article and not block.box.article,
            "other_article": bool(block.box.article)
            and block.box.article not in articles,
            "beside_headline": has_headline
            and not has_article
            and index not in densest,
            "in_main": block.box.in_main,
            "beside_main": has_main
            and not has_article
            and not block.box.in_declared_main,
            "furniture": is_boilerplate[index],
        }
        for index, block in enumerate(blocks)
    ]


def _find_main_articles(blocks: Sequence[Block]) -> set[Element]:
    """Find the ``article`` elements that hold the main text rather than comments or teasers.

    Prefer articles with both a headline and body text. Failing that, return none if a headline
    outside them has more body text next to it than any of them has. Otherwise return the outermost
    articles with body text.
    """
    headlines = [block for block in blocks if block.box.tag == "h1"]
    headline_containers = {_find_container(block) for block in headlines}
    body_chars: Counter[Element | None] = Counter()
    for block in blocks:
        is_eligible = block.box.article or _find_container(block) in headline_containers
        if is_eligible and block.box.tag not in _HEADINGS:
            body_chars[block.box.article] += block.plain_chars
    outside_chars = body_chars.pop(None, 0)
    if headline_articles := {
        block.box.article for block in headlines if body_chars[block.box.article]
    }:
        return headline_articles
    if outside_chars > max(body_chars.values(), default=0) and not any(
        h1.box.article for h1 in headlines
    ):
        return set()
    articles = {block.box.article for block in blocks} - {None}
    return {article for article in articles if not body_chars[article.parent.article]}


def _is_notice(text: str) -> bool:
    return len(text) <= _MAX_NOTICE_CHARS and bool(_NOTICE.search(text.lower()))


def _flag_boilerplate(blocks: Sequence[Block]) -> list[bool]:
    """Flag boilerplate blocks, exempting article headlines and whole-page wrappers."""
    cum_chars = list(accumulate((len(block.text) for block in blocks), initial=0))
    cum_headlines = list(
        accumulate((block.box.tag == "h1" for block in blocks), initial=0)
    )
    chars_by_marker: Counter[Element | None] = Counter()
    for block in blocks:
        chars_by_marker[block.furniture] += block.plain_chars

    def marker_applies(marker: Element, block: Block) -> bool:
        parent, article = marker.parent, block.box.article
        if (
            block.box.tag == "h1"
            and (parent.article or parent.in_main)
            and not parent.furniture
        ):
            return False
        has_headline = cum_headlines[marker.end] > cum_headlines[marker.first]
        has_most_text = (
            2 * (cum_chars[marker.end] - cum_chars[marker.first]) > cum_chars[-1]
        )
        has_article = (
            article is not parent.article
            and chars_by_marker[marker] > chars_by_marker[None]
        )
        return is_landmark(marker) or not (
            has_headline and (has_most_text or has_article)
        )

    def is_copyright(block: Block) -> bool:
        is_short = len(block.text) <= _MAX_NOTICE_CHARS
        return (
            is_short
            and not block.box.article
            and bool(_COPYRIGHT_LINE.match(block.text))
        )

    flags, boilerplate_end = [], 0
    for index, block in enumerate(blocks):
        container = _find_container(block)
        is_title = container.first == index and _BOILERPLATE_TITLE.fullmatch(block.text)
        if is_title and cum_headlines[container.end] == cum_headlines[index] > 0:
            boilerplate_end = max(boilerplate_end, container.end)
        is_marked = bool(block.furniture and marker_applies(block.furniture, block))
        flags.append(is_marked or index < boilerplate_end or is_copyright(block))
    return flags


def _find_container(block: Block) -> Element:
    """Return the nearest enclosing element with multiple blocks, or else the outermost one."""
    container = block.box
    while container.parent and container.end - container.first < 2:
        container = container.parent.box
    return container


def _find_densest_range(blocks: Sequence[Block]) -> range:
    """Return the block index range of the element that directly contains the most plain text.

    Text one level deeper gets half weight unless it is in a ``section``. Text in the same container
    as a headline gets triple weight.
    """
    headline_containers = {
        _find_container(block) for block in blocks if block.box.tag == "h1"
    }
    scores: Counter[Element] = Counter()
    for block in blocks:
        container = _find_container(block)
        scores[container] += block.plain_chars * (
            3 if container in headline_containers else 1
        )
        if container.parent:
            scores[container.parent.box] += block.plain_chars / (
                1 if container.tag == "section" else 2
            )
    densest = max(scores, key=scores.get, default=Element(""))
    return range(densest.first, densest.end)


def _build_edges(
    blocks: Sequence[Block], base_weight: float
) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges connecting each block to the previous block and its previous sibling."""
    last_child_index: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].box, block.box)
            yield index - 1, index, round(base_weight / max(distance - 1, 1))
        sibling_index = last_child_index.get(block.box.parent, index - 1)
        if sibling_index < index - 1:
            yield sibling_index, index, round(base_weight / 2)
        last_child_index[block.box.parent] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
