"""Extract the main content of a web page using a minimum cut over its text blocks.

A log-linear classifier gives each block the log odds of being content. This is the cost of
mislabelling the block, and becomes its capacity from the source or to the sink. Smoothness edges
connect adjacent and sibling blocks, with higher weights for blocks closer in the DOM tree. The
cut therefore keeps a short line inside an article, and drops an isolated sentence among menus.
"""

import functools
import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from wireloom.llm.frames import make_text_udf
from wireloom.llm.html_blocks import Block, Element, parse_blocks
from wireloom.llm.min_cut import find_source_side
from wireloom.llm.page_layout import PARAGRAPH_CHARACTERS, Layout

# Separate patterns: an article may end in its own legal line, but not in a notice to site visitors.
_LEGAL = re.compile(r"©|all rights reserved|privacy policy|terms of (use|service)")
_NOTICE = re.compile(
    r"(we|site) uses? cookies|our newsletter|^©|^(share (this|on)|follow us)\b"
    r"|^(advertisement|sponsored|related|read (more|also))\s*(:|$)"
)
_NOTICE_CHARACTERS = 200
_MAX_TREE_DISTANCE = 6
_CAPACITY_UNITS = 100


class Features(NamedTuple):
    """Classifier features for a block. The defaults are the weights before training."""

    prior: float = -3.5
    length: float = 2.0
    sentence: float = 0.7
    links: float = -7.0
    legal: float = -2.0
    notice: float = -9.0
    in_body: float = 4.5
    in_article: float = 0.5
    in_chrome: float = -16.0
    headline: float = 7.0


@dataclass(frozen=True)
class Costs:
    """Classifier weights (log odds) and penalties for giving related blocks different labels."""

    weights: Features = Features()
    adjacent: float = 1.0
    siblings: float = 1.0


def extract_main_text(pages: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (one line per content block), without a shuffle.

    Null or empty ``html``, or a page without content, yields empty text. Pages are parsed in full
    regardless of length or depth, and blocks tied between the two labels are dropped. Each input
    row produces one output row, even if its id or URL is null or duplicated. Other columns are
    ignored, and empty input yields empty output.
    """
    extract_udf = make_text_udf(
        functools.partial(_extract_batch, costs=costs), "text string"
    )
    return pages.select("page_id", "url", extract_udf("html")["text"].alias("text"))


def main_text(markup: str, costs: Costs = Costs()) -> str:
    elements, blocks = parse_blocks(markup)
    layout = Layout(elements, blocks)
    features = (block_features(block, layout) for block in blocks)
    log_odds = [sum(map(operator.mul, costs.weights, values)) for values in features]
    capacities = [round(_CAPACITY_UNITS * logit) for logit in log_odds]
    is_content = find_source_side(
        capacities, _build_smoothness_edges(blocks, layout, costs)
    )
    return "\n".join(
        block.text for block, keep in zip(blocks, is_content, strict=True) if keep
    )


def block_features(block: Block, layout: Layout) -> Features:
    text, element = block.text, block.element
    short_text = text.lower() if len(text) < _NOTICE_CHARACTERS else ""
    return Features(
        prior=1,
        length=min(len(text) / PARAGRAPH_CHARACTERS, 1),
        sentence=text[-1] in '.!?…。"”',
        links=block.link_share,
        legal=bool(_LEGAL.search(short_text)),
        notice=bool(_NOTICE.search(short_text)),
        in_body=element in layout.body,
        in_article=element in layout.article,
        in_chrome=element in layout.chrome,
        headline=element is layout.headline,
    )


def _extract_batch(column: pa.Array, costs: Costs) -> dict:
    return {"text": [main_text(markup, costs) for markup in column.to_pylist()]}


def _build_smoothness_edges(
    blocks: list[Block], layout: Layout, costs: Costs
) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges between adjacent blocks and between sibling blocks.

    Boilerplate inside the body is skipped, since an advert carries no signal about its neighbours.
    """
    previous, last_child = None, {}
    for index, block in enumerate(blocks):
        if block.element in layout.body and block.element in layout.chrome:
            continue
        if previous is not None:
            distance = _tree_distance(blocks[previous].element, block.element)
            yield previous, index, round(
                _CAPACITY_UNITS * costs.adjacent / max(distance - 1, 1)
            )
        if block.element.box in last_child:
            yield last_child[block.element.box], index, round(
                _CAPACITY_UNITS * costs.siblings
            )
        previous = last_child[block.element.box] = index


def _tree_distance(left: Element, right: Element) -> int:
    """Return the tree distance between two elements, capped at ``_MAX_TREE_DISTANCE``."""
    for distance in range(_MAX_TREE_DISTANCE):
        if left is right:
            return distance
        left, right = (
            (left.box, right) if left.depth >= right.depth else (left, right.box)
        )
    return _MAX_TREE_DISTANCE
