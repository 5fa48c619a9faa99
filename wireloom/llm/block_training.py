"""Train the block classifier that supplies the initial costs for a page's minimum cut.

Labels come from pages with known article text, or from semantic markup in the crawl itself. In
both cases Spark aggregates blocks by their features rounded to one decimal place, so at most about
30,000 rows are collected. The model is logistic regression regularized towards the initial weights.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from wireloom.llm.arrays import sigmoid
from wireloom.llm.frames import sanitize_text
from wireloom.llm.html_blocks import Block, Element, parse_blocks
from wireloom.llm.main_text import Costs, Features, block_features
from wireloom.llm.page_layout import Layout
from wireloom.llm.workers import configure_arrow_batch_size

_SEMANTIC_TAGS = frozenset(
    "article aside dialog footer form header main menu nav".split()
)
_FITTING_STEPS = 1_000

# A block's features rounded to one decimal place, followed by its label.
TrainingSample = tuple[float, ...]


def fit_costs(examples: DataFrame, start: Costs = Costs()) -> Costs:
    """Fine-tune ``start`` on examples with ``html`` and expected ``text`` columns.

    Nulls are treated as empty strings. With no examples, the costs are unchanged.
    """

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for markup, text in zip(*batch.to_pydict().values(), strict=True):
                (elements, blocks), expected = parse_blocks(markup), set(
                    text.split("\n")
                )
                layout = Layout(elements, blocks)
                counts.update(
                    _make_sample(block, layout, block.text in expected)
                    for block in blocks
                )
            if counts:
                yield pa.record_batch(
                    {"case": list(counts), "blocks": list(counts.values())}
                )

    configure_arrow_batch_size(examples.sparkSession)
    pages = examples.select(
        sanitize_text("html").alias("html"), sanitize_text("text").alias("text")
    )
    return _fit_weights(
        pages.mapInArrow(label_blocks, "case array<double>, blocks long"), start
    )


def fit_costs_to_markup(
    pages: DataFrame, max_pages: int = 2_000, start: Costs = Costs()
) -> Costs:
    """Fine-tune ``start`` on at most ``max_pages`` pages of an unlabelled crawl.

    Markup identifying an article, menu or advert provides weak labels for the blocks inside it.
    Each block is used twice, with and without those hints, so the model generalizes to sites with
    no semantic markup. Pages sharing a template are redundant, so together they weigh as one page.

    Pages are sampled by a hash of ``page_id``. Null ids are dropped, and duplicate ids keep the
    maximum ``html``. If no blocks are labelled, the costs are unchanged.
    """
    ids = pages.select("page_id").dropna().distinct()
    sampled_ids = ids.orderBy(xxhash64("page_id"), "page_id").limit(max_pages)
    sampled_pages = (
        pages.select("page_id", "html")
        .join(broadcast(sampled_ids), "page_id", "semi")
        .groupBy("page_id")
        .agg(sanitize_text(F.max("html")).alias("html"))
    )
    configure_arrow_batch_size(pages.sparkSession)
    schema = "template long, case array<double>, blocks long, pages long"
    counts = (
        sampled_pages.select("html")
        .mapInArrow(_count_labelled_blocks, schema)
        .groupBy("template", "case")
        .agg(F.sum("blocks").alias("blocks"), F.sum("pages").alias("pages"))
    )
    # Decimal sums are order-independent, which keeps the fitted weights deterministic.
    blocks_per_page = col("blocks") / F.sum("pages").over(
        Window.partitionBy("template")
    )
    return _fit_weights(
        counts.withColumn("blocks", blocks_per_page.cast("decimal(18, 6)")), start
    )


def _count_labelled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count blocks by template and sample. Each page is counted once, under its first sample."""
    for batch in batches:
        block_counts, page_counts = Counter(), Counter()
        for markup in batch["html"].to_pylist():
            elements, blocks = parse_blocks(markup)
            template = _hash_template(elements)
            keys = [
                (template, sample)
                for sample in _build_samples_from_markup(elements, blocks)
            ]
            block_counts.update(keys)
            page_counts.update(keys[:1])
        if block_counts:
            templates, samples = zip(*block_counts, strict=True)
            yield pa.record_batch(
                {
                    "template": templates,
                    "case": samples,
                    "blocks": list(block_counts.values()),
                    "pages": [page_counts[key] for key in block_counts],
                }
            )


def _hash_template(elements: list[Element]) -> int:
    """Fingerprint a page by its named and semantic elements, ignoring digits (as in post-17)."""
    named_elements = (
        elem for elem in elements if elem.names or elem.tag in _SEMANTIC_TAGS
    )
    signatures = {
        "".join(filter(str.isalpha, elem.tag + elem.names)) for elem in named_elements
    }
    return zlib.crc32(" ".join(sorted(signatures)).encode())


def _build_samples_from_markup(
    elements: list[Element], blocks: list[Block]
) -> list[TrainingSample]:
    """Build two samples per markup-labelled block, one with semantic hints and one without.

    Strips names and semantic tags from ``elements`` in place.
    """
    layout = Layout(elements, blocks)
    is_content = dict.fromkeys(layout.article, True) | dict.fromkeys(
        layout.chrome, False
    )
    labels = {
        block: is_content[block.element]
        for block in blocks
        if block.element in is_content
    }
    samples = [_make_sample(block, layout, label) for block, label in labels.items()]
    for element in elements:
        element.tag, element.names = (
            "div" if element.tag in _SEMANTIC_TAGS else element.tag
        ), ""
    masked_layout = Layout(elements, blocks)
    return samples + [
        _make_sample(block, masked_layout, label) for block, label in labels.items()
    ]


def _make_sample(block: Block, layout: Layout, is_content: bool) -> TrainingSample:
    return tuple(
        round(float(value), 1) for value in (*block_features(block, layout), is_content)
    )


def _fit_weights(sample_counts: DataFrame, start: Costs) -> Costs:
    totals = sample_counts.groupBy("case").sum("blocks").collect()
    rows = sorted((*sample, float(count)) for sample, count in totals)
    *columns, labels, sample_weights = np.reshape(
        rows, (-1, len(Features._fields) + 2)
    ).T
    features = np.array(columns)
    weights = np.array(start.weights)
    # Bounding the Hessian ensures that updates never overshoot (Böhning and Lindsay, 1988).
    step = np.linalg.inv(
        (features * sample_weights) @ features.T / 4 + np.eye(len(weights))
    )
    for _ in range(_FITTING_STEPS):
        residuals = sample_weights * (labels - sigmoid(weights @ features))
        weights += step @ (features @ residuals + start.weights - weights)
    return replace(start, weights=Features(*weights.tolist()))
