"""Score document quality with boosted trees trained on text statistics.

Features are extracted on the executors, so training collects only a few values per labelled
document. Scoring runs feature extraction and inference in a single pass, without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wireloom.llm.boosted_trees import BoostingParams, Forest
from wireloom.llm.frames import sample_labelled_documents, make_text_udf
from wireloom.llm.measurements import measure_texts

_COUNT_FEATURES = ("n_words", "n_lines")
# Maps the numerator of each ratio feature to its denominator.
_RATIO_FEATURES = {
    "word_chars": "n_words",
    "n_repeat_words": "n_words",
    "n_distinct_words": "n_words",
    "n_top_word": "n_words",
    "n_letter_words": "n_words",
    "n_sentence_ends": "n_words",
    "n_dup_line_words": "n_words",
    "n_symbols": "word_chars",
    "n_upper": "word_chars",
    "n_digits": "word_chars",
    "n_punctuation": "word_chars",
    "n_garbled": "word_chars",
    "n_words": "n_lines",
    "n_closed_lines": "n_lines",
    "n_bullet_lines": "n_lines",
    "n_ellipsis_lines": "n_lines",
}


def extract_document_features(texts: pa.Array) -> np.ndarray:
    counts = measure_texts(texts)
    ratios = [
        counts[num] / np.maximum(counts[denom], 1)
        for num, denom in _RATIO_FEATURES.items()
    ]
    return np.column_stack([*(counts[name] for name in _COUNT_FEATURES), *ratios])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a quality classifier on ``labels`` (``doc_id`` and ``label``, where 1 means good).

    Uses at most ``max_documents`` (see :func:`sample_labelled_documents`). With no labelled
    documents, the model scores every text 0.5.
    """
    features_udf = make_text_udf(
        lambda texts: {"features": list(extract_document_features(texts))},
        "features array<double>",
    )
    sample = sample_labelled_documents(docs, labels, max_documents)
    train_df = sample.select(
        "doc_id", "label", features_udf("text")["features"].alias("features")
    )
    table = train_df.toArrow().sort_by("doc_id")
    features = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(-1, len(_COUNT_FEATURES) + len(_RATIO_FEATURES))
    )
    return Forest.fit(features, table["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is good, for each input row.

    Null text is scored as an empty string, whose features are all 0. Long texts are not truncated.
    Null and duplicate IDs are passed through, and identical texts get identical scores. Other
    columns are ignored, and empty input produces empty output.
    """
    score_udf = make_text_udf(
        lambda texts: {"score": forest.predict(extract_document_features(texts))},
        "score double",
    )
    return docs.select("doc_id", score_udf("text")["score"].alias("score"))
