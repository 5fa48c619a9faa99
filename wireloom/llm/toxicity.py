"""Score documents for toxicity and locate the offending sentences.

Spark counts every cue in the training documents and selects those associated with toxicity. Only
occurrences of the selected cues are collected to the driver for fitting. Scoring is a single pass
over the texts with no shuffle.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, log, min_by

from wireloom.llm.arrays import (
    sizes_to_offsets,
    distinct,
    to_list_array,
    iter_chunk_slices,
)
from wireloom.llm.frames import sample_labelled_documents, make_text_udf, sanitize_text
from wireloom.llm.minhash import shingle_sets
from wireloom.llm.noisy_or import SCORE_SCHEMA, TrainingBags, Sentences, ToxicityModel
from wireloom.llm.workers import with_memory_release
from wireloom.workspace import measure

# Minimum factor by which a cue must raise the odds of toxicity. Common words show a small lift
# by chance.
_MIN_LIFT = 3


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_cues: int = 8_192,
) -> ToxicityModel:
    """Fit a model on document-level ``labels`` (``doc_id`` and ``label``, 1 for toxic).

    Uses at most ``max_documents`` documents (see :func:`sample_labelled_documents`) and
    ``max_cues`` cues. With no toxic examples, the model classifies nothing as toxic.
    """
    examples = _drop_near_duplicates(
        sample_labelled_documents(docs, labels, max_documents)
    )
    sample = measure(examples, toxic=F.sum("label"))
    toxic_rate = ((sample.metrics["toxic"] or 0) + 1) / (sample.count + 2)
    cues = _select_toxic_cues(sample.rows, toxic_rate, max_cues)
    return ToxicityModel.fit(_build_bags(sample.rows, cues), cues)


def score_text_toxicity(
    text: str | Column, model: ToxicityModel, min_sentence_score: float = 0.2
) -> Column:
    """Return a struct column with the ``score``, ``n_sentences`` and ``offending`` sentences.

    Offending sentences score at least ``min_sentence_score``. Each has ``start`` and ``end``
    offsets in code points and its own ``score``.
    """
    score_batch = functools.partial(model.score, min_sentence_score=min_sentence_score)
    return make_text_udf(score_batch, SCORE_SCHEMA)(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`score_text_toxicity` for each input row.

    Null or empty texts get the model's ``leak`` probability, which never counts as toxic. Long
    texts are not truncated. Null and duplicate ids are passed through, identical texts get the
    same score, other columns are ignored, and empty input returns an empty result.
    """
    scored = docs.select("doc_id", score_text_toxicity("text", model).alias("toxicity"))
    return scored.select("doc_id", "toxicity.*")


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(score_text_toxicity("text", model)["score"] < threshold)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates so rare words in a repeated toxic text are not mistaken for cues.

    Texts are treated as duplicates if their two smallest shingle hashes match.
    """

    def compute_signatures(column: pa.Array) -> dict:
        hashes, sizes = shingle_sets(column, 5)
        return {
            "least": [
                doc_hashes[:2].tobytes()
                for doc_hashes in np.split(hashes, sizes_to_offsets(sizes)[1:-1])
            ]
        }

    keyed = sample.withColumn(
        "likeness", make_text_udf(compute_signatures, "least binary")("text")
    )
    first_text = min_by(sanitize_text("text"), "doc_id").alias("text")
    return keyed.groupBy("likeness", "label").agg(
        F.min("doc_id").alias("doc_id"), first_text
    )


def _iter_sentence_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Sentences]]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"]):
            yield batch[row_slice], Sentences(batch["text"][row_slice])


def _select_toxic_cues(
    sample: DataFrame, toxic_rate: float, max_cues: int
) -> list[str]:
    """Return the cues whose share of toxic documents most significantly exceeds ``toxic_rate``."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sentences in _iter_sentence_batches(batches):
            cues = sentences.cues()
            sentence_idx, cue_idx = sentences.find(cues)
            cue_idx, doc_idx = np.divmod(
                distinct(cue_idx << 32 | sentences.owners[sentence_idx]), 2**32
            )
            is_toxic = batch["label"].to_numpy()[doc_idx] == 1
            toxic_counts = np.bincount(cue_idx[is_toxic], minlength=len(cues))
            clean_counts = np.bincount(cue_idx[~is_toxic], minlength=len(cues))
            yield pa.record_batch(
                {"cue": cues, "toxic": toxic_counts, "clean": clean_counts}
            )

    def g_test_term(count_col: str, base_rate: float) -> Column:
        expected = (col("toxic") + col("clean")) * base_rate
        return coalesce(col(count_col) * log(col(count_col) / expected), lit(0))

    min_odds = _MIN_LIFT * toxic_rate / (1 - toxic_rate)
    ranked_cues = (
        sample.select("label", "text")
        .mapInArrow(
            with_memory_release(count_documents), "cue string, toxic long, clean long"
        )
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((col("toxic") > 1) & (col("toxic") >= min_odds * col("clean")))
        .orderBy(
            desc(
                g_test_term("toxic", toxic_rate) + g_test_term("clean", 1 - toxic_rate)
            ),
            "cue",
        )
    )
    return [row.cue for row in ranked_cues.take(max_cues)]


def _build_bags(sample: DataFrame, cues: list[str]) -> TrainingBags:
    def find_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sentences in _iter_sentence_batches(batches):
            sentence_idx, cue_idx = sentences.find(pa.array(cues, pa.string()))
            counts = sentences.texts.total(sentences.owners[sentence_idx])
            columns = [
                batch["doc_id"],
                batch["label"],
                to_list_array(sentence_idx, counts),
                to_list_array(cue_idx, counts),
            ]
            yield pa.record_batch(columns, ["doc_id", "label", "sentences", "cues"])

    schema = "doc_id long, label int, sentences array<long>, cues array<long>"
    texts = sample.select(col("doc_id").cast("long"), "label", "text")
    bags = (
        texts.mapInArrow(with_memory_release(find_cues), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    return TrainingBags(
        labels=bags["label"].to_numpy(),
        documents=np.repeat(
            np.arange(len(bags)), pc.list_value_length(bags["cues"]).to_numpy()
        ),
        sentences=pc.list_flatten(bags["sentences"]).to_numpy(),
        cues=pc.list_flatten(bags["cues"]).to_numpy(),
    )
