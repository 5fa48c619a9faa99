"""A sentence-level toxicity model trained on document-level labels (multiple-instance learning).

A *cue* is a word prefix or a whole word; prefixes let the model generalize to unseen inflected
forms. A sentence's score is a logistic function of its cues. A document is toxic if any of its
sentences is, so its score is the noisy-OR of the sentence scores. Sentences without cues score 0,
so length alone never makes a document toxic.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wireloom.llm.arrays import (
    CHARACTER_START,
    TextBuffer,
    byte_class,
    distinct,
    to_list_array,
    sigmoid,
)

SCORE_SCHEMA = "score double, n_sentences long, offending array<struct<start long, end long, score double>>"

# Words get a trailing space, so a cue that includes the space matches only the whole word.
_CUE_LENGTHS = (3, 4, 5, 6, 7, 8, 40)
_WORD_BYTES = byte_class(
    code for code in range(256) if code > 127 or chr(code).isalnum()
)
_STOPS = byte_class(b".!?")
# UTF-8 lead byte and sequence length of non-ASCII punctuation, symbols and emoji.
_SYMBOLS = ((0xC2, 2), (0xE2, 3), (0xF0, 4))

# A sentence's log odds before cue weights are added, and the prior on a selected cue's weight.
_BIAS = -4.0
_WEIGHT_MEAN, _WEIGHT_PRECISION = 3.5, 1.0
_STEPS, _STEP_SIZE = 200, 0.1
# Candidate cues are evaluated at this low per-sentence hazard, favouring repeats within a document.
_TRIAL_HAZARD = 0.15
# A cue's selection score is its marginal log-likelihood gain plus a share of its standalone gain.
_OWN_SHARE, _LEAST_MERIT = 0.3, 3.0


class Sentences:
    """Sentences in a batch of texts, split at line feeds and at . ! or ? followed by whitespace."""

    def __init__(self, column: pa.Array):
        self.texts = texts = TextBuffer(column)
        in_word = texts.mask(_WORD_BYTES).copy()
        for lead_byte, size in _SYMBOLS:
            in_word[
                np.flatnonzero(texts.data == lead_byte)[:, None] + np.arange(size)
            ] = False
        words = texts.runs(in_word)
        is_terminator = texts.mask(_STOPS) & (np.roll(texts.data, -1) <= ord(" "))
        breaks = np.flatnonzero(is_terminator | (texts.data == ord("\n")))
        next_break = np.searchsorted(breaks, words.starts)
        is_first_word = np.diff(next_break, prepend=-1) > 0
        boundaries = breaks[next_break[is_first_word]]
        self.starts = words.starts[is_first_word]
        self.ends = boundaries + is_terminator[boundaries]
        self.owners = words.owners[is_first_word]

        encoded = texts.strings(words).dictionary_encode()
        vocabulary = pc.utf8_lower(encoded.dictionary).cast("string")
        padded_words = pc.binary_join_element_wise(vocabulary, "", " ")
        cues = [
            pc.utf8_slice_codeunits(padded_words, 0, length) for length in _CUE_LENGTHS
        ]
        self._word_cues = pa.concat_arrays(cues)
        self._words = encoded.indices.to_numpy()
        self._word_sentences = np.cumsum(is_first_word) - 1

    def cues(self) -> pa.Array:
        return self._word_cues.unique()

    def find(self, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and cue index of each match of ``cues``, in sentence order.

        A cue counts once per distinct word it prefixes in the sentence: different forms of an
        insult accumulate, but repetitions of the same word do not.
        """
        cue_ids = (
            pc.index_in(self._word_cues, cues).fill_null(-1).to_numpy().astype(np.int64)
        )
        cue_ids = cue_ids.reshape(len(_CUE_LENGTHS), -1)
        # Deduplicate: all prefix lengths beyond the end of a word produce the same cue.
        cue_ids[1:][cue_ids[1:] == cue_ids[:-1]] = -1
        matched_words = np.flatnonzero((cue_ids >= 0).any(axis=0)[self._words])
        pairs = distinct(
            self._word_sentences[matched_words] << 32 | self._words[matched_words]
        )
        matches = cue_ids[:, pairs & 0xFFFFFFFF].T
        return np.repeat(pairs >> 32, (matches >= 0).sum(axis=1)), matches[matches >= 0]


class TrainingBags(NamedTuple):
    """Training data: a label per document, and a document, sentence and cue index per match."""

    labels: np.ndarray
    documents: np.ndarray
    sentences: np.ndarray
    cues: np.ndarray

    def sentence_keys(self) -> np.ndarray:
        return self.documents << 32 | self.sentences


@dataclass(frozen=True)
class ToxicityModel:
    """Per-cue weights. ``leak`` is the probability that a document with no cues is toxic."""

    weights: dict[str, float]
    leak: float

    @classmethod
    def fit(cls, bags: TrainingBags, cues: list[str]) -> "ToxicityModel":
        """Select cues greedily, then fit their weights jointly by penalized maximum likelihood."""
        selected = _select_cues(bags, np.array([len(cue) for cue in cues]))
        is_selected = np.isin(bags.cues, selected)
        cue_indices = np.searchsorted(selected, bags.cues[is_selected])
        keys, sentences = np.unique(
            bags.sentence_keys()[is_selected], return_inverse=True
        )
        documents, is_toxic = keys >> 32, bags.labels == 1
        weights = np.full(len(selected), _WEIGHT_MEAN)
        mean_sq_grad = np.zeros(len(selected))
        leak = _estimate_leak(0.2, is_toxic, np.zeros(len(is_toxic)))
        for _ in range(_STEPS):
            logits = _BIAS + np.bincount(sentences, weights[cue_indices], len(keys))
            hazards = np.bincount(documents, np.logaddexp(0, logits), len(is_toxic))
            p_clean = (1 - leak) * np.exp(-hazards)
            logit_grad = np.where(is_toxic, p_clean / (1 - p_clean), -1)[
                documents
            ] * sigmoid(logits)
            prior_grad = _WEIGHT_PRECISION * (_WEIGHT_MEAN - weights)
            gradient = (
                np.bincount(cue_indices, logit_grad[sentences], len(selected))
                + prior_grad
            )
            mean_sq_grad = 0.9 * mean_sq_grad + 0.1 * gradient**2
            weights += _STEP_SIZE * gradient / (np.sqrt(mean_sq_grad) + 1)
            leak = _estimate_leak(leak, is_toxic, hazards)
        return cls(
            dict(zip((cues[cue] for cue in selected), weights.tolist(), strict=True)),
            leak,
        )

    def score(self, column: pa.Array, min_sentence_score: float) -> dict:
        """Score each text and return the ``SCORE_SCHEMA`` columns."""
        sentences = Sentences(column)
        texts = sentences.texts
        sentence_ids, cue_ids = sentences.find(
            pa.array(list(self.weights), pa.string())
        )
        matched_ids, inverse = np.unique(sentence_ids, return_inverse=True)
        logits = _BIAS + np.bincount(
            inverse, np.array(list(self.weights.values()))[cue_ids]
        )
        hazards = np.bincount(
            sentences.owners[matched_ids], np.logaddexp(0, logits), len(texts)
        )

        is_flagged = sigmoid(logits) >= min_sentence_score
        flagged = matched_ids[is_flagged]
        text_ids = sentences.owners[flagged]
        continuation_bytes = np.flatnonzero(~texts.mask(CHARACTER_START))
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in (
                texts.offsets[text_ids],
                sentences.starts[flagged],
                sentences.ends[flagged],
            )
        )
        offending = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts, sigmoid(logits[is_flagged])],
            ["start", "end", "score"],
        )
        return {
            "score": 1 - (1 - self.leak) * np.exp(-hazards),
            "n_sentences": texts.total(sentences.owners),
            "offending": to_list_array(offending, texts.total(text_ids)),
        }


def _estimate_leak(leak: float, is_toxic: np.ndarray, hazards: np.ndarray) -> float:
    """Estimate the smoothed fraction of documents with a toxic label that no sentence explains."""
    unexplained = leak / (1 - (1 - leak) * np.exp(-hazards[is_toxic]))
    return min(float(unexplained.sum() + 0.1) / (len(is_toxic) + 1), 0.2)


def _select_cues(bags: TrainingBags, cue_lengths: np.ndarray) -> np.ndarray:
    """Greedily select the cues whose not yet covered sentences best explain the labels.

    This skips words that merely co-occur with toxic ones. When two cues match the same sentences,
    the longer is preferred, as it is less likely to be a prefix of a harmless word.
    """
    documents, sentences, cues = bags.documents, bags.sentence_keys(), bags.cues
    is_toxic = bags.labels == 1
    hazards = np.zeros(len(bags.labels))
    selected = []
    pairs, pair_ids = np.unique(cues << 32 | documents, return_inverse=True)
    pair_cues, pair_documents, counts = (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.bincount(pair_ids),
    )
    toxic_pairs = np.flatnonzero(is_toxic[pair_documents])
    leak = initial_leak = _estimate_leak(0.2, is_toxic, hazards)

    def compute_gains(p_clean: np.ndarray | float) -> np.ndarray:
        gains = -_TRIAL_HAZARD * counts
        gains[toxic_pairs] = np.log(
            (1 - p_clean * np.exp(gains[toxic_pairs])) / (1 - p_clean)
        )
        return np.bincount(pair_cues, gains, len(cue_lengths))

    while len(cues):
        p_clean = (1 - max(leak, initial_leak / 10)) * np.exp(-hazards)
        scores = compute_gains(
            p_clean[pair_documents[toxic_pairs]]
        ) + _OWN_SHARE * compute_gains(1 - initial_leak)
        best = np.argmax(scores + 1e-6 * cue_lengths)
        if scores[best] < _LEAST_MERIT:
            break
        selected.append(best)
        hazards += _TRIAL_HAZARD * np.bincount(
            documents[cues == best], minlength=len(is_toxic)
        )
        is_covered = np.isin(sentences, sentences[cues == best])
        counts -= np.bincount(pair_ids[is_covered], minlength=len(counts))
        documents, sentences, cues, pair_ids = (
            values[~is_covered] for values in (documents, sentences, cues, pair_ids)
        )
        leak = _estimate_leak(leak, is_toxic, hazards)
    return np.sort(np.array(selected, np.int64))
