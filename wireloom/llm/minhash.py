"""MinHash sketches and the sequential Bayesian test that links near-duplicates within a task.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Documents that share a band have
their signatures compared one batch at a time. A candidate pair is pruned as soon as it is very
unlikely to reach the threshold, and the remaining pairs are verified on their full shingle sets.
"""

import functools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wireloom.llm.arrays import (
    NOT_WHITE_SPACE,
    TextBuffer,
    sizes_to_offsets,
    expand_group_indices,
    to_list_array,
    mix64,
)

SKETCH_SCHEMA = (
    "n_shingles long, set_high long, set_low long, bands array<long>, signature binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets (``shingle_words``
    consecutive words per shingle) is at least ``threshold``. Banding and pruning each have a false
    negative rate of at most about ``miss_probability`` at the threshold, and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    batch_hashes: int = 64

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if self.shingle_words < 1 or self.batch_hashes < 1:
            raise ValueError("shingle_words and batch_hashes must be positive")

    @property
    def band_rows(self) -> int:
        """Rows per band, chosen so a pair at the threshold shares about a third of its bands."""
        return min(max(round(math.log(1 / 3, self.threshold)), 1), 16)

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability, 1 - self.threshold**self.band_rows)
        )

    @property
    def batches(self) -> int:
        return math.ceil(self.bands * self.band_rows / self.batch_hashes)

    def posterior(self, matches: int, n_compared: int) -> float:
        """Return the probability that a pair reaches the threshold, given a uniform prior.

        This is the upper tail of a beta distribution, computed as the equivalent binomial sum.
        """
        trials = n_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        return sum(
            math.exp(
                math.log(math.comb(trials, count))
                + count * log_p
                + (trials - count) * log_q
            )
            for count in range(matches + 1)
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative matches a pair needs after each batch to avoid pruning."""
        batch_miss_rate = self.miss_probability / self.batches
        min_matches = []
        matches = 0
        for batch in range(1, self.batches + 1):
            while self.posterior(matches, batch * self.batch_hashes) < batch_miss_rate:
                matches += 1
            min_matches.append(matches)
        return min_matches


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and per-text counts.

    ASCII letters are lowercased. A text with at least one word but fewer than ``width`` yields a
    single shingle.
    """
    texts = TextBuffer(pc.ascii_lower(column))
    words = texts.runs(texts.mask(NOT_WHITE_SPACE))
    n_words = texts.total(words.owners)
    # Zero-pad each text so that short texts still fill one shingle.
    padded = np.zeros(len(words.owners) + width * len(texts), np.uint64)
    padded[np.arange(len(words.owners)) + width * words.owners] = texts.hashes(words)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    text_ids, positions = expand_group_indices(counts)
    starts = sizes_to_offsets(n_words + width)[text_ids] + positions
    hashes = mix64(
        sum(
            padded[shift:][starts] * key
            for shift, key in enumerate(_generate_odd_keys(width))
        )
    )
    for text_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    is_first_occurrence = (positions == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_first_occurrence], texts.total(text_ids[is_first_occurrence])


def sketch(column: pa.Array, similarity: SimilarityConfig) -> dict:
    """Compute ``SKETCH_SCHEMA`` columns: shingle count, 128-bit set hash, band keys and signature.

    The signature stores one byte per MinHash value. Collisions only make pruning more conservative.
    """
    hashes, sizes = shingle_sets(column, similarity.shingle_words)
    non_empty = sizes > 0
    starts = sizes_to_offsets(sizes)[:-1][non_empty]
    set_hashes = np.zeros((2, len(sizes)), np.uint64)
    set_hashes[:, non_empty] = [
        np.add.reduceat(part, starts) for part in (hashes, mix64(hashes))
    ]

    keys = _generate_odd_keys(similarity.batches * similarity.batch_hashes).astype(
        np.uint32
    )
    hashes32 = hashes.astype(np.uint32) | np.uint32(1)
    minhashes = np.zeros((len(sizes), len(keys)), np.uint64)
    minima_per_key = [np.minimum.reduceat(hashes32 * key, starts) for key in keys]
    minhashes[non_empty] = mix64(np.column_stack(minima_per_key))

    n_band_hashes = similarity.bands * similarity.band_rows
    weighted = (
        minhashes[:, :n_band_hashes] * _generate_odd_keys(n_band_hashes)
    ).reshape(-1, similarity.band_rows)
    return {
        "n_shingles": sizes,
        "set_high": pa.array(set_hashes[0].view(np.int64), mask=~non_empty),
        "set_low": pa.array(set_hashes[1].view(np.int64), mask=~non_empty),
        "bands": to_list_array(
            weighted.sum(axis=1).view(np.int64), np.full(len(sizes), similarity.bands)
        ),
        "signature": [row.tobytes() for row in minhashes.astype(np.uint8)],
    }


def _generate_odd_keys(count: int) -> np.ndarray:
    return mix64(np.arange(count)) | np.uint64(1)


class NearDuplicateLinker:
    """Merges the ``label`` of near-duplicate rows using ``bands``, ``signature`` and ``text``."""

    def __init__(
        self, rows: pa.Table, similarity: SimilarityConfig, least_matches: list[int]
    ):
        self.labels = rows["label"].to_numpy().copy()
        self._similarity = similarity
        self._threshold = Fraction(str(similarity.threshold)).limit_denominator(10**9)
        self._least_matches = least_matches
        self._texts = rows["text"]
        self._bands = pc.list_flatten(rows["bands"]).to_numpy().reshape(len(rows), -1)
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8)
        self._batches = signatures.reshape(len(rows), similarity.batches, -1).swapaxes(
            0, 1
        )

    def link(self, rows: range, other_rows: range) -> None:
        """Compare each of ``rows`` with later, unconnected ``other_rows`` and merge the matches."""
        labels = self.labels
        for row in rows:
            start = max(other_rows.start, row + 1)
            candidates = start + np.flatnonzero(
                labels[start : other_rows.stop] != labels[row]
            )
            for filter_candidates in (
                self._sharing_a_band,
                self._plausible,
                self._similar,
            ):
                if len(candidates):
                    candidates = filter_candidates(row, candidates)
            if len(candidates):
                matched_labels = labels[np.append(candidates, row)]
                labels[np.isin(labels, matched_labels)] = matched_labels.min()

    def _sharing_a_band(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[(self._bands[candidates] == self._bands[row]).any(axis=1)]

    def _plausible(self, row: int, candidates: np.ndarray) -> np.ndarray:
        matches = np.zeros(len(candidates), np.int32)
        for batch, cutoff in zip(self._batches, self._least_matches, strict=True):
            matches += (batch[candidates] == batch[row]).sum(axis=1, dtype=np.int32)
            candidates = candidates[matches >= cutoff]
            matches = matches[matches >= cutoff]
        return candidates

    def _similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        sets, sizes, in_row = self._sets
        in_row[sets[row]] = True
        shingles = np.concatenate(
            [sets[candidate] for candidate in candidates.tolist()]
        )
        intersection = np.add.reduceat(
            in_row[shingles], sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        in_row[sets[row]] = False
        union = sizes[row] + sizes[candidates] - intersection
        return candidates[
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        ]

    @functools.cached_property
    def _sets(self) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Zero-based shingle ids per row, the set sizes, and a scratch mask indexed by id."""
        hashes, sizes = shingle_sets(self._texts, self._similarity.shingle_words)
        uniques, ids = np.unique(hashes, return_inverse=True)
        return (
            np.split(ids, sizes_to_offsets(sizes)[1:-1]),
            sizes,
            np.zeros(len(uniques), bool),
        )
