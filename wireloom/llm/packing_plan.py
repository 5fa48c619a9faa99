"""Build a sequence packing plan from a histogram of piece lengths.

Implements non-negative least squares histogram packing (Krell et al., 2021). Running time and plan
size depend only on the window size, not on the number of documents.
"""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

# The piece lengths packed into one sequence, and the number of such sequences.
Pattern = tuple[tuple[int, ...], int]


class PlacementRun(NamedTuple):
    """Placement of ``count`` equal-length pieces, starting at rank ``first_rank``.

    Positions are token offsets into the concatenation of all sequences. The first piece starts at
    ``position``, and each subsequent piece starts ``stride`` tokens later.
    """

    length: int
    first_rank: int
    count: int
    position: int
    stride: int


def plan_runs(histogram: np.ndarray, max_padding: int) -> list[PlacementRun]:
    """Return placements for all pieces, given the count for each length from 0 to the window size.

    Pieces whose sequence would need more than ``max_padding`` padding tokens are concatenated
    instead, and may then cross a sequence boundary.
    """
    window = len(histogram) - 1
    runs = []
    next_rank = [0] * len(histogram)
    position = 0
    for lengths, repeats in choose_patterns(histogram):
        if window - sum(lengths) > max_padding:
            continue
        offset = 0
        for length in lengths:
            runs.append(
                PlacementRun(
                    length, next_rank[length], repeats, position + offset, window
                )
            )
            next_rank[length] += repeats
            offset += length
        position += repeats * window
    for length in range(window, 0, -1):
        if n_unplaced := int(histogram[length]) - next_rank[length]:
            runs.append(
                PlacementRun(length, next_rank[length], n_unplaced, position, length)
            )
            position += n_unplaced * length
    return runs


def choose_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Assign each piece to one pattern: round the NNLS solution, then pack the rest greedily."""
    combinations = find_exact_fit_combinations(histogram)
    solution = solve_repeats(combinations, histogram)
    remaining = histogram.astype(np.int64)
    patterns = []
    for row in sorted(np.flatnonzero(solution), key=lambda row: -solution[row]):
        lengths = tuple(length for length in combinations[row].tolist() if length)
        max_repeats = min(
            int(remaining[length]) // lengths.count(length) for length in lengths
        )
        if repeats := min(round(solution[row]), max_repeats):
            np.subtract.at(remaining, list(lengths), repeats)
            patterns.append((lengths, repeats))
    return patterns + _pack_best_fit_decreasing(remaining)


def find_exact_fit_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that sum to the window size.

    Unused slots are 0.
    """
    window = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    lengths = np.flatnonzero(is_present)
    short, middle = np.meshgrid(
        lengths[lengths <= window // 3], lengths[lengths <= window // 2]
    )
    long = window - short - middle
    is_valid = (short <= middle) & (middle <= long) & is_present[long]
    return np.column_stack([long[is_valid], middle[is_valid], short[is_valid]])


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat count per combination that best fits the histogram.

    Uses the Lawson-Hanson active set method. The solution has no more combinations than there
    are lengths, so rounding affects few pieces.
    """
    solver = _LeastSquares(combinations, histogram)
    long, middle, short = np.ascontiguousarray(combinations.T)
    repeats = np.zeros(0)
    tolerance = max(0.01, 1e-7 * histogram.max())
    for _ in range(6 * len(histogram) if len(combinations) else 0):
        residual = solver.residual(repeats)
        gains = residual[long] + residual[middle] + residual[short]
        best_row = int(gains.argmax())
        if gains[best_row] <= tolerance or not solver.add(best_row):
            break
        repeats = np.append(repeats, 0)
        while ((unconstrained := solver.improve(repeats)) < 0).any():
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            repeats = np.maximum(
                repeats + step_sizes.min() * (unconstrained - repeats), 0
            )
            repeats = solver.remove(negative[step_sizes.argmin()], repeats)
        repeats = unconstrained
    solution = np.zeros(len(combinations))
    solution[solver.active] = repeats
    return solution


class _LeastSquares:
    """Incremental unconstrained least squares solver over the ``active`` combinations.

    Maintains a square matrix that maps the active columns to an orthonormal basis.
    """

    def __init__(self, combinations: np.ndarray, histogram: np.ndarray):
        self.active = np.zeros(0, np.int64)
        self._combinations = combinations
        self._target = np.concatenate([[0.0], histogram[1:]])
        self._storage = np.zeros((len(histogram), len(histogram)))

    def residual(self, repeats: np.ndarray) -> np.ndarray:
        return self._target - self._pieces(self.active, repeats)

    def improve(self, repeats: np.ndarray) -> np.ndarray:
        """Solve for the repeats by iterative refinement, so rounding errors do not accumulate."""
        return repeats + self._project(self.residual(repeats))

    def add(self, row: int) -> bool:
        """Add a combination to the active set, or return False if it is linearly dependent."""
        column = self._pieces(np.array([row]), np.ones(1))
        weights = self._project(column)
        residual_norm = np.linalg.norm(column - self._pieces(self.active, weights))
        if residual_norm < 1e-6:
            return False
        n_active = len(self.active)
        self._storage[:n_active, n_active] = 0
        self._storage[n_active, : n_active + 1] = np.append(-weights, 1) / residual_norm
        self.active = np.append(self.active, row)
        return True

    def remove(self, index: int, repeats: np.ndarray) -> np.ndarray:
        """Remove the active combination at ``index`` and return the remaining repeats.

        A Householder reflection isolates it in the last basis vector, which is then dropped.
        """
        basis = self._basis
        reflector = basis[:, index].copy()
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        nonzero_rows = np.flatnonzero(reflector)
        scaled = reflector[nonzero_rows] * (2 / (reflector @ reflector))
        basis[nonzero_rows] -= np.outer(scaled, reflector @ basis)
        basis[:, index] = basis[:, -1]
        self.active[index], repeats[index] = self.active[-1], repeats[-1]
        self.active = self.active[:-1]
        return repeats[:-1]

    @property
    def _basis(self) -> np.ndarray:
        return self._storage[: len(self.active), : len(self.active)]

    def _pieces(self, rows: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            self._combinations[rows].ravel(), repeats.repeat(3), len(self._target)
        )
        counts[0] = 0
        return counts

    def _project(self, counts: np.ndarray) -> np.ndarray:
        dot_products = counts[self._combinations[self.active]].sum(axis=1)
        return (self._basis @ dot_products) @ self._basis


def _pack_best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Pack pieces in bulk, longest first, each into the fullest sequence with enough capacity."""
    window = len(histogram) - 1
    by_capacity: dict[int, list[Pattern]] = defaultdict(list)
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                (size for size in range(length, window) if by_capacity[size]), window
            )
            lengths, repeats = (
                by_capacity[capacity].pop() if capacity < window else ((), remaining)
            )
            per_seq = min(capacity // length, remaining)
            n_seqs = min(repeats, remaining // per_seq)
            by_capacity[capacity - per_seq * length].append(
                (lengths + (length,) * per_seq, n_seqs)
            )
            if lengths and n_seqs < repeats:
                by_capacity[capacity].append((lengths, repeats - n_seqs))
            remaining -= per_seq * n_seqs
    return [
        pattern for capacity in sorted(by_capacity) for pattern in by_capacity[capacity]
    ]
