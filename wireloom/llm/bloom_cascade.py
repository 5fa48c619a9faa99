"""A Bloom filter cascade that is exact for a known universe of keys (Larisch et al., 2017).

The first level stores the members. The second stores the false positives of the first, the third
stores the members that are false positives of the second, and so on until none remain. Each key is
a row of two 64-bit hashes.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np

from wireloom.llm.arrays import mix64

# A low probe count balances the size of the later levels against the depth of the cascade.
_LATER_PROBES = 2


class Level(NamedTuple):
    """A Bloom filter with a false positive rate of about one in ``2 ** probes``."""

    bits: np.ndarray
    probes: int
    seed: int


def build_level(keys: np.ndarray, probes: int, seed: int = 0) -> Level:
    n_bytes = math.ceil(len(keys) * probes / math.log(2) / 8) + 8
    level = Level(np.zeros(n_bytes, np.uint8), probes, seed)
    for probe in range(probes):
        np.bitwise_or.at(level.bits, *_get_bit_address(level, keys, probe))
    return level


def probe_level(level: Level, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that test positive in ``level``."""
    indices = np.arange(len(keys))
    for probe in range(level.probes):
        byte_offsets, bit_masks = _get_bit_address(level, keys[indices], probe)
        indices = indices[level.bits[byte_offsets] & bit_masks != 0]
    return indices


def build_cascade(
    first_level: Level, members: np.ndarray, positives: np.ndarray
) -> list[Level]:
    """Build all levels, given every key in the universe that tests positive in ``first_level``."""
    as_bytes = (
        np.ascontiguousarray(keys).view("V16").ravel() for keys in (positives, members)
    )
    levels = [first_level]
    inserted = members
    false_positives = positives[~np.isin(*as_bytes)]
    for seed in itertools.count(first_level.seed + 1):
        if not len(false_positives):
            return levels
        levels.append(build_level(false_positives, _LATER_PROBES, seed))
        inserted, false_positives = (
            false_positives,
            inserted[probe_level(levels[-1], inserted)],
        )


def contains(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Return a membership mask. A key is a member if it passes an odd number of levels."""
    is_member = np.zeros(len(keys), bool)
    indices = np.arange(len(keys))
    for level in levels:
        indices = indices[probe_level(level, keys[indices])]
        is_member[indices] ^= True
    return is_member


def _get_bit_address(
    level: Level, keys: np.ndarray, probe: int
) -> tuple[np.ndarray, np.ndarray]:
    salted = mix64(keys[:, 0] + np.uint64(level.seed << 32 | probe))
    byte_offsets, bit_offsets = np.divmod(
        mix64(salted + keys[:, 1]) % np.uint64(8 * len(level.bits)), 8
    )
    return byte_offsets, (1 << bit_offsets).astype(np.uint8)
