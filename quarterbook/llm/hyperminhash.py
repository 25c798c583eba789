"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with each minimum stored in a compact floating-point format.

The top bits of a hash select one of ``BUCKETS`` buckets. A 16-bit register encodes each bucket's minimum hash as its
leading-zero count and the ten bits after the first set bit. An empty bucket has a register value of 0.
"""

import numpy as np

from quarterbook.llm.ragged import Ragged
from quarterbook.llm.shingles import deduplicate_consecutive, mix64

BUCKETS = 256
MANTISSA_BITS = 10

# Maximum LSH false negative rate: the probability that two sets exactly at the similarity threshold share no band.
MISS_PROBABILITY = 1e-5

_VALUE_BITS = 64 - (BUCKETS - 1).bit_length()
_STANDARD_ERRORS = 6


def build_sketches(hashes: Ragged) -> np.ndarray:
    """Build one row of registers for each row of hashes. Each input row must be sorted in ascending order."""
    minima = deduplicate_consecutive(hashes, hashes.values >> np.uint64(_VALUE_BITS))
    buckets, values = np.divmod(minima.values, np.uint64(1 << _VALUE_BITS))
    fractions, exponents = np.frexp(values + np.uint64(1))
    leading_zeros = _VALUE_BITS + 2 - exponents
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(hashes), BUCKETS), "<u2")
    registers[np.repeat(np.arange(len(hashes)), minima.lengths), buckets] = (
        leading_zeros << MANTISSA_BITS | mantissas
    )
    return registers


def band_width(similarity: float) -> int:
    """Return the largest band width, in registers, that meets ``MISS_PROBABILITY`` at this similarity, or else 1."""
    valid_widths = (
        w
        for w in range(1, BUCKETS + 1)
        if (1 - similarity**w) ** (BUCKETS // w) <= MISS_PROBABILITY
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of each sketch. Every sketch must have at least one non-empty bucket."""
    n_bands = BUCKETS // width
    densified = _densify(registers)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for i in range(width):
        keys = mix64(keys + densified[:, i * n_bands : (i + 1) * n_bands])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own random probe order (Shrivastava, 2017).

    Without densification, all short texts would collide on their empty bands.
    """
    probe_order = np.argsort(
        mix64(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS),
        axis=0,
    )
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in probe_order:
        if not len(rows):
            break
        densified[rows, buckets] = fill_values = registers[
            rows, source_buckets[buckets]
        ]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate each pair's Jaccard similarity as the fraction of matching buckets, corrected for random collisions."""
    matches = np.count_nonzero((left == right) & (left > 0), axis=1)
    expected_collisions = (
        BUCKETS
        * (
            _leading_zero_probabilities(left_sizes)
            * _leading_zero_probabilities(right_sizes)
        ).sum(axis=1)
        / (1 << MANTISSA_BITS)
    )
    return np.maximum(matches - expected_collisions, 0) / np.count_nonzero(
        left | right, axis=1
    )


def estimate_margin(
    left: np.ndarray, right: np.ndarray, similarity: float
) -> np.ndarray:
    """Return a conservative margin of error for the Jaccard estimate, given the true ``similarity``."""
    return _STANDARD_ERRORS * np.sqrt(
        similarity * (1 - similarity) / np.count_nonzero(left | right, axis=1)
    )


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading-zero count in a bucket, for sets of the given sizes."""
    prob_none_below = np.exp(-np.outer(sizes / BUCKETS, 0.5 ** np.arange(_VALUE_BITS)))
    return np.diff(prob_none_below, axis=1)
