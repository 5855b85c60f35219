"""HyperMinHash sketches, based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

A set's hashes are partitioned into buckets. Each bucket's minimum is encoded like a floating-point number in a 16-bit
register: its count of leading zeros, plus one, and the ten bits after the first set bit. An empty bucket holds 0.
"""

from functools import cache

import numpy as np

from lodgelake.llm.arrays import RaggedArray, hash_rows, mix64, run_start_indices

_FRACTION_BITS, _MANTISSA_BITS = 48, 10
# An estimate must be this many standard deviations below the threshold to prune a pair.
_MARGIN_STDDEVS = 5.5


def sketch(hash_sets: RaggedArray, buckets: int) -> np.ndarray:
    """Compute one row of registers for each set of sorted hashes."""
    scaled = (hash_sets.values >> np.uint64(64 - _FRACTION_BITS)) * np.uint64(buckets)
    register_indices = hash_sets.owners * buckets + (
        scaled >> np.uint64(_FRACTION_BITS)
    ).view(np.int64)
    min_indices = run_start_indices(register_indices)
    fractions = scaled[min_indices] & np.uint64((1 << _FRACTION_BITS) - 1)
    significands, bit_lengths = np.frexp(np.maximum(fractions, 1).astype(np.float64))
    mantissas = ((2 * significands - 1) * (1 << _MANTISSA_BITS)).astype(np.int64)
    registers = np.zeros(len(hash_sets) * buckets, np.uint16)
    registers[register_indices[min_indices]] = (
        _FRACTION_BITS - bit_lengths + 1
    ) << _MANTISSA_BITS | mantissas
    return registers.reshape(-1, buckets)


def band_keys(registers: np.ndarray, bands: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of each sketch.

    Empty buckets would make all small sets collide. Densification (Shrivastava, 2017) fills each one from the first
    non-empty register in its own probe sequence, giving it the same collision probability as a non-empty bucket.
    """
    num_rows, buckets = registers.shape
    tagged = registers | np.arange(buckets, dtype=np.uint32) << np.uint32(16)
    dense = tagged.copy()
    rows, empty_buckets = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for probes in _densification_probes(buckets):
        if not len(rows):
            break
        probed_values = tagged[rows, probes[empty_buckets]]
        dense[rows, empty_buckets] = probed_values
        still_empty = probed_values.astype(np.uint16) == 0
        rows = rows[still_empty]
        empty_buckets = empty_buckets[still_empty]
    by_band = dense.reshape(num_rows * bands, buckets // bands)
    return (
        hash_rows([np.tile(np.arange(bands), num_rows), *by_band.T])
        .view(np.int64)
        .reshape(num_rows, bands)
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate row-wise Jaccard similarity: the fraction of non-empty buckets that match, corrected for collisions."""
    matches = np.count_nonzero((left == right) & (left != 0), axis=1)
    collisions = expected_collisions(left_sizes, right_sizes, left.shape[1])
    return (matches - collisions) / np.count_nonzero(left | right, axis=1)


def expected_collisions(
    left_sizes: np.ndarray, right_sizes: np.ndarray, buckets: int
) -> np.ndarray:
    """Estimate how many registers of two disjoint sets match because different minima round to the same 16 bits."""
    left_rate = left_sizes / buckets
    right_rate = right_sizes / buckets
    exponents, widths = _mean_cell_widths()
    width = np.exp2(
        np.interp(np.log2(left_rate + right_rate), exponents, np.log2(widths))
    )
    return buckets * left_rate * right_rate / (left_rate + right_rate) * width


def may_reach_threshold(
    threshold: float,
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of non-empty sets could reach the similarity threshold."""
    stddev = np.sqrt(
        threshold * (1 - threshold) / np.count_nonzero(left | right, axis=1)
    )
    min_estimate = threshold - _MARGIN_STDDEVS * stddev - 1 / left.shape[1]
    passes_size_filter = np.minimum(
        left_sizes, right_sizes
    ) + 1 > threshold * np.maximum(left_sizes, right_sizes)
    return passes_size_filter & (
        estimate_jaccard(left, right, left_sizes, right_sizes) >= min_estimate
    )


@cache
def _densification_probes(buckets: int) -> np.ndarray:
    """Return the probe sequences. Row i holds the index that each bucket probes on its i-th attempt."""
    sort_keys = mix64(np.arange(1, buckets * buckets + 1, dtype=np.uint64))
    return np.argsort(sort_keys.reshape(buckets, buckets), axis=0)


@cache
def _mean_cell_widths() -> tuple[np.ndarray, np.ndarray]:
    """Return exponents x and the mean quantisation width of the minimum in a bucket averaging 2**x hashes."""
    exponents = np.arange(-16, 36, 0.25)
    rates = np.exp2(exponents)[:, None]
    lower_bounds = np.exp2(-np.arange(1.0, _FRACTION_BITS + 1))
    probabilities = np.exp(-rates * lower_bounds) - np.exp(-2 * rates * lower_bounds)
    return exponents, probabilities @ lower_bounds / (1 << _MANTISSA_BITS)
