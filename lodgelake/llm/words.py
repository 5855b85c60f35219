"""Compute 64-bit hashes of words and word shingles.

Words are delimited by ASCII whitespace (space, and tab through carriage return). The letters A to Z are
lowercased; all other characters are left unchanged.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from lodgelake.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    concat_ranges,
    run_start_mask,
)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(_LANE_BYTES + 1)], np.uint64
)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text, in order. Null texts are treated as empty."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    joined = b" ".join([b"", *encoded, b" " * _LANE_BYTES]).lower()
    byte_values = np.frombuffer(joined, np.uint8)
    in_word = (byte_values != ord(" ")) & (
        (byte_values < ord("\t")) | (byte_values > ord("\r"))
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return RaggedArray(
        _span_hashes(joined, starts, ends - starts),
        np.searchsorted(starts, text_starts),
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text with fewer than `width` words has a single shingle covering all of them. A text with no words has none.
    """
    words = word_hashes(texts)
    # Zero-pad each text so that no shingle crosses into the next one.
    starts = words.offsets[:-1] + width * np.arange(len(words))
    padded = np.zeros(len(words.values) + width * (len(words) + 1), np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    rolling_hashes = padded[:-width].copy()
    for offset in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset - width]

    counts = np.minimum(words.lengths, np.maximum(words.lengths - width + 1, 1))
    shingles = RaggedArray.of_lengths(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), counts
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.where(run_start_mask(shingles.values, shingles.owners))


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the shingles common to both sets."""
    return len(np.intersect1d(left, right, assume_unique=True))


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a ratio of small integers, so rounding cannot drop a pair exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span by reading it in 8-byte lanes, mixing each lane with its offset, and summing the results."""
    unaligned_view = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=(1,))
    counts = (lengths + _LANE_BYTES - 1) // _LANE_BYTES
    lane_offsets = concat_ranges(np.zeros_like(counts), counts) * _LANE_BYTES
    lanes = unaligned_view[np.repeat(starts, counts) + lane_offsets]
    lanes &= _LANE_MASKS.take(np.repeat(lengths, counts) - lane_offsets, mode="clip")
    prefix_sums = np.cumsum(mix64(lanes + lane_offsets.view(np.uint64) * GOLDEN_GAMMA))
    return mix64(
        np.diff(prefix_sums[np.cumsum(counts) - 1], prepend=np.uint64(0))
        + lengths.view(np.uint64)
    )
