"""NumPy helpers for vectorized processing of text batches."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> Self:
        """Create a ragged array from an Arrow list column, which must not contain nulls."""
        list_array = (
            list_array.combine_chunks()
            if isinstance(list_array, pa.ChunkedArray)
            else list_array
        )
        return cls.of_lengths(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at `indices`, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return self.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, weights: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Sum `weights`, which has one entry per value, within each row. Empty rows sum to 0."""
        totals = np.zeros(len(self), dtype or weights.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def to_arrow(self, dtype: type | None = None) -> pa.Array:
        """Convert to an Arrow list column, casting the values to `dtype` if given."""
        values = self.values.astype(dtype or self.values.dtype, copy=False)
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start .. start + length - 1`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the first row in each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_start_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(run_start_mask(*columns))


def sort_with_indices(
    keys: np.ndarray, prefix: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned 64-bit hashes and return the sorted keys with their original indices.

    If given, `prefix` is the primary sort key. It must be non-negative, and equal keys must have equal prefixes.
    A direct sort is several times faster than `argsort`, so prefix, high key bits and index are packed into a uint64.
    """
    prefix_bits = 0 if prefix is None else int(prefix.max(initial=0)).bit_length()
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys >> np.uint64(prefix_bits)
    if prefix_bits:
        packed |= prefix.astype(np.uint64) << np.uint64(64 - prefix_bits)
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    packed &= ~index_mask
    sorted_keys = keys.take(order)

    # Re-sort by full key the few runs whose keys differ only in the bits truncated during packing.
    collisions = np.unique(
        packed[1:][(packed[1:] == packed[:-1]) & (sorted_keys[1:] != sorted_keys[:-1])]
    )
    starts = np.searchsorted(packed, collisions)
    positions = concat_ranges(
        starts, np.searchsorted(packed, collisions, "right") - starts
    )
    reordered = positions[
        np.lexsort(
            [sorted_keys[positions], prefix[order[positions]]]
            if prefix_bits
            else [sorted_keys[positions]]
        )
    ]
    sorted_keys[positions], order[positions] = sorted_keys[reordered], order[reordered]
    return sorted_keys, order


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct uint64 keys and the inverse indices that map each input key to them."""
    sorted_keys, order = sort_with_indices(keys)
    is_run_start = run_start_mask(sorted_keys)
    inverse = np.empty(len(keys), np.intp)
    inverse[order] = np.cumsum(is_run_start) - 1
    return sorted_keys.compress(is_run_start), inverse


def find_sorted_matches(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` found in `sorted_keys` and the position of each one's first match."""
    positions = np.searchsorted(sorted_keys, keys)
    matched = (
        np.flatnonzero(sorted_keys.take(positions, mode="clip") == keys)
        if len(sorted_keys)
        else positions[:0]
    )
    return matched, positions[matched]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash for each row of the given integer columns."""
    hashes = GOLDEN_GAMMA
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False))
    return hashes
