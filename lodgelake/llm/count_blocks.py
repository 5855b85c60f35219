"""Aggregate n-gram counts across a cluster, shuffling compressed blocks instead of individual rows.

Counts are stored as a matrix with one row per field: the n-grams' word ids, followed by their count fields. A packed
n-gram takes about five bytes, a fifth of a shuffled row, and Spark processes thousands of them at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lodgelake.llm.arrays import (
    hash_rows,
    run_start_indices,
    sort_with_indices,
    run_start_mask,
)
from lodgelake.llm.hash_arrays import assign_shards

Batches = Iterator[pa.RecordBatch]

_BLOCK_SCHEMA = "slot long, block binary"


@dataclass(frozen=True)
class CountShuffle:
    """Hash-partitions partial counts of n-grams of length `words` into `shards` shards and aggregates them.

    Each task splits its counts into at most `fan_out` blocks, so blocks stay large regardless of the shard count.
    More shards than that require additional shuffle stages, each of which narrows a block's target shard range.
    """

    words: int
    shards: int
    fan_out: int = 256
    amounts: int = 1

    def sum(
        self,
        df: DataFrame,
        compute_partial_counts: Callable[[Batches], Iterable[np.ndarray]],
        finalize: Callable[[int, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Compute partial counts from `df`, sum them, and call `finalize` with each shard's id and totals.

        Partial counts may omit trailing count fields (see `amounts`), which default to 0. Totals are sorted by first
        word id.
        """
        first_span, *remaining_spans = self._spans()

        def map_to_blocks(batches: Batches) -> Batches:
            partition_id = TaskContext.get().partitionId()
            return (
                self._cut(counts, first_span, partition_id)
                for counts in compute_partial_counts(batches)
            )

        def make_combiner(span: int):
            return lambda group_key, group: pa.table(
                self._cut(self._gathered(group), span, group_key[0].as_py())
            )

        blocks = df.mapInArrow(map_to_blocks, _BLOCK_SCHEMA)
        for span in remaining_spans:
            blocks = self._by_slot(blocks).applyInArrow(
                make_combiner(span), _BLOCK_SCHEMA
            )
        grouped = self._by_slot(blocks)
        return grouped.applyInArrow(
            lambda group_key, group: finalize(
                group_key[0].as_py(), self._totals(group)
            ),
            schema,
        )

    def _spans(self) -> list[int]:
        """Return the number of adjacent shards an n-gram may be spread over after each shuffle. The last is 1."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _by_slot(self, blocks: DataFrame):
        return blocks.repartition(self.shards, "slot").groupBy("slot")

    def _gathered(self, blocks: pa.Table) -> np.ndarray:
        parts = [unpack_counts(block.as_py()) for block in blocks["block"]]
        offsets = np.cumsum([0, *(part.shape[1] for part in parts)])
        counts = np.zeros(
            (self.words + self.amounts, offsets[-1]),
            np.result_type(*{part.dtype for part in parts}),
        )
        for part, (start, end) in zip(parts, pairwise(offsets)):
            counts[: len(part), start:end] = part
        return counts

    def _summed(
        self, counts: np.ndarray, keys: np.ndarray, sort_key: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the totals and key of each distinct n-gram, ordered by `sort_key`. Only duplicates need summing."""
        max_value = max(
            counts[: self.words].max(initial=0),
            counts[self.words :].sum(axis=1, dtype=np.int64).max(),
        )
        counts = counts.astype(count_dtype(max_value), copy=False)
        keys, order = sort_with_indices(keys, sort_key)
        is_run_start = run_start_mask(keys)
        run_starts = np.flatnonzero(is_run_start)
        duplicates = np.flatnonzero(~is_run_start)
        totals = counts.take(order.take(run_starts), axis=1)
        source_indices = order.take(duplicates)
        target_indices = duplicates - np.arange(1, len(duplicates) + 1)
        for field in range(self.words, len(counts)):
            np.add.at(totals[field], target_indices, counts[field].take(source_indices))
        return totals, keys.take(run_starts)

    def _totals(self, blocks: pa.Table) -> np.ndarray:
        counts = self._gathered(blocks)
        return self._summed(counts, hash_rows(counts[: self.words]), counts[0])[0]

    def _cut(
        self, counts: np.ndarray, span: int, source_partition: int
    ) -> pa.RecordBatch:
        """Sum counts into one block per shard range. `source_partition` picks the slot in each range to balance load."""
        keys = hash_rows(counts[: self.words])
        range_ids = assign_shards(keys, self.shards) // span
        sort_key = (range_ids - range_ids.min(initial=self.shards)) * (
            int(counts[0].max(initial=0)) + 1
        ) + counts[0]
        counts, keys = self._summed(counts, keys, sort_key)
        range_ids = assign_shards(keys, self.shards) // span
        offsets = [*run_start_indices(range_ids), len(keys)]
        range_starts = range_ids[offsets[:-1]] * span
        blocks = [pack_counts(counts[:, start:end]) for start, end in pairwise(offsets)]
        slots = range_starts + source_partition % np.minimum(
            span, self.shards - range_starts
        )
        return pa.record_batch({"slot": slots, "block": pa.array(blocks, pa.binary())})


def count_dtype(max_value: int) -> type:
    """Return the dtype for counts and ids up to `max_value`. Using int32 where possible halves memory traffic."""
    return np.int32 if max_value <= np.iinfo(np.int32).max else np.int64


def required_shard_count(num_entries: int, shard_rows: int) -> int:
    return math.ceil(num_entries / shard_rows)


def pack_counts(counts: np.ndarray) -> bytes:
    """Compress a count matrix. It must be sorted by its first field, which is delta-encoded.

    Each field is split into byte planes, least significant first, keeping only as many as its maximum value needs.
    """
    fields = counts.astype(f"<i{counts.itemsize}", order="C")
    fields[0, 1:] -= counts[0, :-1]
    widths = [
        max((int(max_value).bit_length() + 7) // 8, 1)
        for max_value in fields.max(axis=1, initial=0)
    ]
    field_bytes = fields.view(np.uint8).reshape(len(fields), -1, fields.itemsize)
    planes = np.concatenate(
        [field[:, i] for field, width in zip(field_bytes, widths) for i in range(width)]
    )
    return bytes([fields.itemsize, len(widths), *widths]) + zstandard.compress(
        planes, 1
    )


def unpack_counts(block: bytes) -> np.ndarray:
    """Decompress a block produced by `pack_counts`."""
    itemsize = block[0]
    widths = block[2 : 2 + block[1]]
    planes = np.frombuffer(
        zstandard.decompress(block[2 + block[1] :]), np.uint8
    ).reshape(sum(widths), -1)
    field_bytes = np.zeros((len(widths), planes.shape[1], itemsize), np.uint8)
    plane_positions = [
        (field, i) for field, width in enumerate(widths) for i in range(width)
    ]
    for plane, (field, i) in zip(planes, plane_positions):
        field_bytes[field, :, i] = plane
    counts = field_bytes.view(f"<i{itemsize}")[:, :, 0]
    np.cumsum(counts[0], out=counts[0])
    return counts
