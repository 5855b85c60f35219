"""Lookup tables too large to broadcast, stored as memory-mapped files of sorted 64-bit keys.

Each file, or shard, holds one key range and its value arrays. The OS page cache keeps one copy of the active pages
per machine and evicts them under memory pressure, so the table uses none of a task's private memory.
"""

from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import shiftrightunsigned

from lodgelake.llm.arrays import find_sorted_matches, run_start_indices
from lodgelake.llm.shared_files import mounted_path, published

Shard = dict[str, np.ndarray]

# Linux allows about 65,000 memory mappings per process, and a task may use several tables.
_MAX_MAPPED_SHARDS = 8192
# At this average bucket size, the largest bucket rarely exceeds 32 keys, or five binary search steps.
_KEYS_PER_BUCKET = 12


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each key. Shards are equal-width key ranges in ascending order."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(np.int64)


def shard_column(key_col: str, shards: int) -> Column:
    """Return the Spark equivalent of `assign_shards` for a bigint column with the same bit pattern."""
    return shiftrightunsigned(shiftrightunsigned(key_col, 32) * shards, 32)


def write_shard(
    folder: str, shard: int, keys: np.ndarray, **arrays: np.ndarray
) -> None:
    """Write sorted keys and arrays of arbitrary length to an uncompressed Arrow file."""
    columns = {"keys": keys, **arrays}
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in columns.items()
        }
    )
    with published(_shard_path(folder, shard)) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)


def build_bucket_index(keys: np.ndarray) -> Shard:
    """Build index arrays to store with a shard's sorted keys, narrowing each search to a few adjacent rows.

    Buckets are equal-width key ranges. The index holds each bucket's start row, the bucket width, and the row count
    of the largest bucket.
    """
    if not len(keys):
        return {}
    bucket_width = np.uint64(
        int(keys[-1] - keys[0]) // (len(keys) // _KEYS_PER_BUCKET + 2) + 1
    )
    bucket_sizes = np.bincount(((keys - keys[0]) // bucket_width).view(np.int64))
    bucket_starts = (np.cumsum(bucket_sizes) - bucket_sizes).astype(
        np.min_scalar_type(len(keys))
    )
    return {
        "bucket_starts": bucket_starts,
        "bucket_shape": np.array([bucket_width, bucket_sizes.max()], np.uint64),
    }


def find_candidate_rows(shard: Shard, keys: np.ndarray) -> np.ndarray:
    """Return the row that holds each key, provided it is present. The shard must be non-empty and have unique keys.

    With an index from `build_bucket_index`, the binary search is vectorized across keys to hide memory latency.
    """
    shard_keys = shard["keys"]
    if "bucket_starts" in shard:
        bucket_width, max_bucket_size = shard["bucket_shape"]
        bucket_ids = ((keys - shard_keys[0]) // bucket_width).view(np.int64)
        rows = shard["bucket_starts"].take(bucket_ids, mode="clip").astype(np.intp)
        for power in reversed(range((int(max_bucket_size) - 1).bit_length())):
            rows += (shard_keys[1 << power :].take(rows, mode="clip") <= keys) << power
    else:
        rows = np.searchsorted(shard_keys, keys)
    return np.minimum(rows, len(shard_keys) - 1)


def distribute_for_mmap(spark: SparkSession, folder: str) -> str:
    """Make a fully written folder available to executors and return the path tasks use to memory-map its files.

    A mounted folder is mapped in place. Spark copies any other to the executors, where it is resolved by base name.
    """
    if path := mounted_path(folder):
        return path
    spark.sparkContext.addFile(folder, recursive=True)
    return folder.rstrip("/").rpartition("/")[2]


class ShardedHashTable:
    """Reader for a table in a folder returned by `distribute_for_mmap`. An empty table has no shards."""

    def __init__(self, folder: str, shards: int):
        self.folder, self.shards = folder, shards

    def find(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, Shard]]:
        """Yield, per shard, the indices of the matched keys, their rows in the shard, and the shard's arrays."""
        order = np.argsort(keys)
        sorted_keys = keys[order]
        for key_slice, shard in self.split(sorted_keys):
            matched_indices, rows = find_sorted_matches(
                shard["keys"], sorted_keys[key_slice]
            )
            yield order[key_slice.start + matched_indices], rows, shard

    def split(self, sorted_keys: np.ndarray) -> Iterator[tuple[slice, Shard]]:
        """Partition sorted keys by shard, yielding each slice with that shard's arrays."""
        if not self.shards:
            return
        shard_ids = assign_shards(sorted_keys, self.shards)
        for start, end in pairwise([*run_start_indices(shard_ids), len(sorted_keys)]):
            yield slice(start, end), self._mapped(int(shard_ids[start]))

    @cached_property
    def _mapped(self):
        return lru_cache(_MAX_MAPPED_SHARDS)(self._map)

    def _map(self, shard: int) -> Shard:
        with pa.memory_map(
            SparkFiles.get(_shard_path(self.folder, shard))
        ) as mapped_file:
            batch = pa.ipc.open_file(mapped_file).get_batch(0)
        return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.arrow"
