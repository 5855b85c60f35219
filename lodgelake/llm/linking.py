"""Exact clustering within groups by a pairwise predicate, without materializing pairs or loading a large group at once.

A group that fits in a block is clustered by one task. In an oversized group, every member is first compared with the
pivot, the member with the highest weight. Matches form the core, a single cluster that needs no further comparison, so
a huge group of duplicates takes linear time. Only non-core members are compared with the rest, in tiles of two blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from lodgelake.llm.arrays import concat_ranges, run_start_indices
from lodgelake.llm.tasks import Step, rebatch_by_key

# Takes payloads and returns a function that maps two arrays of row indices to a boolean mask of matching pairs.
PairPredicate = Callable[
    [pa.StructArray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_TILE_KEY = ("group", "low", "high")


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on the row count and payload bytes of a block."""

    rows: int = 128
    bytes: int = 16 << 20

    def load(self, payload_bytes: Column) -> Column:
        """Return a member's effective size in bytes, with a minimum that also enforces the row limit."""
        return greatest(payload_bytes, lit(self.bytes // self.rows))

    def blocks(self, total_bytes: Column) -> Column:
        return ceil(coalesce(total_bytes, lit(0)) / self.bytes).cast("int")


def cluster_groups(
    members: DataFrame, predicate: PairPredicate, block_size: BlockSize, step: Step
) -> DataFrame:
    """Cluster the members of each group and return rows of `id`, `leader` and `leader_weight`.

    `members` must have the columns `group`, `id`, `weight`, `payload` and `bytes` (the payload size).

    Two members of a group that match always share a leader, and every member is connected to each of its leaders by
    a path of matching pairs. Members with no match are omitted. The result may contain duplicate rows.
    """
    members = members.withColumn("load", block_size.load(col("bytes"))).drop("bytes")
    pivot_id = F.min(struct(-col("weight"), "id"))["id"]
    group_sizes = members.groupBy("group").agg(
        F.sum("load").alias("total"), pivot_id.alias("id")
    )
    oversized_groups = step(
        group_sizes.where(col("total") > block_size.bytes).drop("total")
    )
    oversized_members = step(
        _compare_with_pivots(members, oversized_groups, predicate, step)
    )

    single_tile_cols = {
        "low": lit(0),
        "high": lit(0),
        "block": lit(0),
        "leader": col("id"),
        "in_core": lit(False),
    }
    tiles = (
        members.join(oversized_groups, "group", "left_anti")
        .withColumns(single_tile_cols)
        .unionByName(_build_tiles(oversized_members, block_size, step))
    )
    sorted_tiles = (
        tiles.drop("load")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block", desc("weight"), "id")
    )
    clustered = sorted_tiles.mapInArrow(
        lambda batches: _cluster_tiles(batches, predicate),
        "id long, leader long, leader_weight long",
    )
    return clustered.union(
        oversized_members.where("in_core").select("id", "leader", "weight")
    )


def _compare_with_pivots(
    members: DataFrame,
    oversized_groups: DataFrame,
    predicate: PairPredicate,
    step: Step,
) -> DataFrame:
    """Return the members of oversized groups. Those matching the pivot are `in_core` and get its id as `leader`, and its weight."""

    @arrow_udf("boolean")
    def matches_pivot(payloads: pa.Array, pivot_payloads: pa.Array) -> pa.Array:
        indices = np.arange(len(payloads))
        return pa.array(
            predicate(pa.concat_arrays([payloads, pivot_payloads.cast(payloads.type)]))(
                indices, indices + len(indices)
            )
        )

    pivots = members.join(oversized_groups, ["group", "id"]).groupBy("group")
    pivots = step(pivots.agg(F.max(struct("id", "weight", "payload")).alias("pivot")))
    compared = members.join(pivots, "group").withColumn(
        "in_core", matches_pivot("payload", "pivot.payload")
    )
    leader = when(col("in_core"), col("pivot.id")).otherwise(col("id"))
    weight = when(col("in_core"), col("pivot.weight")).otherwise(col("weight"))
    return compared.withColumns({"leader": leader, "weight": weight}).drop("pivot")


def _build_tiles(members: DataFrame, block_size: BlockSize, step: Step) -> DataFrame:
    """Pair each non-core block with itself, every later non-core block and every core block."""
    in_core = col("in_core")
    non_core_blocks, core_blocks = (
        block_size.blocks(F.sum(when(condition, col("load"))))
        for condition in (~in_core, in_core)
    )
    block_counts = step(
        members.groupBy("group")
        .agg(non_core_blocks.alias("strays"), core_blocks.alias("cores"))
        .where("strays > 0")
    )
    member_hash = F.hash("id", "group")
    block = when(in_core, col("strays") + pmod(member_hash, "cores")).otherwise(
        pmod(member_hash, "strays")
    )
    partner_blocks = sequence(
        lit(0), col("strays") + when(in_core, 0).otherwise(col("cores")) - 1
    )
    paired = (
        members.join(block_counts, "group")
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
    )
    tile_key_cols = {
        "low": least("block", "partner"),
        "high": greatest("block", "partner"),
    }
    return paired.withColumns(tile_key_cols).drop("strays", "cores", "partner")


def _cluster_tiles(
    batches: Iterator[pa.RecordBatch], predicate: PairPredicate
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, _TILE_KEY):
        columns = {
            name: tiles[name].to_numpy()
            for name in tiles.column_names
            if name != "payload"
        }
        leader_indices = _find_cluster_leaders(
            columns, predicate(tiles["payload"].combine_chunks())
        )
        linked = np.flatnonzero(np.bincount(leader_indices)[leader_indices] > 1)
        linked = linked[~columns["in_core"][linked]]
        leaders = leader_indices[linked]
        yield pa.record_batch(
            {
                "id": columns["id"][linked],
                "leader": columns["leader"][leaders],
                "leader_weight": columns["weight"][leaders],
            }
        )


def _find_cluster_leaders(
    columns: dict[str, np.ndarray], is_match: Callable
) -> np.ndarray:
    """Return the index of each row's cluster leader within its tile: a core row if any, else the highest-weight row.

    The loop is vectorized across tiles. Each iteration compares the next row of a tile's low block with the later
    rows of its high block that are not yet in the same cluster.
    """
    starts = run_start_indices(*(columns[name] for name in _TILE_KEY))
    ends = np.r_[starts[1:], len(columns["id"])]
    low_ends = starts + np.add.reduceat(
        columns["block"] == columns["low"], starts, dtype=np.int64
    )
    high_starts = np.where(
        low_ends < ends,
        low_ends,
        np.where((columns["low"] == columns["high"])[starts], starts, ends),
    )
    row_indices = np.arange(len(columns["id"]))
    labels = np.where(
        columns["in_core"], np.repeat(high_starts, ends - starts), row_indices
    )

    anchors = starts
    while (active := anchors < low_ends).any():
        anchors = anchors[active]
        low_ends = low_ends[active]
        high_starts = high_starts[active]
        ends = ends[active]
        candidate_starts = np.maximum(anchors + 1, high_starts)
        left = np.repeat(anchors, ends - candidate_starts)
        right = concat_ranges(candidate_starts, ends - candidate_starts)
        different_cluster = labels[left] != labels[right]
        left = left[different_cluster]
        right = right[different_cluster]
        matched = is_match(left, right)
        left = labels[left[matched]]
        right = labels[right[matched]]
        label_map = row_indices.copy()
        np.minimum.at(label_map, left, right)
        label_map[right] = label_map[left]
        labels, anchors = label_map[labels], anchors + 1

    leader_by_label = row_indices.copy()
    leader_by_label[labels[columns["in_core"]]] = row_indices[columns["in_core"]]
    return leader_by_label[labels]
