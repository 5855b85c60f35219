"""Near-duplicate document detection using HyperMinHash, with exact verification on the full shingle sets.

1. Sketch every text and deduplicate identical shingle sets, keeping the smallest id.
2. Apply LSH banding to the registers so that similar texts share buckets.
3. Within buckets, build candidate clusters using the collision-corrected similarity estimate.
4. Within candidate clusters, verify matches by exact intersection, then assign group ids with connected components.

Steps 3 and 4 emit a leader per member rather than pairs, and do not cap bucket sizes. No per-document data is
collected or broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from lodgelake.functions.columns import column
from lodgelake.llm import hyperminhash
from lodgelake.llm.arrays import RaggedArray
from lodgelake.llm.linking import BlockSize, cluster_groups
from lodgelake.llm.tasks import Step, steps, text_or_empty, with_computed
from lodgelake.llm.words import threshold_to_fraction, intersection_size, shingle_sets
from lodgelake.operators.components import connected_components
from lodgelake.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: texts match if their `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    A pair exactly at the threshold shares no band with probability (1 - threshold ** band_registers) ** bands, which
    is 2.5e-7 for the defaults and falls quickly as similarity rises. A lower threshold needs more or shorter bands.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 40
    band_registers: int = 4

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def sketches(self, texts: pa.Array):
        """Return each text's shingle count, 128-bit shingle set fingerprint and sketch registers."""
        sets = shingle_sets(texts, self.shingle_words)
        fingerprints = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
        return (
            sets.lengths,
            fingerprints,
            [row.tobytes() for row in hyperminhash.sketch(sets, self.registers)],
        )

    def band_keys(self, sketches: pa.Array):
        keys = hyperminhash.band_keys(self._matrix(sketches), self.bands)
        return [
            RaggedArray.of_lengths(keys.ravel(), [self.bands] * len(keys)).to_arrow()
        ]

    def shingles(self, texts: pa.Array):
        return [shingle_sets(texts, self.shingle_words).to_arrow(np.int64)]

    def estimate_test(self, payloads: pa.StructArray) -> Callable:
        """Return a predicate that uses the sketches to check whether a pair may reach the threshold."""
        registers = self._matrix(payloads.field("registers"))
        sizes = payloads.field("size").to_numpy()
        return lambda a, b: hyperminhash.may_reach_threshold(
            self.threshold, registers[a], registers[b], sizes[a], sizes[b]
        )

    def exact_test(self, payloads: pa.StructArray) -> Callable:
        """Return an exact Jaccard threshold predicate. Only pairs that pass the sketch prefilter are intersected."""
        prefilter = self.estimate_test(payloads)
        sets = RaggedArray.from_arrow(payloads.field("shingles"))
        threshold = threshold_to_fraction(self.threshold)
        sizes = sets.lengths

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            matched = prefilter(left, right)
            left, right = left[matched], right[matched]
            overlap = np.array(
                [intersection_size(sets[a], sets[b]) for a, b in zip(left, right)],
                np.int64,
            )
            matched[matched] = (
                overlap * threshold.denominator
                >= (sizes[left] + sizes[right] - overlap) * threshold.numerator
            )
            return matched

        return is_match

    def _matrix(self, sketches: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(
            -1, self.registers
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row. Other input columns are ignored.

    `component_id` is the smallest integer id in the document's connected component, and `kept` flags the document
    with that id. Null texts and texts without words match nothing. Rows that share an id are treated as one document
    with the matches of all their texts. Rows with a null id are excluded from matching and kept with a null component.
    """
    with steps(docs.sparkSession, "near-duplicates") as step:
        sketches, duplicates = _find_duplicates(docs, id, text, similarity, block, step)
        groups = sketches.join(duplicates, "id", "left").select(
            col("id").alias("doc_id"),
            col("size").alias("n_shingles"),
            coalesce("root", "id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` flags as `kept`, with all their columns unchanged.

    Rows that share an id are deduplicated to a single row, one whose text sorts first.
    """
    with steps(docs.sparkSession, "near-duplicates") as step:
        sketches, duplicates = _find_duplicates(docs, id, text, similarity, block, step)
        repeated_ids = (
            sketches.groupBy("id")
            .count()
            .where("count > 1 AND id IS NOT NULL")
            .join(duplicates, "id", "left_anti")
        )
        repeated_ids = materialize(repeated_ids.select("id"), "near-duplicates")
    rows = docs.select(column(id).cast("bigint").alias("id"), struct("*").alias("row"))
    unique_rows = rows.join(
        duplicates.select("id").union(repeated_ids), "id", "left_anti"
    )
    row_number = F.row_number().over(Window.partitionBy("id").orderBy(col("row")[text]))
    first_per_id = (
        rows.join(repeated_ids, "id", "left_semi")
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return unique_rows.select("row.*").union(first_per_id.select("row.*"))


def _find_duplicates(
    docs: DataFrame,
    id: str,
    text: str,
    similarity: SimilarityConfig,
    block: BlockSize,
    step: Step,
) -> tuple[DataFrame, DataFrame]:
    """Return every row's sketch, and the component `root` of each `id` that is not the smallest in its component."""
    texts = docs.select(
        column(id).cast("bigint").alias("id"), text_or_empty(text).alias("text")
    )
    sketched = with_computed(
        texts,
        col("text"),
        similarity.sketches,
        "size long, digest binary, registers binary",
    )
    sketches = step(sketched.withColumn("version", xxhash64("id", "text")).drop("text"))

    valid_sketches = sketches.where("id IS NOT NULL AND size > 0")
    first_per_digest = valid_sketches.groupBy("digest").agg(
        F.min(struct("id", "version", "size", "registers")).alias("first")
    )
    distinct_sketches = step(first_per_digest.select("digest", "first.*"))
    exact_matches = valid_sketches.join(
        distinct_sketches.select("digest", col("id").alias("leader")), "digest"
    )

    candidates = step(
        _find_candidates(distinct_sketches, texts, similarity, block, step)
    )
    sketch_payload = struct("size", "registers").alias("payload")
    bucket_members = _bucket_members(candidates, similarity, step).select(
        "group",
        "id",
        "weight",
        sketch_payload,
        lit(2 * similarity.registers).alias("bytes"),
    )
    candidate_clusters = _merge_clusters(
        cluster_groups(bucket_members, similarity.estimate_test, block, step), step
    )

    shingle_payload = struct("size", "registers", "shingles").alias("payload")
    cluster_members = candidate_clusters.join(candidates, "id").select(
        "group", "id", "weight", shingle_payload, (8 * col("size")).alias("bytes")
    )
    near_matches = cluster_groups(
        step(cluster_members), similarity.exact_test, block, step
    )
    edges = exact_matches.select("id", "leader").union(
        near_matches.select("id", "leader")
    )
    return sketches, connected_components(edges).toDF("id", "root")


def _find_candidates(
    distinct_sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block: BlockSize,
    step: Step,
):
    """Return documents that share an LSH bucket, with their `shingles` and their small (`quiet`) and oversized (`crowded`) buckets.

    `weight` is the sum of a document's bucket sizes, so it is highest for the most representative of a set of duplicates.
    """
    with_band_keys = with_computed(
        distinct_sketches, col("registers"), similarity.band_keys, "keys array<bigint>"
    )
    bands = with_band_keys.select("id", "version", explode_outer("keys").alias("key"))
    buckets = step(bands.groupBy("key").count().where("count > 1"))
    is_oversized = col("count") > block.rows
    memberships = (
        bands.join(buckets, "key")
        .groupBy("id", "version")
        .agg(
            collect_list(when(~is_oversized, col("key"))).alias("quiet"),
            collect_list(when(is_oversized, col("key"))).alias("crowded"),
            F.sum("count").alias("weight"),
        )
    )
    memberships = step(
        memberships.join(distinct_sketches.drop("digest"), ["id", "version"])
    )
    candidates = texts.withColumn("version", xxhash64("id", "text")).join(
        memberships, ["id", "version"]
    )
    return with_computed(
        candidates, col("text"), similarity.shingles, "shingles array<bigint>"
    ).drop("text")


def _bucket_members(
    candidates: DataFrame, similarity: SimilarityConfig, step: Step
) -> DataFrame:
    """Return one row per candidate and bucket, with the bucket key in `group`.

    Shared boilerplate fills buckets with otherwise unrelated texts. A text is pruned from its oversized buckets if
    so many of its shingles occur in no other member of any oversized bucket that it cannot reach the threshold there.
    """
    oversized_bucket_shingles = candidates.where(size("crowded") > 0).select(
        "version", explode("shingles").alias("shingle")
    )
    doc_frequencies = oversized_bucket_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("version").alias("version")
    )
    unique_shingle_counts = step(
        doc_frequencies.where("holders = 1")
        .groupBy("version")
        .agg(count("*").alias("private"))
    )
    threshold = threshold_to_fraction(similarity.threshold)
    cannot_reach_threshold = (
        col("size") - col("private")
    ) * threshold.denominator < col("size") * threshold.numerator
    buckets = when(cannot_reach_threshold, col("quiet")).otherwise(
        concat("quiet", "crowded")
    )
    return candidates.join(unique_shingle_counts, "version", "left").withColumn(
        "group", explode(buckets)
    )


def _merge_clusters(clusters: DataFrame, step: Step) -> DataFrame:
    """Merge each cluster into that of its leader's highest-weight leader, so each shingle set is shuffled about once."""
    clusters = step(clusters.distinct())
    max_weight_leader = F.min(struct(-col("leader_weight"), "leader"))["leader"]
    leader_groups = step(
        clusters.groupBy("id")
        .agg(max_weight_leader.alias("group"))
        .toDF("leader", "group")
    )
    return clusters.join(leader_groups, "leader").select("group", "id").distinct()
