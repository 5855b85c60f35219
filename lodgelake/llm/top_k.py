"""Exact top-k inner product search over vectors sorted by norm.

Pruning follows Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval" (2017). Vectors are partitioned into
blocks by descending norm, and queries into batches. Every query searches the highest-norm block first. Its k-th score
there is a threshold, and by Cauchy-Schwarz it only needs to search blocks whose maximum norm could reach it.

Within a block, vectors are rotated into their SVD basis. The partial inner product over the leading coordinates, plus
the product of the residual norms, is an upper bound on a score. Only pairs whose bound meets the threshold are scored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    when,
)
from pyspark.sql.types import IntegralType

from lodgelake.functions.columns import column
from lodgelake.llm.arrays import RaggedArray, concat_ranges
from lodgelake.llm.tasks import steps
from lodgelake.sources.scratch import materialize

_STRIP_ROWS, _SCORED_AT_ONCE = 512, 8192
# Relative tolerance applied to bounds, well above any floating-point rounding error.
_BOUND_TOLERANCE = 1e-9
# Norm limit per score type, to prevent overflow.
_MAX_NORM = {"bigint": 2.0**31, "double": 1e150}


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    block_rows: int = 16384,
    batch_rows: int = 1024,
    energy: float = 0.9,
) -> DataFrame:
    """Return each query's top `k` vectors (all, if fewer) as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both DataFrames need an integer `id_col` and an array `vector_col`; other columns are ignored. Scores are exact
    bigints if both arrays hold integers, otherwise doubles. Ties go to the smaller id, and `exclude_self` skips the
    query's own id. Rows are dropped if the id or vector is null, a component is null or not finite, or scores could
    overflow. Vectors with fewer dimensions are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically greatest vector.

    A task holds about `block_rows` vectors and `batch_rows` queries. Partial inner products cover the leading singular
    directions that carry the fraction `energy` of a block's squared norm. None of the three affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.select(column(vector_col)).schema[0].dataType.elementType
        for df in (queries, vectors)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    def search(query_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
        cogrouped = query_df.groupBy("block", "batch").cogroup(
            candidate_df.groupBy("block", "batch")
        )
        return cogrouped.applyInArrow(
            lambda batch, block: _search_block(batch, block, k, exclude_self, energy),
            f"query_id bigint, vec_id bigint, score {score_type}",
        )

    with steps(vectors.sparkSession, "top-k") as step:
        valid_vectors = step(
            _select_valid_vectors(vectors, id_col, vector_col, score_type)
        )
        by_norm = valid_vectors.repartitionByRange(
            math.ceil(valid_vectors.count() / block_rows) or 1, desc("length"), "id"
        )
        blocks = step(by_norm.withColumn("block", spark_partition_id()))
        valid_queries = step(
            _select_valid_vectors(queries, id_col, vector_col, score_type)
        )
        num_batches = math.ceil(valid_queries.count() / batch_rows) or 1
        valid_queries = valid_queries.withColumn(
            "batch", pmod(F.hash("id"), num_batches)
        )
        batch_ids = explode(sequence(lit(0), lit(num_batches - 1)))

        initial_probes = valid_queries.withColumns(
            {"block": lit(0), "floor": lit(-math.inf)}
        )
        initial_hits = step(
            search(
                initial_probes, blocks.where("block = 0").withColumn("batch", batch_ids)
            )
        )

        kth_score = when(count("*") == k, F.min("score").cast("double"))
        thresholds = initial_hits.groupBy(col("query_id").alias("id")).agg(
            kth_score.alias("floor")
        )
        valid_queries = step(
            valid_queries.join(thresholds, "id", "left").fillna({"floor": -math.inf})
        )
        max_norms = (
            blocks.where("block > 0")
            .groupBy("block")
            .agg(F.max("length").alias("longest"))
        )
        can_meet_threshold = col("length") * col("longest") * (
            1 + _BOUND_TOLERANCE
        ) >= col("floor")
        probes = valid_queries.join(
            step(max_norms.withColumn("batch", batch_ids)), "batch"
        ).where(can_meet_threshold)
        candidates = blocks.join(
            step(probes.select("block", "batch").distinct()), "block"
        )

        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = initial_hits.unionByName(search(probes, candidates)).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return materialize(ranked.where(col("rank") <= k), "top-k")


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, dtype: str
) -> DataFrame:
    """Return one valid `vector` per `id`, with its norm as `length`. Null or NaN components fail the norm check."""
    typed_df = df.select(
        column(id_col).cast("bigint").alias("id"),
        column(vector_col).cast(f"array<{dtype}>").alias("vector"),
    )
    norm = sqrt(
        aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
        )
    )
    valid_df = typed_df.where(col("id").isNotNull() & (norm < _MAX_NORM[dtype]))
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", norm)
    )


def _search_block(
    batch: pa.Table, block: pa.Table, k: int, exclude_self: bool, energy: float
) -> pa.Table:
    """Return the block's top `k` vectors for each query in the batch, omitting scores below the query's threshold."""
    block = block.sort_by([("length", "descending"), ("id", "ascending")])
    queries, vectors = _to_padded_matrices(batch, block)
    query_ids = batch["id"].to_numpy()
    query_norms = batch["length"].to_numpy()
    vec_ids = block["id"].to_numpy()
    vec_norms = block["length"].to_numpy()
    thresholds = batch["floor"].to_numpy().copy()
    reduced_queries, reduced_vectors = bounding_coordinates(queries, vectors, energy)

    query_rows, vec_rows, scores = (
        np.empty(0, np.intp),
        np.empty(0, np.intp),
        np.empty(0, vectors.dtype),
    )
    for start in range(0, len(vectors), _STRIP_ROWS):
        norm_bounds = query_norms * vec_norms[start]
        cutoffs = thresholds - _BOUND_TOLERANCE * norm_bounds
        active = np.flatnonzero(norm_bounds >= cutoffs)
        if not len(active):
            break
        upper_bounds = (
            reduced_queries[active] @ reduced_vectors[start : start + _STRIP_ROWS].T
        )
        query_idx, vec_idx = np.nonzero(upper_bounds >= cutoffs[active, None])
        query_idx = active[query_idx]
        vec_idx = start + vec_idx
        pair_scores = _score_pairs(queries, vectors, query_idx, vec_idx)
        mask = (pair_scores >= thresholds[query_idx]) & ~(
            exclude_self & (query_ids[query_idx] == vec_ids[vec_idx])
        )

        query_rows, vec_rows, scores = (
            np.r_[query_rows, query_idx[mask]],
            np.r_[vec_rows, vec_idx[mask]],
            np.r_[scores, pair_scores[mask]],
        )
        order = np.lexsort((vec_ids[vec_rows], -scores, query_rows))
        counts = np.bincount(query_rows)
        ranks = concat_ranges(np.zeros_like(counts), counts)
        thresholds[query_rows[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
        query_rows, vec_rows, scores = (
            values[order[ranks < k]] for values in (query_rows, vec_rows, scores)
        )
    return pa.table(
        {
            "query_id": query_ids[query_rows],
            "vec_id": vec_ids[vec_rows],
            "score": scores,
        }
    )


def bounding_coordinates(
    queries: np.ndarray, vectors: np.ndarray, energy: float
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce rows to leading SVD coordinates plus a residual norm. Their inner products upper-bound the exact ones."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(initial=0) or 1
    basis, eigenvalues, _ = np.linalg.svd(scaled.T @ scaled, hermitian=True)
    num_components = (
        np.searchsorted(np.cumsum(eigenvalues), energy * eigenvalues.sum()) + 1
    )

    def reduce_dimensions(matrix: np.ndarray) -> np.ndarray:
        rotated = matrix.astype(np.float64) @ basis
        return np.column_stack(
            [
                rotated[:, :num_components],
                np.linalg.norm(rotated[:, num_components:], axis=1),
            ]
        )

    return reduce_dimensions(queries), reduce_dimensions(vectors)


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    ragged_arrays = [RaggedArray.from_arrow(table["vector"]) for table in tables]
    width = max(ragged.lengths.max(initial=1) for ragged in ragged_arrays)
    matrices = [
        np.zeros((len(ragged), width), ragged.values.dtype) for ragged in ragged_arrays
    ]
    for matrix, ragged in zip(matrices, ragged_arrays):
        matrix[np.arange(width) < ragged.lengths[:, None]] = ragged.values
    return matrices


def _score_pairs(
    queries: np.ndarray, vectors: np.ndarray, query_idx: np.ndarray, vec_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(query_idx), vectors.dtype)
    for start in range(0, len(query_idx), _SCORED_AT_ONCE):
        chunk = slice(start, start + _SCORED_AT_ONCE)
        scores[chunk] = np.einsum(
            "ij,ij->i", queries[query_idx[chunk]], vectors[vec_idx[chunk]]
        )
    return scores
