"""Exact top-k inner product search, pruned using vector norms and partial inner products.

Queries and items are hash-partitioned into blocks of bounded size, and each task searches one item block for
one query block. It scans the items by descending norm and applies the Cauchy-Schwarz inequality twice:

* A query terminates early once its norm times the next item's norm is below its k-th best score.
* Vectors are rotated onto the block's singular vectors, which concentrates most of their energy in the
  leading coordinates. A pair is scored only if the partial inner product over those coordinates, plus the
  product of the residual norms, can still reach the k-th best score.

This follows Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems" (2017).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from riskscreen.llm.frames import quoted_col
from riskscreen.session import materialize

BLOCK_VALUES = 4_000_000
HEAD_ENERGY = 0.85
QUERIES_PER_SCAN = 1024
MAX_STRIP_WIDTH = 1024
VALUES_PER_GATHER = 1_000_000
# Bounds are relaxed by this fraction of the largest possible score, which far exceeds any rounding error.
ROUNDING_MARGIN = 1e-9
MAX_LONG = 2**63 - 1
MAX_SQUARED_NORM = 1e290


class _Rotated(NamedTuple):
    """Vectors with their norms and ``bound``: the leading rotated coordinates followed by the residual norm."""

    ids: np.ndarray
    values: np.ndarray
    length: np.ndarray
    bound: np.ndarray

    def take(self, index: np.ndarray | slice) -> "_Rotated":
        return _Rotated(*(array[index] for array in self))


def _rotate(
    ids: np.ndarray, values: np.ndarray, basis: np.ndarray, n_leading: int
) -> _Rotated:
    rotated = values @ basis
    residual_norm = np.linalg.norm(rotated[:, n_leading:], axis=1, keepdims=True)
    return _Rotated(
        ids,
        values,
        np.linalg.norm(rotated, axis=1),
        np.hstack([rotated[:, :n_leading], residual_norm]),
    )


def _singular_basis(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the right singular vectors as columns, and how many are needed to capture ``HEAD_ENERGY`` of the energy."""
    floats = values.astype(np.float64)
    basis, energy, _ = np.linalg.svd(floats.T @ floats, hermitian=True)
    return (
        basis,
        int(np.searchsorted(np.cumsum(energy), HEAD_ENERGY * energy.sum())) + 1,
    )


def _rowwise_inner_products(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products. Integer results saturate at +/- ``MAX_LONG`` instead of overflowing."""
    float_scores = np.einsum("ij,ij->i", first, second, dtype=np.float64)
    if first.dtype == float_scores.dtype:
        return float_scores
    limit = np.where(float_scores > 0, MAX_LONG, -MAX_LONG)
    return np.where(
        np.abs(float_scores) < (1 - ROUNDING_MARGIN) * MAX_LONG,
        np.einsum("ij,ij->i", first, second),
        limit,
    )


def _exact_scores(
    queries: np.ndarray, items: np.ndarray, query_at: np.ndarray, item_at: np.ndarray
) -> np.ndarray:
    batches = np.array_split(
        np.arange(len(query_at)),
        len(query_at) * items.shape[1] // VALUES_PER_GATHER + 1,
    )
    return np.concatenate(
        [
            _rowwise_inner_products(queries[query_at[batch]], items[item_at[batch]])
            for batch in batches
        ]
    )


def _scan_top_k(
    queries: _Rotated, items: _Rotated, k: int, skip_own_id: bool
) -> tuple[np.ndarray, ...]:
    """Return query ids, item ids and scores for each query's top ``k``. Items must be sorted by descending norm."""
    top_k = (
        np.empty(0, np.intp),
        np.empty(0, np.int64),
        np.empty(0, items.values.dtype),
    )
    thresholds = np.full(len(queries.ids), -np.inf)
    margin = ROUNDING_MARGIN * queries.length * items.length[0]
    start, batch_size = 0, 4 * k
    while start < len(items.ids):
        active = np.flatnonzero(queries.length * items.length[start] >= thresholds)
        if not len(active):
            break
        item_batch = items.take(slice(start, start + batch_size))
        start = start + batch_size
        batch_size = min(2 * batch_size, MAX_STRIP_WIDTH)

        query_idx, item_idx = np.nonzero(
            queries.bound[active] @ item_batch.bound.T >= thresholds[active, None]
        )
        query_idx = active[query_idx]
        if skip_own_id:
            ids_differ = queries.ids[query_idx] != item_batch.ids[item_idx]
            query_idx = query_idx[ids_differ]
            item_idx = item_idx[ids_differ]
        scored = (
            query_idx,
            item_batch.ids[item_idx],
            _exact_scores(queries.values, item_batch.values, query_idx, item_idx),
        )

        query_row, item_id, score = (
            np.concatenate(pair) for pair in zip(top_k, scored)
        )
        order = np.lexsort((item_id, -score, query_row))
        rank = np.arange(len(order)) - np.searchsorted(
            query_row[order], query_row[order]
        )
        top_idx = order[rank < k]
        kth_idx = order[rank == k - 1]
        top_k = (query_row[top_idx], item_id[top_idx], score[top_idx])
        thresholds[query_row[kth_idx]] = score[kth_idx] - margin[query_row[kth_idx]]
    return queries.ids[top_k[0]], top_k[1], top_k[2]


def _to_padded_matrix(block: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids and a matrix of its vectors, zero-padded to ``dim`` columns."""
    vectors = block["vector"].combine_chunks()
    components = vectors.flatten().to_numpy()
    values = np.zeros((len(vectors), dim), components.dtype)
    values[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = components
    return block["id"].to_numpy(), values


def _prepare_vectors(
    rows: DataFrame, id_col: str, vector_col: str, score_type: str
) -> tuple[DataFrame, int, int]:
    """Materialize the valid, deduplicated ``(id, vector)`` rows and return them with their count and maximum dimension."""
    vectors = rows.select(
        quoted_col(id_col).cast("bigint").alias("id"),
        quoted_col(vector_col).cast(f"array<{score_type}>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = vectors.filter(F.col("id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
    deduplicated = materialize(
        valid.groupBy("id").agg(F.max("vector").alias("vector")), "vectors"
    )
    count, dim = deduplicated.agg(F.count("*"), F.max(F.size("vector"))).first()
    return deduplicated, count, dim or 1


def _block_counts(
    n_queries: int, n_items: int, max_block_rows: int, n_tasks: int
) -> tuple[int, int]:
    """Return query and item block counts, using square tiles to minimize replication and enough to occupy every task."""
    block_rows = max(
        1, min(max_block_rows, math.isqrt(n_queries * n_items // (2 * n_tasks)))
    )
    return max(1, math.ceil(n_queries / block_rows)), max(
        1, math.ceil(n_items / block_rows)
    )


def top_k_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` items as ``query_id, rank, item_id, score``, breaking ties by smallest item id.

    Scores are exact longs if both inputs have integer vectors, and doubles otherwise. ``skip_own_id`` excludes
    the item with the same id as the query. Each task holds about ``block_values`` components of each input.

    A row is dropped if its id or vector is null, if a component is null or non-finite, or if its norm exceeds
    1e145. Integer scores saturate instead of overflowing a long. Shorter and empty vectors are zero-padded.
    Rows are deduplicated by id, keeping the lexicographically largest vector. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, items)
    )
    score_type = "bigint" if is_integral else "double"
    query_rows, n_queries, query_dim = _prepare_vectors(
        queries, id_col, vector_col, score_type
    )
    item_rows, n_items, item_dim = _prepare_vectors(
        items, id_col, vector_col, score_type
    )
    dim = max(query_dim, item_dim)
    n_tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_query_blocks, n_item_blocks = _block_counts(
        n_queries, n_items, block_values // dim, n_tasks
    )

    def hash_to_block(n_blocks: int) -> Column:
        return F.pmod(F.hash("id"), F.lit(n_blocks))

    def replicate_to_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def group_by_tile(rows: DataFrame, query_block: Column, item_block: Column):
        with_blocks = rows.select(
            "id",
            "vector",
            query_block.alias("query_block"),
            item_block.alias("item_block"),
        )
        return with_blocks.groupBy("query_block", "item_block")

    def search_tile(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        results = [
            (
                np.empty(0, np.int64),
                np.empty(0, np.int64),
                np.empty(0, np.int64 if is_integral else np.float64),
            )
        ]
        if query_block.num_rows and item_block.num_rows:
            ids, values = _to_padded_matrix(item_block, dim)
            rotation = _singular_basis(values)
            query_vecs = _rotate(*_to_padded_matrix(query_block, dim), *rotation)
            item_vecs = _rotate(ids, values, *rotation)
            item_vecs = item_vecs.take(np.argsort(-item_vecs.length))
            for start in range(0, len(query_vecs.ids), QUERIES_PER_SCAN):
                results.append(
                    _scan_top_k(
                        query_vecs.take(slice(start, start + QUERIES_PER_SCAN)),
                        item_vecs,
                        k,
                        skip_own_id,
                    )
                )
        return pa.table(
            [np.concatenate(arrays) for arrays in zip(*results)],
            ["query_id", "item_id", "score"],
        )

    query_tiles = group_by_tile(
        query_rows, hash_to_block(n_query_blocks), replicate_to_blocks(n_item_blocks)
    )
    item_tiles = group_by_tile(
        item_rows, replicate_to_blocks(n_query_blocks), hash_to_block(n_item_blocks)
    )
    candidates = query_tiles.cogroup(item_tiles).applyInArrow(
        search_tile, f"query_id bigint, item_id bigint, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "item_id", "score").filter(
        F.col("rank") <= k
    )
