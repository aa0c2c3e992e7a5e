"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Vectors are first mapped onto the unit sphere so that a higher inner product means a shorter distance. Queries and
data are then partitioned into cells by nearest pivot. Per-cell statistics bound the distance from a group's queries
to their k-th neighbour, and each vector is replicated only to the groups whose bound it may fall within. Each group
is processed in blocks of bounded size, so a skewed cell only increases the number of tasks.

Pruning is effective on clustered data. On unstructured vectors the bounds prune nothing, and the cost is that of a
brute-force comparison of every query with every vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripmart.sources.scratch import materialize

MATMUL_BATCH_ROWS = 256
# Far larger than the rounding error of a distance on the unit sphere, so that ties are never pruned.
ROUNDING_MARGIN = 1e-5

_BLOCK_KEYS = ("group", "query_block", "data_block")
_LONG = np.iinfo(np.int64)


def top_k_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    max_pivots: int = 1024,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product, as query_id, 1-based `rank`, vec_id and `score`.

    Both inputs need an integer `vec_id` and an `embedding`. A query never matches its own id, and ties go to the
    lower vec_id. Scores of integer vectors are exact and clamped to the bigint range; other scores are doubles.
    Rows with a null id, a null vector or a null or non-finite component are ignored. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the vector that sorts first.

    The pivots are a sample of at most `max_pivots` vectors. Like `block_rows`, they affect only performance.
    """
    if min(k, max_pivots, block_rows) < 1:
        raise ValueError("k, max_pivots and block_rows must be positive")
    spark = vectors.sparkSession
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    sql_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, vectors = _filter_valid_vectors(queries, sql_type), _filter_valid_vectors(
        vectors, sql_type
    )
    num_vectors, dim, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(_norm())
    ).first()
    if not num_vectors or queries.isEmpty():
        return spark.createDataFrame(
            [], f"query_id bigint, rank int, vec_id bigint, score {sql_type}"
        )

    sample = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(min(max_pivots, math.isqrt(num_vectors)))
        .toArrow()
    )
    pivots = np.unique(
        _augment_vectors(_to_matrix(sample["embedding"], dim), max_norm), axis=0
    )
    broadcast_pivots = spark.sparkContext.broadcast(pivots)
    queries, vectors = _with_cells(queries, broadcast_pivots, None), _with_cells(
        vectors, broadcast_pivots, max_norm
    )
    query_routes, data_routes = _plan_routes(queries, vectors, pivots, k, block_rows)

    def assign_blocks(
        df: DataFrame, routes: pa.Table, hash_col: str, replica_col: str
    ) -> DataFrame:
        # Safe to broadcast: there are at most max_pivots routes for each of at most max_pivots cells.
        routed = df.join(F.broadcast(spark.createDataFrame(routes)), "cell")
        routed = routed.filter(F.col("distance") >= F.col("least_distance"))
        replicas = F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        routed = routed.withColumn(
            hash_col, F.pmod(F.hash("vec_id"), f"{hash_col}s")
        ).withColumn(replica_col, replicas)
        return routed.select(*_BLOCK_KEYS, "vec_id", "embedding")

    query_blocks = assign_blocks(
        queries, query_routes, "query_block", "data_block"
    ).groupBy(*_BLOCK_KEYS)
    data_blocks = assign_blocks(
        vectors, data_routes, "data_block", "query_block"
    ).groupBy(*_BLOCK_KEYS)
    candidates = query_blocks.cogroup(data_blocks).applyInArrow(
        lambda left, right: _block_top_k(left, right, k, dim),
        f"query_id bigint, vec_id bigint, score {sql_type}",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Quantize each component to the integer floor(scale * x), or null if it isn't finite."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale)),
    )


def _norm() -> Column:
    return F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _filter_valid_vectors(rows: DataFrame, sql_type: str) -> DataFrame:
    rows = rows.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast(f"array<{sql_type}>")
    )
    return rows.filter(F.isnotnull("vec_id") & (_norm() < math.inf))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings to a matrix, truncating or zero-padding each to `dim` components."""
    embeddings = pc.list_slice(embeddings, 0, dim) if dim else embeddings
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = pc.list_flatten(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), dim), values.dtype)
    if dim:
        matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def _augment_vectors(matrix: np.ndarray, longest: float | None) -> np.ndarray:
    """Map vectors onto the unit sphere by appending one component.

    Data vectors are divided by the maximum norm, `longest`, and the new component brings them to unit length.
    Queries (`longest` is None) are normalized, and their new component is 0.
    """
    matrix = matrix.astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    if longest is None:
        return np.hstack([matrix / np.where(norms > 0, norms, 1), np.zeros_like(norms)])
    scale = longest or 1
    return np.hstack([matrix / scale, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))])


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _with_cells(rows: DataFrame, pivots: Broadcast, longest: float | None) -> DataFrame:
    """Deduplicate by id, then add the `cell` of each vector's nearest pivot and the `distance` to that pivot."""

    @F.arrow_udf("cell bigint, distance double")
    def find_cell(embeddings: pa.Array) -> pa.Array:
        cells, distances = [], []
        for i in range(0, len(embeddings), MATMUL_BATCH_ROWS):
            points = _augment_vectors(
                _to_matrix(
                    embeddings[i : i + MATMUL_BATCH_ROWS], pivots.value.shape[1] - 1
                ),
                longest,
            )
            pivot_distances = _pairwise_distances(points, pivots.value)
            cells.append(pivot_distances.argmin(axis=1))
            distances.append(pivot_distances.min(axis=1))
        return pa.StructArray.from_arrays(
            [np.concatenate(cells), np.concatenate(distances)], ["cell", "distance"]
        )

    assigned = (
        rows.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("place", find_cell("embedding"))
    )
    return materialize(assigned.select("vec_id", "embedding", "place.*"))


def _summarize_cells(rows: DataFrame) -> list[np.ndarray]:
    """Return the ids, row counts and radii of the non-empty cells."""
    cells = (
        rows.groupBy("cell")
        .agg(F.count("*"), F.max("distance"))
        .toArrow()
        .sort_by("cell")
    )
    return [column.to_numpy() for column in cells.columns]


def _plan_routes(
    queries: DataFrame, vectors: DataFrame, pivots: np.ndarray, k: int, block_rows: int
) -> tuple[pa.Table, pa.Table]:
    """Build the cell-to-group routing tables for queries and data.

    A route applies only to rows at least `least_distance` from their cell's pivot.
    """
    query_cells, query_counts, query_radii = _summarize_cells(queries)
    data_cells, data_counts, data_radii = _summarize_cells(vectors)
    # Take the k + 1 vectors nearest each pivot, since one of them may be the query itself.
    distance_rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        vectors.select("cell", "distance", distance_rank.alias("place"))
        .filter(F.col("place") <= k + 1)
        .toArrow()
    )

    # By the triangle inequality, every query in a cell is within `knn_bound` of its k-th neighbour.
    pivot_distances = _pairwise_distances(pivots[query_cells], pivots)
    upper_bounds = (
        pivot_distances[:, nearest["cell"].to_numpy()] + nearest["distance"].to_numpy()
    )
    knn_bound = query_radii + (
        np.partition(upper_bounds, k, axis=1)[:, k] if len(nearest) > k else np.inf
    )
    cell_thresholds = (
        pivot_distances[:, data_cells]
        - (query_radii + knn_bound + ROUNDING_MARGIN)[:, None]
    )

    group_ids = _cluster_cells(
        pivot_distances[:, query_cells], math.ceil(query_counts.sum() / block_rows)
    )
    thresholds = np.array(
        [
            cell_thresholds[group_ids == group].min(axis=0)
            for group in range(group_ids.max() + 1)
        ]
    )
    is_candidate = data_radii >= thresholds
    block_counts = {
        "query_blocks": np.bincount(group_ids, query_counts),
        "data_blocks": is_candidate @ data_counts,
    }
    block_counts = {
        name: np.ceil(num_rows / block_rows).astype(np.int64)
        for name, num_rows in block_counts.items()
    }

    def build_routes(
        cells: np.ndarray, groups: np.ndarray, min_distances: np.ndarray
    ) -> pa.Table:
        count_columns = {
            name: by_group[groups] for name, by_group in block_counts.items()
        }
        return pa.table(
            {
                "cell": cells,
                "group": groups,
                "least_distance": min_distances,
                **count_columns,
            }
        )

    groups, cell_idx = np.nonzero(is_candidate)
    return build_routes(query_cells, group_ids, 0 * query_radii), build_routes(
        data_cells[cell_idx], groups, thresholds[is_candidate]
    )


def _cluster_cells(distances: np.ndarray, max_groups: int) -> np.ndarray:
    """Assign each cell to the nearest of at most `max_groups` seeds, chosen by farthest-first traversal."""
    seeds, seed_distances = [0], distances[0]
    while len(seeds) < min(max_groups, len(distances)):
        seeds.append(seed_distances.argmax())
        seed_distances = np.minimum(seed_distances, distances[seeds[-1]])
    return np.unique(distances[seeds].argmin(axis=0), return_inverse=True)[1]


def _block_top_k(queries: pa.Table, vectors: pa.Table, k: int, dim: int) -> pa.Table:
    vectors = vectors.sort_by("vec_id")
    ids = vectors["vec_id"].to_numpy()
    data = _to_matrix(vectors["embedding"], dim)
    results = [(ids[:0], ids[:0], np.zeros(0, data.dtype))]
    for i in range(0, len(queries) if len(ids) else 0, MATMUL_BATCH_ROWS):
        batch = queries.slice(i, MATMUL_BATCH_ROWS)
        products = _inner_products(_to_matrix(batch["embedding"], dim), data)
        for query_id, scores in zip(batch["vec_id"].to_numpy(), products):
            kth = max(len(ids) - k - 1, 0)
            candidates = np.flatnonzero(
                (scores >= np.partition(scores, kth)[kth]) & (ids != query_id)
            )[::-1]
            top_k = candidates[np.argsort(scores[candidates], kind="stable")[::-1][:k]]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products.

    Uses doubles where possible: they are far faster than integers, and equally exact while no sum can exceed 2**53.
    """
    left = queries.astype(np.float64)
    right = data.astype(np.float64)
    if (
        data.dtype == np.float64
        or np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52
    ):
        return (left @ right.T).astype(data.dtype, copy=False)
    return np.clip(
        queries.astype(object) @ data.astype(object).T, _LONG.min, _LONG.max
    ).astype(np.int64)
