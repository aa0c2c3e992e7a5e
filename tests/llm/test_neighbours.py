import math
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support.compare import collect_rows
from tests.support.fixtures import sample_dir
from tests.support.rows import make_df
from tripmart.llm import neighbours
from tripmart.llm.neighbours import quantize_embedding, top_k_by_inner_product
from tripmart.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings


def make_vectors_df(spark, rows, element_type="bigint"):
    return make_df(spark, f"vec_id bigint, embedding array<{element_type}>", *rows)


def top_k_by_brute_force(queries, vectors, k):
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in sorted(queries)
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-sum(a * b for a, b in zip(query, v)), i)
                for i, v in vectors
                if i != query_id
            )[:k],
            1,
        )
    ]


def test_clustered_search_is_exact_and_prunes_routes(spark, monkeypatch):
    rng = np.random.default_rng(1)
    points = np.repeat(1000 * np.eye(8, dtype=int), 80, axis=0) + rng.integers(
        -9, 9, (640, 8)
    )
    rows = list(enumerate(points.tolist()))
    plans = []
    original_plan_routes = neighbours._plan_routes
    monkeypatch.setattr(
        neighbours,
        "_plan_routes",
        lambda *args: plans.append(original_plan_routes(*args)) or plans[0],
    )
    result = top_k_by_inner_product(
        make_vectors_df(spark, rows[::2]),
        make_vectors_df(spark, rows),
        k=5,
        block_rows=40,
    )
    assert collect_rows(result) == top_k_by_brute_force(rows[::2], rows, 5)
    routes = plans[0][1]
    assert len(routes["group"].unique()) == 8 and len(routes) == len(
        routes["cell"].unique()
    )


def test_handles_unequal_norms_ties_and_skewed_cell(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(-3, 4, (200, 3)) * rng.integers(0, 30, (200, 1))
    rows = list(enumerate(points.tolist() + [[90, 90, 0]] * 100))
    result = top_k_by_inner_product(
        make_vectors_df(spark, rows[::5]), make_vectors_df(spark, rows), block_rows=16
    )
    assert collect_rows(result) == top_k_by_brute_force(rows[::5], rows, 10)


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 3]), (3, []), (4, [1, -2, 3])]
    rows = [
        *valid_rows,
        (4, [5]),
        (2, [2**30 + 3]),
        (5, None),
        (6, [1, None]),
        (None, [7, 7]),
    ]
    vectors = with_conflicting_columns(
        make_vectors_df(spark, rows), "cell", "score", "rank"
    )
    assert collect_rows(
        top_k_by_inner_product(vectors, vectors)
    ) == top_k_by_brute_force(valid_rows, valid_rows, 10)


def test_float_vector_search_and_quantization(spark):
    rows = [
        (1, [0.5, -0.25]),
        (2, [2.0, 1.0]),
        (3, [math.nan, 0.0]),
        (4, [-math.inf, 0.0]),
    ]
    vectors = make_vectors_df(spark, rows, "float")
    assert collect_rows(top_k_by_inner_product(vectors, vectors)) == [
        (1, 1, 2, 0.75),
        (2, 1, 1, 0.75),
    ]
    quantized = collect_rows(
        vectors.withColumn("embedding", quantize_embedding(F.col("embedding"), 2))
    )
    assert quantized == [(1, [1, -1]), (2, [4, 2]), (3, [None, 0]), (4, [None, 0])]


@pytest.mark.parametrize(
    ("queries", "vectors"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [])], [(1, [])])]
)
def test_result_is_empty_without_queries_or_candidates(spark, queries, vectors):
    result = top_k_by_inner_product(
        make_vectors_df(spark, queries), make_vectors_df(spark, vectors)
    )
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"] and result.isEmpty()
    )


def test_matches_reference_sql_on_sample_embeddings(spark):
    data_dir = sample_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "embeddings.parquet"))).create_view(
            "embeddings"
        )
        assert collect_rows(nearest_embeddings(spark, data_dir)) == sorted(
            connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
        )
