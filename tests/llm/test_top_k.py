import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from casetally.llm import queries
from casetally.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from casetally.llm.top_k import quantize, top_k
from tests.llm.corpus import expected, sample, with_clashing_columns
from tests.support import assert_same_rows, to_sorted_tuples


def clustered(rng: np.random.Generator, count: int) -> np.ndarray:
    centres = rng.integers(-200, 200, (12, 16))
    return centres[rng.integers(12, size=count)] + rng.integers(-5, 5, (count, 16))


VECTOR_GENERATORS = {
    "uniform": lambda rng: rng.integers(-99, 99, (3000, 64)),
    "clustered": lambda rng: clustered(rng, 6000),
    "full of ties": lambda rng: rng.integers(-1, 2, (3000, 2)),
    "of all lengths": lambda rng: rng.integers(-9, 9, (3000, 3))
    * rng.integers(0, 999, (3000, 1)),
    "too large for doubles": lambda rng: 2**30 + rng.integers(-3, 3, (1000, 4)),
}


def reference_top_k(query_ids, vectors: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return rows


def table(spark, ids, vectors):
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.int64()))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "vector"]))


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree = CoverTree(clustered(np.random.default_rng(0), 500), leaf_size=4)
    assert sorted(tree.order) == list(range(500))
    for node, children in enumerate(tree.children):
        max_distance = np.linalg.norm(
            tree.points[tree.rows(node)] - tree.centre[node], axis=1
        ).max()
        assert max_distance <= tree.radius[node]
        assert all(tree.radius[children] <= max_distance / BASE + 0.01)
        sibling_pairs = combinations(tree.centre[children], 2)
        assert all(math.dist(*pair) > max_distance / BASE for pair in sibling_pairs)


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_search_matches_brute_force(shape):
    vectors = VECTOR_GENERATORS[shape](np.random.default_rng(1))
    ids = np.arange(len(vectors))
    search = DualTreeSearch(ids[::5], vectors[::5], ids, vectors, k=5)
    actual_rows = list(zip(search.ids.ravel(), search.scores.ravel(), strict=True))
    assert actual_rows == [row[2:] for row in reference_top_k(ids[::5], vectors, 5)]
    if shape == "clustered":
        assert search.comparisons < 0.25 * len(ids) * len(ids[::5])


def test_multi_block_search_matches_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-3, 3, (900, 4))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, range(900), list(vectors))
    result_df = top_k(
        vectors_df.where("vec_id % 2 = 0"), vectors_df, k=3, block_components=700
    )
    assert to_sorted_tuples(result_df) == reference_top_k(range(0, 900, 2), vectors, 3)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(0, [1, 1]), (0, [1, 1]), (1, [5]), (2, []), (3, [1, 1, 9]), (3, [1, 1, 9])]
    rows += [(4, None), (5, [9, None]), (None, [9, 9]), (6, [2**40, 0])]
    vectors_df = with_clashing_columns(
        table(spark, *zip(*rows, strict=True)), "score", "rank", "hash"
    )
    result_df = top_k(vectors_df.where("vec_id IN (0, 4, 5)"), vectors_df, k=5)
    assert to_sorted_tuples(result_df) == [
        (0, 1, 1, 5),
        (0, 2, 3, 2),
        (0, 3, 3, 2),
        (0, 4, 2, 0),
    ]


def test_empty_tables(spark):
    empty_df = table(spark, [], [])
    single_row_df = table(spark, [0], [[1]])
    assert top_k(empty_df, single_row_df, k=5).isEmpty()
    assert top_k(single_row_df, empty_df, k=5).isEmpty()


def test_quantize_floors_values_and_returns_null_for_non_finite_or_overflow(spark):
    input_table = pa.table(
        {"x": [[0.5, -0.001, None, math.nan, math.inf, -math.inf, 1e30]]}
    )
    result_df = spark.createDataFrame(input_table).select(quantize(col("x"), 256))
    assert to_sorted_tuples(result_df) == [([128, -1, *[None] * 5],)]


def test_report_matches_reference_sql(spark, data_root):
    expected_table = expected(
        "nearest_vectors", embeddings=sample(data_root / "sf0.1", "embeddings")
    )
    assert_same_rows(
        queries.nearest_vectors(spark, str(data_root / "sf0.1")), expected_table
    )
