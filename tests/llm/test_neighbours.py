import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_tuples
from tests.llm.corpus import create_table
from threadtone.llm.multi_index import Codebooks
from threadtone.llm.neighbours import MultiIndex

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(matrix, query_ids, k):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbours = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        nearest = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        ]
    return neighbours


def build_index_and_queries(spark, matrix):
    vectors = create_table(
        spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA
    ).withColumn("cell", lit("mine"))
    return MultiIndex.build(vectors, sample_rows=1000), vectors.filter(
        "vec_id % 20 = 0"
    )


def test_calibrated_search_reaches_90_percent_recall_probing_few_cells(spark):
    matrix = np.random.default_rng(1).normal(size=(3000, 11))
    index, queries = build_index_and_queries(spark, matrix)
    depth = index.depth_for(queries, 5, pilots=40)
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_sorted_tuples(
            index.search(queries, 5, depth)
        )
    }
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_neighbours(
            matrix, range(0, 3000, 20), 5
        )
    }
    hits = actual.keys() & expected.keys()
    assert (
        len(actual) == len(expected)
        and len(hits) >= 0.9 * len(expected)
        and depth < len(index.cell_sizes) / 5
    )
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )


def test_exhaustive_search_is_exact_with_duplicate_vectors(spark):
    matrix = np.random.default_rng(2).normal(size=(3000, 6))
    matrix[::3] = matrix[0]
    index, queries = build_index_and_queries(spark, matrix)
    actual = collect_sorted_tuples(
        index.search(queries, 5, depth=10**6), "query_id", "rank", "vec_id"
    )
    assert actual == [
        row[:3] for row in brute_force_neighbours(matrix, range(0, 3000, 20), 5)
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e200, 1e200]),
        (1, [1e200, 1e200]),
        (2, [-1e-200]),
        (None, [1.0, 0.0]),
    ]
    vectors = create_table(
        spark, rows + list(enumerate(invalid_vectors, 3)), VECTORS_SCHEMA
    )
    actual = collect_sorted_tuples(
        MultiIndex.build(vectors).search(
            vectors.filter("vec_id not in (1, 2)"), 5, depth=1
        )
    )
    assert actual == [(0, 1, 1, pytest.approx(0.5**0.5)), (0, 2, 2, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_search_returns_no_rows_without_other_vectors(spark, rows):
    vectors = create_table(spark, rows, VECTORS_SCHEMA)
    index = MultiIndex.build(vectors)
    assert (
        index.search(
            create_table(spark, [(0, [1.0])], VECTORS_SCHEMA),
            5,
            index.depth_for(vectors, 5),
        ).count()
        == 0
    )


def test_traversal_visits_all_cells_in_summed_distance_order():
    vectors = np.random.default_rng(3).normal(size=(500, 7)).astype(np.float32)
    codebooks = Codebooks.fit(vectors, 9)
    order = list(codebooks.traverse(vectors[0]))
    assert (
        order
        == np.argsort(
            np.add.outer(*codebooks.distances(vectors[0]), dtype=float).ravel()
        ).tolist()
    )
    assert order[0] == codebooks.cells(vectors[:1])[0]
