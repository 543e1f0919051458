import numpy as np
import pytest

from quaymill.llm import queries
from quaymill.llm.neighbours import (
    RELAXATION,
    VpTreeSearch,
    VectorIndex,
    Vectors,
    build_vp_tree,
)
from tests.llm.corpus import make_df
from tests.support import data_dir, collect_sorted_rows


def brute_force(matrix, k):
    matrix = matrix.astype(float)
    for query_id in range(0, len(matrix), 20):
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        )


def test_relaxation_one_is_exact_with_varying_norms_and_many_ties(spark, tmp_path):
    rng = np.random.default_rng(0)
    matrix = (rng.standard_normal((2400, 4)) * rng.lognormal(size=(2400, 1))).astype(
        np.float32
    )
    matrix[::3] = [9.1, 0.3, -0.7, 0.1]
    vectors_df = make_df(spark, enumerate(matrix.tolist()), "embeddings")
    VectorIndex.build(vectors_df, f"{tmp_path}/index", shard_rows=800)
    index = VectorIndex(spark.read.parquet(f"{tmp_path}/index"))
    query_df = vectors_df.filter("vec_id % 20 = 0")
    assert collect_sorted_rows(
        index.search(query_df, 7, relaxation=1, block_rows=50)
    ) == list(brute_force(matrix, 7))
    assert (
        index.recall(query_df, 7, relaxation=1000)
        < 0.9
        <= index.recall(query_df, 7, relaxation=1.5)
    )


def test_vp_tree_prunes_more_with_higher_relaxation():
    matrix = np.random.default_rng(1).standard_normal((20_000, 6))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    order, radii = build_vp_tree(matrix)
    tree = Vectors(order, matrix[order])
    query_vectors = Vectors(np.arange(100), matrix[:100])
    exact, relaxed = (
        VpTreeSearch(tree, radii, query_vectors, 10, relaxation, skip_own=True)
        for relaxation in (1, 2)
    )
    assert np.array_equal(exact.ids, np.argsort(-matrix[:100] @ matrix.T)[:, 1:11])
    assert (
        exact.comparisons < 100 * 20_000 / 5
        and relaxed.comparisons < 0.7 * exact.comparisons
    )
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact.ids, relaxed.ids)
            ]
        )
        >= 0.9
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_default_recall(matrix, query_matrix, k=20):
    order, radii = build_vp_tree(matrix)
    tree = Vectors(order, matrix[order])
    query_vectors = Vectors(np.arange(len(query_matrix)), query_matrix)
    search = VpTreeSearch(tree, radii, query_vectors, k, RELAXATION, skip_own=False)
    return np.mean(
        [
            np.isin(expected, actual).mean()
            for expected, actual in zip(
                np.argsort(-query_matrix @ matrix.T)[:, :k], search.ids
            )
        ]
    )


@pytest.mark.parametrize("length", [4, 100])
def test_recall_is_robust_to_large_norm_outliers(length):
    matrix = normalize_rows(np.random.default_rng(2).standard_normal((8192, 64)))
    matrix[:3] *= length
    assert compute_default_recall(matrix, matrix[:100]) >= 0.99


def test_recall_on_tight_cluster_with_distant_queries():
    rng = np.random.default_rng(3)
    matrix = normalize_rows(
        rng.standard_normal(64) + 0.2 * rng.standard_normal((8192, 64))
    )
    assert compute_default_recall(matrix, rng.standard_normal((100, 64))) >= 0.99


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [-np.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (2, [-3.0, 0.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    vectors_df = make_df(
        spark,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
        "embeddings",
    )
    assert collect_sorted_rows(
        VectorIndex.build(vectors_df).search(vectors_df, 20)
    ) == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]


def test_recall_on_generated_embeddings(spark):
    input_dir = data_dir("sf0.1")
    matrix = np.array(
        [
            row.embedding
            for row in queries.read(spark, input_dir, "embeddings")
            .orderBy("vec_id")
            .collect()
        ]
    )
    exact_pairs = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force(matrix, 20)
    }
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, input_dir))
    assert len(actual) == len(exact_pairs) and len(
        exact_pairs & {(row[0], row[2]) for row in actual}
    ) >= 0.9 * len(exact_pairs)
    assert [row[3] for row in actual] == pytest.approx(
        [matrix[row[0]] @ matrix[row[2]] for row in actual], abs=1e-14
    )
