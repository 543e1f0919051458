"""Test that tile-level optimizations do not change search results. All vectors are synthetic."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from quaymill.functions.vectors import from_matrix
from quaymill.operators.faq import tiles
from quaymill.operators.faq.vector_search import VectorSearch
from tests.support import assert_same_rows, collect_sorted_rows


def table(id_column, matrix):
    return pa.table(
        {id_column: np.arange(len(matrix)), "embedding": from_matrix(matrix)}
    )


@pytest.mark.parametrize("share", [0.02, 1], ids=["sparse", "dense"])
def test_prefilter_prunes_candidates_and_keeps_ties_and_near_ties(share):
    rng = np.random.default_rng(4)
    queries, items = (
        rng.normal(size=(n, 256)) * (rng.random((n, 256)) < density)
        for n, density in [(20, share), (3000, 0.2)]
    )
    items[100:900:100], items[1000:2000:50] = queries[0], queries[
        1
    ] + 1e-5 * rng.normal(size=(20, 256))
    compare_args = table("asker", queries), table("id", items), ["asker"], ["id"]
    selector_spy = mock.Mock(wraps=tiles.best(5, above=0))
    prefiltered_hits = tiles._compare(
        *compare_args, selector_spy, tiles.embeddings_of, 5
    )
    assert selector_spy.call_args.args[0].shape[1] < 300
    assert_same_rows(
        prefiltered_hits,
        tiles._compare(*compare_args, selector_spy, tiles.embeddings_of, None),
    )


def test_zero_vector_query_ties_on_all_items():
    compare_args = (
        table("asker", np.zeros((1, 16))),
        table("id", np.ones((600, 16))),
        ["asker"],
        ["id"],
    )
    assert tiles._compare(*compare_args, tiles.best(2), tiles.embeddings_of, 2)[
        "id"
    ].to_pylist() == [0, 1]


def test_vectors_are_shuffled_to_tiles_in_sparse_format(spark):
    matrix = np.vstack([np.eye(3, 20), np.zeros(20)])
    vectors_df = (
        spark.createDataFrame(table("id", matrix))
        .selectExpr("*", "1 AS scope")
        .coalesce(1)
    )
    with mock.patch.object(tiles, "in_tiles", wraps=tiles.in_tiles) as in_tiles_spy:
        hits_df = VectorSearch("asker", ["id"], 2).search(
            vectors_df.withColumnRenamed("id", "asker"), vectors_df
        )
    assert collect_sorted_rows(hits_df, "asker", "id", "score") == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 2, 1),
    ]
    for input_df in in_tiles_spy.call_args.args[:2]:
        assert collect_sorted_rows(input_df, "embedding.entries") == [
            ([],),
            *[([1],)] * 3,
        ]
