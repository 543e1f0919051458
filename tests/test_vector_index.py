"""Test the trained vector index against NumPy reference calculations on synthetic vectors."""

import math
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quaymill.functions.vectors import from_matrix
from quaymill.operators.faq import tiles
from quaymill.plans.vectors import jobs
from tests.support import get_physical_plan, collect_sorted_rows, write_inputs

INVALID_VECTORS = [
    None,
    [0.0] * 64,
    [1.0] * 63,
    [math.nan] * 64,
    [math.inf] * 64,
    [None] * 64,
]


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix.astype(np.float64), axis=1, keepdims=True)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Train an index on 900 distinct vectors of widely varying magnitude, plus 300 duplicates of the first."""
    rng = np.random.default_rng(0)
    matrix = (rng.standard_normal((900, 64)) * rng.lognormal(0, 5, (900, 1))).astype(
        np.float32
    )
    matrix = matrix[[*range(900), *[0] * 300]]
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in enumerate([*matrix.tolist(), *INVALID_VECTORS])
    ]
    work_dir = write_inputs(tmp_path_factory.mktemp("vectors"), embeddings=rows)
    return (
        l2_normalize(matrix),
        work_dir,
        jobs.train_vector_index(spark, work_dir, work_dir).orderBy("vec_id").toPandas(),
    )


def test_vectors_are_assigned_to_nearest_centroid_and_centroids_converge(small):
    vectors, _, index_pdf = small
    assigned_centroids = np.stack(index_pdf.centre)
    assert (
        index_pdf.vec_id.tolist() == list(range(1200))
        and 15 <= index_pdf.cell_id.nunique() <= 60
    )
    min_distances = np.linalg.norm(
        vectors[:, None] - np.unique(assigned_centroids, axis=0), axis=2
    ).min(axis=1)
    assert np.linalg.norm(vectors - assigned_centroids, axis=1) == pytest.approx(
        min_distances, abs=1e-6
    )
    cell_means = np.stack(
        [
            vectors[index_pdf.cell_id == cell_id].mean(axis=0)
            for cell_id in index_pdf.cell_id
        ]
    )
    assert ((vectors - cell_means) ** 2).sum() > 0.99 * (
        (vectors - assigned_centroids) ** 2
    ).sum()


def test_vectors_are_reconstructed_from_codes_and_saved_codebook(small):
    vectors, work_dir, index_pdf = small
    codes = np.stack(index_pdf.code)
    decoded = np.stack(index_pdf.decoded)
    assert codes.shape == (1200, 16) and (codes[900:] == codes[0]).all()
    assert ((vectors - decoded) ** 2).sum(axis=1).mean() < 0.1
    (path,) = Path(work_dir).glob("index/_data/*/codebook")
    codebook = (
        pq.read_table(path, partitioning=None)
        .to_pandas()
        .sort_values(["part", "number"])
    )
    residuals = (
        np.stack(codebook.centre)
        .reshape(16, 256, 4)[np.arange(16), codes]
        .reshape(1200, 64)
    )
    assert np.array_equal(np.stack(index_pdf.centre) + residuals, decoded)


def test_cell_read_uses_partition_pruning(spark, small):
    _, work_dir, index_pdf = small
    cell_df = jobs.open_vector_index(spark, work_dir).cells([3])
    assert collect_sorted_rows(cell_df, "vec_id") == [
        (vec_id,) for vec_id in index_pdf.vec_id[index_pdf.cell_id == 3]
    ]
    assert (
        "cell_id"
        in get_physical_plan(cell_df)
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )


def test_search_returns_exact_top_k_within_probed_cells(spark, small):
    vectors, work_dir, index_pdf = small
    index = jobs.open_vector_index(spark, work_dir)
    similarities = vectors[:30] @ vectors.T
    same_cell_mask = (
        index_pdf.cell_id.to_numpy()[:30, None] == index_pdf.cell_id.to_numpy()
    )
    for probes, scores in (
        (index.n_cells, similarities),
        (1, np.where(same_cell_mask, similarities, -9)),
    ):
        top_ids = np.argsort(-scores.round(9), kind="stable")[:, :5]
        expected = [
            (query_id, rank, neighbour_id, scores[query_id, neighbour_id])
            for query_id in range(30)
            for rank, neighbour_id in enumerate(top_ids[query_id], 1)
        ]
        hits_df = index.search(
            index.cells().where("vec_id < 30"), 5, probes, tile_side=100
        )
        assert np.array(collect_sorted_rows(hits_df)) == pytest.approx(
            np.array([hit for hit in expected if hit[3] > -9])
        )


def test_few_probes_achieve_high_recall_on_large_clustered_dataset(spark, tmp_path):
    rng = np.random.default_rng(1)
    cluster_centroids = rng.standard_normal((500, 64))[rng.integers(500, size=100_000)]
    matrix = (
        cluster_centroids + 0.6 * rng.standard_normal(cluster_centroids.shape)
    ).astype(np.float32)
    embeddings = pa.table(
        {"vec_id": np.arange(100_000), "embedding": from_matrix(matrix)}
    )
    (tmp_path / "asked").mkdir()
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    pq.write_table(embeddings.slice(0, 200), tmp_path / "asked" / "embeddings.parquet")

    work_dir = str(tmp_path)
    assert (
        jobs.train_vector_index(spark, work_dir, work_dir)
        .agg(F.max("cell_id"))
        .first()[0]
        == 315
    )
    hits_df = jobs.search_vector_index(
        spark, f"{work_dir}/asked", work_dir, work_dir, probes=4, skip_own_id=True
    )
    exact_neighbours = np.argpartition(
        -l2_normalize(matrix[:200]) @ l2_normalize(matrix).T, 6
    )[:, :6]
    assert (
        sum(
            neighbour_id in exact_neighbours[query_id]
            for query_id, neighbour_id in collect_sorted_rows(
                hits_df, "vec_id", "neighbour_id"
            )
        )
        > 0.95 * 5 * 200
    )
    recall_curve = collect_sorted_rows(
        jobs.measure_vector_index(spark, work_dir, sample_rows=100)
    )
    assert (
        next(
            scanned_fraction
            for _, scanned_fraction, recall in recall_curve
            if recall >= 0.95
        )
        < 0.02
        and recall_curve[-1][2] == 1
    )


@pytest.mark.parametrize("tile_side, bundles", [(100, 1), (10, 4)])
def test_probed_cells_share_one_shortlist_ranked_by_approximate_score(
    spark, small, tile_side, bundles
):
    vectors, work_dir, index_pdf = small
    index = jobs.open_vector_index(spark, work_dir)
    centroids = index_pdf.groupby("cell_id").centre.first()
    nearest_cells = np.linalg.norm(
        vectors[:30, None] - np.stack(centroids), axis=2
    ).argsort()[:, :20]
    probed_mask = np.array(
        [
            index_pdf.cell_id.isin(centroids.index[positions])
            for positions in nearest_cells
        ]
    )
    approx_scores = np.where(
        probed_mask, vectors[:30] @ l2_normalize(np.stack(index_pdf.decoded)).T, -9
    )
    top_ids = np.argsort(-approx_scores.round(9), kind="stable")[:, :5]
    with mock.patch.object(tiles, "top_k", wraps=tiles.top_k) as top_k_spy:
        hits_df = index.search(
            index.cells().where("vec_id < 30"), 5, 20, shortlist=5, tile_side=tile_side
        )
    assert collect_sorted_rows(hits_df, "vec_id", "neighbour_id") == [
        (query_id, neighbour_id)
        for query_id in range(30)
        for neighbour_id in sorted(top_ids[query_id])
    ]
    assert top_k_spy.call_args_list[0].args[0].count() <= 30 * 5 * bundles
