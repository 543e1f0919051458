"""Test incremental updates to a trained vector index against a reference dictionary of synthetic vectors."""

import numpy as np
import pytest

from quaymill.operators.faq.neighbours import filter_valid_vectors
from quaymill.operators.vectors.index import IndexSettings
from quaymill.plans.vectors import jobs
from tests.support import (
    create_input_df,
    get_physical_plan,
    stopping_before_commit_of,
    collect_sorted_rows,
)

INDEX_SETTINGS = IndexSettings(dimensions=8, code_bytes=4)


def generate_vectors(seed, ids, shift=0.0):
    matrix = (
        np.random.default_rng(seed).standard_normal((len(ids), 8)) + shift
    ).astype(np.float32)
    return dict(zip(ids, matrix.tolist()))


def create_embeddings_df(spark, *batches):
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for batch in batches
        for vec_id, vector in batch.items()
    ]
    return create_input_df(spark, "embeddings", rows)


def l2_normalize(vectors):
    matrix = np.array(list(vectors))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def updated(spark, tmp_path_factory):
    """Return the directory, index, expected vectors and change reports after two updates, the second with a distribution shift."""
    index_dir = str(tmp_path_factory.mktemp("index"))
    initial_batch = generate_vectors(0, range(200))
    jobs.train_on(create_embeddings_df(spark, initial_batch), index_dir, INDEX_SETTINGS)
    first_update = generate_vectors(1, range(180, 260)) | {
        1: None,
        2: [0.0] * 8,
        3: initial_batch[3],
        999: None,
    }
    second_update = generate_vectors(2, [1, 190, *range(300, 360)], shift=5) | {
        250: None
    }
    reports = [
        collect_sorted_rows(
            jobs.merge_vectors(create_embeddings_df(spark, batch, batch), index_dir)
        )
        for batch in (first_update, second_update)
    ]
    current_vectors = {
        vec_id: vector
        for vec_id, vector in sorted(
            (initial_batch | first_update | second_update).items()
        )
        if any(vector or [])
    }
    return index_dir, jobs.open_vector_index(spark, index_dir), current_vectors, reports


def test_updates_insert_replace_delete_and_reinsert_vectors(updated):
    _, index, current_vectors, reports = updated
    assert collect_sorted_rows(index.cells(), "vec_id", "embedding") == list(
        current_vectors.items()
    )
    first_changes, second_changes = (
        {vec_id: change for vec_id, change, *_ in report} for report in reports
    )
    replaced = dict.fromkeys(range(180, 200), "replaced")
    added = dict.fromkeys(range(200, 260), "added")
    assert first_changes == {1: "removed", 2: "removed"} | replaced | added and len(
        reports[0]
    ) == len(first_changes)
    assert second_changes == {
        1: "added",
        190: "replaced",
        250: "removed",
    } | dict.fromkeys(range(300, 360), "added")


def test_updated_vector_moves_from_old_cell_to_nearest_cell(updated):
    _, index, current_vectors, reports = updated
    ids, cell_ids, centroids = zip(
        *collect_sorted_rows(index.describe(), "vec_id", "cell_id", "centre")
    )
    unit_vectors = l2_normalize(current_vectors.values())
    min_distances = np.linalg.norm(
        unit_vectors[:, None] - np.unique(centroids, axis=0), axis=2
    ).min(axis=1)
    assert np.linalg.norm(unit_vectors - centroids, axis=1) == pytest.approx(
        min_distances, abs=1e-6
    )
    old_cell_id = next(
        old for _, change, old, new in reports[0] if change == "replaced" and old != new
    )
    assert collect_sorted_rows(index.cells([old_cell_id]), "vec_id") == [
        (vec_id,) for vec_id, cell_id in zip(ids, cell_ids) if cell_id == old_cell_id
    ]
    assert (
        "cell_id"
        in get_physical_plan(index.cells([old_cell_id]))
        .partition("PartitionFilters: [")[2]
        .partition("]")[0]
    )


def test_search_returns_only_current_vectors(spark, updated):
    _, index, current_vectors, _ = updated
    query_vectors = {
        vec_id: vector
        for vec_id, vector in generate_vectors(0, range(200)).items()
        if vec_id in (1, 2, 185, 190)
    }
    query_vectors |= {301: current_vectors[301], 255: current_vectors[255]}
    queries_df = filter_valid_vectors(create_embeddings_df(spark, query_vectors), 8)
    top_ids = np.array(list(current_vectors))[
        np.argsort(
            -l2_normalize(query_vectors.values())
            @ l2_normalize(current_vectors.values()).T
        )[:, :3]
    ]
    expected = sorted(
        (vec_id, rank, neighbour_id)
        for vec_id, row in zip(query_vectors, top_ids)
        for rank, neighbour_id in enumerate(row, 1)
    )
    assert (
        collect_sorted_rows(index.search(queries_df, 3, index.n_cells).drop("score"))
        == expected
    )
    exact_matches_df = index.search(queries_df, 1, probes=1).filter("score > 0.999999")
    assert collect_sorted_rows(exact_matches_df, "vec_id", "neighbour_id") == [
        (255, 255),
        (301, 301),
    ]


def test_updates_are_atomic_and_idempotent(spark, updated):
    _, index, current_vectors, _ = updated
    with stopping_before_commit_of("changes"):
        index.update(create_embeddings_df(spark, generate_vectors(3, range(50))))
    assert not index.update(
        create_embeddings_df(spark, current_vectors, {250: None})
    ).collect()
    assert collect_sorted_rows(index.cells(), "vec_id", "embedding") == list(
        current_vectors.items()
    )


def test_drift_reports_cell_skew_and_retraining_resets_it(spark, updated):
    index_dir, index, current_vectors, _ = updated
    baseline_stats, unshifted_stats, shifted_stats = collect_sorted_rows(index.drift())
    assert [row[:2] for row in (baseline_stats, unshifted_stats, shifted_stats)] == [
        (0, 178),
        (1, 78),
        (2, 62),
    ]
    assert (
        shifted_stats[4] > 2 * unshifted_stats[4]
        and baseline_stats[3] < unshifted_stats[3]
    )
    last_update_df = index.describe().filter("vec_id IN (1, 190) OR vec_id >= 300")
    ids, *approximations = zip(
        *collect_sorted_rows(last_update_df, "vec_id", "centre", "decoded")
    )
    errors = (
        (
            (l2_normalize(current_vectors[vec_id] for vec_id in ids) - approximations)
            ** 2
        )
        .sum(axis=2)
        .mean(axis=1)
    )
    assert shifted_stats[2:4] == pytest.approx(tuple(errors), abs=1e-5)

    with pytest.raises(ValueError, match="8 dimensions"):
        jobs.retrain_vector_index(spark, index_dir)
    jobs.retrain_vector_index(spark, index_dir, INDEX_SETTINGS)
    ((revision, count, cell_error, *_),) = collect_sorted_rows(
        jobs.measure_index_drift(spark, index_dir)
    )
    assert (revision, count) == (0, len(current_vectors))
    assert count * cell_error < sum(
        row[1] * row[2] for row in (baseline_stats, unshifted_stats, shifted_stats)
    )


def test_empty_index_is_trained_on_first_batch(spark, tmp_path):
    with pytest.raises(ValueError, match="no cell"):
        jobs.train_on(
            create_embeddings_df(spark), str(tmp_path), INDEX_SETTINGS
        ).update(create_embeddings_df(spark))
    changes_df = jobs.merge_vectors(
        create_embeddings_df(
            spark, generate_vectors(0, [7]), generate_vectors(1, [7]), {8: None}
        ),
        str(tmp_path),
        INDEX_SETTINGS,
    )
    assert collect_sorted_rows(changes_df) == [(7, "added", None, 0)]
