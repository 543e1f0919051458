"""Vectorised operations on sets of hashed shingles, run on the executors during near-duplicate detection."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# With 16 bands of 8 hashes, a pair at similarity 0.8 shares a band 95% of the time and one at 0.88 over 99.9%.
NUM_BANDS = 16
HASHES_PER_BAND = 8

SHINGLE_BATCH_SIZE = 4096


def find_similar_pairs_in_tiles(tiles: GroupedData, threshold: float) -> DataFrame:
    """Return the post pairs in each tile whose ``shingles`` have a Jaccard ``similarity`` of at least ``threshold``.

    A tile holds either two blocks of posts, distinguished by ``in_first``, that are compared with each other, or a
    single block that is compared with itself.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids = tile["post_id"].to_numpy()
        shingle_sets = tile["shingles"].combine_chunks()
        sizes = shingle_sets.value_lengths().to_numpy()
        left_mask = tile["in_first"].to_numpy()
        right_mask = left_mask if left_mask.all() else ~left_mask
        intersections = _compute_intersection_sizes(shingle_sets, left_mask, right_mask)
        similarity = intersections / (
            np.add.outer(sizes[left_mask], sizes[right_mask]) - intersections
        )
        is_similar = similarity >= threshold
        a, b = np.nonzero(np.triu(is_similar, 1) if left_mask.all() else is_similar)
        return pa.table(
            {
                "post_a": ids[left_mask][a],
                "post_b": ids[right_mask][b],
                "similarity": similarity[a, b],
            }
        )

    return tiles.applyInArrow(
        compare_tile, "post_a bigint, post_b bigint, similarity double"
    )


def _compute_intersection_sizes(
    shingle_sets: pa.Array, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets selected by ``left_mask`` and by ``right_mask``.

    Multiplies their binary incidence matrices in batches, using only the shingles that occur in more than one set.
    """
    _, shingle_ids, doc_freq = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    row_idx = np.repeat(
        np.arange(len(shingle_sets)), shingle_sets.value_lengths().to_numpy()
    )[is_shared]
    batch_ids, col_idx = np.divmod(
        (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]], SHINGLE_BATCH_SIZE
    )
    intersections = np.zeros((left_mask.sum(), right_mask.sum()))
    for batch_id in np.unique(batch_ids):
        incidence = np.zeros((len(shingle_sets), col_idx.max() + 1), np.float32)
        in_batch = batch_ids == batch_id
        incidence[row_idx[in_batch], col_idx[in_batch]] = 1
        intersections += incidence[left_mask] @ incidence[right_mask].T
    return intersections


def minhash_bands(shingles: Column, seed: int) -> Column:
    """Return one LSH key per band of a non-empty set's MinHash signature (Broder 1997)."""
    rng = np.random.default_rng(seed)
    hash_coeffs, band_coeffs = (
        rng.integers(2**64, size=(2, NUM_BANDS * HASHES_PER_BAND), dtype=np.uint64) | 1
    )

    def compute_band_keys(hashes: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            hashes.view(np.uint64), len(hashes) // SHINGLE_BATCH_SIZE + 1
        )
        signature = np.min(
            [np.multiply.outer(hash_coeffs, batch).min(axis=1) for batch in batches],
            axis=0,
        )
        return (
            (signature * band_coeffs)
            .reshape(NUM_BANDS, HASHES_PER_BAND)
            .sum(axis=1)
            .view(np.int64)
        )

    @F.arrow_udf("array<bigint>")
    def bands(shingle_sets: pa.Array) -> pa.Array:
        return pa.array(
            [compute_band_keys(hashes.values.to_numpy()) for hashes in shingle_sets],
            pa.list_(pa.int64()),
        )

    return bands(shingles)
