"""Top-k candidate search over the quantised vectors in each query's probed cells.

A query may probe hundreds of cells, and replicating it with a shortlist per cell would produce far more data than the
index itself. Cells are therefore grouped into *buckets*. A query is shuffled once to each bucket that it probes, is
scored against only its probed cells, and produces one shortlist for all of them.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymill.operators.faq.tiles import (
    SCORE_DECIMALS,
    SCORES_AT_ONCE,
    TILE_SIZE,
    VectorDecoder,
    embeddings_of,
    in_tiles,
    rank_hits,
    with_norms,
)

# Ratio of codes to queries in a tile. A code is far smaller than a query with its shortlist.
CODES_PER_QUERY = 64
SCORE_SCALE = 10.0**SCORE_DECIMALS
EMPTY_CANDIDATE = np.iinfo(np.int64).min


def build_shortlists(
    queries: DataFrame, codes: DataFrame, decode: VectorDecoder, k: int, tile_side: int
) -> DataFrame:
    """Return the top ``k`` rows in each ``vec_id``'s ``probed`` cells, by cosine similarity of the decoded vectors.

    ``queries`` must have an ``embedding``, and ``codes`` a ``neighbour_id`` and a ``cell_id``. Ties go to the lower id.
    """
    codes_per_tile = CODES_PER_QUERY * tile_side
    # Cell sizes are skewed, so size the average bucket to fill only half a tile.
    num_buckets = max(math.ceil(2 * codes.count() / codes_per_tile), 1)
    probes = queries.withColumn(
        "scope",
        F.explode(
            F.array_distinct(F.transform("probed", lambda cell: cell % num_buckets))
        ),
    )
    probes = probes.withColumn(
        "probed", F.filter("probed", lambda cell: cell % num_buckets == F.col("scope"))
    )
    codes = codes.withColumn("scope", F.col("cell_id") % num_buckets)
    probes, codes = in_tiles(
        probes, codes, ["vec_id"], ["neighbour_id"], tile_side, codes_per_tile
    )

    def search_tile(tile_queries: pa.Table, tile_codes: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile_queries, tile_codes, decode, k)

    by_tile = probes.groupBy("tile").cogroup(codes.toDF(*codes.columns).groupBy("tile"))
    candidates = by_tile.applyInArrow(
        search_tile, "vec_id bigint, neighbour_id bigint, score double"
    )
    return rank_hits(candidates, ["vec_id"], ["neighbour_id"], k)


def _top_k_in_tile(
    queries: pa.Table, codes: pa.Table, decode: VectorDecoder, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates, packed internally as integers ordered by rounded score, then descending id."""
    if not len(queries) or not len(codes):
        return pa.table({})
    codes = codes.sort_by([("neighbour_id", "descending")]).combine_chunks()
    probed = queries["probed"].combine_chunks()
    vectors, query_norms = with_norms(embeddings_of(queries))
    query_indices = np.repeat(
        np.arange(len(queries)), probed.value_lengths().to_numpy()
    )
    indices_by_cell = _group_indices_by_value(codes["cell_id"].to_numpy())
    top_k = np.full((len(queries), k), EMPTY_CANDIDATE)
    for cell, probe_indices in _group_indices_by_value(
        probed.flatten().to_numpy()
    ).items():
        for columns in _iter_batches(indices_by_cell.get(cell, np.empty(0)), TILE_SIZE):
            decoded, decoded_norms = with_norms(decode(codes.take(columns)))
            for rows in _iter_batches(
                query_indices[probe_indices], SCORES_AT_ONCE // len(columns)
            ):
                scores = (
                    vectors[rows]
                    @ decoded.T
                    / np.outer(query_norms[rows], decoded_norms)
                )
                candidates = (
                    np.rint(scores * SCORE_SCALE).astype(np.int64) * len(codes)
                    + columns
                )
                top_k[rows] = np.partition(np.hstack([top_k[rows], candidates]), -k)[
                    :, -k:
                ]
    rows, positions = np.nonzero(top_k != EMPTY_CANDIDATE)
    scaled_scores, columns = np.divmod(top_k[rows, positions], len(codes))
    ids = {
        "vec_id": queries["vec_id"].cast(pa.int64()).take(rows),
        "neighbour_id": codes["neighbour_id"].take(columns),
    }
    return pa.table({**ids, "score": scaled_scores / SCORE_SCALE})


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values)
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts[1:])))


def _iter_batches(values: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )
