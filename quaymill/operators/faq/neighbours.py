"""Approximate nearest neighbour search for vector stores too large for an all-pairs comparison."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions.vectors import from_matrix, norm, to_matrix
from quaymill.operators.common.ordered import top_k
from quaymill.operators.faq.tiles import TileJoin, best
from quaymill.sources.workspace import checkpoint_reliably, materialized

DIRECTIONS_PER_DIGIT = 64
RETRY_GROWTH_FACTOR = 16
CELL_KEY = ["layout", "cell"]


def filter_valid_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Keep non-zero vectors with exactly ``dimensions`` finite entries, and add their ``norm``."""
    with_expected_size = df.filter(F.size("embedding") == dimensions)
    with_norm = with_expected_size.select(
        "vec_id", "embedding", norm("embedding").alias("norm")
    )
    return with_norm.filter((F.col("norm") > 0) & (F.col("norm") < math.inf))


def find_approximate_neighbours(
    vectors: DataFrame,
    k: int = 5,
    layouts: int | None = None,
    cell_rows: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per vector, with the exact cosine similarity as ``score``.

    Uses locality-sensitive hashing (LSH): each random layout (hash table) partitions the sphere into cells (buckets)
    of about ``cell_rows`` vectors, and only vectors in the same cell are compared. By default, two layouts are added
    each time the store doubles in size. Skewed cells are still compared exhaustively, split across several tasks. The
    few vectors that end up with fewer than ``k`` neighbours are retried with much larger cells.
    """
    num_vectors = vectors.count()
    pending = vectors
    resolved_hits = []
    while True:
        min_cells = math.ceil(num_vectors / cell_rows)
        cells = _assign_cells(
            F.col("embedding"),
            min_cells,
            layouts or 2 * min_cells.bit_length() + 2,
            seed,
        )
        hits = checkpoint_reliably(
            _select_top_neighbours(_search_cells(pending, vectors, cells, k), k)
        )
        pending = pending.join(
            hits.filter(F.col("hit_rank") == k), "vec_id", "left_anti"
        )
        if min_cells <= 1 or pending.isEmpty():
            return reduce(DataFrame.unionByName, resolved_hits, hits)
        resolved_hits.append(hits.join(pending, "vec_id", "left_anti"))
        cell_rows = RETRY_GROWTH_FACTOR * cell_rows
        layouts = None


def _search_cells(
    queries: DataFrame, vectors: DataFrame, cells: Column, k: int
) -> DataFrame:
    """Find each query vector's top matches in each of its cells. Vectors in other cells are not shuffled."""

    def with_cells(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "embedding", cells.alias("cells"))

    def explode_cells(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "vec_id", "embedding", F.posexplode("cells").alias(*CELL_KEY)
        )
        return exploded.select(
            "vec_id", "embedding", F.struct(*CELL_KEY).alias("scope")
        )

    def limit_duplicates(df: DataFrame) -> DataFrame:
        # Ties are broken by lowest id, so only the first k duplicates other than the query can be its neighbours.
        return top_k(df, ["embedding"], ["vec_id"], k + 1, "copy").drop("copy")

    queries_with_cells = checkpoint_reliably(with_cells(queries))
    query_rows = explode_cells(queries_with_cells)
    if queries is vectors:
        candidates = explode_cells(
            checkpoint_reliably(limit_duplicates(queries_with_cells))
        )
    else:
        candidates = explode_cells(with_cells(limit_duplicates(vectors)))
        candidates = materialized(
            candidates.join(
                materialized(query_rows.select("scope")), "scope", "left_semi"
            )
        )
    return TileJoin(["vec_id"], ["neighbour_id"], best(k + 1)).within_scopes(
        query_rows, _rename_id_to_neighbour(candidates)
    )


def _rename_id_to_neighbour(vectors: DataFrame) -> DataFrame:
    return vectors.toDF(
        *["neighbour_id" if name == "vec_id" else name for name in vectors.columns]
    )


def _select_top_neighbours(hits: DataFrame, k: int) -> DataFrame:
    # A pair can be scored in several tiles, whose matrix products differ by floating-point error; rounding removes it.
    pairs = (
        hits.filter(F.col("vec_id") != F.col("neighbour_id"))
        .repartition("vec_id")
        .groupBy("vec_id", "neighbour_id")
        .agg(F.round(F.max("score"), 12).alias("score"))
    )
    ranked = top_k(pairs, ["vec_id"], [F.desc("score"), "neighbour_id"], k, "hit_rank")
    return ranked.select("vec_id", "hit_rank", "neighbour_id", "score")


def _assign_cells(embedding: Column, min_cells: int, layouts: int, seed: int) -> Column:
    """Hash a vector to one of at least ``min_cells`` cells in each layout. A single cell needs only one layout.

    Each digit of a cell id is the index of the closest of a set of random directions (Terasawa and Tanaka 2007).
    """
    if min_cells <= 1:
        return F.array(F.lit(0))
    num_digits = math.ceil(math.log(min_cells, DIRECTIONS_PER_DIGIT))
    base = math.ceil(min_cells ** (1 / num_digits))

    @F.arrow_udf("array<bigint>")
    def compute_cell_ids(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch)
        directions = np.random.default_rng(seed).standard_normal(
            (layouts, num_digits, matrix.shape[1], base)
        )
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        place_values = base ** np.arange(num_digits)
        return from_matrix(
            np.column_stack(
                [
                    place_values @ (matrix @ layout).argmax(axis=2)
                    for layout in directions
                ]
            )
        )

    return compute_cell_ids(embedding)
