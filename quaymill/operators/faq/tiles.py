"""Cosine similarity between queries and items in bounded-size tiles, without materializing a row per pair.

Spark cogroups the queries and items of each tile. A task scores them with vectorized operations and emits only the
selected pairs. Both sides have an ``embedding`` column; a zero vector scores 0.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from quaymill.functions.vectors import to_matrix
from quaymill.operators.common.ordered import top_k
from quaymill.sources.workspace import materialized

PairSelector = Callable[[np.ndarray, pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]]
"""Takes a cosine similarity matrix and its query and item tables, and returns the row and column indices to keep."""

VectorDecoder = Callable[[pa.Table], np.ndarray]
"""Decodes a table into a matrix with one vector per row."""

TILE_SIZE = 4096
SCORES_AT_ONCE = 2**17
# Prefiltering pays off in tiles with more items than this. Reading only a query's non-zero dimensions pays off up to
# the density threshold.
PREFILTER_ITEM_THRESHOLD = 512
SPARSE_DENSITY_THRESHOLD = 1 / 12
SEGMENTS_PER_HIT = 4

# Scores equal to this many decimals are tied, so that floating-point summation order does not affect the ranking.
SCORE_DECIMALS = 9


def best(k: int, above: float = -np.inf) -> PairSelector:
    """Return a selector for each query's top ``k`` scores greater than ``above``, breaking ties by lowest item id."""

    def select_top_k(
        scores: np.ndarray, queries: pa.Table, items: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        remaining = np.rint(scores * 10.0**SCORE_DECIMALS)
        rows = np.arange(len(scores))
        top_columns = []
        for _ in range(min(k, scores.shape[1])):
            top_columns.append(remaining.argmax(axis=1))
            remaining[rows, top_columns[-1]] = -np.inf
        rows = np.tile(rows, len(top_columns))
        columns = np.concatenate(top_columns)
        is_above_threshold = scores[rows, columns] > above
        return rows[is_above_threshold], columns[is_above_threshold]

    return select_top_k


def select_candidate_columns(
    scores: np.ndarray, k: int, tolerance: float
) -> np.ndarray:
    """Return sorted column indices that include every score within ``tolerance`` of any row's top ``k``.

    The columns are split into segments; the ``k``-th largest segment maximum is a lower bound on the ``k``-th score.
    """
    segment_starts = np.arange(
        0, scores.shape[1], max(scores.shape[1] // (SEGMENTS_PER_HIT * k), 1)
    )
    lower_bounds = np.sort(np.maximum.reduceat(scores, segment_starts, axis=1))[
        :, -min(k, len(segment_starts)), None
    ]
    return np.flatnonzero(~(scores < lower_bounds - tolerance).all(axis=0))


def rank_hits(
    hits: DataFrame, query_ids: Sequence[str], item_ids: Sequence[str], k: int
) -> DataFrame:
    """Return each query's top ``k`` hits by ``score`` with their ``hit_rank``, breaking ties by lowest item id."""
    order = [F.round("score", SCORE_DECIMALS).desc(), *item_ids]
    return top_k(hits, query_ids, order, k, "hit_rank").select(
        *query_ids, "hit_rank", *item_ids, "score"
    )


def embeddings_of(rows: pa.Table) -> np.ndarray:
    """Return the ``embedding`` column as a dense matrix.

    Embeddings encoded by ``to_sparse_embeddings`` are zero-padded to a multiple of eight dimensions.
    """
    vectors = rows["embedding"].combine_chunks()
    if not pa.types.is_struct(vectors.type):
        return to_matrix(vectors)
    bitmaps, entries = vectors.flatten()
    is_nonzero = np.unpackbits(
        np.frombuffer(b"".join(bitmaps.to_pylist()), np.uint8)
    ).view(bool)
    dense = np.zeros(len(is_nonzero))
    dense[is_nonzero] = entries.flatten().to_numpy()
    return dense.reshape(len(vectors), -1)


def to_sparse_embeddings(rows: DataFrame) -> DataFrame:
    """Encode each ``embedding`` as its non-zero ``entries`` and a bitmap of their positions (``places``).

    This reduces shuffle size: a row is shuffled once per tile it belongs to, and token counts are nearly all zero.
    """

    @F.arrow_udf(
        StructType()
        .add("places", "binary")
        .add("entries", rows.schema["embedding"].dataType)
        .toNullable()
    )
    def encode_sparse(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        is_nonzero = matrix != 0
        bitmaps = pa.array(
            [bits.tobytes() for bits in np.packbits(is_nonzero, axis=1)], pa.binary()
        )
        entries = pa.ListArray.from_arrays(
            np.append(0, is_nonzero.sum(axis=1).cumsum()), matrix[is_nonzero]
        )
        return pa.StructArray.from_arrays([bitmaps, entries], ["places", "entries"])

    return rows.withColumn("embedding", encode_sparse("embedding"))


@dataclass(frozen=True)
class TileJoin:
    """Similarity join that returns the query ids, item ids and cosine ``score`` of the pairs selected by ``choose``.

    Items can be shuffled in compressed form if ``item_vectors`` decodes them in the task. Set ``top`` when ``choose``
    keeps only that many best items per query: items are then prefiltered in single precision, and only the remaining
    candidates are scored exactly.
    """

    query_ids: list[str]
    item_ids: list[str]
    choose: PairSelector
    tile_side: int = TILE_SIZE
    item_vectors: VectorDecoder = embeddings_of
    top: int | None = None

    def within_tiles(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Compare queries and items that have the same ``tile``."""
        id_kwargs = {"query_ids": self.query_ids, "item_ids": self.item_ids}
        compare = partial(
            _compare,
            **id_kwargs,
            choose=self.choose,
            vectors_of=self.item_vectors,
            top=self.top
        )
        fields = [
            *queries.select(*self.query_ids).schema,
            *items.select(*self.item_ids).schema,
        ]
        schema = StructType(fields).add("score", DoubleType()).toNullable()
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        tiles = queries.groupBy("tile").cogroup(
            items.toDF(*items.columns).groupBy("tile")
        )
        return tiles.applyInArrow(
            lambda tile_queries, tile_items: compare(tile_queries, tile_items), schema
        )

    def within_scopes(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Compare all queries and items that have the same ``scope``, partitioning both sides into a grid of tiles."""
        tile_size = self.tile_side
        return self.within_tiles(
            *in_tiles(
                queries, items, self.query_ids, self.item_ids, tile_size, tile_size
            )
        )


def in_tiles(
    queries: DataFrame,
    items: DataFrame,
    query_ids: Sequence[str],
    item_ids: Sequence[str],
    height: int,
    width: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign both sides to tiles of at most roughly ``height`` queries and ``width`` items, adding a ``tile`` column.

    Each query-item pair within a scope appears in exactly one tile.
    """

    def count_tiles(side: str, size: int) -> Column:
        # Hash partitioning is uneven, so add headroom for the larger tiles when a side has to be split.
        min_tiles = F.count_if(F.col("side") == side) / size
        return F.ceil(
            F.when(min_tiles > 1, min_tiles * (1 + 6 / size**0.5)).otherwise(min_tiles)
        ).alias(side)

    sides = queries.select("scope", F.lit("rows").alias("side")).union(
        items.select("scope", F.lit("columns"))
    )
    grids = sides.groupBy("scope").agg(
        count_tiles("rows", height), count_tiles("columns", width)
    )
    grids = materialized(grids.filter(F.col("rows") * F.col("columns") > 0))
    return (
        _replicate_to_tiles(queries, grids, query_ids, split="rows", repeat="columns"),
        _replicate_to_tiles(items, grids, item_ids, split="columns", repeat="rows"),
    )


def _compare(
    queries: pa.Table,
    items: pa.Table,
    query_ids: list[str],
    item_ids: list[str],
    choose: PairSelector,
    vectors_of: VectorDecoder,
    top: int | None,
) -> pa.Table:
    """Score one tile in batches of queries and return the pairs selected by ``choose``."""
    if not len(queries) or not len(items):
        return pa.table({})
    queries = queries.sort_by([(name, "ascending") for name in query_ids])
    items = items.sort_by([(name, "ascending") for name in item_ids])
    item_vectors, item_norms = with_norms(vectors_of(items))
    prefilter = (
        _make_prefilter(item_vectors / item_norms[:, None], top)
        if top and len(items) > PREFILTER_ITEM_THRESHOLD
        else None
    )
    batch_size = max(SCORES_AT_ONCE // len(items), 1)
    results = []
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        vectors, norms = with_norms(embeddings_of(batch))
        candidate_indices = (
            prefilter(vectors / norms[:, None]) if prefilter else slice(None)
        )
        candidates = (
            items.select(item_ids).take(candidate_indices) if prefilter else items
        )
        scores = (
            vectors
            @ item_vectors[candidate_indices].T
            / np.outer(norms, item_norms[candidate_indices])
        )
        rows, columns = choose(scores, batch, candidates)
        ids = [
            *batch.select(query_ids).take(rows).columns,
            *candidates.select(item_ids).take(columns).columns,
        ]
        results.append(
            pa.table(
                [*ids, scores[rows, columns]], names=[*query_ids, *item_ids, "score"]
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _make_prefilter(items: np.ndarray, k: int) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns the indices of items that could be in any given query's top ``k``.

    All vectors must be unit length or zero.
    """
    items_transposed = np.ascontiguousarray(items.T, np.float32)
    # Twice the maximum error that single-precision rounding can introduce in the difference of two cosines.
    tolerance = 2 * (len(items_transposed) + 2) * np.finfo(np.float32).eps

    def prefilter(queries: np.ndarray) -> np.ndarray:
        queries = queries.astype(np.float32)
        if np.count_nonzero(queries) > SPARSE_DENSITY_THRESHOLD * queries.size:
            return select_candidate_columns(queries @ items_transposed, k, tolerance)
        approx_scores = np.empty((len(queries), items_transposed.shape[1]), np.float32)
        for row_scores, query, is_nonzero in zip(approx_scores, queries, queries != 0):
            np.matmul(query[is_nonzero], items_transposed[is_nonzero], out=row_scores)
        return select_candidate_columns(approx_scores, k, tolerance)

    return prefilter


def with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their L2 norms, using 1 for zero vectors to avoid division by zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors, np.where(norms > 0, norms, 1)


def _replicate_to_tiles(
    df: DataFrame, grids: DataFrame, ids: Sequence[str], split: str, repeat: str
) -> DataFrame:
    """Hash-partition rows along one axis of their scope's grid and replicate them along the other, adding ``tile``."""
    return (
        df.join(grids, "scope")
        .withColumn(split, F.pmod(F.xxhash64(*ids), F.col(split)))
        .withColumn(repeat, F.explode(F.sequence(F.lit(0), F.col(repeat) - 1)))
        .withColumn("tile", F.struct("scope", "rows", "columns"))
        .drop("rows", "columns")
    )
