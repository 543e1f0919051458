"""Nearest-neighbour search by inner product, using one vantage-point tree per shard (Yianilos, 1993).

The inner product is not a metric, so each shard's vectors are lifted onto a sphere by adding a dimension that is zero
for queries (Bachrach et al., 2014). On the sphere, the largest product corresponds to the smallest distance and the
triangle inequality holds. Vectors are hash-partitioned by id, so shards stay balanced however the vectors cluster. Each
task searches one shard for one block of queries.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from quaymill.llm.common.frames import stored
from quaymill.operators.common.joins import repartition_for_fan_out
from quaymill.operators.common.ordered import top_k

LEAF_ROWS = 128
RELAXATION = 1.5
ROUNDING_TOLERANCE = 1e-7
SHARD_KEY = ("dimensions", "shard")
HIT_FIELDS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one ``embedding`` per non-null ``vec_id``, with its ``dimensions``.

    Vectors that are null, empty or all zero, or contain a null or non-finite component, are dropped. Duplicate ids are
    resolved by keeping the greatest embedding in array sort order.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        vectors.filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda value: value != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )


def build_vp_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a vantage-point tree and return its row permutation and the vantage-point radii in that order.

    Each subtree is a contiguous range of rows. In a non-leaf subtree, the first row is the vantage point; the first
    half of the remaining rows lie within its radius and the second half outside it.
    """
    scaled = vectors / np.linalg.norm(vectors, axis=1).max()
    lifted = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
    order = np.arange(len(vectors))
    radii = np.zeros(len(vectors))
    stack = [(0, len(vectors))]
    while stack:
        low, high = stack.pop()
        if high - low > LEAF_ROWS:
            # Use the last row as the vantage point: it is farthest from the parent's, and outlying points split best.
            order[[low, high - 1]] = order[[high - 1, low]]
            remaining = order[low + 1 : high]
            middle = _split_index(low, high)
            distances = np.linalg.norm(lifted[remaining] - lifted[order[low]], axis=1)
            by_distance = np.argsort(distances, kind="stable")
            order[low + 1 : high], radii[low] = (
                remaining[by_distance],
                distances[by_distance[middle - low - 1]],
            )
            stack += [(low + 1, middle), (middle, high)]
    return order, radii


def _split_index(low: int, high: int) -> int:
    return (low + 1 + high) // 2


@dataclass(frozen=True)
class Vectors:
    """Vector ids and values, held in memory within a single task."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        """Load the ``vec_id`` and ``embedding`` columns of an Arrow table, casting the values to float64."""
        values = (
            table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        return cls(table["vec_id"].to_numpy(), values.reshape(len(table), -1))


class VpTreeSearch:
    """Searches one tree for a block of queries. ``scores`` and ``ids`` hold each query's running top k, best first."""

    def __init__(
        self,
        tree: Vectors,
        radii: np.ndarray,
        queries: Vectors,
        k: int,
        relaxation: float,
        skip_own: bool,
    ):
        self._tree = tree
        self._radii = radii
        self._queries = queries
        self._relaxation = relaxation
        self._skip_own = skip_own
        self._scales = (
            np.linalg.norm(queries.values, axis=1)
            * np.linalg.norm(tree.values, axis=1).max()
        )
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), dtype=np.int64)
        self.comparisons = 0
        self._visit(0, len(tree.ids), np.arange(len(queries.ids)))

    def _visit(self, low: int, high: int, query_idx: np.ndarray) -> None:
        if not len(query_idx):
            return
        if high - low <= LEAF_ROWS:
            self._offer(low, high, query_idx)
            return
        radius = self._radii[low]
        margins = (
            self._distances(self._offer(low, low + 1, query_idx)[:, 0], query_idx)
            - radius
        )
        is_inside = margins < 0
        middle = _split_index(low, high)
        # Each query searches its own side first, and the other side only if it could still contain a better match.
        self._visit(low + 1, middle, query_idx[is_inside])
        self._visit(
            middle,
            high,
            query_idx[~is_inside | self._reaches(-margins, radius, query_idx)],
        )
        self._visit(
            low + 1,
            middle,
            query_idx[~is_inside & self._reaches(margins, radius, query_idx)],
        )

    def _distances(self, products: np.ndarray, query_idx: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * products / self._scales[query_idx], 0))

    def _reaches(
        self, margins: np.ndarray, radius: float, query_idx: np.ndarray
    ) -> np.ndarray:
        # Tightly clustered vectors, such as low-norm ones in a shard with a high-norm outlier, are nearly equidistant
        # from a query. Relaxing that whole distance would prune them all, so the relaxed part is capped at the radius.
        kth_distance = self._distances(self.scores[query_idx, -1], query_idx)
        return (
            margins
            <= kth_distance
            - np.minimum(kth_distance, radius) * (1 - 1 / self._relaxation)
            + ROUNDING_TOLERANCE
        )

    def _offer(self, low: int, high: int, query_idx: np.ndarray) -> np.ndarray:
        """Score tree rows ``low:high`` against the queries, update their top k and return the inner products."""
        queries = self._queries.values[query_idx]
        ids = self._tree.ids[low:high]
        values = self._tree.values[low:high]
        products = queries @ values.T
        self.comparisons += products.size
        is_candidate = (
            products
            >= (
                self.scores[query_idx, -1]
                - ROUNDING_TOLERANCE * self._scales[query_idx]
            )[:, None]
        )
        if self._skip_own:
            is_candidate &= self._queries.ids[query_idx, None] != ids
        rows, columns = np.nonzero(is_candidate)
        if len(rows):
            # A matrix product may round identical vectors differently, so rescore candidates with a left-to-right sum.
            exact_scores = np.zeros(len(rows))
            for query_dim, vector_dim in zip(queries.T, values.T):
                exact_scores += query_dim[rows] * vector_dim[columns]
            self._merge(query_idx[rows], ids[columns], exact_scores)
        return products

    def _merge(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_idx, starts, rows = np.unique(
            query_idx, return_index=True, return_inverse=True
        )
        k = self.scores.shape[1]
        offsets = np.arange(len(query_idx)) - starts[rows]
        all_scores = np.full((len(updated_idx), k + offsets.max() + 1), -np.inf)
        all_ids = np.zeros(all_scores.shape, dtype=np.int64)
        all_scores[:, :k], all_scores[rows, k + offsets] = (
            self.scores[updated_idx],
            scores,
        )
        all_ids[:, :k], all_ids[rows, k + offsets] = self.ids[updated_idx], ids
        top_idx = np.lexsort((all_ids, -all_scores))[:, :k]
        self.scores[updated_idx] = np.take_along_axis(all_scores, top_idx, axis=1)
        self.ids[updated_idx] = np.take_along_axis(all_ids, top_idx, axis=1)


class VectorIndex:
    """Persisted vantage-point trees: one row per vector with its ``shard``, ``slot`` in the tree and ``radius``."""

    def __init__(self, trees: DataFrame):
        self.trees = trees

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str | None = None, shard_rows: int = 8192
    ) -> "VectorIndex":
        """Index the output of ``get_valid_vectors`` in the new directory ``path``, or in scratch space by default."""

        def build_tree(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            order, radii = build_vp_tree(Vectors.of(shard).values)
            return (
                shard.take(order)
                .append_column("slot", [np.arange(len(order))])
                .append_column("radius", [radii])
            )

        valid_df = stored(get_valid_vectors(vectors))
        valid_df = valid_df.withColumn(
            "shard", _hash_partition_id(_count_partitions(valid_df, shard_rows))
        )
        schema = (
            StructType(list(valid_df.schema))
            .add("slot", LongType())
            .add("radius", DoubleType())
        )
        trees = (
            repartition_for_fan_out(valid_df, *SHARD_KEY)
            .groupBy(*SHARD_KEY)
            .applyInArrow(build_tree, schema)
        )
        if path is None:
            return cls(stored(trees))
        trees.write.parquet(path)
        return cls(vectors.sparkSession.read.parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int,
        relaxation: float = RELAXATION,
        skip_own: bool = True,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return the top ``k`` matches found for each valid query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        A subtree is pruned unless it could contain a vector ``relaxation`` times closer than the current k-th best, so
        1 gives an exact search and larger values trade recall for speed. The relaxed part of that distance is capped at
        the vantage point's radius. Scores are exact inner products in double precision, and ties go to the smaller id.
        A query is compared only with vectors of the same dimensionality and, if ``skip_own`` is set, a different id. If
        there are fewer than ``k`` such vectors, all of them are returned.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("Both k and the relaxation must be 1 or more")

        def search_tree(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return HIT_FIELDS.empty_table()
            shard = shard.sort_by("slot")
            query_vectors = Vectors.of(block)
            result = VpTreeSearch(
                Vectors.of(shard),
                shard["radius"].to_numpy(),
                query_vectors,
                k,
                relaxation,
                skip_own,
            )
            hits = pa.table(
                [
                    np.repeat(query_vectors.ids, k),
                    result.ids.ravel(),
                    result.scores.ravel(),
                ],
                schema=HIT_FIELDS,
            )
            return hits.filter(result.scores.ravel() > -np.inf)

        queries = stored(get_valid_vectors(queries))
        n_shards = (self.trees.agg(F.max("shard")).first()[0] or 0) + 1
        n_blocks = _count_partitions(queries, block_rows)
        tile_key = (*SHARD_KEY, "block")
        tiled_trees = repartition_for_fan_out(
            self.trees.withColumn("block", _explode_partition_ids(n_blocks)), *tile_key
        )
        tiled_queries = repartition_for_fan_out(
            queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
                "shard", _explode_partition_ids(n_shards)
            ),
            *tile_key
        )
        by_tile = tiled_trees.groupBy(*tile_key).cogroup(
            tiled_queries.groupBy(*tile_key)
        )
        hits = by_tile.applyInArrow(
            search_tree, "query_id long, vec_id long, score double"
        )
        ranked = top_k(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
        return ranked.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int, relaxation: float) -> float:
        """Return the recall@k of a relaxed search on sample queries, or 1 if they have no exact neighbours."""
        approximate = self.search(queries, k, relaxation).select(
            "query_id", "vec_id", F.lit(1.0).alias("found")
        )
        joined = (
            self.search(queries, k, relaxation=1)
            .join(approximate, ["query_id", "vec_id"], "left")
            .fillna({"found": 0})
        )
        return joined.agg(F.coalesce(F.avg("found"), F.lit(1.0))).first()[0]


def _count_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, math.ceil(df.count() / rows_per_partition))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
