"""Exact top-k cosine similarity search that prunes item clusters which cannot contain a hit.

About one item per ``tile_side`` items is sampled as a *pivot*, and every item is assigned to the cluster of its nearest
pivot. A query first searches its *home* cluster, that of its own nearest pivot. The k-th best score there is a lower
bound (``floor``), and other clusters are probed only if they extend to within the corresponding angle of the query.
A scope that fits in one tile has no pivots and is searched as a single cluster. The queries that probe a cluster are
split into tiles too, so task size stays bounded however many there are.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.operators.common.joins import with_shuffle_hint
from quaymill.operators.faq.tiles import (
    TILE_SIZE,
    PairSelector,
    TileJoin,
    best,
    rank_hits,
    to_sparse_embeddings,
)
from quaymill.sources.workspace import materialized

# Allows for the rounding of tied scores: near a cosine of 1, a small score difference is a much larger angle.
ANGLE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class VectorSearch:
    """Finds each query's top ``k`` items by positive cosine similarity in its ``scope``. Ties go to the lowest ids."""

    query_id: str
    item_ids: Sequence[str]
    k: int
    tile_side: int = TILE_SIZE

    def search(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Return hits with ``hit_rank`` and ``score``. Both inputs need id, ``scope`` and ``embedding`` columns."""
        clustered_hits, pivots = None, self._pivots(items)
        queries, items = to_sparse_embeddings(queries), to_sparse_embeddings(items)
        if not pivots.isEmpty():
            pivots = materialized(pivots)
            clustered_hits = self._in_clusters(
                *[df.join(pivots, "scope", "left_semi") for df in (queries, items)],
                pivots
            )
            queries, items = (
                df.join(pivots, "scope", "left_anti") for df in (queries, items)
            )
        brute_force_hits = self._hits(queries, items)
        return rank_hits(
            (
                brute_force_hits
                if clustered_hits is None
                else brute_force_hits.unionByName(clustered_hits)
            ),
            [self.query_id],
            self.item_ids,
            self.k,
        )

    def _pivots(self, items: DataFrame) -> DataFrame:
        large_scopes = (
            items.groupBy("scope").count().filter(F.col("count") > self.tile_side)
        )
        item_hash = F.xxhash64(*self.item_ids)
        sampled = (
            items.join(large_scopes, "scope")
            .groupBy(
                "scope",
                F.pmod(item_hash, F.ceil(F.col("count") / self.tile_side)).alias(
                    "pivot"
                ),
            )
            .agg(F.min_by(F.struct(*self.item_ids), item_hash).alias("item"))
        )
        return sampled.select("scope", "pivot", "item.*")

    def _in_clusters(
        self, queries: DataFrame, items: DataFrame, pivots: DataFrame
    ) -> DataFrame:
        queries = materialized(queries).filter(F.size("embedding.entries") > 0)
        clusters, members = self._cluster(materialized(items), pivots)

        assigned_queries = materialized(
            self._nearest(queries, [self.query_id], clusters).join(
                with_shuffle_hint(queries), self.query_id
            )
        )
        initial_hits = self._hits(
            _scope_to_tile(assigned_queries.drop("score"), F.lit(0)), members
        )
        initial_hits = materialized(
            rank_hits(initial_hits, [self.query_id], self.item_ids, self.k)
        )
        lower_bounds = initial_hits.filter(F.col("hit_rank") == self.k).select(
            self.query_id, F.col("score").alias("floor")
        )
        queries_with_bounds = queries.join(lower_bounds, self.query_id, "left").fillna(
            {"floor": 0.0}
        )
        candidate_clusters = self._join(
            [self.query_id], ["pivot", "parts"], _select_candidate_clusters
        ).within_scopes(queries_with_bounds, clusters)
        probes = (
            with_shuffle_hint(materialized(candidate_clusters))
            .join(
                assigned_queries.select(
                    self.query_id, "scope", "embedding", F.col("pivot").alias("home")
                ),
                self.query_id,
            )
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .filter((F.col("pivot") != F.col("home")) | (F.col("part") > 0))
            .select(self.query_id, "scope", "embedding", "pivot", "part")
        )
        return initial_hits.drop("hit_rank").unionByName(
            self._hits(_scope_to_tile(probes, F.col("part")), members)
        )

    def _cluster(
        self, items: DataFrame, pivots: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Assign items to their nearest pivot and return the clusters and their members.

        A cluster's ``spread`` is the minimum cosine of a member to its pivot. Members are split into ``parts`` tiles.
        """
        pivots = materialized(
            pivots.join(items, ["scope", *self.item_ids]).select(
                "scope", "pivot", "embedding"
            )
        )
        assignments = materialized(
            self._nearest(items, ["scope", *self.item_ids], pivots)
        )
        cluster_stats = assignments.groupBy("scope", "pivot").agg(
            F.min("score").alias("spread"),
            F.ceil(F.count("*") / self.tile_side).alias("parts"),
        )
        clusters = materialized(cluster_stats.join(pivots, ["scope", "pivot"]))
        members = items.join(
            with_shuffle_hint(assignments.drop("score")), ["scope", *self.item_ids]
        )
        members = members.join(
            clusters.select("scope", "pivot", "parts"), ["scope", "pivot"]
        )
        part = F.pmod(F.xxhash64("pivot", *self.item_ids), F.col("parts"))
        return clusters, materialized(_scope_to_tile(members, part).drop("parts"))

    def _nearest(
        self, df: DataFrame, ids: Sequence[str], pivots: DataFrame
    ) -> DataFrame:
        candidates = self._join(ids, ["pivot"], best(1)).within_scopes(df, pivots)
        return rank_hits(candidates, ids, ["pivot"], 1).drop("hit_rank")

    def _hits(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        join = self._join([self.query_id], self.item_ids, best(self.k, above=0))
        return replace(join, top=self.k).within_scopes(queries, items)

    def _join(
        self, query_ids: Sequence[str], item_ids: Sequence[str], choose: PairSelector
    ) -> TileJoin:
        return TileJoin(list(query_ids), list(item_ids), choose, self.tile_side)


def _scope_to_tile(df: DataFrame, part: Column) -> DataFrame:
    return df.withColumn(
        "scope", F.struct("scope", "pivot", part.cast("long").alias("part"))
    ).drop("pivot")


def _select_candidate_clusters(
    cosines: np.ndarray, queries: pa.Table, clusters: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Select the query-cluster pairs that could contain a hit.

    By the triangle inequality, a query's angle to any item is at least its angle to the item's pivot minus the
    cluster's angular radius.
    """
    pivot_angle, cluster_radius, max_angle = (
        np.arccos(np.clip(values, -1, 1))
        for values in (
            cosines,
            clusters["spread"].to_numpy(),
            queries["floor"].to_numpy()[:, None],
        )
    )
    return np.nonzero(pivot_angle - cluster_radius <= max_angle + ANGLE_TOLERANCE)
