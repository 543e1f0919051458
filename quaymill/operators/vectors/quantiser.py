"""Vector quantisation codebooks, trained with k-means on the full dataset (Lloyd 1982).

Each vector is split into equal *subvectors*, and each is encoded as the index of its nearest centroid. With one
subspace, the centroids define the cells of an index. With several, they form a product quantiser (Jegou et al. 2011),
and all subspaces are trained in the same passes over the data.

Vectors and centroids are rounded to a fixed-point grid. Its rounding error is negligible, but it is coarse enough for
doubles to represent products and sums exactly. Equal vectors therefore get equal codes, regardless of partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymill.functions.vectors import from_matrix, to_matrix

GRID_SCALE = 2.0**22
MAX_DISTANCES_PER_BATCH = 2**20


def round_to_grid(values: np.ndarray) -> np.ndarray:
    """Round to the nearest multiple of the grid step. Results up to magnitude 2 are exact in float32."""
    return np.rint(values * GRID_SCALE) / GRID_SCALE + 0.0


@dataclass(frozen=True)
class Quantiser:
    """A codebook whose ``centres`` have shape (subspaces, centroids, subvector dimension)."""

    centres: np.ndarray

    @cached_property
    def _squared_norms(self) -> np.ndarray:
        return (self.centres**2).sum(axis=2)

    def split(self, vectors: np.ndarray) -> np.ndarray:
        """Split vectors into subvectors, with shape (subspaces, rows, subvector dimension)."""
        return vectors.reshape(len(vectors), len(self.centres), -1).swapaxes(0, 1)

    def remoteness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield squared distances minus the subvector's squared norm, in (subspaces, rows, centroids) batches."""
        batch_size = max(MAX_DISTANCES_PER_BATCH // self._squared_norms.size, 1)
        for start in range(0, len(vectors), batch_size):
            dot_products = self.split(
                vectors[start : start + batch_size]
            ) @ self.centres.swapaxes(1, 2)
            yield self._squared_norms[:, None] - 2 * dot_products

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest centroid's index for each row and subspace. Ties go to the lowest index."""
        return np.concatenate(
            [distances.argmin(axis=2).T for distances in self.remoteness(vectors)]
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their codes."""
        return self.centres[np.arange(len(self.centres)), codes].reshape(len(codes), -1)


def train_quantiser(
    points: DataFrame,
    num_subspaces: int,
    num_centroids: int,
    min_gain: float = 0.005,
    max_iter: int = 100,
    seed: int = 42,
) -> Quantiser:
    """Train up to ``num_centroids`` centroids per subspace on materialised, distinct ``point`` rows weighted by ``copies``.

    Centroids are initialised from sampled points. Each iteration is one pass in which every task pre-aggregates by
    nearest centroid, so shuffled and collected data scale with the codebook size. Training stops once updating the
    centroids to their cluster means would reduce the sum of squared errors by at most the fraction ``min_gain``.
    """
    sample = (
        points.orderBy(F.xxhash64(F.lit(seed), "point"), "point")
        .limit(num_centroids)
        .toArrow()["point"]
        .combine_chunks()
    )
    quantiser = Quantiser(
        to_matrix(sample).reshape(len(sample), num_subspaces, -1).swapaxes(0, 1)
    )
    for _ in range(max_iter):
        totals = _aggregate_by_centroid(points, quantiser)
        counts = totals[..., :1]
        squared_error = totals[..., 1].sum()
        residual_sums = totals[..., 2:]
        shifts = round_to_grid(residual_sums / np.maximum(counts, 1))
        if (counts * shifts**2).sum() <= min_gain * squared_error:
            break
        quantiser = Quantiser(quantiser.centres + shifts)
    return quantiser


def _aggregate_by_centroid(points: DataFrame, quantiser: Quantiser) -> np.ndarray:
    """Return the point count, sum of squared errors and sum of residuals for each subspace and centroid."""
    num_subspaces, num_centroids, subvector_dim = quantiser.centres.shape
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(quantiser.centres)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_quantiser = Quantiser(broadcast_centroids.value)
        totals = np.zeros((num_subspaces * num_centroids, 2 + subvector_dim))
        for batch in filter(len, batches):
            vectors = to_matrix(batch["point"])
            codes = local_quantiser.encode(vectors)
            residuals = (vectors - local_quantiser.decode(codes)).reshape(
                -1, subvector_dim
            )
            slots = (codes + num_centroids * np.arange(num_subspaces)).ravel()
            weights = np.repeat(batch["copies"].to_numpy(), num_subspaces)
            for column, values in enumerate(
                [1, (residuals**2).sum(axis=1), *residuals.T]
            ):
                totals[:, column] += np.bincount(slots, weights * values, len(totals))
        nonempty_slots = np.flatnonzero(totals[:, 0])
        yield pa.record_batch(
            {"slot": nonempty_slots, "totals": from_matrix(totals[nonempty_slots])}
        )

    sum_expr = F.expr(
        f"array({', '.join(f'sum(totals[{column}])' for column in range(2 + subvector_dim))})"
    ).alias("totals")
    sums = (
        points.mapInArrow(aggregate_partition, "slot long, totals array<double>")
        .groupBy("slot")
        .agg(sum_expr)
        .toArrow()
    )
    broadcast_centroids.unpersist()
    totals = np.zeros((num_subspaces * num_centroids, 2 + subvector_dim))
    totals[sums["slot"].to_numpy()] = to_matrix(sums["totals"].combine_chunks())
    return totals.reshape(num_subspaces, num_centroids, -1)
