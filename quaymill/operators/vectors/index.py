"""An inverted file index with product quantisation (IVF-PQ, Jegou et al. 2011), for datasets too large to scan.

Vectors are L2-normalised and assigned to the k-means *cell* of their nearest centroid. The residual, which is the
vector minus that centroid, is compressed to a PQ *code* of a few bytes. A search *probes* the cells nearest to each
query, shortlists candidates from their codes alone, and reranks only the shortlist using the original vectors.

An index is a directory with the centroids in ``centres``, the PQ ``codebook``, and ``cells``, partitioned by cell.
Updates are merge-on-read and rewrite none of these. Each appends a numbered *revision* to ``changes``, whose rows
record the revision and cell of the row they supersede, and readers filter the superseded rows out.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymill.functions.vectors import dot, from_matrix, to_matrix
from quaymill.operators.faq.neighbours import filter_valid_vectors
from quaymill.operators.faq.tiles import TILE_SIZE, TileJoin, best, rank_hits
from quaymill.operators.vectors.quantiser import (
    Quantiser,
    train_quantiser,
    round_to_grid,
)
from quaymill.operators.vectors.shortlists import build_shortlists
from quaymill.sources.tables import Table, rebalance_by
from quaymill.sources.workspace import materialized, releasing_stages

CODEBOOK_SIZE = 256
CELL_SCHEMA = (
    "vec_id bigint, embedding array<float>, norm double, code binary, cell_id int"
)
CODEBOOK_SCHEMA = "part int, number int, centre array<float>"


@dataclass(frozen=True)
class IndexSettings:
    """Index training settings. ``code_bytes`` is the size of a PQ code and must divide the vector ``dimensions``.

    The number of cells is the square root of the number of distinct vectors, capped at ``max_cells`` because the
    centroids are broadcast. Past the cap, the cells grow instead. The default limits 64-dimensional centroids to 64 MB.
    """

    dimensions: int = 64
    code_bytes: int = 16
    max_cells: int = 2**17
    seed: int = 42

    def __post_init__(self):
        if self.dimensions % self.code_bytes:
            raise ValueError("code_bytes must divide dimensions")


def prepare_vector_batch(batch: DataFrame, dimensions: int) -> DataFrame:
    """Apply ``filter_valid_vectors`` and deduplicate by ``vec_id``, keeping the lexicographically largest embedding."""
    max_vector = F.max(F.struct("embedding", "norm")).alias("greatest")
    return (
        filter_valid_vectors(batch, dimensions)
        .groupBy("vec_id")
        .agg(max_vector)
        .select("vec_id", "greatest.*")
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = to_matrix(vectors)
    return round_to_grid(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))


def _to_float32_array(matrix: np.ndarray) -> pa.Array:
    return from_matrix(matrix.astype(np.float32))


def _filter_by_cells(
    df: DataFrame, cell_col: str, cell_ids: list[int] | None
) -> DataFrame:
    return (
        df
        if cell_ids is None
        else df.filter(f"{cell_col} IN ({', '.join(map(str, cell_ids)) or 'NULL'})")
    )


class CellIndex:
    """A persisted IVF-PQ index. All ``vectors`` and ``queries`` must come from ``filter_valid_vectors``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        centroids, codebook = (
            self._read_codebook(name) for name in ("centres", "codebook")
        )
        _, self.n_cells, self.dimensions = centroids.shape
        broadcast_codebooks = spark.sparkContext.broadcast((centroids, codebook))
        self._quantisers: Callable[[], Iterator[Quantiser]] = lambda: map(
            Quantiser, broadcast_codebooks.value
        )
        self._changes = Table(spark, f"{path}/changes")

    @classmethod
    @releasing_stages()
    def train(
        cls, vectors: DataFrame, path: str, settings: IndexSettings = IndexSettings()
    ) -> "CellIndex":
        """Train the centroids and PQ codebook on all ``vectors``, and write the index to the new directory ``path``."""
        spark = vectors.sparkSession
        for name, centroids in zip(
            ("centres", "codebook"), _train_codebooks(vectors, settings)
        ):
            indices = np.indices(centroids.shape[:2], np.int32).reshape(2, -1)
            table = pa.table(
                [
                    *indices,
                    _to_float32_array(centroids.reshape(-1, centroids.shape[2])),
                ],
                ["part", "number", "centre"],
            )
            spark.createDataFrame(table, CODEBOOK_SCHEMA).coalesce(1).write.parquet(
                f"{path}/{name}"
            )
        index = cls(spark, path)
        encoded_df = vectors.withColumn("place", index._place("embedding")).select(
            "vec_id", "embedding", "norm", "place.*"
        )
        rebalance_by(encoded_df, "cell_id").write.partitionBy("cell_id").parquet(
            f"{path}/cells"
        )
        return index

    @releasing_stages()
    def update(self, batch: DataFrame) -> DataFrame:
        """Upsert rows of ``vec_id`` and ``embedding`` without retraining. An invalid embedding deletes its id.

        Returns each added, replaced or removed id with its ``change`` type, ``old_cell_id`` and ``cell_id``.
        Only changed rows are written. The update is atomic and idempotent, so it is safe to interrupt or retry.
        """
        if not self.n_cells:
            raise ValueError(
                f"{self.path} was trained on no vectors, and has no cell to put any in"
            )
        batch_ids = materialized(batch.select("vec_id").distinct())
        revision = self._changes.version() + 1
        incoming_df = prepare_vector_batch(batch, self.dimensions)
        existing_df = (
            self._current()
            .join(batch_ids, "vec_id", "left_semi")
            .select("vec_id", "embedding", "cell_id", "revision")
        )
        changed_df = materialized(
            incoming_df.join(
                existing_df.toDF("vec_id", "old", "old_cell_id", "replaces"),
                "vec_id",
                "full",
            )
            .filter(~F.col("embedding").eqNullSafe(F.col("old")))
            .drop("old")
        )
        upserts = changed_df.filter(F.isnotnull("norm")).withColumn(
            "place", self._place("embedding")
        )
        deletes = changed_df.filter(F.isnull("norm"))
        revision_df = upserts.select(*changed_df.columns, "place.*").unionByName(
            deletes, allowMissingColumns=True
        )
        revision_df = rebalance_by(
            revision_df.withColumn("revision", F.lit(revision)), "cell_id"
        ).sortWithinPartitions("cell_id")
        written_df = (
            self._changes.append(revision_df)
            .read()
            .filter(F.col("revision") == revision)
        )
        change_type = (
            F.when(F.isnull("replaces"), "added")
            .when(F.isnull("cell_id"), "removed")
            .otherwise("replaced")
        )
        return written_df.select(
            "vec_id", change_type.alias("change"), "old_cell_id", "cell_id"
        )

    def cells(self, cell_ids: list[int] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to ``cell_ids``. The partitions of other cells are pruned."""
        return self._current(cell_ids).drop("revision")

    def drift(self) -> DataFrame:
        """Measure how well the index fits the current ``vectors`` of each ``revision``. Revision 0 is the training set.

        ``cell_error`` and ``code_error`` are the mean squared distances to the cell centroid and the PQ reconstruction,
        and ``crowding`` is the fraction of the vectors in their largest cell. Retrain the index when these rise.
        """
        get_quantisers = self._quantisers
        error_cols = ["cell_error", "code_error"]

        @F.arrow_udf("cell_error double, code_error double")
        def compute_errors(
            vectors: pa.Array, cell_ids: pa.Array, packed_codes: pa.Array
        ) -> pa.Array:
            centroids, _, decoded_residuals = _decode_packed_rows(
                *get_quantisers(), cell_ids, packed_codes
            )
            residuals = _normalize_vectors(vectors) - centroids
            return pa.StructArray.from_arrays(
                [
                    (diff**2).sum(axis=1)
                    for diff in (residuals, residuals - decoded_residuals)
                ],
                error_cols,
            )

        return (
            self._current()
            .withColumn("errors", compute_errors("embedding", "cell_id", "code"))
            .groupBy("revision", "cell_id")
            .agg(
                F.count("*").alias("size"),
                *[F.sum(f"errors.{name}").alias(name) for name in error_cols],
            )
            .groupBy("revision")
            .agg(
                F.sum("size").alias("vectors"),
                *[(F.sum(name) / F.sum("size")).alias(name) for name in error_cols],
                (F.max("size") / F.sum("size")).alias("crowding"),
            )
        )

    def describe(self) -> DataFrame:
        """Return each vector's ``cell_id``, cell ``centre``, unpacked ``code`` and ``decoded`` reconstruction."""
        get_quantisers = self._quantisers

        @F.arrow_udf("centre array<float>, code array<int>, decoded array<float>")
        def decode_rows(cell_ids: pa.Array, packed_codes: pa.Array) -> pa.Array:
            centroids, codes, residuals = _decode_packed_rows(
                *get_quantisers(), cell_ids, packed_codes
            )
            fields = [
                _to_float32_array(centroids),
                from_matrix(codes.astype(np.int32)),
                _to_float32_array(centroids + residuals),
            ]
            return pa.StructArray.from_arrays(fields, ["centre", "code", "decoded"])

        return (
            self.cells()
            .withColumn("spelt", decode_rows("cell_id", "code"))
            .select("vec_id", "cell_id", "spelt.*")
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        shortlist: int | None = None,
        tile_side: int = TILE_SIZE,
    ) -> DataFrame:
        """Return the top ``k`` neighbours for each query's ``vec_id``, searching its ``probes`` nearest cells.

        Each hit has a ``hit_rank``, a ``neighbour_id`` and its exact cosine similarity as ``score``; ties go to the
        lower id. The PQ codes select ``shortlist`` candidates per query, ``10 * k`` by default. Probing all cells
        bypasses the codes and gives an exact search. Large or heavily probed cells are split into several tiles.
        """
        probed_cells = self._nearest_cells("embedding", probes).alias("probed")
        routed_queries = materialized(
            queries.select("vec_id", "embedding", probed_cells)
        )
        query_cells = routed_queries.select(
            "vec_id", "embedding", F.explode("probed").alias("scope")
        )
        candidates = self.cells(
            [row.scope for row in query_cells.select("scope").distinct().collect()]
        )
        candidates = candidates.toDF(
            "neighbour_id", "embedding", "norm", "code", "scope"
        )
        if probes >= self.n_cells:
            tile_join = TileJoin(["vec_id"], ["neighbour_id"], best(k), tile_side)
            return rank_hits(
                tile_join.within_scopes(query_cells, candidates.drop("code")),
                ["vec_id"],
                ["neighbour_id"],
                k,
            )

        get_quantisers = self._quantisers
        shortlist = shortlist or 10 * k

        def decode(table: pa.Table) -> np.ndarray:
            centroids, _, residuals = _decode_packed_rows(
                *get_quantisers(), table["cell_id"], table["code"]
            )
            return centroids + residuals

        codes = candidates.select(
            "neighbour_id", "code", F.col("scope").alias("cell_id")
        )
        original_vectors = candidates.select(
            "neighbour_id", F.struct("embedding", "norm").alias("found")
        )
        rescored_df = (
            build_shortlists(routed_queries, codes, decode, shortlist, tile_side)
            .join(original_vectors, "neighbour_id")
            .join(queries.select("vec_id", "embedding", "norm"), "vec_id")
            .withColumn(
                "score",
                dot("embedding", "found.embedding")
                / (F.col("norm") * F.col("found.norm")),
            )
        )
        return rank_hits(rescored_df, ["vec_id"], ["neighbour_id"], k)

    def recall_curve(self, k: int, sample_size: int = 500) -> DataFrame:
        """Return the fraction of cells read (``cell_share``) and the achievable ``recall`` at ``k``, by ``probes``.

        The ground truth is an exact search for at most ``sample_size`` stored vectors, excluding self-matches.
        """
        sample_df = materialized(
            self.cells().orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size)
        )
        exact_hits = self.search(sample_df, k + 1, self.n_cells).filter(
            F.col("vec_id") != F.col("neighbour_id")
        )
        cell_assignments = self.cells().select(
            F.col("vec_id").alias("neighbour_id"), "cell_id"
        )
        probes = F.array_position(
            self._nearest_cells("embedding", self.n_cells), F.col("cell_id")
        ).cast("int")
        required_probes = (
            rank_hits(exact_hits, ["vec_id"], ["neighbour_id"], k)
            .join(cell_assignments, "neighbour_id")
            .join(sample_df.select("vec_id", "embedding"), "vec_id")
            .select(probes.alias("probes"))
        )
        # The unpartitioned window is safe: it holds only k rows per sampled vector.
        recall = F.cume_dist().over(Window.orderBy("probes")).alias("recall")
        return required_probes.select(
            "probes", (F.col("probes") / self.n_cells).alias("cell_share"), recall
        ).distinct()

    def _current(self, cell_ids: list[int] | None = None) -> DataFrame:
        df = (
            self.spark.read.schema(CELL_SCHEMA)
            .parquet(f"{self.path}/cells")
            .withColumn("revision", F.lit(0))
        )
        if self._changes.exists():
            changes = self._changes.read()
            version_key = ["vec_id", "revision"]
            superseded_df = (
                _filter_by_cells(changes, "old_cell_id", cell_ids)
                .select("vec_id", "replaces")
                .toDF(*version_key)
            )
            upserts = changes.filter(F.isnotnull("cell_id")).select(*df.columns)
            df = (
                df.union(upserts)
                .join(superseded_df, version_key, "left_anti")
                .select(*df.columns)
            )
        return _filter_by_cells(df, "cell_id", cell_ids)

    def _read_codebook(self, name: str) -> np.ndarray:
        table = (
            self.spark.read.schema(CODEBOOK_SCHEMA)
            .parquet(f"{self.path}/{name}")
            .toArrow()
        )
        if not len(table):
            return np.empty((1, 0, 1))
        table = table.sort_by([("part", "ascending"), ("number", "ascending")])
        n_subspaces, n_centroids = (
            table[column][-1].as_py() + 1 for column in ("part", "number")
        )
        return to_matrix(table["centre"].combine_chunks()).reshape(
            n_subspaces, n_centroids, -1
        )

    def _place(self, embedding_col: str) -> Column:
        get_quantisers = self._quantisers

        @F.arrow_udf("code binary, cell_id int")
        def encode_vectors(vectors: pa.Array) -> pa.Array:
            (coarse_quantiser, product_quantiser), points = (
                get_quantisers(),
                _normalize_vectors(vectors),
            )
            cell_ids = coarse_quantiser.encode(points)
            codes = product_quantiser.encode(
                points - coarse_quantiser.decode(cell_ids)
            ).astype(np.uint8)
            fields = [
                pa.array([code.tobytes() for code in codes]),
                pa.array(cell_ids[:, 0], pa.int32()),
            ]
            return pa.StructArray.from_arrays(fields, ["code", "cell_id"])

        return encode_vectors(embedding_col)

    def _nearest_cells(self, embedding_col: str, probes: int) -> Column:
        get_quantisers = self._quantisers

        @F.arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            coarse_quantiser, _ = get_quantisers()
            rankings = (
                block[0].argsort(kind="stable")
                for block in coarse_quantiser.remoteness(_normalize_vectors(vectors))
            )
            return from_matrix(
                np.concatenate(
                    [ranking[:, :probes].astype(np.int32) for ranking in rankings]
                )
            )

        return (
            find_nearest_cells(embedding_col)
            if self.n_cells
            else F.array().cast("array<int>")
        )


def _train_codebooks(
    vectors: DataFrame, settings: IndexSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Train the cell centroids and the PQ codebook. Identical vectors are deduplicated and weighted by their count."""
    normalize = F.arrow_udf(
        lambda embeddings: _to_float32_array(_normalize_vectors(embeddings)),
        "array<float>",
    )
    points = (
        vectors.select(normalize("embedding").alias("point"))
        .groupBy("point")
        .agg(F.count("*").alias("copies"))
    )
    points = materialized(points)
    if not (n_distinct := points.count()):
        return np.empty((1, 0, 1)), np.empty((1, 0, 1))
    coarse_quantiser = train_quantiser(
        points,
        1,
        min(round(math.sqrt(n_distinct)), settings.max_cells),
        seed=settings.seed,
    )
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(
        coarse_quantiser.centres
    )

    @F.arrow_udf("array<float>")
    def compute_residuals(batch: pa.Array) -> pa.Array:
        quantiser = Quantiser(broadcast_centroids.value)
        matrix = to_matrix(batch)
        return _to_float32_array(matrix - quantiser.decode(quantiser.encode(matrix)))

    residuals = materialized(points.withColumn("point", compute_residuals("point")))
    product_quantiser = train_quantiser(
        residuals, settings.code_bytes, CODEBOOK_SIZE, min_gain=0.02, seed=settings.seed
    )
    return coarse_quantiser.centres, product_quantiser.centres


def _decode_packed_rows(
    coarse_quantiser: Quantiser,
    product_quantiser: Quantiser,
    cell_ids: pa.Array,
    packed_codes: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cell centroids, unpacked PQ codes and decoded residuals of stored rows."""
    codes = np.frombuffer(b"".join(packed_codes.to_pylist()), np.uint8).reshape(
        len(packed_codes), -1
    )
    return (
        coarse_quantiser.decode(cell_ids.to_numpy()[:, None]),
        codes,
        product_quantiser.decode(codes),
    )
