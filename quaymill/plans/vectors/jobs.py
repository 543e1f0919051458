"""Jobs that train, update, evaluate and search a compressed vector index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.operators.faq.neighbours import filter_valid_vectors
from quaymill.operators.faq.tiles import rank_hits
from quaymill.operators.vectors.index import (
    CellIndex,
    IndexSettings,
    prepare_vector_batch,
)
from quaymill.sources.readers import read_table
from quaymill.sources.tables import Artifact, Table
from quaymill.sources.workspace import releasing_stages


def open_vector_index(spark: SparkSession, index_dir: str) -> CellIndex:
    """Open the most recently trained index in ``index_dir``."""
    return CellIndex(spark, Artifact(spark, f"{index_dir}/index").current())


def train_on(
    df: DataFrame, index_dir: str, settings: IndexSettings = IndexSettings()
) -> CellIndex:
    """Train an index on the valid embeddings in ``df``. Any previous index stays live until the new one commits."""
    spark = df.sparkSession
    vectors = filter_valid_vectors(df, settings.dimensions)
    Artifact(spark, f"{index_dir}/index").save(
        lambda path: CellIndex.train(vectors, path, settings)
    )
    return open_vector_index(spark, index_dir)


def merge_vectors(
    batch_df: DataFrame, index_dir: str, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Merge a batch with ``CellIndex.update``, or train on the batch if the stored index has no cells yet."""
    index = open_vector_index(batch_df.sparkSession, index_dir)
    if index.n_cells:
        return index.update(batch_df)
    index = train_on(
        prepare_vector_batch(batch_df, settings.dimensions), index_dir, settings
    )
    change = F.lit("added").alias("change")
    old_cell_id = F.lit(None).cast("int").alias("old_cell_id")
    return index.cells().select("vec_id", change, old_cell_id, "cell_id")


def train_vector_index(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Train cells and quantization codes on the valid embeddings and save them as ``index``, partitioned by cell."""
    return train_on(
        read_table(spark, input_dir, "embeddings"), index_dir, settings
    ).describe()


def update_vector_index(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Upsert embeddings into a stored index, delete IDs that arrive without an embedding, and return the changes."""
    return merge_vectors(
        read_table(spark, input_dir, "embeddings"), index_dir, settings
    )


def measure_index_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how well the index fits each update's vectors and write the result to ``drift`` in ``input_dir``."""
    return (
        Table(spark, f"{input_dir}/drift")
        .replace(open_vector_index(spark, input_dir).drift())
        .read()
    )


def retrain_vector_index(
    spark: SparkSession, input_dir: str, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Retrain the index in ``input_dir`` on its current vectors, compacting its updates into the cells."""
    index = open_vector_index(spark, input_dir)
    if index.n_cells and index.dimensions != settings.dimensions:
        raise ValueError(
            f"The index holds vectors of {index.dimensions} dimensions, not {settings.dimensions}"
        )
    return train_on(index.cells(), input_dir, settings).describe()


@releasing_stages()
def measure_vector_index(
    spark: SparkSession, input_dir: str, k: int = 5, sample_rows: int = 500
) -> DataFrame:
    """Measure the index's recall@k by probe count and write the result to ``recall_curve`` in ``input_dir``."""
    curve = open_vector_index(spark, input_dir).recall_curve(k, sample_rows)
    return Table(spark, f"{input_dir}/recall_curve").replace(curve).read()


@releasing_stages()
def search_vector_index(
    spark: SparkSession,
    input_dir: str,
    index_dir: str,
    output_dir: str,
    k: int = 5,
    probes: int | None = None,
    recall: float = 0.95,
    skip_own_id: bool = False,
) -> DataFrame:
    """Write the ``k`` approximate nearest neighbours of each input embedding to ``neighbours``.

    ``probes`` defaults to the smallest probe count that meets the ``recall`` target.
    """
    index = open_vector_index(spark, index_dir)
    probes = (
        probes
        or index.recall_curve(k)
        .filter(F.col("recall") >= recall)
        .agg(F.min("probes"))
        .first()[0]
    )
    queries = filter_valid_vectors(
        read_table(spark, input_dir, "embeddings"), index.dimensions
    )
    hits = index.search(queries, k + skip_own_id, probes or index.n_cells)
    if skip_own_id:
        hits = rank_hits(
            hits.filter(F.col("vec_id") != F.col("neighbour_id")),
            ["vec_id"],
            ["neighbour_id"],
            k,
        )
    return Table(spark, f"{output_dir}/neighbours").replace(hits).read()
