"""Queries that train, evaluate and search a compressed index of the embeddings."""

from pyspark.sql import DataFrame, SparkSession

from quaymill.plans.vectors import jobs
from quaymill.sources.workspace import create_scratch_folder


def _build_new_index(spark: SparkSession, data_dir: str) -> str:
    index_dir = create_scratch_folder(spark, "cells")
    jobs.train_vector_index(spark, data_dir, index_dir)
    return index_dir


def dense_index_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new index and return each vector's cell, centroid, quantization code and reconstruction."""
    return jobs.train_vector_index(
        spark, data_dir, create_scratch_folder(spark, "cells")
    )


def dense_index_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recall as a function of the fraction of cells probed."""
    return jobs.measure_vector_index(spark, _build_new_index(spark, data_dir))


def dense_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours per vector, using the fewest probes that reach 95% recall."""
    index_dir = _build_new_index(spark, data_dir)
    return jobs.search_vector_index(
        spark, data_dir, index_dir, index_dir, skip_own_id=True
    )
