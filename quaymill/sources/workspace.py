"""Scratch folders and checkpoints, kept in shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quaymill.sources.files import TemporaryFolder, qualify_path

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_staging_folders: ContextVar[list[TemporaryFolder]] = ContextVar("stages")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; where that is unset, a new one in the session's warehouse."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        warehouse = qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
        if warehouse.startswith("file:") and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
            )
        folder = TemporaryFolder(spark, warehouse, "scratch").path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, get_shared_folder(spark), prefix).path


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint. Use for narrow DataFrames and iterative algorithms."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as scratch Parquet. Use for wide DataFrames that need column pruning or accurate size stats."""
    spark = df.sparkSession
    staging_folder = TemporaryFolder(spark, get_shared_folder(spark), "stage")
    _staging_folders.get([]).append(staging_folder)
    df.write.parquet(f"{staging_folder.path}/rows")
    return spark.read.schema(df.schema).parquet(f"{staging_folder.path}/rows")


@contextmanager
def releasing_stages() -> Iterator[None]:
    """On exit, delete the staging folders ``materialized`` created in this context. Only for jobs that save all results."""
    token = _staging_folders.set(created_folders := [])
    try:
        yield
    finally:
        _staging_folders.reset(token)
        for staging_folder in created_folders:
            staging_folder.remove()
