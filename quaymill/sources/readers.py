"""Batch and streaming readers that enforce each input table's declared schema."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quaymill.concurrency import run_concurrently
from quaymill.sources import files
from quaymill.sources.schemas import validate_schema, schema_of

# Text formats have no schema to validate, so fail the read on a bad header or value. Missing JSON fields read as null.
# CSV follows RFC 4180: quotes are escaped by doubling, backslashes are literal and quoted fields may span lines.
TEXT_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "escape": '"',
        "multiLine": True,
    },
    "json": {"mode": "FAILFAST"},
}


def get_table_path(data_dir: str, name: str, format: str = "parquet") -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.{format}"


def load_table(
    spark: SparkSession, name: str, path: str, format: str = "parquet"
) -> DataFrame:
    """Read ``path`` with the schema of table ``name``, failing on a missing column or type mismatch."""
    if format not in TEXT_FORMAT_OPTIONS:
        validate_schema(name, spark.read.format(format).load(path).schema)
    return (
        spark.read.format(format)
        .options(**TEXT_FORMAT_OPTIONS.get(format, {}))
        .schema(schema_of(name))
        .load(path)
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, format: str = "parquet"
) -> DataFrame:
    """Read the table ``name`` from an input folder."""
    return load_table(spark, name, get_table_path(data_dir, name, format), format)


def read_tables(
    spark: SparkSession, data_dir: str, *names: str, format: str = "parquet"
) -> list[DataFrame]:
    """Read several tables from an input folder, listing files and validating schemas concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name, format) for name in names]
    )


def read_texts(
    spark: SparkSession,
    data_dir: str,
    name: str,
    partition_key: str,
    spread_below_mb: int,
) -> DataFrame:
    """Read a table whose rows are expensive to process from an input folder.

    A single file smaller than ``spread_below_mb`` could be processed on one core, so it is repartitioned by
    ``partition_key``. Other inputs already split into multiple partitions and are not shuffled.
    """
    path = get_table_path(data_dir, name)
    df = load_table(spark, name, path)
    if (
        files.is_file(spark, path)
        and files.get_file_size(spark, path) < spread_below_mb * 2**20
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, partition_key)
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of the table ``name`` as they arrive in an input folder."""
    path = get_table_path(data_dir, name)
    try:
        validate_schema(name, spark.read.parquet(path).schema)
    except AnalysisException as error:
        # A folder that is still empty has no schema to validate.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(schema_of(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return reader.parquet(path)
