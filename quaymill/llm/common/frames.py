"""DataFrame helpers for join keys, materialization, sampling and size-limited broadcasts."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaymill.operators.common.ordered import RangePartitionedScan
from quaymill.sources.files import get_file_size
from quaymill.sources.workspace import materialized, releasing_stages

# Executors retain the memory of their largest batch, and Spark's defaults assume rows much smaller than documents.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
# Shuffle files are never read again once a step is materialized, so they can be cleaned up.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_BATCH_SETTINGS,
}
MAX_BROADCAST_ROWS = 1_000_000
ONE_TASK_BYTES = 2**21


def row_key() -> Column:
    """Return the ``key`` for joining results to documents. Handles null ids and ids shared by different texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


@contextmanager
def step_settings(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply ``STEP_SETTINGS`` and the overrides in ``more`` to the Spark session."""
    settings = {**STEP_SETTINGS, **(more or {})}
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage with ``STEP_SETTINGS`` applied."""
    with step_settings(df.sparkSession):
        return materialized(df)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then release its intermediate tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with releasing_stages():
            return caller_context.run(stored, operator(*args, **kwargs))

    return wrapper


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    This triggers a count and ignores row size, so ``df`` should be materialized and have a few fixed-width columns.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _fits_one_task(df: DataFrame) -> bool:
    file_sizes = (
        get_file_size(df.sparkSession, unquote(path)) for path in df.inputFiles()
    )
    return all(total_bytes <= ONE_TASK_BYTES for total_bytes in accumulate(file_sizes))


def materialize_summary(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and, if its files are small, coalesce it to one partition so grouping needs no shuffle."""
    df = stored(df)
    return df.coalesce(1) if _fits_one_task(df) else df


def with_exclusive_cumsum(
    df: DataFrame, order_column: str, count: Column, name: str
) -> DataFrame:
    """Add the column ``name`` with the sum of ``count`` over all preceding rows.

    ``df`` must be materialized, and ``order_column`` must have no ties.
    """
    if _fits_one_task(df):
        return df.coalesce(1).withColumn(
            name, F.sum(count).over(Window.orderBy(order_column)) - count
        )
    scan = RangePartitionedScan(df, order_column)
    scan.add_running_totals(**{name: count})
    return scan.rows.withColumn(name, F.col(name) - count)


def split_by_membership(
    df: DataFrame, join_key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``join_key`` may be in the single-column ``keys_df`` and rows where it is not.

    Only the first group needs to be shuffled for an exact join. The test uses a fixed-size broadcast bitmap (a Bloom
    filter with one hash function), so false positives increase as it fills but there are no false negatives.
    """

    def get_word_and_mask(column: Column | str) -> tuple[Column, Column]:
        index = F.pmod(F.xxhash64(column), F.lit(64 * MAX_BROADCAST_ROWS))
        return F.shiftright(index, 6), F.call_function(
            "shiftleft", F.lit(1).cast("long"), (index % 64).cast("int")
        )

    word, mask = get_word_and_mask(*keys_df.columns)
    bitmap = F.broadcast(
        stored(keys_df.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits")))
    )
    word, mask = get_word_and_mask(join_key)
    is_set = (bitmap["word"] == word) & (bitmap["bits"].bitwiseAND(mask) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def apply_document_results(
    docs: DataFrame, results: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join ``docs`` to the materialized ``results`` on ``key`` and apply ``transform`` to filter or update the matches.

    ``transform`` receives each document as the struct ``row``, along with the columns of ``results``, which are null
    for false positives of the prefilter. Most documents without a result bypass ``transform`` and are not shuffled.
    """
    candidates, unmatched = split_by_membership(docs, row_key(), results.select("key"))
    joined = candidates.select(row_key(), F.struct("*").alias("row")).join(
        results, "key", "left"
    )
    return unmatched.union(transform(joined).select("row.*"))


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``keys``, so the result is independent of partitioning."""
    uniform_hash = F.pmod(F.xxhash64(*keys), F.lit(2**52)) / 2**52
    return (
        df.filter(uniform_hash < 2 * max_rows / max(df.count(), 1))
        .orderBy(uniform_hash, *keys)
        .limit(max_rows)
    )
