"""Helpers for running a file stream until all available input is processed.

Jobs that must accept arbitrarily late rows could never evict anything from a state store. They persist their state in
tables instead, and each micro-batch reads only the part it affects. Every batch handler is idempotent, even after a
partial failure, which together with Spark's checkpointing gives exactly-once results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quaymill.functions.dates import is_in_dates, month_start, get_month_starts
from quaymill.sources.tables import Table, collect_distinct_dates
from quaymill.sources.workspace import releasing_stages


def _start_query(writer: DataStreamWriter, output_dir: str) -> StreamingQuery:
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )


def run_available_now(writer: DataStreamWriter, output_dir: str) -> None:
    """Process all files that arrived since the last run with this output directory, then stop."""
    _start_query(writer, output_dir).awaitTermination()


def run_and_count_late_rows(
    writer: DataStreamWriter, output_dir: str
) -> dict[int, int]:
    """Run a watermarked stream over all available input and return the number of late rows dropped per batch ID."""
    query = _start_query(writer, output_dir)
    late_counts = {}
    terminated = False
    while not terminated:
        # Spark retains progress only for recent batches, so poll while the query runs.
        terminated = query.awaitTermination(timeout=5)
        for progress in query.recentProgress:
            late_counts[progress.batchId] = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
    return late_counts


def upsert_rows(table: Table, updates_df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``updates_df`` into ``table`` on ``keys``, rewriting only the affected partitions."""
    affected_partitions = [
        value for (value,) in updates_df.select(table.partition_by).distinct().collect()
    ]
    unchanged_df = table.read_or_empty(updates_df, affected_partitions).join(
        updates_df, list(keys), "left_anti"
    )
    table.replace_partitions(updates_df.unionByName(unchanged_df))


def run_foreach_batch(
    stream: DataFrame, batch_handler: Callable[[DataFrame], None], output_dir: str
) -> None:
    """Run the stream over all available input, calling ``batch_handler`` on each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with releasing_stages():
            batch_handler(batch_df)

    run_available_now(stream.writeStream.foreachBatch(process_batch), output_dir)


class DailyRecordStore:
    """Stores records deduplicated by ``key``, along with a summary aggregated by ``day``.

    Duplicates are exact copies and so share the same date. Deduplication and summary updates therefore read only the
    dates present in a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        records_dir: str,
        summary_dir: str,
        key: str,
        day: str,
    ):
        self.key, self.day = key, day
        self.records = Table(spark, records_dir, partition_by="month_start")
        self.summary = Table(spark, summary_dir, partition_by="month_start")

    def add(
        self,
        df: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append rows with new keys and recompute the summary for the batch's dates with ``aggregate_fn``.

        ``df`` must already be deduplicated. New rows pass through ``transform_fn`` before they are stored.
        """
        dates = collect_distinct_dates(df, self.day)
        months = get_month_starts(dates)
        date_filter = is_in_dates(self.day, dates)
        month_col = month_start(self.day)
        if self.records.exists():
            df = df.join(
                self.records.read(months).filter(date_filter), self.key, "left_anti"
            )
        self.records.append(transform_fn(df).withColumn("month_start", month_col))
        recomputed_df = aggregate_fn(
            self.records.read(months).filter(date_filter)
        ).withColumn("month_start", month_col)
        unchanged_df = self.summary.read_or_empty(recomputed_df, months).filter(
            ~date_filter
        )
        self.summary.replace_partitions(recomputed_df.unionByName(unchanged_df))
