"""Ranks, running totals and medians that avoid sorting an entire table or group in a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymill.sources.workspace import checkpoint_reliably


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1 in ``rank``. Spark limits each group before the shuffle."""
    return df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(F.col(rank) <= k)


class RangePartitionedScan:
    """A distributed prefix scan over all rows in a global ``order``, which must have no ties.

    Rows are range-partitioned on that order, so partitions are balanced regardless of skew. A window runs within each
    partition, and its results are adjusted using aggregates of the other partitions. Only those aggregates, one row per
    shuffle partition, are collected to the driver.
    """

    def __init__(self, df: DataFrame, *order: Column | str):
        self._rows = checkpoint_reliably(
            df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
        )
        self._window = Window.partitionBy("_range").orderBy(*order)

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added so far."""
        return self._rows.drop("_range")

    def add_running_totals(self, **counts: Column) -> dict[str, int]:
        """Add an inclusive running total for each of ``counts`` and return their grand totals."""
        partition_sums = self._by_range(
            *[F.sum(count).alias(name) for name, count in counts.items()]
        )
        running_window = self._window.rowsBetween(Window.unboundedPreceding, 0)
        offsets = {
            name: list(
                accumulate((row.get(name, 0) for row in partition_sums), initial=0)
            )
            for name in counts
        }
        self._rows = self._rows.withColumns(
            {
                name: _lookup_by_range(offsets[name])
                + F.sum(count).over(running_window)
                for name, count in counts.items()
            }
        )
        return {name: offsets[name][-1] for name in counts}

    def add_next_value(self, name: str, value: Column) -> None:
        """Add a backfilled column with the first non-null integer ``value`` at or after each row."""
        self._rows = self._rows.withColumn("_row", F.row_number().over(self._window))
        first_non_null = F.min_by(
            value, F.when(value.isNotNull(), F.col("_row"))
        ).alias(name)
        first_values = [row.get(name) for row in self._by_range(first_non_null)]
        next_values = list(
            accumulate(first_values[:0:-1], lambda acc, x: acc if x is None else x)
        )[::-1]
        reverse_window = (
            Window.partitionBy("_range")
            .orderBy(F.desc("_row"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        backfilled = F.coalesce(
            F.last(value, ignorenulls=True).over(reverse_window),
            _lookup_by_range([*next_values, None]),
        )
        self._rows = self._rows.withColumn(name, backfilled).drop("_row")

    def _by_range(self, *aggregates: Column) -> list[dict]:
        aggs_by_partition = {
            row["_range"]: row.asDict()
            for row in self._rows.groupBy("_range").agg(*aggregates).collect()
        }
        return [
            aggs_by_partition.get(partition_id, {})
            for partition_id in range(max(aggs_by_partition, default=0) + 1)
        ]


def _lookup_by_range(values: Sequence[int | None]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")[F.col("_range")]


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``count`` and exact ``median`` of the non-null values in each group.

    Equal values are counted before the shuffle and grouped into bins about 1% wide. The bin counts identify the one
    or two bins that contain the median, and only those are sorted.
    """
    value = F.col("_value")
    histogram = (
        df.groupBy(*keys, F.col(value_col).cast("double").alias("_value"))
        .agg(F.count("*").alias("_rows"))
        .filter(value.isNotNull())
        .withColumn("_band", F.floor(F.asinh(value) * 100))
    )
    group_window = Window.partitionBy(*keys)
    low_rank = F.floor((F.col("count") + 1) / 2)
    high_rank = F.floor(F.col("count") / 2) + 1
    median_bins = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_band_rows"))
        .withColumns(
            {
                "count": F.sum("_band_rows").over(group_window),
                "_before": F.sum("_band_rows").over(group_window.orderBy("_band"))
                - F.col("_band_rows"),
            }
        )
        .filter(
            (F.col("_before") < high_rank)
            & (F.col("_before") + F.col("_band_rows") >= low_rank)
        )
    )
    cumulative_count = F.col("_before") + F.sum("_rows").over(
        Window.partitionBy(*keys, "_band").orderBy(value)
    )
    low_value, high_value = (
        F.min(F.when(F.col("_position") >= rank, value))
        for rank in (low_rank, high_rank)
    )
    return (
        histogram.join(median_bins, [*keys, "_band"])
        .withColumn("_position", cumulative_count)
        .groupBy(*keys, "count")
        .agg(((low_value + high_value) / 2).alias("median"))
    )
