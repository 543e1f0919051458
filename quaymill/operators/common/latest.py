"""Deduplicate redelivered and corrected records, keeping the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_value_aggs(columns: Sequence[str], order_col: str) -> list[Column]:
    """Build aggregates that take each column's value, even if null, from the row with the greatest ``order_col``."""
    return [F.max_by(name, order_col).alias(name) for name in columns]


def get_latest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the greatest ``order_col`` for each key. Tied rows must be exact duplicates.

    This uses an aggregation, so heavily duplicated keys are reduced map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys and name != order_col]
    return (
        df.groupBy(*keys)
        .agg(
            F.max(order_col).alias(order_col), *latest_value_aggs(value_cols, order_col)
        )
        .select(*df.columns)
    )
