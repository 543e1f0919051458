"""Gap filling, lags and rolling window aggregates for daily time series.

A series has one row per day, so its size is bounded by its date range. All windows here share the same partitioning
and ordering, so together they need only one shuffle. Frames are row-based, so they correspond to days only after
``fill_missing_dates``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quaymill.functions.retail import HORIZON_DAYS

SERIES_KEY = ("store_id", "sku_id")
SERIES_DAY_KEY = (*SERIES_KEY, "date")

# Baseline demand is the median of the previous 28 days and needs at least 14 values. Recent demand covers 7 days.
BASELINE_DAYS = 28
BASELINE_MIN_DAYS = 14
RECENT_DAYS = 7


def series_window(keys: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def fill_missing_dates(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add a row for each missing date within a series, with nulls in all columns except the keys and the date."""
    days_to_next = F.coalesce(
        F.datediff(F.lead("date").over(series_window(keys)), "date"), F.lit(1)
    )
    exploded_df = df.withColumn("_gap", days_to_next).withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.col("_gap") - 1))
    )
    value_cols = {
        name: F.when(F.col("_offset") == 0, F.col(name))
        for name in df.columns
        if name not in keys
    }
    return exploded_df.withColumns(
        {**value_cols, "date": F.date_add("date", "_offset")}
    ).select(*df.columns)


def trim_series(
    df: DataFrame, is_observed: Column, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Trim each series to the range from the first to the last date on which ``is_observed`` is true."""
    full_window = series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    observed_date = F.when(is_observed, F.col("date"))
    in_range = F.col("date").between(
        F.min(observed_date).over(full_window), F.max(observed_date).over(full_window)
    )
    return df.withColumn("_inside", in_range).filter("_inside").drop("_inside")


def with_day_number(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add ``day_number``, the zero-based row number within each series."""
    return df.withColumn("day_number", F.row_number().over(series_window(keys)) - 1)


def lag_features(
    value_col: str,
    prefix: str,
    lags: Sequence[int] = (1, 7),
    keys: Sequence[str] = SERIES_KEY,
) -> dict[str, Column]:
    """Return ``value_col`` lagged by each of ``lags`` days, as columns named ``<prefix>_lag<days>``."""
    return {
        f"{prefix}_lag{days}": F.lag(value_col, days).over(series_window(keys))
        for days in lags
    }


def with_rolling_baseline(
    df: DataFrame,
    value_col: str,
    window_size: int = BASELINE_DAYS,
    min_periods: int = BASELINE_MIN_DAYS,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Add ``baseline``, the exact median of the previous ``window_size`` days, or null below ``min_periods`` values."""
    # Sorting this small array takes less than half the time of a percentile aggregate over the frame.
    sorted_values = F.sort_array(
        F.collect_list(value_col).over(
            series_window(keys).rowsBetween(-window_size, -1)
        )
    )
    count = F.size("_past")
    low, high = (
        F.get("_past", F.shiftright(position, 1)).cast("double")
        for position in (count - 1, count)
    )
    median = F.when(count >= min_periods, (low + high) / 2)
    return (
        df.withColumn("_past", sorted_values)
        .withColumn("baseline", median)
        .drop("_past")
    )


def rolling_mean(
    value_col: str, window_size: int = RECENT_DAYS, keys: Sequence[str] = SERIES_KEY
) -> Column:
    """Return the mean of the previous ``window_size`` days, or null if any value is missing."""
    return _agg_over_complete_window(
        F.avg(value_col), value_col, -window_size, -1, keys
    )


def rolling_stddev(
    value_col: str, window_size: int = RECENT_DAYS, keys: Sequence[str] = SERIES_KEY
) -> Column:
    """Return the sample standard deviation of the previous ``window_size`` days, or null if any value is missing."""
    return _agg_over_complete_window(
        F.stddev_samp(value_col), value_col, -window_size, -1, keys
    )


def forward_demand(
    value_col: str, horizon: int = HORIZON_DAYS, keys: Sequence[str] = SERIES_KEY
) -> Column:
    """Return the sum of the next ``horizon`` days, or null if any value is missing."""
    return _agg_over_complete_window(F.sum(value_col), value_col, 1, horizon, keys)


def demand_as_coded(
    value_col: str, horizon: int = HORIZON_DAYS, keys: Sequence[str] = SERIES_KEY
) -> Column:
    """Return the sum of the ``horizon`` days ending on the next day.

    The result is null if any value is missing or the frame includes the first day of the series. Most of these days
    also feed the model's features, so a label built on this sum suffers from target leakage and inflates metrics.
    It exists for comparison with results that were produced that way.
    """
    total = _agg_over_complete_window(F.sum(value_col), value_col, 2 - horizon, 1, keys)
    return F.when(F.row_number().over(series_window(keys)) >= horizon, total)


def _agg_over_complete_window(
    agg_expr: Column, value_col: str, start: int, end: int, keys: Sequence[str]
) -> Column:
    frame = series_window(keys).rowsBetween(start, end)
    return F.when(
        F.count(value_col).over(frame) == end - start + 1, agg_expr.over(frame)
    )
