"""Deduplicate and validate the retail feeds, classifying rows as superseded, rejected or valid.

Each validator returns the deduplicated rows with ``deliveries``, the number of raw rows each one represents, and
``reason``, the first validation rule it failed, which is null for a valid row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.operators.common.joins import skew_safe_join
from quaymill.operators.common.latest import latest_value_aggs
from quaymill.operators.retail.timeseries import SERIES_DAY_KEY


def validate_stores(stores: DataFrame) -> DataFrame:
    """Check that each store has a valid latitude and longitude."""
    return _with_rejection_reason(
        _deduplicate_with_counts(stores),
        _coordinate_error_conditions("store_lat", "store_lon"),
    )


def validate_skus(skus: DataFrame) -> DataFrame:
    """Check that each SKU has a category."""
    return _with_rejection_reason(
        _deduplicate_with_counts(skus), {"missing category": F.col("category").isNull()}
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Check that each event has valid coordinates, a valid date range, an alert time and a severity from 1 to 5."""
    start = F.col("event_start_date")
    end = F.col("event_end_date")
    severity = F.col("severity")
    error_conditions = {
        **_coordinate_error_conditions("event_lat", "event_lon"),
        "missing date": start.isNull() | end.isNull() | F.col("alert_time").isNull(),
        "end before start": end < start,
        "invalid severity": severity.isNull() | ~severity.between(1, 5),
    }
    return _with_rejection_reason(_deduplicate_with_counts(events), error_conditions)


def validate_sales(sales: DataFrame, stores: DataFrame, skus: DataFrame) -> DataFrame:
    """A sale needs its units, no negative price, and a listed store and SKU."""
    error_conditions = {
        "missing units": F.col("units_sold").isNull(),
        "negative price": F.col("price") < 0,
    }
    return _validate_daily_feed(sales, stores, skus, error_conditions)


def validate_inventory(
    inventory: DataFrame, stores: DataFrame, skus: DataFrame
) -> DataFrame:
    """Check that each inventory record has non-null, non-negative on-hand units and a known store and SKU."""
    on_hand = F.col("on_hand_units")
    return _validate_daily_feed(
        inventory,
        stores,
        skus,
        {"missing stock": on_hand.isNull(), "negative stock": on_hand < 0},
    )


def _validate_daily_feed(
    feed: DataFrame,
    stores: DataFrame,
    skus: DataFrame,
    error_conditions: Mapping[str, Column],
) -> DataFrame:
    value_cols = [name for name in feed.columns if name not in SERIES_DAY_KEY]
    latest_df = feed.groupBy(*SERIES_DAY_KEY).agg(
        *latest_value_aggs(value_cols, "loaded_at"), F.count("*").alias("deliveries")
    )
    foreign_key_errors = {}
    for reason, dimension_df, key in (
        ("unknown store", stores, "store_id"),
        ("unknown SKU", skus, "sku_id"),
    ):
        known_keys = (
            dimension_df.select(key).distinct().withColumn(f"{key}_listed", F.lit(True))
        )
        latest_df = skew_safe_join(latest_df, known_keys, [key], "left")
        foreign_key_errors[reason] = F.isnull(f"{key}_listed")
    return _with_rejection_reason(
        latest_df, {**error_conditions, **foreign_key_errors}
    ).select(*feed.columns, "deliveries", "reason")


def _coordinate_error_conditions(lat_col: str, lon_col: str) -> dict[str, Column]:
    return {
        "missing coordinate": F.col(lat_col).isNull() | F.col(lon_col).isNull(),
        "coordinate out of range": (F.abs(lat_col) > 90) | (F.abs(lon_col) > 180),
    }


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("deliveries"))


def _with_rejection_reason(
    df: DataFrame, error_conditions: Mapping[str, Column]
) -> DataFrame:
    return df.withColumn(
        "reason",
        F.coalesce(
            *[
                F.when(condition, reason)
                for reason, condition in error_conditions.items()
            ]
        ),
    )
