"""Build the surge label and the 22 model features, with one row per store, SKU and day.

Features use only sales before the row's date, and the default label uses only sales after it.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaymill.functions.dates import day_of_week
from quaymill.functions.retail import (
    LabelMode,
    sales_trend,
    stock_cover_days,
    surge_flag,
)
from quaymill.operators.common.joins import repartition_for_fan_out
from quaymill.operators.retail import alerts, timeseries
from quaymill.operators.retail.exposure import filter_relief_skus
from quaymill.operators.retail.sales import build_daily_series, join_metadata
from quaymill.operators.retail.timeseries import SERIES_KEY, SERIES_DAY_KEY

# Model features, in the column order of the feature table.
NUMERIC_FEATURES = (
    "dow",
    "units_lag1",
    "units_lag7",
    "roll7_mean",
    "roll7_std",
    "trend",
    "promo_flag",
    "price",
    "on_hand_units",
    "incoming_units",
    "stockouts",
    "stock_cover_days",
    "store_size",
    "lead_time_days",
    "unit_size",
    "min_disaster_dist",
    "active_severity",
)
CATEGORICAL_FEATURES = ("store_type", "region", "urban_rural", "category", "brand")
MODEL_FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
LABEL_COLUMN = "surge_flag"


@dataclass(frozen=True)
class RetailFeeds:
    """The five raw input feeds, including duplicates and corrections."""

    sales: DataFrame
    inventory: DataFrame | None
    stores: DataFrame
    skus: DataFrame
    events: DataFrame

    def without_stock(self) -> "RetailFeeds":
        """Return a copy without inventory, which halves the first shuffle and omits the stock features."""
        return replace(self, inventory=None)


def with_sales_history(daily_df: DataFrame) -> DataFrame:
    """Add day of week, lags, rolling statistics, trend and both demand sums to gap-filled daily series."""
    window_cols = {
        **timeseries.lag_features("units_sold", prefix="units"),
        "roll7_mean": timeseries.rolling_mean("units_sold"),
        "roll7_std": timeseries.rolling_stddev("units_sold"),
        "demand_next_7": timeseries.forward_demand("units_sold"),
        "demand_as_coded": timeseries.demand_as_coded("units_sold"),
    }
    # Compute the median first: the other windows then block pushdown of a later filter, which would recompute it.
    history_df = timeseries.with_rolling_baseline(daily_df, "units_sold").withColumns(
        window_cols
    )
    trend = sales_trend(F.col("roll7_mean"), F.col("baseline"))
    return history_df.withColumns({"dow": day_of_week("date"), "trend": trend})


def with_surge_label(
    history_df: DataFrame, label_mode: LabelMode = "forward"
) -> DataFrame:
    """Add ``surge_flag`` to the result of ``with_sales_history``."""
    demand = F.col("demand_next_7" if label_mode == "forward" else "demand_as_coded")
    return history_df.withColumn(
        LABEL_COLUMN, surge_flag(demand, F.col("baseline"), label_mode=label_mode)
    )


def build_surge_labels(sales: DataFrame) -> DataFrame:
    """Return the baseline, next 7 days' demand and surge label for each series and day."""
    return with_surge_label(with_sales_history(build_daily_series(sales))).select(
        *SERIES_DAY_KEY, "baseline", "demand_next_7", LABEL_COLUMN
    )


def compare_labels(sales: DataFrame) -> DataFrame:
    """Return the ``as_coded`` label for each series and day, and whether it ``differs`` from the ``forward`` label."""
    forward_df = with_surge_label(
        with_sales_history(build_daily_series(sales))
    ).withColumnRenamed(LABEL_COLUMN, "forward_flag")
    return with_surge_label(forward_df, "as_coded").select(
        *SERIES_DAY_KEY,
        "baseline",
        "demand_as_coded",
        LABEL_COLUMN,
        (F.col(LABEL_COLUMN) != F.col("forward_flag")).alias("differs")
    )


def _build_series_attributes(feeds: RetailFeeds) -> DataFrame:
    """Return store attributes, alert history and SKU attributes for each series with a known store and SKU.

    The window functions leave the daily rows partitioned by series, so joining at this grain avoids reshuffling them,
    regardless of the number of stores. A duplicate join key would duplicate a series' rows, so it fails the query.
    """
    stores = alerts.with_alert_history(feeds.stores, feeds.events)
    error_message = F.format_string(
        "store %s or SKU %s is listed more than once", *SERIES_KEY
    )
    return (
        join_metadata(feeds.sales.select(*SERIES_KEY).distinct(), stores, feeds.skus)
        .withColumn("_matches", F.count("*").over(Window.partitionBy(*SERIES_KEY)))
        .filter(F.assert_true(F.col("_matches") == 1, error_message).isNull())
        .drop("_matches")
        .hint("merge")
    )


def build_daily_features(
    feeds: RetailFeeds, label_mode: LabelMode = "forward"
) -> DataFrame:
    """Build daily features, label and intermediate columns for known stores and SKUs, keeping incomplete rows."""
    # With or without inventory, deduplication, the window functions and the join share one shuffle on the series key.
    sales = (
        repartition_for_fan_out(feeds.sales, *SERIES_KEY)
        if feeds.inventory is None
        else feeds.sales
    )
    daily_df = with_surge_label(
        with_sales_history(build_daily_series(sales, feeds.inventory)), label_mode
    )
    daily_df = daily_df.join(
        _build_series_attributes(feeds), list(SERIES_KEY)
    ).withColumns(alerts.alert_feature_columns(F.col("date")))
    if feeds.inventory is None:
        return daily_df
    return daily_df.withColumn(
        "stock_cover_days",
        stock_cover_days(F.col("on_hand_units"), F.col("roll7_mean")),
    )


def drop_incomplete(daily_df: DataFrame, require_label: bool = True) -> DataFrame:
    """Drop rows with insufficient history and, if ``require_label`` is set, rows without a label."""
    return daily_df.dropna(
        subset=["baseline", "roll7_mean", *([LABEL_COLUMN] if require_label else [])]
    )


def select_feature_matrix(daily_df: DataFrame) -> DataFrame:
    """Select only the key, model features and label. Same-day sales and demand sums would leak the label."""
    return daily_df.select(
        *SERIES_DAY_KEY,
        *[name for name in MODEL_FEATURES if name in daily_df.columns],
        LABEL_COLUMN
    )


def build_surge_features(
    feeds: RetailFeeds, label_mode: LabelMode = "forward", require_label: bool = True
) -> DataFrame:
    """Build the surge model's feature table for training, or for inference if ``require_label`` is false."""
    return select_feature_matrix(
        drop_incomplete(build_daily_features(feeds, label_mode), require_label)
    )


def find_stock_at_risk(feeds: RetailFeeds) -> DataFrame:
    """Return the days with an active alert on which a relief SKU's stock cover is shorter than its lead time."""
    relief_skus = filter_relief_skus(feeds.skus)
    relief_feeds = replace(
        feeds,
        sales=feeds.sales.join(relief_skus, "sku_id", "left_semi"),
        inventory=feeds.inventory.join(relief_skus, "sku_id", "left_semi"),
    )
    return (
        build_daily_features(relief_feeds)
        .filter(
            (F.col("stock_cover_days") < F.col("lead_time_days"))
            & (F.col("active_severity") > 0)
        )
        .select(
            *SERIES_DAY_KEY,
            "active_severity",
            "on_hand_units",
            "incoming_units",
            "stock_cover_days",
            "lead_time_days"
        )
    )


def compute_surge_rates(features: DataFrame) -> DataFrame:
    """Compute the surge rate per region, category and alert severity."""
    segment_cols = {
        "region": F.coalesce("region", F.lit("unknown")),
        "category": F.coalesce("category", F.lit("unknown")),
        "active_severity": F.col("active_severity").cast("int"),
    }
    return (
        features.withColumns(segment_cols)
        .groupBy(*SERIES_KEY, *segment_cols)
        .agg(F.count("*").alias("days"), F.sum(LABEL_COLUMN).alias("surges"))
        .groupBy(*segment_cols)
        .agg(
            F.sum("days").alias("row_count"),
            F.count("*").alias("series_count"),
            F.sum("surges").alias("surges"),
        )
        .withColumn("surge_rate", F.col("surges") / F.col("row_count"))
    )
