"""Deduplicate sales and inventory, join store and SKU metadata, and build reports and what-if scenarios."""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymill.functions.dates import month_start
from quaymill.functions.ratios import is_true
from quaymill.functions.retail import revenue, scale_units, stockout_flag
from quaymill.operators.common.joins import get_shuffle_partitions
from quaymill.operators.common.latest import get_latest_rows, latest_value_aggs
from quaymill.operators.retail.timeseries import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    fill_missing_dates,
    trim_series,
)

SALES_VALUE_COLUMNS = ("units_sold", "revenue", "promo_flag", "price")
STOCK_VALUE_COLUMNS = ("on_hand_units", "incoming_units", "stockouts")


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the most recently loaded record for each store, SKU and day of a sales or inventory feed."""
    return get_latest_rows(feed, SERIES_DAY_KEY, "loaded_at")


def combine_sales_and_stock(
    sales: DataFrame,
    inventory: DataFrame,
    partition_cols: Sequence[str] = SERIES_DAY_KEY,
) -> DataFrame:
    """Full outer join the latest sales and inventory records on store, SKU and day.

    One aggregation over the union deduplicates and joins both feeds in a single shuffle. It runs only after that
    shuffle: keys are nearly unique within a file, so map-side aggregation would spill every row and remove none.
    The result is partitioned by the key columns in ``partition_cols``.
    """
    combined_df = sales.withColumnRenamed("loaded_at", "sale_loaded_at").unionByName(
        inventory.withColumnRenamed("loaded_at", "stock_loaded_at"),
        allowMissingColumns=True,
    )
    # Pin the partition count: the rows compress so well that AQE would coalesce partitions until the aggregation spills.
    combined_df = combined_df.repartition(
        get_shuffle_partitions(sales.sparkSession), *partition_cols
    )
    return combined_df.groupBy(*SERIES_DAY_KEY).agg(
        F.max("sale_loaded_at").isNotNull().alias("has_sale"),
        *latest_value_aggs(SALES_VALUE_COLUMNS, "sale_loaded_at"),
        F.max("stock_loaded_at").isNotNull().alias("has_inventory"),
        *latest_value_aggs(STOCK_VALUE_COLUMNS, "stock_loaded_at"),
    )


def join_inventory(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Left join the latest sales records to same-day inventory. Stock values are null where there is no match."""
    return combine_sales_and_stock(sales, inventory).filter("has_sale").drop("has_sale")


def join_metadata(
    df: DataFrame, stores: DataFrame, skus: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add store and SKU attributes to each row. An inner join drops rows with an unknown store or SKU."""
    joined_df = df.join(stores, "store_id", how).join(skus, "sku_id", how)
    return joined_df.select(
        *dict.fromkeys([*df.columns, *stores.columns, *skus.columns])
    )


def enrich_sales(sales: DataFrame, stores: DataFrame, skus: DataFrame) -> DataFrame:
    """Add store coordinates and SKU category to sales, dropping rows with an unknown store or SKU."""
    return join_metadata(
        sales,
        stores.select("store_id", "store_lat", "store_lon"),
        skus.select("sku_id", "category"),
    )


def build_daily_series(
    sales: DataFrame, inventory: DataFrame | None = None
) -> DataFrame:
    """Build a gap-filled daily series per store and SKU from first to last sale, with stock if ``inventory`` is given.

    Days without a sales row get zero units and revenue and are marked ``filled``. Null units in existing rows stay null.
    """
    if inventory is None:
        daily_df = (
            get_latest_records(sales)
            .drop("loaded_at")
            .withColumn("has_sale", F.lit(True))
        )
    else:
        daily_df = trim_series(
            combine_sales_and_stock(sales, inventory, SERIES_KEY), F.col("has_sale")
        )
    is_filled = ~is_true("has_sale")
    zero_filled_cols = {
        name: F.when(is_filled, 0).otherwise(F.col(name))
        for name in ("units_sold", "revenue")
    }
    return (
        fill_missing_dates(daily_df)
        .withColumns({**zero_filled_cols, "filled": is_filled})
        .drop("has_sale")
    )


def reconcile_revenue(sales: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compare units times price with reported revenue per SKU and month, over rows where all three are non-null."""
    computed_revenue = revenue(F.col("units_sold"), F.col("price"))
    difference = F.abs(computed_revenue - F.col("revenue"))
    is_comparable = difference.isNotNull()
    return (
        get_latest_records(sales)
        .groupBy("sku_id", month_start("date").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_comparable).alias("checked_rows"),
            F.sum(F.when(is_comparable, computed_revenue).otherwise(0.0)).alias(
                "computed_revenue"
            ),
            F.sum(F.when(is_comparable, F.col("revenue")).otherwise(0.0)).alias(
                "reported_revenue"
            ),
            F.count_if(difference > tolerance).alias("mismatches"),
        )
    )


def count_stockouts(inventory: DataFrame) -> DataFrame:
    """Count stockout days per store and SKU, and the days on which the reported flag disagrees with on-hand units."""
    stockout = stockout_flag(F.col("on_hand_units"))
    return (
        get_latest_records(inventory)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count(stockout).alias("counted_days"),
            F.count_if(stockout == 1).alias("stockout_days"),
            F.avg(stockout).alias("stockout_rate"),
            F.count_if(stockout != F.col("stockouts")).alias("flag_mismatches"),
        )
    )


def simulate_demand_scenario(
    sales: DataFrame,
    start: dt.date,
    amplitude: float = 0.2,
    period: int = 7,
    promo_factor: float = 1.4,
) -> DataFrame:
    """Apply sinusoidal seasonality of ``period`` days from ``start`` to the latest sales, then a promotion uplift."""
    phase = F.pmod(F.datediff("date", F.lit(start)), F.lit(period))
    scaled_units = scale_units(
        F.col("units_sold"), 1 + amplitude * F.sin(2 * math.pi * phase / period)
    )
    seasonal_units = F.when(scaled_units < 0, 0).otherwise(scaled_units)
    return get_latest_records(sales).select(
        *SERIES_DAY_KEY,
        "units_sold",
        seasonal_units.alias("seasonal_units"),
        F.when(F.col("promo_flag"), scale_units(seasonal_units, promo_factor))
        .otherwise(seasonal_units)
        .alias("scenario_units"),
    )
