"""Sales of relief goods at stores near an active disaster event."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymill.functions.dates import date_range
from quaymill.functions.retail import scale_units
from quaymill.operators.common.latest import get_latest_rows
from quaymill.operators.retail.alerts import (
    deduplicate_events,
    find_stores_near_events,
    with_trading_period,
)
from quaymill.operators.retail.sales import (
    get_latest_records,
    build_daily_series,
    enrich_sales,
)
from quaymill.operators.retail.timeseries import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    with_rolling_baseline,
)

# Relief product categories, and the radius within which a disaster affects their demand.
RELIEF_CATEGORIES = ("water", "battery", "medicine")
EXPOSURE_RADIUS_KM = 400.0


def filter_relief_skus(
    skus: DataFrame, categories: Sequence[str] = RELIEF_CATEGORIES
) -> DataFrame:
    """Return the SKUs whose category exactly matches one of ``categories``."""
    return skus.filter(F.col("category").isin(*categories))


def find_exposed_store_days(
    stores: DataFrame,
    events: DataFrame,
    sales: DataFrame,
    radius_km: float = EXPOSURE_RADIUS_KM,
) -> DataFrame:
    """Return one row per event, store less than ``radius_km`` away, and event date within the trading period."""
    valid_events = deduplicate_events(events).filter(
        F.col("event_start_date") <= F.col("event_end_date")
    )
    event_dates = date_range(
        F.greatest("event_start_date", "period.first"),
        F.least("event_end_date", "period.last"),
    )
    nearby_stores = with_trading_period(
        find_stores_near_events(stores, valid_events, radius_km), sales
    )
    return nearby_stores.withColumn("date", F.explode(event_dates)).drop("period")


def find_exposed_sales(
    sales: DataFrame,
    stores: DataFrame,
    skus: DataFrame,
    events: DataFrame,
    radius_km: float = EXPOSURE_RADIUS_KM,
    categories: Sequence[str] = RELIEF_CATEGORIES,
) -> DataFrame:
    """Return the latest sales records for relief goods, with one row per event each sale was exposed to."""
    exposed_sales = (
        sales.join(filter_relief_skus(skus, categories), "sku_id", "left_semi")
        .join(
            find_exposed_store_days(stores, events, sales, radius_km),
            ["store_id", "date"],
        )
        .select(*SERIES_DAY_KEY, "event_id", "distance_km", "units_sold", "loaded_at")
    )
    # Deduplicate after the joins so that only the exposed rows are shuffled.
    return get_latest_rows(
        exposed_sales, [*SERIES_DAY_KEY, "event_id"], "loaded_at"
    ).drop("loaded_at")


def simulate_event_uplift(
    sales: DataFrame,
    stores: DataFrame,
    skus: DataFrame,
    events: DataFrame,
    factor_col: str = "factor",
) -> DataFrame:
    """Simulate demand by multiplying the latest units of exposed sales by each event's ``factor_col``.

    Units are truncated to an integer after each event, so the factors are applied in ``event_id`` order.
    """
    uplifts = (
        find_exposed_store_days(stores, events, sales)
        .groupBy("store_id", "date")
        .agg(
            F.sort_array(F.collect_list(F.struct("event_id", factor_col)))[
                factor_col
            ].alias("factors")
        )
    )
    factors = F.coalesce(
        F.when(F.col("category").isin(*RELIEF_CATEGORIES), F.col("factors")), F.array()
    )
    return (
        enrich_sales(get_latest_records(sales), stores, skus)
        .join(uplifts, ["store_id", "date"], "left")
        .select(
            *SERIES_DAY_KEY,
            "units_sold",
            F.size(factors).alias("event_count"),
            F.aggregate(factors, "units_sold", scale_units).alias("scenario_units"),
        )
    )


def compute_demand_lift(
    sales: DataFrame, stores: DataFrame, skus: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute demand lift per event and relief category, relative to each series' baseline on the event start date."""
    relief_skus = filter_relief_skus(skus).select("sku_id", "category")
    daily_df = with_rolling_baseline(
        build_daily_series(sales.join(relief_skus, "sku_id", "left_semi")), "units_sold"
    )
    observed_units = F.when(~F.col("filled"), F.col("units_sold"))
    series_totals = (
        daily_df.join(
            find_exposed_store_days(stores, events, sales), ["store_id", "date"]
        )
        .groupBy(*SERIES_KEY, "event_id")
        .agg(
            F.max(
                F.when(F.col("date") == F.col("event_start_date"), F.col("baseline"))
            ).alias("normal"),
            F.count(observed_units).alias("row_count"),
            F.sum(observed_units).alias("units"),
        )
        .dropna(subset=["normal", "units"])
    )
    return (
        series_totals.join(relief_skus, "sku_id")
        .groupBy("event_id", "category")
        .agg(
            F.count_distinct("store_id").alias("store_count"),
            F.sum("row_count").alias("row_count"),
            F.sum("units").alias("units"),
            F.sum(F.col("normal") * F.col("row_count")).alias("normal_units"),
        )
        .withColumn("lift", F.try_divide("units", "normal_units"))
    )
