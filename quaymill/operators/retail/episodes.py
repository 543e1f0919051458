"""Group consecutive surge days into episodes, with the associated disaster event and subsequent stockouts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymill.functions.retail import HORIZON_DAYS, stockout_flag
from quaymill.operators.retail.alerts import deduplicate_events, find_stores_near_events
from quaymill.operators.retail.exposure import EXPOSURE_RADIUS_KM
from quaymill.operators.retail.features import (
    LABEL_COLUMN,
    with_surge_label,
    with_sales_history,
)
from quaymill.operators.retail.sales import build_daily_series
from quaymill.operators.retail.timeseries import SERIES_KEY


def find_surge_episodes(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per run of consecutive surge days, with its ``peak_demand``, ``counted_days`` and ``stockout_days``.

    Labels look one week ahead, so the counts cover the day after the first surge day through a week after the last.
    They are computed as differences of running totals, which needs no shuffle beyond those for the labels.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    stockout = stockout_flag(F.col("on_hand_units"))

    def running_totals(days_ahead: int) -> Column:
        frame = series_window.rowsBetween(Window.unboundedPreceding, days_ahead)
        counted_days = F.count(stockout).over(frame)
        stockout_days = F.count_if(stockout == 1).over(frame)
        return F.struct(
            counted_days.alias("counted_days"), stockout_days.alias("stockout_days")
        )

    def episode_total(name: str) -> Column:
        return (F.max(f"after.{name}") - F.min(f"before.{name}")).alias(name)

    return (
        with_surge_label(with_sales_history(build_daily_series(sales, inventory)))
        .withColumns(
            {"before": running_totals(0), "after": running_totals(HORIZON_DAYS)}
        )
        .filter(F.col(LABEL_COLUMN) == 1)
        .withColumn("episode", F.date_sub("date", F.row_number().over(series_window)))
        .groupBy(*SERIES_KEY, "episode")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("demand_next_7").alias("peak_demand"),
            episode_total("counted_days"),
            episode_total("stockout_days"),
        )
        .drop("episode")
    )


def with_nearest_event(
    episodes: DataFrame, stores: DataFrame, events: DataFrame
) -> DataFrame:
    """Add the ``event_id`` and ``distance_km`` of the nearest event in the exposure radius that overlaps the episode."""
    start = F.col("event_start_date")
    end = F.col("event_end_date")
    nearby_events = find_stores_near_events(
        stores, deduplicate_events(events).filter(start <= end), EXPOSURE_RADIUS_KM
    )
    join_conditions = [
        F.col("store_id") == F.col("near_store"),
        start <= F.date_add("last_date", HORIZON_DAYS),
        end > F.col("first_date"),
    ]
    return (
        episodes.join(
            nearby_events.withColumnRenamed("store_id", "near_store"),
            join_conditions,
            "left",
        )
        .groupBy(*episodes.columns)
        .agg(F.min(F.struct("distance_km", "event_id")).alias("nearest"))
        .select(*episodes.columns, "nearest.event_id", "nearest.distance_km")
    )
