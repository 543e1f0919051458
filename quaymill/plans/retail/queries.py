"""Queries on the retail feeds. Sales and inventory are deduplicated to the latest load per store, SKU and day."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.functions.retail import severity_factor
from quaymill.operators.retail import (
    alerts,
    episodes,
    exposure,
    features,
    leakage,
    sales,
)
from quaymill.operators.retail.timeseries import SERIES_DAY_KEY, with_day_number
from quaymill.plans.retail import jobs
from quaymill.sources.readers import read_table, read_tables
from quaymill.sources.workspace import create_scratch_folder

CYCLE_START = dt.date(2025, 1, 1)
EXPOSURE_TABLES = ("daily_sales", "stores", "skus", "disasters")


def retail_feeds_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the five feeds and count the rows of each that were read, superseded, rejected and kept."""
    return jobs.ingest_feeds(spark, data_dir, create_scratch_folder(spark, "ingest"))


def surge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 22 features and the surge label for each store, SKU and day with enough lookback and lookahead data."""
    return jobs.build_feature_table(
        spark, data_dir, create_scratch_folder(spark, "features")
    )


def sales_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered daily series per store and SKU, filling missing days with zero sales."""
    daily_series = with_day_number(
        sales.build_daily_series(read_table(spark, data_dir, "daily_sales"))
    )
    return daily_series.select(
        *SERIES_DAY_KEY, "day_number", *sales.SALES_VALUE_COLUMNS, "filled"
    )


def sales_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day of week, lags, rolling median, mean, standard deviation and trend, using only earlier days."""
    history = features.with_sales_history(
        sales.build_daily_series(read_table(spark, data_dir, "daily_sales"))
    )
    columns = (
        "dow",
        "units_lag1",
        "units_lag7",
        "baseline",
        "roll7_mean",
        "roll7_std",
        "trend",
    )
    return history.select(*SERIES_DAY_KEY, *columns)


def surge_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose sales features depend on late-arriving rows, with their point-in-time values."""
    return leakage.audit_leakage(read_table(spark, data_dir, "daily_sales"))


def surge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day by whether sales over the next seven days exceed the baseline by more than 50%."""
    return features.build_surge_labels(read_table(spark, data_dir, "daily_sales"))


def surge_labels_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label over the seven-day window ending the next day and compare it with the forward-looking label."""
    return features.compare_labels(read_table(spark, data_dir, "daily_sales"))


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive surge days, with its nearest disaster and stockout days."""
    daily_sales, inventory, stores, events = read_tables(
        spark, data_dir, "daily_sales", "inventory", "stores", "disasters"
    )
    return episodes.with_nearest_event(
        episodes.find_surge_episodes(daily_sales, inventory), stores, events
    )


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the sales of known stores and SKUs with same-day inventory and the store and SKU attributes."""
    daily_sales, inventory, stores, skus = read_tables(
        spark, data_dir, "daily_sales", "inventory", "stores", "skus"
    )
    return sales.join_metadata(
        sales.join_inventory(daily_sales, inventory), stores, skus
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile units times price against reported point-of-sale revenue, per SKU and month."""
    return sales.reconcile_revenue(read_table(spark, data_dir, "daily_sales"))


def stockout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count near-stockout days per store and SKU, and the days on which the store's reported flag disagrees."""
    return sales.count_stockouts(read_table(spark, data_dir, "inventory"))


def demand_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate sales with 20% weekly seasonality and a 40% uplift on promotion days."""
    return sales.simulate_demand_scenario(
        read_table(spark, data_dir, "daily_sales"), CYCLE_START
    )


def store_alert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance to the nearest alert to date and the maximum recent severity nearby, per store and day."""
    return alerts.build_daily_alert_features(
        *read_tables(spark, data_dir, "stores", "disasters", "daily_sales")
    )


def issued_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each store's trading days to all alerts issued as of that day, with their distance and age."""
    return alerts.join_issued_alerts(
        *read_tables(spark, data_dir, "daily_sales", "stores", "disasters")
    )


def event_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales of relief goods made less than 400 km from an active disaster."""
    return exposure.find_exposed_sales(*read_tables(spark, data_dir, *EXPOSURE_TABLES))


def event_uplift_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate multiplying exposed sales by 2 to 3.5 for each nearby disaster, depending on its severity."""
    daily_sales, stores, skus, events = read_tables(spark, data_dir, *EXPOSURE_TABLES)
    return exposure.simulate_event_uplift(
        daily_sales,
        stores,
        skus,
        events.withColumn("factor", severity_factor(F.col("severity"))),
    )


def event_demand_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales lift over baseline for each relief category near each disaster."""
    return exposure.compute_demand_lift(*read_tables(spark, data_dir, *EXPOSURE_TABLES))


def alert_stock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find relief goods that would stock out within the replenishment lead time while an alert is active nearby."""
    return features.find_stock_at_risk(jobs.read_feeds(spark, data_dir))


def surge_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surge rate by region, product category and alert severity."""
    return features.compute_surge_rates(
        features.build_surge_features(jobs.read_feeds(spark, data_dir).without_stock())
    )
