"""Jobs that maintain the retail tables: validated feeds, current sales and surge features."""

import datetime as dt
import operator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymill.concurrency import run_concurrently
from quaymill.functions.dates import utc_literal
from quaymill.functions.retail import LabelMode
from quaymill.operators.retail import alerts, validation
from quaymill.operators.retail.features import RetailFeeds, build_surge_features
from quaymill.operators.retail.incremental import (
    StaleDays,
    series_spans,
    stale_stretches,
)
from quaymill.operators.retail.sales import get_latest_records
from quaymill.sources.readers import read_table, read_tables
from quaymill.sources.tables import Table, collect_distinct_dates, rebalance_by
from quaymill.sources.workspace import materialized, releasing_stages

FEEDS = ("daily_sales", "inventory", "stores", "skus", "disasters")


def read_feeds(
    spark: SparkSession, input_dir: str, format: str = "parquet"
) -> RetailFeeds:
    """Read the five retail feeds with their declared schemas."""
    return RetailFeeds(*read_tables(spark, input_dir, *FEEDS, format=format))


def _get_validated_table(spark: SparkSession, output_dir: str, feed: str) -> Table:
    return Table(spark, f"{output_dir}/checked/{feed}", partition_by="shelf")


def read_clean_rows(spark: SparkSession, output_dir: str, feed: str) -> DataFrame:
    """Read the rows of a feed that passed validation in ``ingest_feeds``."""
    return (
        _get_validated_table(spark, output_dir, feed)
        .read(["clean"])
        .drop("deliveries", "reason", "shelf")
    )


def read_quarantined_rows(spark: SparkSession, output_dir: str, feed: str) -> DataFrame:
    """Read the rows of a feed that ``ingest_feeds`` rejected, each with its ``reason``."""
    return (
        _get_validated_table(spark, output_dir, feed)
        .read(["quarantine"])
        .drop("deliveries", "shelf")
    )


def ingest_feeds(
    spark: SparkSession, input_dir: str, output_dir: str, format: str = "parquet"
) -> DataFrame:
    """Write each feed to ``checked/<feed>``, partitioned into clean and quarantine, and report the row counts."""
    feeds = read_feeds(spark, input_dir, format)
    validated_feeds = {
        "daily_sales": validation.validate_sales(feeds.sales, feeds.stores, feeds.skus),
        "inventory": validation.validate_inventory(
            feeds.inventory, feeds.stores, feeds.skus
        ),
        "stores": validation.validate_stores(feeds.stores),
        "skus": validation.validate_skus(feeds.skus),
        "disasters": validation.validate_events(feeds.events),
    }

    def write_and_count(feed: str) -> DataFrame:
        is_valid = F.col("reason").isNull()
        classified_df = validated_feeds[feed].withColumn(
            "shelf", F.when(is_valid, "clean").otherwise("quarantine")
        )
        written_df = (
            _get_validated_table(spark, output_dir, feed).replace(classified_df).read()
        )
        rows_read = F.coalesce(F.sum("deliveries"), F.lit(0))
        return written_df.agg(
            F.lit(feed).alias("feed"),
            rows_read.alias("rows_read"),
            (rows_read - F.count("*")).alias("superseded"),
            F.count_if(~is_valid).alias("rejected"),
            F.count_if(is_valid).alias("kept"),
        )

    counts = run_concurrently(
        spark, *[partial(write_and_count, feed) for feed in validated_feeds]
    )
    return (
        Table(spark, f"{output_dir}/report")
        .replace(reduce(DataFrame.unionByName, counts))
        .read()
    )


def merge_sales(batch_df: DataFrame, table_dir: str) -> DataFrame:
    """Upsert a batch into the current sales table, rewriting only the affected date partitions, and return the table.

    The most recently loaded record per store, SKU and day is kept, so the merge is idempotent and order-independent.
    """
    table = Table(batch_df.sparkSession, table_dir, partition_by="date")
    existing_df = table.read_or_empty(
        batch_df, collect_distinct_dates(batch_df, "date")
    )
    return table.replace_partitions(
        rebalance_by(get_latest_records(batch_df.unionByName(existing_df)), "date")
    ).read()


def upsert_sales(
    spark: SparkSession, input_dir: str, output_dir: str, format: str = "parquet"
) -> DataFrame:
    """Upsert the sales batch in ``input_dir`` into the ``current_sales`` table."""
    return merge_sales(
        read_table(spark, input_dir, "daily_sales", format),
        f"{output_dir}/current_sales",
    )


def write_feature_table(
    feeds: RetailFeeds,
    table_dir: str,
    label_mode: LabelMode = "forward",
    refreshable: bool = False,
) -> DataFrame:
    """Overwrite the feature table. If ``refreshable``, partition it by date, at the cost of one shuffle."""
    table = Table(
        feeds.sales.sparkSession,
        table_dir,
        partition_by="date" if refreshable else None,
    )
    features = build_surge_features(feeds, label_mode)
    return table.replace(
        rebalance_by(features, "date") if refreshable else features
    ).read()


@releasing_stages()
def refresh_features(
    feeds: RetailFeeds,
    table_dir: str,
    loaded_since: dt.datetime,
    label_mode: LabelMode = "forward",
) -> DataFrame:
    """Incrementally update a refreshable feature table with sales and inventory loaded at or after ``loaded_since``.

    ``feeds`` must hold both old and new rows. Only the date ranges affected by new rows are recomputed, and only their
    partitions are rewritten. Late-arriving alerts need ``merge_alerts``; store or SKU changes need a full rebuild.
    """
    table = Table(feeds.sales.sparkSession, table_dir, partition_by="date")
    is_new = F.col("loaded_at") >= utc_literal(loaded_since)
    old_spans = series_spans(feeds.sales.filter(~is_new))
    new_sales = feeds.sales.filter(is_new)
    stale_ranges = stale_stretches(old_spans, new_sales, feeds.inventory.filter(is_new))
    stale_days = StaleDays(stale_ranges, series_spans(new_sales, old_spans))
    if stale_days.dates:
        recomputed_df = stale_days.only(
            build_surge_features(stale_days.feeds_needed(feeds), label_mode)
        )
        merged_df = recomputed_df.unionByName(
            stale_days.without(table.read(stale_days.dates))
        )
        table.replace_partitions(rebalance_by(merged_df, "date"), stale_days.dates)
    return table.read()


@releasing_stages()
def merge_alerts(
    stores: DataFrame,
    events: DataFrame,
    table_dir: str,
    issued_since: dt.date = dt.date.min,
) -> DataFrame:
    """Recompute the two alert features of a refreshable feature table from all ``events``, both existing and new.

    Sales and inventory are not read, and only date partitions with a changed value are rewritten. If no new alert was
    issued before ``issued_since``, pass that date to prune earlier partitions from the scan.
    """
    table = Table(stores.sparkSession, table_dir, partition_by="date")
    alert_history = materialized(
        alerts.with_alert_history(
            stores.select("store_id", "store_lat", "store_lon"), events
        )
    )
    alert_columns = alerts.alert_feature_columns(F.col("date"))
    store_days = (
        table.read()
        .filter(F.col("date") >= str(issued_since))
        .select("store_id", "date", *alert_columns)
        .distinct()
    )
    is_current = reduce(
        operator.and_,
        [F.col(name).eqNullSafe(value) for name, value in alert_columns.items()],
    )
    if stale_dates := collect_distinct_dates(
        store_days.join(alert_history, "store_id").filter(~is_current), "date"
    ):
        stale_df = table.read(stale_dates)
        updated_df = (
            stale_df.join(alert_history, "store_id")
            .withColumns(alert_columns)
            .select(*stale_df.columns)
        )
        unmatched_df = stale_df.join(alert_history, "store_id", "left_anti")
        table.replace_partitions(
            rebalance_by(updated_df.unionByName(unmatched_df), "date")
        )
    return table.read()


def build_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    label_mode: LabelMode = "forward",
    refreshable: bool = False,
) -> DataFrame:
    """Build the labelled ``features`` table from the five raw feeds."""
    return write_feature_table(
        read_feeds(spark, input_dir), f"{output_dir}/features", label_mode, refreshable
    )


def refresh_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    loaded_since: dt.datetime,
    label_mode: LabelMode = "forward",
) -> DataFrame:
    """Update a refreshable ``features`` table with the rows loaded since it was last built or refreshed."""
    return refresh_features(
        read_feeds(spark, input_dir), f"{output_dir}/features", loaded_since, label_mode
    )


def refresh_alert_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    issued_since: dt.date = dt.date.min,
) -> DataFrame:
    """Update a refreshable ``features`` table with the alerts that arrived after it was built."""
    return merge_alerts(
        *read_tables(spark, input_dir, "stores", "disasters"),
        f"{output_dir}/features",
        issued_since,
    )
