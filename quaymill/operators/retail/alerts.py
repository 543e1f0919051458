"""What each store knew about disasters on each day.

Distance does not depend on the day or the product, so it is worked out once per store, and grids keep a store from
meeting alerts that cannot matter to it.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaymill.functions import geo
from quaymill.functions.dates import date_range
from quaymill.operators.common.joins import (
    repartition_for_fan_out,
    fan_out_join,
    get_shuffle_partitions,
)

# An alert is active for stores under 500 km away, on the day it is issued and for 7 days after.
# Before the first alert, the distance to the nearest one reads 9999.
ALERT_RADIUS_KM = 500.0
ALERT_ACTIVE_DAYS = 7
NO_ALERT_DISTANCE_KM = 9999.0

NEAREST_ALERT_CELL_KM = 250.0


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Each event once, however often it was delivered."""
    return events.dropDuplicates(["event_id"])


def store_event_distance_km() -> Column:
    """Distance from a row's store to its event."""
    return geo.haversine_km("store_lat", "store_lon", "event_lat", "event_lon")


def with_trading_period(df: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``period``, holding the ``first`` and the ``last`` date of all sales."""
    period = sales.agg(
        F.struct(F.min("date").alias("first"), F.max("date").alias("last"))
    )
    return df.withColumn("period", period.scalar())


def find_stores_near_events(
    stores: DataFrame, events: DataFrame, radius_km: float
) -> DataFrame:
    """The rows of ``events``, which may be a stream, once per store under ``radius_km`` away, with ``distance_km``."""
    event_cell = geo.grid_cell(geo.to_cartesian_km("event_lat", "event_lon"), radius_km)
    reach = (
        events.dropna(subset=["event_lat", "event_lon"])
        .withColumn("cell", event_cell)
        .withColumn("cell", F.explode(geo.neighbouring_cells(F.col("cell"))))
    )
    return (
        reach.join(_assign_store_cells(stores, radius_km), "cell")
        .select(
            *events.columns, "store_id", store_event_distance_km().alias("distance_km")
        )
        .filter(F.col("distance_km") < radius_km)
    )


def _assign_store_cells(stores: DataFrame, side_km: float) -> DataFrame:
    located = stores.select("store_id", "store_lat", "store_lon").dropna()
    return located.withColumn(
        "cell", geo.grid_cell(geo.to_cartesian_km("store_lat", "store_lon"), side_km)
    )


def _find_nearest_alert_candidates(stores: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each store's distance to those alerts that can have been its nearest on the day they were issued.

    Alerts are measured against the centres of the grid cells that hold a store; the globe has about 12,000 such
    cells. An alert that is more than the cell's diagonal behind one issued no later loses for every store inside.
    """
    located = _assign_store_cells(stores, NEAREST_ALERT_CELL_KM)
    centre = geo.cell_centre(F.col("cell"), NEAREST_ALERT_CELL_KM)
    contenders = (
        alerts.select("alert_time", "event_lat", "event_lon")
        .dropna()
        .withColumn("cells", located.agg(F.collect_set("cell")).scalar())
        .select(
            "alert_time", "event_lat", "event_lon", F.explode("cells").alias("cell")
        )
        .withColumn(
            "to_centre",
            geo.chord_distance_km(
                centre, geo.to_cartesian_km("event_lat", "event_lon")
            ),
        )
    )
    same_day = Window.partitionBy("cell", "alert_time")
    so_far = Window.partitionBy("cell").orderBy("alert_time")
    for rivals in (same_day, so_far):
        behind = F.col("to_centre") - F.min("to_centre").over(rivals)
        contenders = contenders.withColumn("behind", behind).filter(
            F.col("behind") <= NEAREST_ALERT_CELL_KM * math.sqrt(3)
        )
    return located.join(contenders, "cell").select(
        "store_id", "alert_time", store_event_distance_km().alias("distance_km")
    )


def with_alert_history(
    stores: DataFrame, events: DataFrame, radius_km: float = ALERT_RADIUS_KM
) -> DataFrame:
    """Add to each store what ``min_disaster_dist`` and ``active_severity`` read for any of its days.

    ``closer_alerts`` lists the days on which an alert came closer than any before, and ``nearby_alerts`` the worst
    severity issued within ``radius_km`` per day. Both have at most one entry per day. ``first_alert`` is the day of
    the first alert anywhere.
    """
    alerts = (
        events.select("alert_time", "event_lat", "event_lon", "severity")
        .dropna(subset=["alert_time"])
        .distinct()
    )
    nearby = find_stores_near_events(stores, alerts, radius_km).select(
        "store_id", "alert_time", "distance_km", "severity"
    )
    earlier = (
        Window.partitionBy("store_id")
        .orderBy("alert_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_closer = F.col("distance_km") < F.coalesce(
        F.min("distance_km").over(earlier), F.lit(math.inf)
    )
    is_nearby = F.col("severity").isNotNull()
    history = (
        nearby.unionByName(
            _find_nearest_alert_candidates(stores, alerts), allowMissingColumns=True
        )
        .groupBy("store_id", "alert_time")
        .agg(
            F.min("distance_km").alias("distance_km"),
            F.max("severity").alias("severity"),
        )
        .withColumn("is_closer", is_closer)
        .groupBy("store_id")
        .agg(
            _collect_timeline(F.col("is_closer"), "distance_km").alias("closer_alerts"),
            _collect_timeline(is_nearby, "severity").alias("nearby_alerts"),
        )
    )
    return stores.withColumn(
        "first_alert", events.agg(F.min("alert_time")).scalar()
    ).join(history, "store_id", "left")


def _collect_timeline(is_listed: Column, value: str) -> Column:
    """Aggregate: the listed ``values`` in the order of their alerts, whose ``times`` count half days."""
    listed = F.sort_array(
        F.collect_list(F.when(is_listed, F.struct("alert_time", value)))
    )
    times = F.transform(
        listed, lambda alert: F.coalesce(2 * F.unix_date(alert["alert_time"]), F.lit(0))
    )
    return F.struct(times.alias("times"), listed[value].alias("values"))


def _count_alerts_issued_by(timeline: str, date: Column) -> Column:
    """How many alerts of a timeline come before noon of ``date``. A lambda here would be interpreted for every day."""
    noon = 2 * F.unix_date(date) + 1
    merged = F.sort_array(
        F.concat(F.col(timeline)["times"], F.array(F.coalesce(noon, F.lit(0))))
    )
    return F.array_position(merged, noon).cast("int") - 1


def min_disaster_dist(date: Column, default: float = NO_ALERT_DISTANCE_KM) -> Column:
    """Distance to the nearest alert issued by ``date``: ``default`` if none is, null if no distance is known."""
    nearest = F.array_min(
        F.slice(
            "closer_alerts.values", 1, _count_alerts_issued_by("closer_alerts", date)
        )
    )
    return F.when(date >= F.col("first_alert"), nearest).otherwise(default)


def active_severity(date: Column, lookback: int = ALERT_ACTIVE_DAYS) -> Column:
    """The worst severity among nearby alerts issued 0 to ``lookback`` days before ``date``; 0 if there is none."""
    expired, issued = (
        _count_alerts_issued_by("nearby_alerts", day)
        for day in (F.date_sub(date, lookback + 1), date)
    )
    severities = F.slice("nearby_alerts.values", expired + 1, issued - expired)
    return F.coalesce(F.array_max(severities).cast("double"), F.lit(0.0))


def alert_feature_columns(date: Column) -> dict[str, Column]:
    """Both alert features of a store's day, by their names in the feature table."""
    return {
        "min_disaster_dist": min_disaster_dist(date),
        "active_severity": active_severity(date),
    }


def build_daily_alert_features(
    stores: DataFrame, events: DataFrame, sales: DataFrame
) -> DataFrame:
    """Both alert features for every store on every day from the first sale to the last."""
    calendar = date_range(F.col("period.first"), F.col("period.last"))
    return (
        with_trading_period(
            repartition_for_fan_out(with_alert_history(stores, events), "store_id"),
            sales,
        )
        .withColumn("date", F.explode(calendar))
        .select(
            "store_id",
            "date",
            *[
                value.alias(name)
                for name, value in alert_feature_columns(F.col("date")).items()
            ]
        )
    )


def join_issued_alerts(
    sales: DataFrame, stores: DataFrame, events: DataFrame
) -> DataFrame:
    """Each trading day of a listed store with every alert issued by then, or with nulls if there is none yet.

    Alerts are listed under each trading day on which they are known, so every joined pair is a row of the result.
    There are too few days to keep a large cluster busy, so stores are also salted.
    """
    salts = math.ceil(get_shuffle_partitions(sales.sparkSession) / 50)
    store_days = (
        sales.select("store_id", "date")
        .distinct()
        .join(stores, "store_id")
        .withColumn("salt", F.pmod(F.hash("store_id"), F.lit(salts)))
    )
    alert_days = (
        deduplicate_events(events)
        .withColumn("trading_days", sales.agg(F.collect_set("date")).scalar())
        .withColumn(
            "date",
            F.explode(F.filter("trading_days", lambda day: day >= F.col("alert_time"))),
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    return fan_out_join(store_days, alert_days, ["date", "salt"], "left").select(
        "store_id",
        "date",
        "event_id",
        store_event_distance_km().alias("distance_km"),
        F.datediff("date", "alert_time").alias("age_days"),
        "severity",
    )


def build_store_notifications(stores: DataFrame, events: DataFrame) -> DataFrame:
    """One notification per issued event and store within the alert radius. ``events`` may be a stream."""
    issued = deduplicate_events(events.dropna(subset=["alert_time"]))
    return find_stores_near_events(stores, issued, ALERT_RADIUS_KM).select(
        "event_id",
        "store_id",
        "distance_km",
        "event_type",
        "severity",
        F.col("alert_time").alias("active_from"),
        F.date_add("alert_time", ALERT_ACTIVE_DAYS).alias("active_until"),
    )
