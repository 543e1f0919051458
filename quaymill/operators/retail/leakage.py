"""Detect data leakage in the feature table caused by late-arriving or corrected sales.

Features are built from the latest load of each day, but some of those loads were not available on the forecast date.
Training on them overstates how well the model will perform in production.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaymill.functions.dates import ntz_to_date
from quaymill.functions.retail import sales_trend
from quaymill.functions.text import let
from quaymill.operators.retail.timeseries import (
    BASELINE_DAYS,
    BASELINE_MIN_DAYS,
    RECENT_DAYS,
    SERIES_DAY_KEY,
    series_window,
    fill_missing_dates,
)


def _latest_load_units(loads: Column) -> Column:
    """Return ``units_sold`` from the last element of ``loads``, or 0 if the day has no loads."""
    return F.when(F.size(loads) > 0, F.element_at(loads, -1)["units_sold"]).otherwise(0)


def _baseline_median(units_col: str) -> Column:
    def median(sorted_units: Column) -> Column:
        low, high = (
            F.get(sorted_units, F.shiftright(F.size(sorted_units) - offset, 1)).cast(
                "double"
            )
            for offset in (1, 0)
        )
        return F.when(F.size(sorted_units) >= BASELINE_MIN_DAYS, (low + high) / 2)

    return let(F.sort_array(F.array_compact(units_col)), median)


def _recent_mean(units_col: str) -> Column:
    recent_units = [
        F.try_element_at(units_col, F.lit(-lag)).cast("double")
        for lag in range(1, RECENT_DAYS + 1)
    ]
    return sum(recent_units) / RECENT_DAYS


def audit_leakage(sales: DataFrame) -> DataFrame:
    """Return each store, SKU and day whose point-in-time units for the previous 28 days differ from the final units.

    ``revised_days`` counts the days that differ. ``known_baseline``, ``known_mean`` and ``known_trend`` use only loads
    available as of that date, while ``final_trend`` uses all loads. Only days a late load can affect are evaluated.
    """
    loads = F.sort_array(F.collect_set(F.struct("loaded_at", "units_sold"))).alias(
        "loads"
    )
    daily_df = fill_missing_dates(
        sales.groupBy(*SERIES_DAY_KEY).agg(
            loads, ntz_to_date(F.max("loaded_at")).alias("settled_on")
        )
    )
    lookback = series_window().rowsBetween(-BASELINE_DAYS, -1)
    history_cols = {
        "past": F.collect_list(F.struct("loads")).over(lookback),
        "settled_on": F.max("settled_on").over(lookback),
    }

    def units_as_of_date(day: Column) -> Column:
        return _latest_load_units(
            F.filter(
                day["loads"],
                lambda load: ntz_to_date(load["loaded_at"]) <= F.col("date"),
            )
        )

    known_units = F.transform("past", units_as_of_date)
    final_units = F.transform("past", lambda day: _latest_load_units(day["loads"]))
    revision_flags = F.zip_with(
        "known", "final", lambda known, final: F.when(~known.eqNullSafe(final), True)
    )
    return (
        daily_df.withColumns(history_cols)
        .filter(F.col("settled_on") > F.col("date"))
        .select(*SERIES_DAY_KEY, known_units.alias("known"), final_units.alias("final"))
        .select(
            *SERIES_DAY_KEY,
            F.size(F.array_compact(revision_flags)).alias("revised_days"),
            _baseline_median("known").alias("known_baseline"),
            _recent_mean("known").alias("known_mean"),
            sales_trend(_recent_mean("known"), _baseline_median("known")).alias(
                "known_trend"
            ),
            sales_trend(_recent_mean("final"), _baseline_median("final")).alias(
                "final_trend"
            ),
        )
        .filter(F.col("revised_days") > 0)
    )
