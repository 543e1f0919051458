"""Column expressions for sales and inventory metrics."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

LabelMode = Literal["forward", "as_coded"]
LABEL_MODES = ("forward", "as_coded")

# Business rules: a surge is a week with sales above 1.5 times the baseline, and a stockout is fewer than 5 units on
# hand. EPSILON prevents division by zero when there are no sales.
SURGE_RATIO = 1.5
HORIZON_DAYS = 7
STOCKOUT_THRESHOLD = 5
EPSILON = 1e-6


def revenue(units: Column, price: Column) -> Column:
    """Return units times price, without rounding."""
    return units * price


def stockout_flag(on_hand: Column, threshold: int = STOCKOUT_THRESHOLD) -> Column:
    """Return 1 if on-hand inventory is below ``threshold``, otherwise 0."""
    return (on_hand < threshold).cast("int")


def surge_flag(
    demand: Column,
    baseline: Column,
    ratio: float = SURGE_RATIO,
    horizon: int = HORIZON_DAYS,
    label_mode: LabelMode = "forward",
) -> Column:
    """Return 1 if demand over ``horizon`` days exceeds ``ratio`` times the baseline for that period, otherwise 0.

    If demand or baseline is null, the label is null in ``forward`` mode and 0 in ``as_coded`` mode.
    """
    if label_mode not in LABEL_MODES:
        raise ValueError(f"label_mode must be one of {LABEL_MODES}, not {label_mode!r}")
    flag = (demand > ratio * horizon * baseline).cast("int")
    return flag if label_mode == "forward" else F.coalesce(flag, F.lit(0))


def sales_trend(avg_daily_sales: Column, baseline: Column) -> Column:
    """Return the ratio of recent average daily sales to the baseline."""
    return avg_daily_sales / (baseline + EPSILON)


def stock_cover_days(on_hand: Column, avg_daily_sales: Column) -> Column:
    """Return the days of stock cover at the recent sales rate."""
    return on_hand / (avg_daily_sales + EPSILON)


def scale_units(units: Column, factor: Column | float) -> Column:
    """Multiply units by ``factor`` and truncate toward zero, returning null on 64-bit integer overflow."""
    return (units * factor).try_cast("long")


def severity_factor(severity: Column) -> Column:
    """Return a disaster's assumed demand multiplier: from 2 at severity 1 to 3.5 at severity 5, or 2 if unknown."""
    return F.when(severity.between(1, 5), 2 + 0.375 * (severity - 1)).otherwise(2.0)


def heuristic_surge_score(active_severity: Column, trend: Column) -> Column:
    """Compute a rule-based surge score from nearby severity and the sales trend, each contributing up to 0.5."""
    return (active_severity + F.least(F.greatest(trend, F.lit(0.0)), F.lit(5.0))) / 10


def apply_threshold(score: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the score is at or above ``threshold``, otherwise 0."""
    return (score >= threshold).cast("int")
