"""Ratios and rates that handle division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_true(condition: Column | str) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def rate_where(condition: Column, among: Column | None = None) -> Column:
    """Aggregate the fraction of rows matching ``condition``, optionally filtered by ``among``; null for no rows."""
    if among is None:
        return F.try_divide(F.count_if(condition), F.count("*"))
    return F.try_divide(F.count_if(among & condition), F.count_if(among))
