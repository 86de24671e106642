"""Numeric column expressions for temperature and precipitation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum precipitation for a day to count as wet.
WET_DAY_MM = 1.0


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark aggregates skip nulls but propagate NaN."""
    return F.nanvl(value, F.lit(None).cast("double"))


def temp_midpoint(high: Column, low: Column) -> Column:
    return (high + low) / 2


def temp_range(high: Column, low: Column) -> Column:
    return high - low


def percent_change(value: Column, base: Column) -> Column:
    """Return the change as a percentage of the signed ``base``, or null if ``base`` is zero or null."""
    return F.try_divide(value - base, base) * 100


def round_tenths(value: Column) -> Column:
    """Round to one decimal place, with ties to even.

    The value is first rounded to a multiple of 2e-9, so anything within 1e-9 of a tie counts as a tie and
    floating-point summation order cannot change published results. Adding zero normalizes -0.0 to 0.0.
    """
    return F.rint(F.rint(value * 5e8) / 5e7) / 10 + 0.0


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def clamp(value: Column, limit: Column | float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return F.signum(value) * F.least(F.abs(value), F.lit(limit))


def interpolated_percentile(sorted_values: Column, quantile: float) -> Column:
    """Return the exact, linearly interpolated percentile of a sorted array without nulls, or null if it is empty."""
    position = (F.size(sorted_values) - 1) * quantile
    lower_index = F.floor(position).cast("int")
    upper_index = F.ceil(position).cast("int")
    fraction = position - lower_index
    return (
        F.get(sorted_values, lower_index) * (1 - fraction)
        + F.get(sorted_values, upper_index) * fraction
    )
