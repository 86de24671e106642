"""Per-city time series windows. Input must have one row per city and day, as ``latest_daily_records`` returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from climalake.functions.dates import SLOTS_PER_YEAR, calendar_slot
from climalake.operators.columns import any_null
from climalake.schemas import CITY_DAY


def select_complete_series(daily: DataFrame, *measures: str) -> DataFrame:
    """Select the city, date and given measures, dropping rows where any of those measures is null."""
    return daily.select(*CITY_DAY, *measures).filter(~any_null(measures))


def city_date_window() -> WindowSpec:
    return Window.partitionBy("city_code").orderBy("date")


def preceding_days_window() -> WindowSpec:
    return city_date_window().rowsBetween(Window.unboundedPreceding, -1)


def cumulative_window() -> WindowSpec:
    return city_date_window().rowsBetween(Window.unboundedPreceding, 0)


def full_series_window() -> WindowSpec:
    return city_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_day_number(daily: DataFrame) -> DataFrame:
    """Add ``day_number``, the sort key of :func:`calendar_range_window`. Windows ordered by it share one sort."""
    return daily.withColumn("day_number", F.unix_date("date"))


def calendar_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-city window between calendar-day offsets ``start`` and ``end``; negative offsets look back."""
    return (
        Window.partitionBy("city_code").orderBy("day_number").rangeBetween(start, end)
    )


def with_calendar_slot(daily: DataFrame) -> DataFrame:
    """Add ``slot``, the sort key of :func:`prior_year_window`."""
    return daily.withColumn("slot", calendar_slot("date"))


def prior_year_window(include_leap_day: bool = False) -> WindowSpec:
    """Return a window over the same day last year. With ``include_leap_day``, 28 February also matches the 29th."""
    window = Window.partitionBy("city_code").orderBy("slot")
    return window.rangeBetween(-SLOTS_PER_YEAR, -SLOTS_PER_YEAR + int(include_leap_day))


def consecutive_dates_group_id(keys: Sequence[str]) -> Column:
    """Return a group ID for each streak of consecutive dates within a key (gaps and islands)."""
    return F.unix_date("date") - F.row_number().over(
        Window.partitionBy(*keys).orderBy("date")
    )
