"""Date expressions. Dates are local to each city, so nothing here depends on a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS_PER_YEAR = 2 * 12 * 31


def parse_day(text: Column) -> Column:
    """Parse ``text`` as a date, returning null unless it is a valid date in ``YYYY-MM-DD`` format."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def month_key(day: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(day.cast("string"), 1, 7)


def month_number(day: Column | str) -> Column:
    """Return a sequential month index that continues across years."""
    return F.year(day) * 12 + F.month(day)


def leap_year_day(day: Column | str) -> Column:
    """Return the day of year (1-366) on a leap-year calendar, so 1 March is always 61."""
    return F.dayofyear(F.make_date(F.lit(2000), F.month(day), F.day(day)))


def calendar_slot(day: Column | str) -> Column:
    """Return an integer sort key that is exactly ``SLOTS_PER_YEAR`` lower for the same date a year earlier.

    This lets a window frame look up the prior year without a self-join. Dates map to even numbers,
    except for 29 February, which maps to the odd number right after the 28th.
    """
    day_index = 31 * (F.month(day) - 1) + F.day(day)
    return (
        F.year(day) * SLOTS_PER_YEAR
        + 2 * day_index
        - (day_index == 31 + 29).cast("int")
    )


def run_date_from_path(path: Column) -> Column:
    """Extract the run date from a ``run_folder=<day>`` or plain ``<day>`` directory in a path, or return null."""
    partition_date = F.substring(F.substring_index(path, "/run_folder=", -1), 1, 10)
    fallback_date = F.regexp_extract(path, r".*/(?:\w+=)?(\d{4}-\d{2}-\d{2})/", 1)
    return F.coalesce(partition_date.try_cast("date"), fallback_date.try_cast("date"))
