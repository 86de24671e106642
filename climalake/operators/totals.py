"""Partial aggregates (totals) of silver rows, used to derive gold's daily and monthly values.

Totals are counts, sums, minimums and maximums, so they can be merged across sets of rows.
Full builds, incremental refreshes and streaming therefore all share one definition of gold.

Every row with a date is included, even duplicates. Null and NaN measures are ignored; null cities form one group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from climalake.functions.dates import month_start
from climalake.operators.columns import replace_nan_with_null
from climalake.schemas import CITY_DAY, DOUBLE, LONG, MEASURES, MONTHLY_MEASURES

DAILY_MEASURES = ("temp_max", "temp_min", "temp_avg", "temp_range", "precip_mm")

_AVERAGED = ("temp_max", "temp_min", "temp_avg", "temp_range")

# Maps each total to the aggregate function that merges its partial values.
MERGE_AGGREGATES: dict[str, Callable[[str], Column]] = {
    "n_rows": F.sum,
    "highest_max": F.max,
    "lowest_min": F.min,
    **{f"sum_{name}": F.sum for name in MEASURES},
    **{f"n_{name}": F.sum for name in _AVERAGED},
}

# Totals needed to derive the daily and monthly values.
_SHARED_TOTALS = ("n_rows", "sum_precip_mm", "sum_temp_avg", "n_temp_avg")
DAY_TOTALS = (
    *_SHARED_TOTALS,
    "highest_max",
    "lowest_min",
    "sum_temp_range",
    "n_temp_range",
)
MONTH_TOTALS = (
    *_SHARED_TOTALS,
    "sum_temp_max",
    "n_temp_max",
    "sum_temp_min",
    "n_temp_min",
)
ALL_TOTALS = tuple(MERGE_AGGREGATES)


def total_types(names: Sequence[str]) -> dict[str, DataType]:
    return {name: LONG if name.startswith("n_") else DOUBLE for name in names}


def _aggregate_totals(
    silver: DataFrame, keys: Sequence[Column | str], names: Sequence[str], *more: Column
) -> DataFrame:
    aggregates = {
        "n_rows": F.count("*"),
        "highest_max": F.max("temp_max"),
        "lowest_min": F.min("temp_min"),
        **{f"sum_{name}": F.sum(name) for name in MEASURES},
        **{f"n_{name}": F.count(name) for name in _AVERAGED},
    }
    cleaned = replace_nan_with_null(silver.filter(F.col("date").isNotNull()))
    return cleaned.groupBy(*keys).agg(
        *[aggregates[name].alias(name) for name in names], *more
    )


def _single_row_totals() -> dict[str, Column]:
    return {
        "n_rows": F.lit(1),
        "highest_max": F.col("temp_max"),
        "lowest_min": F.col("temp_min"),
        **{f"sum_{name}": F.col(name) for name in MEASURES},
        **{f"n_{name}": F.col(name).isNotNull().cast("int") for name in _AVERAGED},
    }


def day_totals(silver: DataFrame, *more_keys: Column | str) -> DataFrame:
    """Compute totals per city and day."""
    return _aggregate_totals(silver, (*CITY_DAY, *more_keys), DAY_TOTALS)


def month_totals(silver: DataFrame, *more_keys: Column | str) -> DataFrame:
    """Compute totals per city and ``month`` (the first day of the month)."""
    return _aggregate_totals(
        silver,
        ("city_code", month_start("date").alias("month"), *more_keys),
        MONTH_TOTALS,
    )


def full_day_totals(silver: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute the totals per city and day needed to derive both daily and monthly values."""
    return _aggregate_totals(silver, CITY_DAY, ALL_TOTALS, *extra_aggregates)


def full_day_totals_by_city(
    silver: DataFrame, is_skewed: Column, num_partitions: int | None = None
) -> DataFrame:
    """Compute :func:`full_day_totals` partitioned by city, shuffling non-skewed rows only once.

    Rows matching ``is_skewed`` are pre-aggregated by day, so a skewed city reaches its partition as
    one row per day. The predicate must not be null and does not affect the result.
    The output has ``num_partitions`` partitions; by default the session chooses the count.
    """
    unskewed = replace_nan_with_null(
        silver.filter(F.col("date").isNotNull() & ~is_skewed)
    ).select(*CITY_DAY, *MEASURES)
    preaggregated = full_day_totals(silver.filter(is_skewed)).select(
        *CITY_DAY, F.struct(*ALL_TOTALS).alias("totals")
    )
    combined = unskewed.unionByName(preaggregated, allowMissingColumns=True)
    by_city = (
        combined.repartition(num_partitions, "city_code")
        if num_partitions
        else combined.repartition("city_code")
    )
    totals = [
        F.coalesce(f"totals.{name}", row_total).alias(name)
        for name, row_total in _single_row_totals().items()
    ]
    return (
        by_city.select(*CITY_DAY, *totals)
        .groupBy(*CITY_DAY)
        .agg(*merge_aggregates(ALL_TOTALS))
    )


def roll_up_to_months(totals: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Roll up :func:`full_day_totals` into :func:`month_totals`."""
    by_month = totals.groupBy("city_code", month_start("date").alias("month"))
    return by_month.agg(*merge_aggregates(MONTH_TOTALS), *extra_aggregates)


def merge_aggregates(names: Sequence[str]) -> list[Column]:
    """Return the aggregate expressions that merge multiple rows of totals into one."""
    return [MERGE_AGGREGATES[name](name).alias(name) for name in names]


def merge_totals(some: DataFrame, more: DataFrame) -> DataFrame:
    """Merge two DataFrames of totals, grouping by all non-aggregate columns."""
    keys = [name for name in some.columns if name not in MERGE_AGGREGATES]
    return (
        some.unionByName(more)
        .groupBy(*keys)
        .agg(
            *merge_aggregates(
                [name for name in some.columns if name in MERGE_AGGREGATES]
            )
        )
    )


def _mean(name: str) -> Column:
    return F.try_divide(f"sum_{name}", f"n_{name}")


def _precipitation() -> Column:
    return F.coalesce("sum_precip_mm", F.lit(0.0))


def daily_values() -> list[Column]:
    """Return unrounded daily values: max and min temperature, mean midpoint and range, and total precipitation."""
    values = (
        F.col("highest_max"),
        F.col("lowest_min"),
        _mean("temp_avg"),
        _mean("temp_range"),
        _precipitation(),
    )
    return [
        value.alias(name) for name, value in zip(DAILY_MEASURES, values, strict=True)
    ]


def monthly_values() -> list[Column]:
    """Return unrounded monthly values: mean min, max and midpoint temperatures, and total precipitation."""
    values = (_mean("temp_min"), _mean("temp_max"), _mean("temp_avg"), _precipitation())
    return [
        value.alias(name) for name, value in zip(MONTHLY_MEASURES, values, strict=True)
    ]
