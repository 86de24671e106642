"""Gold transforms: daily values with rolling means and year-over-year change, plus daily and monthly KPIs.

These transforms do not deduplicate, so a day fetched by thirty runs reports thirty times its
precipitation. Pass ``latest_daily_records(silver)`` to count each day once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.dates import month_key
from climalake.functions.measures import percent_change
from climalake.operators.columns import round_measures
from climalake.operators.series import prior_year_window, with_calendar_slot
from climalake.operators.totals import (
    DAILY_MEASURES,
    MONTH_TOTALS,
    merge_aggregates,
    daily_values,
    day_totals,
    full_day_totals_by_city,
    month_totals,
    monthly_values,
)
from climalake.schemas import CITY_DAY, CITY_MONTH, MONTHLY_MEASURES

# Maps each rolling mean column to its source measure and window length in rows.
ROLLING_MEANS = {
    "avg_max_7d": ("temp_max", 7),
    "avg_min_7d": ("temp_min", 7),
    "avg_max_14d": ("temp_max", 14),
    "avg_min_14d": ("temp_min", 14),
}
MAX_WINDOW_LENGTH = max(length for _, length in ROLLING_MEANS.values())

_YOY_MEASURES = ("temp_min", "temp_max")
PRIOR_YEAR_COLUMNS = (
    "temp_min_ly",
    "temp_max_ly",
    "temp_min_yoy_pct",
    "temp_max_yoy_pct",
)
ENRICHED_MEASURES = (*DAILY_MEASURES, *ROLLING_MEANS, *PRIOR_YEAR_COLUMNS)

# Maps daily measures to their published KPI column names.
KPI_NAMES = {
    "temp_min": "avg_temp_min",
    "temp_max": "avg_temp_max",
    "precip_mm": "avg_precip_mm",
}


def aggregate_daily(silver: DataFrame) -> DataFrame:
    """Aggregate all silver rows into one unrounded row per city and day."""
    return day_totals(silver).select(*CITY_DAY, *daily_values())


def rolling_mean_columns(order: str = "date") -> dict[str, Column]:
    """Return rolling means over each city's last 7 and 14 daily rows, regardless of date gaps.

    Rows with a null city do not form a single series, so their means are null.
    """
    window = Window.partitionBy("city_code").orderBy(order)
    return {
        name: F.when(
            F.col("city_code").isNotNull(),
            F.avg(measure).over(window.rowsBetween(1 - length, 0)),
        )
        for name, (measure, length) in ROLLING_MEANS.items()
    }


def prior_year_extremes(include_leap_day: bool = True) -> Column:
    """Collect the unrounded min and max temperatures of each matching prior-year day. Requires the ``slot`` column."""
    prior_year_values = F.struct(
        *[F.col(name).alias(f"{name}_ly") for name in _YOY_MEASURES]
    )
    return F.collect_list(prior_year_values).over(prior_year_window(include_leap_day))


def finalize_enriched_days(daily: DataFrame, run_date: Column) -> DataFrame:
    """Explode ``year_ago``, keeping unmatched days, then add year-over-year changes and round the measures."""
    yoy_changes = {
        f"{name}_yoy_pct": percent_change(F.col(name), F.col(f"{name}_ly"))
        for name in _YOY_MEASURES
    }
    enriched = daily.select("*", F.inline_outer("year_ago")).withColumns(yoy_changes)
    return round_measures(enriched, ENRICHED_MEASURES).select(
        *CITY_DAY, *ENRICHED_MEASURES, run_date.alias("run_date")
    )


def enrich_totals(
    totals: DataFrame, run_date: date, include_leap_day: bool = True
) -> DataFrame:
    """Compute :func:`daily_enriched` from pre-aggregated totals per city and day."""
    daily = with_calendar_slot(totals.select(*CITY_DAY, *daily_values()))
    window_columns = {
        **rolling_mean_columns(order="slot"),
        "year_ago": prior_year_extremes(include_leap_day),
    }
    return finalize_enriched_days(daily.withColumns(window_columns), F.lit(run_date))


def daily_enriched(
    silver: DataFrame,
    run_date: date,
    include_leap_day: bool = True,
    is_skewed: Column | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return daily values with rolling means and year-over-year change, rounded to one decimal place.

    29 February maps to 28 February of the next year, which then has two prior-year matches and appears
    twice. With ``include_leap_day=False`` the leap day is never matched and keys are unique.

    Prior-year values share a sort with the rolling means, so the plan has one scan, two shuffles
    and no join. If ``is_skewed`` identifies the rows of skewed cities, only those rows are shuffled
    twice, and ``num_partitions`` optionally sets the partition count when repartitioning by city.
    """
    totals = (
        day_totals(silver)
        if is_skewed is None
        else full_day_totals_by_city(silver, is_skewed, num_partitions)
    )
    return enrich_totals(totals, run_date, include_leap_day)


def daily_kpis(enriched: DataFrame) -> DataFrame:
    """Select daily minimum, maximum and precipitation under their KPI names, without the date. Nothing is averaged."""
    return enriched.withColumnsRenamed(KPI_NAMES).select(
        "city_code", *KPI_NAMES.values(), "run_date"
    )


def city_averages(silver: DataFrame, run_date: date) -> DataFrame:
    """Return each city's mean daily minimum, maximum and precipitation under the KPI column names."""
    averages = (
        aggregate_daily(silver)
        .groupBy("city_code")
        .agg(
            F.count("*").alias("n_days"),
            *[F.avg(measure).alias(name) for measure, name in KPI_NAMES.items()],
        )
    )
    return round_measures(averages, KPI_NAMES.values()).withColumn(
        "run_date", F.lit(run_date)
    )


def finalize_monthly_kpis(totals: DataFrame) -> DataFrame:
    """Add rounded KPIs to monthly totals and format the ``month`` date as ``YYYY-MM``."""
    kpis = totals.withColumn("month", month_key(F.col("month"))).select(
        "*", *monthly_values()
    )
    return round_measures(kpis, MONTHLY_MEASURES)


def monthly_kpis_from_totals(totals: DataFrame, run_date: Column) -> DataFrame:
    """Compute :func:`monthly_kpis` from pre-aggregated totals per city and month."""
    return finalize_monthly_kpis(totals).select(
        *CITY_MONTH, *MONTHLY_MEASURES, run_date.alias("run_date")
    )


def monthly_kpis(silver: DataFrame, run_date: date) -> DataFrame:
    """Return mean temperatures and total precipitation per city and month. Duplicate days count once per row."""
    return monthly_kpis_from_totals(month_totals(silver), F.lit(run_date))


def monthly_kpis_as_of(silver: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return point-in-time monthly KPIs for each of ``run_dates``, using runs up to and including that date.

    Silver is scanned once. Each row is aggregated under the earliest cutoff that includes it, and only
    those totals are replicated for later cutoffs.
    """
    cutoffs = [F.lit(day) for day in sorted(set(run_dates))]
    first_seen = F.coalesce(
        *[F.when(F.col("run_folder") <= cutoff, cutoff) for cutoff in cutoffs]
    )
    eligible = silver.filter(F.col("run_folder") <= cutoffs[-1])
    totals = (
        month_totals(eligible, first_seen.alias("first_seen"))
        .withColumn("run_date", F.explode(F.array(*cutoffs)))
        .filter(F.col("run_date") >= F.col("first_seen"))
        .groupBy("run_date", *CITY_MONTH)
        .agg(*merge_aggregates(MONTH_TOTALS))
    )
    return finalize_monthly_kpis(totals).select(
        "run_date", *CITY_MONTH, "n_rows", *MONTHLY_MEASURES
    )
