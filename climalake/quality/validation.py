"""Validate daily weather: quarantine impossible values and spikes, and fall back to older snapshots."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.measures import interpolated_percentile
from climalake.operators.columns import any_null, replace_nan_with_null
from climalake.operators.series import calendar_range_window, with_day_number
from climalake.operators.skew import find_skewed_keys, salted_join
from climalake.operators.snapshots import (
    latest_daily_records,
    drop_null_keys,
    latest_first_order,
    run_order_columns,
)
from climalake.schemas import CITY_DAY
from climalake.session import cached
from climalake.sources.lake import Lake

log = logging.getLogger(__name__)

# A temperature is a spike if it deviates from the centred rolling median by more than this many degrees.
MAX_DEVIATION = 15.0
BASELINE_HALF_WINDOW_DAYS = 3
MIN_BASELINE_DAYS = 3

_TEMPERATURES = ("temp_max", "temp_min")
_TEMPERATURE_FAULTS = ["min_above_max", "temp_max_spike", "temp_min_spike"]

# Floating-point tolerance, so a deviation exactly at the threshold is not rejected.
_EPSILON = 1e-9


@dataclass(frozen=True)
class ValidationReport:
    """``quarantined`` counts rows by run and reason; a row with several reasons counts under each."""

    path: str
    quarantine_path: str
    quarantined: dict[tuple[date, str], int]


def _with_baselines(df: DataFrame, is_latest: Column) -> DataFrame:
    """Add rolling medians of the latest temperatures, centred on each row's ``day_number``."""
    window = calendar_range_window(
        -BASELINE_HALF_WINDOW_DAYS, BASELINE_HALF_WINDOW_DAYS
    )
    window_values = {
        f"{name}_norm": F.sort_array(
            F.collect_list(F.when(is_latest, F.col(name))).over(window)
        )
        for name in _TEMPERATURES
    }
    baselines = {
        name: F.when(
            F.size(name) >= MIN_BASELINE_DAYS, interpolated_percentile(F.col(name), 0.5)
        )
        for name in window_values
    }
    return df.withColumns(window_values).withColumns(baselines)


def _with_baselines_by_city(silver: DataFrame) -> DataFrame:
    """Return rows with non-null keys and their baselines, using a single shuffle to partition by city."""
    row_number = F.row_number().over(
        Window.partitionBy("city_code", "day_number").orderBy(
            *latest_first_order(silver)
        )
    )
    df = with_day_number(drop_null_keys(silver).repartition("city_code"))
    return _with_baselines(df.withColumn("_place", row_number), F.col("_place") == 1)


def _with_baselines_by_day(silver: DataFrame) -> DataFrame:
    """Add baselines for skewed cities: partition only the latest daily records by city, then join the result back."""
    latest_days = _with_baselines(
        with_day_number(latest_daily_records(silver)), F.lit(True)
    )
    baselines = latest_days.select(
        *CITY_DAY, *[f"{name}_norm" for name in _TEMPERATURES]
    )
    return salted_join(
        drop_null_keys(silver),
        baselines,
        CITY_DAY,
        spread_by=["run_folder", *run_order_columns(silver)],
    )


def _validate_split_by_skew(
    silver: DataFrame, max_deviation: float
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`with_rejection_reasons` rows in two parts: non-skewed cities, partitioned by city, and the rest."""
    null_key_checks = {
        "null_city": F.isnull("city_code"),
        "null_date": F.isnull("date"),
    }
    deviations = {
        name: F.abs(F.col(name) - F.col(f"{name}_norm")) for name in _TEMPERATURES
    }
    value_checks = {
        "negative_rain": F.col("precip_mm") < 0,
        "min_above_max": F.col("temp_min") > F.col("temp_max"),
        **{
            f"{name}_spike": deviation > max_deviation + _EPSILON
            for name, deviation in deviations.items()
        },
    }

    def apply_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
        reasons = F.array_compact(
            F.array(
                *[F.when(is_invalid, reason) for reason, is_invalid in checks.items()]
            )
        )
        return df.select(*silver.columns, reasons.alias("reasons"))

    skewed_cities = [
        row.city_code
        for row in find_skewed_keys(drop_null_keys(silver), ["city_code"]).collect()
    ]
    is_skewed = F.col("city_code").isin(skewed_cities)
    # Rows with null keys would all land in one partition, so they bypass the shuffles.
    remaining = apply_checks(
        replace_nan_with_null(silver).filter(any_null(CITY_DAY)), null_key_checks
    )
    if skewed_cities:
        remaining = remaining.unionByName(
            apply_checks(_with_baselines_by_day(silver.filter(is_skewed)), value_checks)
        )
    return (
        apply_checks(_with_baselines_by_city(silver.filter(~is_skewed)), value_checks),
        remaining,
    )


def with_rejection_reasons(
    silver: DataFrame, max_deviation: float = MAX_DEVIATION
) -> DataFrame:
    """Return all silver rows with NaN replaced by null and a ``reasons`` array of failed checks, empty if valid."""
    non_skewed, remaining = _validate_split_by_skew(silver, max_deviation)
    return non_skewed.unionByName(remaining)


def latest_valid_days(checked: DataFrame) -> DataFrame:
    """Return the latest valid temperature pair and latest valid precipitation per city-day, each with its source run."""
    has_both_temps = F.col("temp_max").isNotNull() & F.col("temp_min").isNotNull()
    has_valid_temps = has_both_temps & ~F.arrays_overlap(
        "reasons", F.lit(_TEMPERATURE_FAULTS)
    )

    def get_latest(is_valid: Column, *columns: str) -> Column:
        return F.min(
            F.when(
                is_valid,
                F.struct(
                    F.struct(*latest_first_order(checked)), "run_folder", *columns
                ),
            )
        )

    temperatures = get_latest(has_valid_temps, *_TEMPERATURES)
    precip = get_latest(F.col("precip_mm") >= 0, "precip_mm")
    return (
        drop_null_keys(checked)
        .groupBy(*CITY_DAY)
        .agg(
            *[temperatures[name].alias(name) for name in _TEMPERATURES],
            precip["precip_mm"].alias("precip_mm"),
            temperatures["run_folder"].alias("temp_run"),
            precip["run_folder"].alias("precip_run"),
            F.count_if(F.size("reasons") > 0).alias("n_failed"),
        )
    )


def validate_silver(
    lake: Lake, silver: DataFrame, max_deviation: float = MAX_DEVIATION
) -> ValidationReport:
    """Overwrite the lake's validated days and its quarantine of rejected rows. Silver is not modified."""
    path = f"{lake.root}/validated/days"
    quarantine_path = f"{lake.root}/validated/quarantine"
    non_skewed, remaining = _validate_split_by_skew(silver, max_deviation)
    with cached(non_skewed), cached(remaining):
        non_skewed.unionByName(remaining).filter(F.size("reasons") > 0).write.mode(
            "overwrite"
        ).parquet(quarantine_path)
        # The parts share no city-day. With the first cached, Spark knows its partitioning and avoids another shuffle.
        latest_valid_days(non_skewed).unionByName(
            latest_valid_days(remaining)
        ).write.mode("overwrite").parquet(path)
    reasons = lake.spark.read.parquet(quarantine_path).select(
        "run_folder", F.explode("reasons").alias("reason")
    )
    counts = {
        (run, reason): n
        for run, reason, n in sorted(
            reasons.groupBy("run_folder", "reason").count().collect()
        )
    }
    for (run, reason), n_rows in counts.items():
        log.info("run %s: %d rows quarantined for %s", run, n_rows, reason)
    return ValidationReport(path, quarantine_path, counts)
