"""Naive baseline forecasts for benchmarking models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake.operators.series import (
    prior_year_window,
    calendar_range_window,
    select_complete_series,
    with_calendar_slot,
    with_day_number,
)

METHODS = ("last_value", "week_mean", "last_year")


def backtest(days: DataFrame, horizons: Sequence[int] = (1, 3, 7)) -> DataFrame:
    """Compute bias, MAE and RMSE of three baseline forecasts of the daily maximum, per city and horizon in days.

    The baselines are the last observed value, the trailing 7-day mean and the same day of the prior
    year. A day is scored only if all three are available, so they are compared on the same rows.
    """
    horizon_forecasts = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.first("temp_max")
            .over(calendar_range_window(-horizon, -horizon))
            .alias("last_value"),
            F.avg("temp_max")
            .over(calendar_range_window(-horizon - 6, -horizon))
            .alias("week_mean"),
        )
        for horizon in horizons
    ]
    errors = {method: F.col(method) - F.col("temp_max") for method in METHODS}
    scores = [
        F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("n_targets"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
        for method, error in errors.items()
    ]
    return (
        with_day_number(with_calendar_slot(select_complete_series(days, "temp_max")))
        .withColumn("last_year", F.first("temp_max").over(prior_year_window()))
        .withColumn("known", F.array(*horizon_forecasts))
        .filter(F.col("last_year").isNotNull())
        .select("city_code", "temp_max", "last_year", F.inline("known"))
        .filter(F.col("last_value").isNotNull())
        .groupBy("city_code", "horizon")
        .agg(F.array(*scores).alias("scores"))
        .select("city_code", "horizon", F.inline("scores"))
    )
