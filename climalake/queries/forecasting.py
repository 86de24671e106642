"""Forecasting queries, evaluated on held-out days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from climalake.forecasting import baselines, next_day, seasonal
from climalake.queries.inputs import read_latest_days
from climalake.sources.scratch import scratch_folder

HOLDOUT_FROM = date(2024, 9, 1)
FORECAST_ORIGINS = (
    *(date(2024, month, 15) for month in (9, 10, 11, 12)),
    date(2025, 1, 15),
    date(2025, 2, 15),
)


def forecast_backtest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Backtest the last-value, weekly-mean and previous-year baselines at 1-, 3- and 7-day horizons."""
    return baselines.backtest(read_latest_days(spark, archive_dir))


def next_day_forecast(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Train a single next-day maximum temperature model on all cities and forecast the held-out days."""
    model_dir = f"{scratch_folder(spark)}/model"
    return next_day.forecast_maximum(
        read_latest_days(spark, archive_dir), HOLDOUT_FROM, model_dir
    ).forecasts


def rain_probability(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Train a single next-day rain probability model on all cities and forecast the held-out days."""
    model_dir = f"{scratch_folder(spark)}/model"
    return next_day.forecast_rain(
        read_latest_days(spark, archive_dir), HOLDOUT_FROM, model_dir
    ).forecasts


def two_week_forecast(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Forecast each city's temperature 14 days ahead from six origins, with an 80% prediction interval."""
    return seasonal.forecast_seasonal(
        read_latest_days(spark, archive_dir), FORECAST_ORIGINS
    )
