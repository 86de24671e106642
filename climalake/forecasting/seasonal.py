"""Multi-week temperature forecasts from a per-city seasonal model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.functions.regression import (
    covariances,
    residual_variance,
    slopes,
    time_terms,
)
from climalake.operators.series import (
    city_date_window,
    cumulative_window,
    select_complete_series,
)
from climalake.schemas import CITY_DAY

_SEASONAL_TERMS = ("sine", "cosine")


def _seasonal_mean_temperature(day: Column) -> Column:
    terms = time_terms(day)
    return F.col("mean_temp_avg") + sum(
        F.col(f"slope_{n}") * (terms[n] - F.col(f"mean_{n}")) for n in _SEASONAL_TERMS
    )


def _fit_at_origins(
    series_df: DataFrame, origins: Sequence[date], min_days: int
) -> DataFrame:
    """Fit a model per city and forecast origin, returned on the city's latest row on or before that origin.

    Cumulative window aggregates fit all origins in one pass without leaking future data.
    """
    model_cols = (*_SEASONAL_TERMS, "temp_avg")
    is_consecutive = F.datediff("date", F.lag("date").over(city_date_window())) == 1
    daily_diff = F.when(
        is_consecutive, F.col("temp_avg") - F.lag("temp_avg").over(city_date_window())
    )
    aggregates = {
        "n_days": F.count("*"),
        "mean_squared_step": F.avg(F.col("step") * F.col("step")),
        **{f"mean_{name}": F.avg(name) for name in model_cols},
        **covariances(model_cols),
    }
    origin = F.col("origin")
    next_date = F.col("next_date")
    # For an AR(1) anomaly, the mean squared first difference is 2 * variance * (1 - persistence).
    persistence = F.greatest(
        1 - F.try_divide("mean_squared_step", 2 * F.col("variance")), F.lit(0.0)
    )
    return (
        series_df.withColumns(
            {"step": daily_diff, "next_date": F.lead("date").over(city_date_window())}
        )
        .withColumns(time_terms(F.col("date")))
        .withColumns(
            {
                name: aggregate.over(cumulative_window())
                for name, aggregate in aggregates.items()
            }
        )
        .filter(F.col("n_days") >= min_days)
        .withColumn("origin", F.explode(F.lit(sorted(set(origins)))))
        .filter((origin >= F.col("date")) & (next_date.isNull() | (origin < next_date)))
        .withColumns(slopes(_SEASONAL_TERMS, "temp_avg"))
        .withColumn("variance", residual_variance(_SEASONAL_TERMS, "temp_avg"))
        .withColumns(
            {
                "persistence": persistence,
                "anomaly": F.col("temp_avg")
                - _seasonal_mean_temperature(F.col("date")),
            }
        )
        .withColumnRenamed("date", "last_date")
    )


def forecast_seasonal(
    days: DataFrame,
    origins: Sequence[date],
    days_ahead: int = 14,
    coverage: float = 0.8,
    min_days: int = 365,
) -> DataFrame:
    """Forecast daily mean temperature after each origin, with a prediction interval of nominal ``coverage``.

    The forecast is the city's annual cycle plus its latest anomaly, which decays at a per-city
    rate as the interval widens. ``actual`` is the observed value, or null if unavailable.
    """
    series_df = select_complete_series(days, "temp_avg")
    actuals_df = series_df.filter(
        F.col("date").between(min(origins), max(origins) + timedelta(days_ahead))
    )
    decay_factor = F.pow("persistence", F.datediff("date", "last_date"))
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * F.sqrt(
        F.col("variance") * (1 - decay_factor**2)
    )
    predicted = F.col("predicted")
    return (
        _fit_at_origins(series_df, origins, min_days)
        .withColumn(
            "date",
            F.explode(
                F.sequence(F.date_add("origin", 1), F.date_add("origin", days_ahead))
            ),
        )
        .select(
            "origin",
            *CITY_DAY,
            (
                _seasonal_mean_temperature(F.col("date"))
                + decay_factor * F.col("anomaly")
            ).alias("predicted"),
            margin.alias("margin"),
        )
        .join(
            actuals_df.withColumnRenamed("temp_avg", "actual"), list(CITY_DAY), "left"
        )
        .select(
            "city_code",
            "origin",
            "date",
            "actual",
            predicted,
            (predicted - F.col("margin")).alias("low"),
            (predicted + F.col("margin")).alias("high"),
        )
    )
