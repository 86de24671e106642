"""Test forecast accuracy on holdout data and check for leakage of future values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from climalake.forecasting import next_day, seasonal
from climalake.queries import forecasting, sql
from climalake.queries.forecasting import FORECAST_ORIGINS, HOLDOUT_FROM
from climalake.queries.inputs import read_latest_days
from climalake.schemas import CITY_DAY, MEASURES
from tests.compare import assert_same_table, run_sql
from tests.rows import assert_rows, parse_date, make_date_range, make_silver_df

CONSECUTIVE_DAYS_SQL = """
SELECT d.city_code, d.date, {columns}
FROM current_days d JOIN current_days p ON p.city_code = d.city_code AND p.date = d.date - 1
WHERE d.{measure} + p.{measure} IS NOT NULL AND d.date >= DATE '2024-09-01'
"""

LAST_VALUES_SQL = """
SELECT city_code, origin, arg_max(temp_avg, date) AS last_value
FROM current_days JOIN (SELECT (DATE '2024-09-15' + to_months(n))::DATE AS origin FROM range(6) t(n)) ON date <= origin
GROUP BY ALL
HAVING count(temp_avg) >= 365
"""


def test_temperature_model_beats_persistence_baseline(spark, medium_archive, tmp_path):
    result = next_day.forecast_maximum(
        read_latest_days(spark, medium_archive), HOLDOUT_FROM, str(tmp_path / "model")
    )
    holdout_sql = CONSECUTIVE_DAYS_SQL.format(
        measure="temp_max", columns="d.temp_max AS actual, p.temp_max AS previous"
    )
    assert_same_table(
        result.forecasts.drop("predicted"),
        run_sql(medium_archive, sql.with_views(holdout_sql)),
    )
    forecasts = result.forecasts.toPandas()
    assert result.error == pytest.approx(
        np.sqrt(((forecasts.predicted - forecasts.actual) ** 2).mean(skipna=False))
    )
    assert result.error <= 0.97 * result.baseline_error
    assert (tmp_path / "model" / "metadata").exists()


def test_rain_model_beats_climatology_baseline(spark, medium_archive, tmp_path):
    result = next_day.forecast_rain(
        read_latest_days(spark, medium_archive), HOLDOUT_FROM, str(tmp_path / "model")
    )
    holdout_sql = CONSECUTIVE_DAYS_SQL.format(
        measure="precip_mm", columns="d.precip_mm >= 1 AS wet"
    )
    assert_same_table(
        result.forecasts.drop("probability"),
        run_sql(medium_archive, sql.with_views(holdout_sql)),
    )
    assert result.forecasts.toPandas().probability.between(0, 1).all()
    assert result.error <= 0.95 * result.baseline_error


def test_two_week_forecast_beats_persistence_and_has_calibrated_intervals(
    spark, medium_archive
):
    forecasts = forecasting.two_week_forecast(spark, medium_archive).toPandas()
    baselines = run_sql(medium_archive, sql.with_views(LAST_VALUES_SQL)).to_pandas()
    forecasts = forecasts.merge(baselines, how="outer")
    assert (
        len(forecasts)
        == len(forecasts.drop_duplicates(["city_code", "origin", "date"]))
        == 14 * len(baselines)
    )
    assert (
        (forecasts.low <= forecasts.predicted) & (forecasts.predicted <= forecasts.high)
    ).all()
    scored = forecasts.dropna(subset="actual")
    assert (scored.predicted - scored.actual).abs().mean() < (
        scored.last_value - scored.actual
    ).abs().mean()
    assert 0.7 <= scored.actual.between(scored.low, scored.high).mean() <= 0.9


def to_sorted_pandas(forecasts_df):
    return forecasts_df.orderBy(*CITY_DAY).toPandas()


def perturb_future_values(daily_df, start_date):
    is_future = F.col("date") >= start_date
    return daily_df.withColumns(
        {
            name: F.when(is_future, 50 - F.col(name)).otherwise(F.col(name))
            for name in MEASURES
        }
    )


@pytest.mark.parametrize(
    ("model", "column"),
    [(next_day.forecast_maximum, "predicted"), (next_day.forecast_rain, "probability")],
)
def test_next_day_forecast_ignores_data_on_or_after_target_date(
    spark, small_archive, tmp_path, model, column
):
    daily_df = read_latest_days(spark, small_archive)
    cutoff = parse_date("2024-10-01")
    original, perturbed = (
        to_sorted_pandas(
            model(history_df, HOLDOUT_FROM, str(tmp_path / name)).forecasts.where(
                F.col("date") <= cutoff
            )
        )
        for name, history_df in (
            ("true", daily_df),
            ("altered", perturb_future_values(daily_df, cutoff)),
        )
    )
    assert len(original) > 100
    np.testing.assert_allclose(original[column], perturbed[column], rtol=1e-6)


def test_seasonal_forecast_ignores_data_after_origin(spark, small_archive):
    daily_df = read_latest_days(spark, small_archive)
    original, perturbed = (
        to_sorted_pandas(seasonal.forecast_seasonal(history_df, FORECAST_ORIGINS[:1]))[
            ["predicted", "low", "high"]
        ]
        for history_df in (
            daily_df,
            perturb_future_values(daily_df, parse_date("2024-09-16")),
        )
    )
    assert len(original) > 50
    np.testing.assert_allclose(original, perturbed)


@pytest.mark.parametrize("first_day", ["2024-08-29", "2024-09-01"])
def test_models_handle_little_or_no_training_data(spark, tmp_path, first_day):
    daily_df = make_silver_df(
        spark,
        [
            ("2025-01-01", "A", day, 5.0, 1.0, 0.0)
            for day in make_date_range(first_day, 5)
        ],
    )
    temp_forecasts_df = next_day.forecast_maximum(
        daily_df, HOLDOUT_FROM, str(tmp_path / "maximum")
    ).forecasts
    assert_rows(temp_forecasts_df.select("predicted").distinct(), "predicted", [(5.0,)])
    rain_forecasts_df = next_day.forecast_rain(
        daily_df, HOLDOUT_FROM, str(tmp_path / "rain")
    ).forecasts
    assert rain_forecasts_df.toPandas().probability.between(0, 0.5).all()
