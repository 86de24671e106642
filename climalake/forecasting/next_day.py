"""Next-day maximum temperature and rain probability models, each trained once across all cities.

To prevent data leakage, every feature window ends the day before the target date, and training
uses only dates before ``holdout_from``. Holdout metrics are therefore out-of-sample.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.measures import WET_DAY_MM, clamp, round_tenths
from climalake.operators.series import (
    calendar_range_window,
    select_complete_series,
    with_day_number,
)
from climalake.schemas import CITY_DAY
from climalake.sources.scratch import materialize

log = logging.getLogger(__name__)

# A reading more than this many degrees from the trailing weekly mean is likely a data error.
_SPIKE_THRESHOLD = 8.0

# Minimal regularization to keep the fit solvable when a feature is constant.
_SHRINKAGE = 1e-4


@dataclass(frozen=True)
class Evaluation:
    """Holdout forecasts with model and baseline errors. Both errors are None if the holdout set is empty."""

    forecasts: DataFrame
    error: float | None
    baseline_error: float | None


def _train_test_split(
    examples_df: DataFrame, holdout_from: date
) -> tuple[DataFrame, DataFrame]:
    examples_df = materialize(examples_df)
    return examples_df.filter(F.col("date") < holdout_from), examples_df.filter(
        F.col("date") >= holdout_from
    )


def _fit_and_predict(
    estimator: Estimator, train_df: DataFrame, test_df: DataFrame, model_dir: str
) -> DataFrame:
    """Fit a model, save it to a new directory and predict with the reloaded copy, so metrics match what is deployed."""
    train_df, test_df = (
        df.withColumn("features", array_to_vector("features"))
        for df in (train_df, test_df)
    )
    model = estimator.fit(train_df)
    model.save(model_dir)
    return type(model).load(model_dir).transform(test_df)


def _evaluate(
    metric_name: str, forecasts_df: DataFrame, error: Column, baseline_error: Column
) -> Evaluation:
    evaluation = Evaluation(
        forecasts_df, *forecasts_df.agg(error, baseline_error).first()
    )
    log.info(
        "%s: %s, against %s for the baseline",
        metric_name,
        evaluation.error,
        evaluation.baseline_error,
    )
    return evaluation


def forecast_maximum(days: DataFrame, holdout_from: date, model_dir: str) -> Evaluation:
    """Forecast the daily maximum temperature from the previous day's deviations from the city's rolling means.

    The error metric is RMSE. The baseline is a persistence forecast (the previous day's value),
    which is also the fallback when the training set is empty.
    """
    previous = F.col("previous")
    rolling_means = {
        f"mean_{n}": F.avg("temp_max").over(calendar_range_window(-n, -1))
        for n in (2, 7, 14, 28)
    }
    deviations = [F.col(name) - previous for name in rolling_means]
    examples_df = (
        with_day_number(select_complete_series(days, "temp_max"))
        .withColumns(
            {
                "previous": F.first("temp_max").over(calendar_range_window(-1, -1)),
                **rolling_means,
            }
        )
        .filter(previous.isNotNull())
        .select(
            *CITY_DAY,
            F.col("temp_max").alias("actual"),
            previous,
            (F.col("temp_max") - previous).alias("label"),
            F.array(
                *deviations, clamp(F.col("mean_7") - previous, _SPIKE_THRESHOLD)
            ).alias("features"),
        )
    )
    train_df, test_df = _train_test_split(examples_df, holdout_from)
    if train_df.isEmpty():
        deltas_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        deltas_df = _fit_and_predict(
            LinearRegression(solver="normal"), train_df, test_df, model_dir
        )
    forecasts_df = deltas_df.select(
        *CITY_DAY,
        "actual",
        previous,
        (previous + F.col("prediction")).alias("predicted"),
    )
    errors = (
        F.sqrt(F.avg((F.col(name) - F.col("actual")) ** 2))
        for name in ("predicted", "previous")
    )
    return _evaluate(
        "root mean square error of the next day's maximum", forecasts_df, *errors
    )


def _log_odds(wet_days: Column, total_days: Column) -> Column:
    """Return the log-odds of rain rounded to one decimal, using add-one smoothing to keep it finite."""
    return round_tenths(F.log((wet_days + 1) / (total_days - wet_days + 1)))


def forecast_rain(days: DataFrame, holdout_from: date, model_dir: str) -> Evaluation:
    """Forecast wet-day probability from the previous day and the city's recent and long-term wet-day rates.

    The error metric is the Brier score. The baseline always predicts the training set's wet-day rate.
    """
    label = F.col("label")
    previous = F.col("previous")
    windows = (
        calendar_range_window(-7, -1),
        calendar_range_window(-30, -1),
        calendar_range_window(Window.unboundedPreceding, -1),
    )
    log_odds_features = [
        _log_odds(F.sum(label).over(window), F.count(label).over(window))
        for window in windows
    ]
    examples_df = (
        with_day_number(select_complete_series(days, "precip_mm"))
        .withColumn("label", (F.col("precip_mm") >= WET_DAY_MM).cast("double"))
        .withColumns(
            {
                "previous": F.first(label).over(calendar_range_window(-1, -1)),
                "shares": F.array(*log_odds_features),
            }
        )
        .filter(previous.isNotNull())
        .select(*CITY_DAY, label, F.array_append("shares", previous).alias("features"))
    )
    train_df, test_df = _train_test_split(examples_df, holdout_from)
    # Features have low cardinality, so collapse duplicates into weighted rows to speed up optimizer iterations.
    train_df = materialize(train_df.groupBy("features", label).count())
    (wet_rate,) = train_df.agg(F.sum(label * F.col("count")) / F.sum("count")).first()
    if wet_rate in (None, 0, 1):
        # Training requires both classes, so fall back to a constant probability.
        wet_rate = 0.5 if wet_rate is None else wet_rate
        probabilities_df = test_df.withColumn("chance", F.lit(wet_rate))
    else:
        estimator = LogisticRegression(weightCol="count", regParam=_SHRINKAGE, tol=1e-4)
        scored_df = _fit_and_predict(estimator, train_df, test_df, model_dir)
        probabilities_df = scored_df.withColumn(
            "chance", vector_to_array(F.col("probability"))[1]
        )
    forecasts_df = probabilities_df.select(
        *CITY_DAY, (label == 1).alias("wet"), F.col("chance").alias("probability")
    )
    errors = (
        F.avg((F.col("wet").cast("double") - prob) ** 2)
        for prob in (F.col("probability"), wet_rate)
    )
    return _evaluate("Brier score of the next day's rain", forecasts_df, *errors)
