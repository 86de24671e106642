"""Long-term temperature trends per city, and detection of level shifts that can be mistaken for trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.regression import (
    covariances,
    residual_variance,
    slopes,
    time_terms,
)
from climalake.operators.keyed import first_per_key
from climalake.operators.series import (
    preceding_days_window,
    select_complete_series,
    full_series_window,
)

# At least two years of data are needed to separate long-term change from seasonality.
MIN_DAYS = 730

# Gains within this relative tolerance of the best gain are treated as ties.
_GAIN_TOLERANCE = 1e-9


def fit_temperature_trend(
    days: DataFrame,
    measure: str = "temp_avg",
    keys: Sequence[str] = ("city_code",),
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Fit a linear trend plus an annual harmonic per group, returning trend per decade, amplitude and RMSE."""
    terms = time_terms(F.col("date"))
    features = list(terms)
    return (
        days.filter(F.col(measure).isNotNull())
        .withColumns(terms)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_days"),
            *[c.alias(name) for name, c in covariances([*features, measure]).items()],
        )
        .filter(F.col("n_days") >= min_days)
        .withColumns(slopes(features, measure))
        .select(
            *keys,
            "n_days",
            (10 * F.col("slope_years")).alias("trend_per_decade"),
            F.hypot("slope_sine", "slope_cosine").alias("seasonal_amplitude"),
            F.sqrt(residual_variance(features, measure)).alias("rmse"),
        )
    )


def detect_level_shifts(
    days: DataFrame, min_days: int = MIN_DAYS, min_segment_days: int = 180
) -> DataFrame:
    """Find the best change point in each city's anomalies, with at least ``min_segment_days`` days on each side.

    ``gain`` is the reduction in squared error from the split. Running sums score all candidates in one pass.
    """
    monthly_normal = F.avg("temp_avg").over(
        Window.partitionBy("city_code", F.month("date"))
    )
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    shift = F.col("shift")
    candidates_df = (
        select_complete_series(days, "temp_avg")
        # Repartition by city so all windows share one shuffle.
        .repartition("city_code")
        .withColumn("anomaly", F.col("temp_avg") - monthly_normal)
        .withColumns(
            {
                "n_before": F.count("*").over(preceding_days_window()),
                "sum_before": F.sum("anomaly").over(preceding_days_window()),
                "n_days": F.count("*").over(full_series_window()),
                "sum_all": F.sum("anomaly").over(full_series_window()),
            }
        )
        .withColumn("n_after", F.col("n_days") - n_before)
        .filter(
            (F.col("n_days") >= min_days)
            & (n_before >= min_segment_days)
            & (n_after >= min_segment_days)
        )
        .withColumn(
            "shift",
            (F.col("sum_all") - F.col("sum_before")) / n_after
            - F.col("sum_before") / n_before,
        )
        .withColumn("gain", shift * shift * n_before * n_after / F.col("n_days"))
        .withColumn("best_gain", F.max("gain").over(full_series_window()))
        .filter(F.col("gain") >= F.col("best_gain") * (1 - _GAIN_TOLERANCE))
    )
    best_splits_df = first_per_key(candidates_df, ["city_code"], ["date"])
    return best_splits_df.select(
        "city_code", F.col("date").alias("shift_date"), n_before, n_after, shift, "gain"
    )
