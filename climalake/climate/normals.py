"""A city's usual weather at each time of year, and how far a day departs from it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.dates import leap_year_day
from climalake.functions.measures import interpolated_percentile
from climalake.operators.series import select_complete_series
from climalake.schemas import CITY_DAY

_DAYS_IN_LEAP_YEAR = 366

# Below this standard deviation a baseline counts as constant.
_MIN_STDDEV = 0.001

# Keeps a value that lies exactly on the clipping limit from being removed by floating-point noise.
_CLIP_TOLERANCE = 1e-9


def compute_climate_normals(days: DataFrame) -> DataFrame:
    """Means per city and calendar month over all years, with the spread and exact percentiles of the maximum."""
    percentiles = {"p10_max": 0.1, "median_max": 0.5, "p90_max": 0.9}
    return (
        days.groupBy("city_code", F.month("date").alias("month_of_year"))
        .agg(
            F.count("*").alias("n_days"),
            F.size(F.collect_set(F.year("date"))).cast("long").alias("n_years"),
            F.avg("temp_max").alias("mean_max"),
            F.avg("temp_min").alias("mean_min"),
            F.avg("precip_mm").alias("mean_precip"),
            F.stddev_samp("temp_max").alias("sd_max"),
            # At most 31 values a year.
            F.sort_array(F.collect_list("temp_max")).alias("maxima"),
        )
        .withColumns(
            {
                name: interpolated_percentile(F.col("maxima"), share)
                for name, share in percentiles.items()
            }
        )
        .drop("maxima")
    )


def compute_daily_anomalies(days: DataFrame, half_width: int = 7) -> DataFrame:
    """Each day's mean temperature against the city's days of all years within ``half_width`` days of that time of year.

    Days near New Year are copied to the other end of the year, so one window frame serves them too.
    """
    number = leap_year_day("date")
    wrapped = F.when(number <= half_width, number + _DAYS_IN_LEAP_YEAR).when(
        number > _DAYS_IN_LEAP_YEAR - half_width, number - _DAYS_IN_LEAP_YEAR
    )
    baseline = (
        Window.partitionBy("city_code")
        .orderBy("number")
        .rangeBetween(-half_width, half_width)
    )
    anomaly = F.col("temp_avg") - F.col("normal")
    deviation = F.col("deviation")
    return (
        select_complete_series(days, "temp_avg")
        .withColumn("number", F.explode(F.array(number, wrapped)))
        .filter(F.col("number").isNotNull())
        .withColumns(
            {
                "n_baseline": F.count("*").over(baseline),
                "normal": F.avg("temp_avg").over(baseline),
                "deviation": F.stddev_samp("temp_avg").over(baseline),
            }
        )
        .filter(F.col("number").between(1, _DAYS_IN_LEAP_YEAR))
        .select(
            *CITY_DAY,
            "temp_avg",
            "n_baseline",
            "normal",
            anomaly.alias("anomaly"),
            F.when(deviation >= _MIN_STDDEV, anomaly / deviation).alias("z_score"),
        )
    )


def _clipping_state(values: Column, passes: Column, settled: Column) -> Column:
    """A non-empty array with its mean and sample standard deviation, and the state of its clipping."""

    def describe(mean: Column) -> Column:
        squares = F.aggregate(
            values,
            F.lit(0.0),
            lambda total, value: total + (value - mean) * (value - mean),
        )
        deviation = F.sqrt(F.try_divide(squares, F.size(values) - 1))
        fields = {
            "values": values,
            "mean": mean,
            "sd": deviation,
            "passes": passes,
            "settled": settled,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return _bind(
        F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
        / F.size(values),
        describe,
    )


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def compute_clipped_normals(days: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """The mean and spread of each city's maxima per calendar month, once outliers are gone.

    Values beyond ``sigmas`` standard deviations are removed pass after pass until none is. A group
    has at most 31 values a year, so its passes run within its own row rather than as further jobs.
    """

    def clip(sample: Column, _: Column) -> Column:
        limit = sigmas * F.coalesce(sample["sd"], F.lit(0.0)) + _CLIP_TOLERANCE

        def after(kept: Column) -> Column:
            removed = F.size(kept) < F.size(sample["values"])
            return F.when(
                removed, _clipping_state(kept, sample["passes"] + 1, F.lit(False))
            ).otherwise(sample.withField("settled", F.lit(True)))

        inliers = F.filter(
            sample["values"], lambda value: F.abs(value - sample["mean"]) <= limit
        )
        return F.when(sample["settled"], sample).otherwise(_bind(inliers, after))

    if sigmas < 1:
        raise ValueError(
            "sigmas must be at least 1, or a pass could remove every value"
        )
    values = F.col("values")
    return (
        select_complete_series(days, "temp_max")
        .groupBy("city_code", F.month("date").alias("month_of_year"))
        .agg(F.sort_array(F.collect_list("temp_max")).alias("values"))
        # Every pass but the last removes a value, so one step per value is always enough.
        .withColumn(
            "kept",
            F.aggregate(
                values,
                _clipping_state(values, F.lit(0).cast("long"), F.lit(False)),
                clip,
            ),
        )
        .select(
            "city_code",
            "month_of_year",
            F.size(values).cast("long").alias("n_values"),
            F.size("kept.values").cast("long").alias("n_kept"),
            F.col("kept.passes").alias("rounds"),
            F.col("kept.mean").alias("mean_max"),
            F.col("kept.sd").alias("sd_max"),
        )
    )
