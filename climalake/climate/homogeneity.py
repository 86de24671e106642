"""Spatial outlier detection and homogenization of temperature series using neighbouring cities.

Nearby cities have highly correlated weather, so their difference series is nearly constant. A single-day
deviation indicates a bad reading; a persistent shift (breakpoint) indicates a station move or source change.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake.climate.trends import fit_temperature_trend
from climalake.functions.measures import interpolated_percentile
from climalake.operators.neighbours import with_neighbour_values
from climalake.operators.series import select_complete_series
from climalake.schemas import CITY_DAY

# With only one neighbour, a discrepancy cannot be attributed to either city.
MIN_REFERENCE_NEIGHBOURS = 2

# Breakpoint detection uses more neighbours than outlier detection, as the nearest may all have short histories.
MAX_NEIGHBOURS = 10
NEIGHBOUR_RADIUS_M = 100_000

# Breakpoint thresholds: overlapping days on each side, shift in degrees Celsius, and significance in standard errors.
MIN_SEGMENT_DAYS = 45
MIN_STEP = 0.5
MIN_SIGNIFICANCE = 6.0

# Weather alone rarely exceeds this lag-1 autocorrelation; higher values are caused by a breakpoint.
_MAX_AUTOCORRELATION = 0.8

# Breakpoints detected against different neighbours are merged if at most this many days apart.
BREAKPOINT_TOLERANCE_DAYS = 30

# (epoch days, temperature differences) for the days on which both a city and one neighbour have data.
DifferenceSeries = tuple[np.ndarray, np.ndarray]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_spatial_outliers(
    daily_df: DataFrame, locations_df: DataFrame, tolerance: float = 10.0
) -> DataFrame:
    """Return daily maxima that deviate from the median of the city's neighbours by more than ``tolerance`` degrees."""
    neighbour_temps = F.col("known")
    return (
        with_neighbour_values(
            select_complete_series(daily_df, "temp_max"), locations_df, "temp_max"
        )
        .withColumn("known", F.sort_array(F.array_compact("neighbours")))
        .select(
            *CITY_DAY,
            "temp_max",
            F.size(neighbour_temps).cast("long").alias("n_neighbours"),
            interpolated_percentile(neighbour_temps, 0.5).alias("neighbour_median"),
        )
        .withColumn(
            "deviation", F.round(F.col("temp_max") - F.col("neighbour_median"), 2)
        )
        .filter(
            (F.col("n_neighbours") >= MIN_REFERENCE_NEIGHBOURS)
            & (F.abs("deviation") > tolerance)
        )
    )


def _scaled_difference(target: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Subtract the reference series, scaled to the target's day-to-day variability so the common signal cancels."""
    target_scale, reference_scale = (
        np.abs(np.diff(values)).mean() for values in (target, reference)
    )
    return target - reference * (
        target_scale / reference_scale if target_scale and reference_scale else 1.0
    )


def _detect_breakpoints(
    days: np.ndarray, difference: np.ndarray
) -> list[tuple[int, float]]:
    """Return the start day and shift of each breakpoint in a difference series.

    Uses forward selection, adding the most significant step term to a seasonal regression until no
    significant ones remain. Residuals are clipped so that a spike is not mistaken for a breakpoint.
    """
    n, phase = len(days), 2 * np.pi * days / 365.25
    indices = np.arange(n)
    regressors = [np.ones(n), np.sin(phase), np.cos(phase)]
    splits = []
    while True:
        q, r = np.linalg.qr(np.column_stack(regressors))
        residual = difference - q @ (q.T @ difference)
        sigma = max(1.4826 * np.median(np.abs(residual)), 0.01)
        residual = np.clip(residual, -4 * sigma, 4 * sigma)
        residual -= q @ (q.T @ residual)
        # Inflate sigma because autocorrelated residuals drift further by chance than independent ones.
        autocorrelation = np.clip(
            residual[1:] @ residual[:-1] / (n * sigma**2), 0, _MAX_AUTOCORRELATION
        )
        sigma *= np.sqrt((1 + autocorrelation) / (1 - autocorrelation))
        # Per candidate step: its dot product with the residual, and its squared norm orthogonal to the regressors.
        dot_products = np.cumsum(residual[::-1])[::-1]
        squared_norms = (
            n - indices - (np.cumsum(q[::-1], axis=0)[::-1] ** 2).sum(axis=1)
        )
        is_eligible = (
            np.abs(indices[:, None] - np.array([0, *splits, n])).min(axis=1)
            >= MIN_SEGMENT_DAYS
        )
        significance = (
            is_eligible
            * np.abs(dot_products)
            / (sigma * np.sqrt(np.maximum(squared_norms, 1.0)))
        )
        if significance.max() < MIN_SIGNIFICANCE:
            shifts = np.linalg.lstsq(r, q.T @ difference)[0][3:]
            return [
                (days[split], shift)
                for split, shift in zip(splits, shifts, strict=True)
                if abs(shift) >= MIN_STEP
            ]
        splits.append(significance.argmax())
        regressors.append(indices >= splits[-1])


def _build_difference_series(
    days: np.ndarray, temperature: np.ndarray, neighbours: np.ndarray
) -> list[DifferenceSeries]:
    return [
        (
            days[valid_mask],
            _scaled_difference(temperature[valid_mask], reference[valid_mask]),
        )
        for reference, valid_mask in zip(
            neighbours.T, ~np.isnan(neighbours.T), strict=True
        )
        if valid_mask.sum() >= 2 * MIN_SEGMENT_DAYS
    ]


def _count_reference_neighbours(
    diffs: list[DifferenceSeries], day: np.ndarray | int
) -> np.ndarray:
    """Count the neighbours with enough overlapping data on both sides of ``day`` to detect a breakpoint there."""
    coverage_masks = (
        (days[MIN_SEGMENT_DAYS] <= day) & (day <= days[-MIN_SEGMENT_DAYS])
        for days, _ in diffs
    )
    return sum(coverage_masks, np.zeros_like(day))


def _attribute_breakpoints(diffs: list[DifferenceSeries]) -> list[tuple[int, float]]:
    """Return breakpoints attributed to the city: those confirmed by a majority of neighbours with data around them."""
    candidates = np.array(
        [
            (*step, i)
            for i, diff in enumerate(diffs)
            for step in _detect_breakpoints(*diff)
        ]
    ).reshape(-1, 3)
    confirmed = []
    while len(candidates):
        days, shifts, neighbour_ids = candidates.T
        matches = (np.abs(days[:, None] - days) <= BREAKPOINT_TOLERANCE_DAYS) & (
            shifts[:, None] * shifts > 0
        )
        cluster_mask = matches[matches.sum(axis=1).argmax()]
        start_day = int(np.median(days[cluster_mask]))
        votes = len(set(neighbour_ids[cluster_mask]))
        if (
            votes >= MIN_REFERENCE_NEIGHBOURS
            and 2 * votes > _count_reference_neighbours(diffs, start_day)
        ):
            confirmed.append((start_day, np.median(shifts[cluster_mask])))
        candidates = candidates[~cluster_mask]
    return confirmed


def _adjust_city(series: pa.Table) -> pa.Table:
    series = series.sort_by("date")
    days = series["date"].cast(pa.int32()).to_numpy()
    temperature = series["temp_avg"].to_numpy()
    neighbours = (
        series["neighbours"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(days), -1)
    )
    adjustment = np.zeros(len(days))
    segment = np.ones(len(days), np.int32)
    diffs = _build_difference_series(days, temperature, neighbours)
    for start_day, shift in _attribute_breakpoints(diffs):
        adjustment[days < start_day] += shift
        segment[days >= start_day] += 1
    new_cols = {
        "n_neighbours": (~np.isnan(neighbours)).sum(axis=1),
        "segment": segment,
        "adjustment": adjustment,
    }
    checked = _count_reference_neighbours(diffs, days) >= MIN_REFERENCE_NEIGHBOURS
    status = (
        "corrected"
        if segment[-1] > 1
        else "no_step_found" if checked.mean() >= 0.5 else "unchecked"
    )
    new_cols |= {"checked": checked, "status": pa.repeat(status, len(days))}
    return pa.table(
        {**{name: series[name] for name in (*CITY_DAY, "temp_avg")}, **new_cols}
    )


def homogenize(
    daily_df: DataFrame,
    locations_df: DataFrame,
    max_neighbours: int = MAX_NEIGHBOURS,
    radius_m: int = NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """Adjust each city's mean temperatures for the breakpoints attributed to it.

    Breakpoints are detected by pairwise comparison with up to ``max_neighbours`` nearest cities within
    ``radius_m``, following Menne and Williams (2009). They split a series into segments, and ``adjustment``
    aligns each ``segment`` with the latest one, so new observations need no adjustment.

    A day is ``checked`` if at least two neighbours have enough data to detect a breakpoint on it. A city's
    ``status`` is ``corrected`` if it has a breakpoint, ``no_step_found`` if it has none and at least half of
    its days were checked, and ``unchecked`` otherwise.
    """
    schema = (
        "city_code string, date date, temp_avg double, n_neighbours long, segment int, adjustment double, "
        "checked boolean, status string"
    )
    return (
        with_neighbour_values(
            select_complete_series(daily_df, "temp_avg"),
            locations_df,
            "temp_avg",
            max_neighbours,
            radius_m,
        )
        .groupBy("city_code")
        .applyInArrow(_adjust_city, schema)
        .withColumn("homogenized", F.col("temp_avg") + F.col("adjustment"))
    )


def compute_homogenized_trend(
    daily_df: DataFrame,
    locations_df: DataFrame,
    max_neighbours: int = MAX_NEIGHBOURS,
    radius_m: int = NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """Compute each city's homogenized temperature trend per decade and the bias that breakpoints add to its raw trend.

    The bias is null when ``status`` is ``unchecked``, since the city may have undetected breakpoints.
    """
    homogenized_df = homogenize(daily_df, locations_df, max_neighbours, radius_m)
    unpivoted_df = homogenized_df.unpivot(
        [*CITY_DAY, "status"], ["temp_avg", "homogenized"], "series", "value"
    )
    trend = F.col("trend_per_decade")
    return (
        fit_temperature_trend(
            unpivoted_df, "value", keys=("city_code", "status", "series")
        )
        .groupBy("city_code", "status", "n_days")
        .agg(
            F.max(F.when(F.col("series") == "temp_avg", trend)).alias(
                "raw_trend_per_decade"
            ),
            F.max(F.when(F.col("series") == "homogenized", trend)).alias(
                "trend_per_decade"
            ),
        )
        .withColumn(
            "bias_per_decade",
            F.when(
                F.col("status") != "unchecked", F.col("raw_trend_per_decade") - trend
            ),
        )
    )
