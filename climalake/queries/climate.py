"""Climate analysis queries over the latest record for each city-day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climalake.climate import (
    classification,
    extremes,
    gridding,
    homogeneity,
    normals,
    series,
    summaries,
    trends,
)
from climalake.operators import neighbours
from climalake.queries.inputs import read_latest_days, read_locations


def calendar_rolling(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute trailing temperature means and precipitation totals over 7 and 30 calendar days."""
    return series.compute_calendar_rolling_stats(read_latest_days(spark, archive_dir))


def fill_gaps(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build a continuous daily temperature series for each city, interpolating short gaps."""
    return series.fill_gaps(read_latest_days(spark, archive_dir))


def smoothed_temperature(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Apply exponential smoothing to each city's mean temperature over its full history."""
    return series.smooth_temperature(read_latest_days(spark, archive_dir))


def monthly_yoy(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare each city's monthly metrics and year-to-date precipitation year over year."""
    return summaries.compute_monthly_yoy(read_latest_days(spark, archive_dir))


def annual_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute standard climate indices per city and year."""
    return summaries.compute_annual_summary(read_latest_days(spark, archive_dir))


def dashboard_totals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Pre-aggregate metrics by latitude band, year and month, with all subtotals."""
    return summaries.compute_dashboard_totals(
        read_latest_days(spark, archive_dir), read_locations(spark, archive_dir)
    )


def area_temperature_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute a monthly temperature anomaly index, weighted so densely sampled areas do not dominate."""
    return summaries.compute_area_temperature_index(
        read_latest_days(spark, archive_dir), read_locations(spark, archive_dir)
    )


def approx_percentiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate low, median and high percentiles of the daily maximum temperature per month across all cities."""
    return summaries.compute_approx_percentiles(read_latest_days(spark, archive_dir))


def climate_normals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute climate normals per city and calendar month."""
    return normals.compute_climate_normals(read_latest_days(spark, archive_dir))


def clipped_normals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute monthly normals of the maximum temperature that are robust to outliers."""
    return normals.compute_clipped_normals(read_latest_days(spark, archive_dir))


def daily_anomalies(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute daily temperature anomalies relative to each city's normal for that time of year."""
    return normals.compute_daily_anomalies(read_latest_days(spark, archive_dir))


def record_days(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the days on which a city broke its heat, cold or rain record, along with the previous record."""
    return extremes.find_record_days(read_latest_days(spark, archive_dir))


def extreme_cities(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rank the ten hottest, coldest and wettest cities of every month."""
    return extremes.rank_extreme_cities(read_latest_days(spark, archive_dir))


def heat_waves(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find heat waves: three or more consecutive days that are unusually hot for the city."""
    return extremes.find_heat_waves(read_latest_days(spark, archive_dir))


def dry_and_wet_spells(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the longest dry and wet spells per city and year."""
    return extremes.summarize_dry_and_wet_spells(read_latest_days(spark, archive_dir))


def rain_events(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group heavy-rain days that are adjacent in space and time into events."""
    return extremes.find_rain_events(
        read_latest_days(spark, archive_dir), read_locations(spark, archive_dir)
    )


def rain_return_levels(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate each city's 2-, 10- and 50-year return levels for one-day rainfall."""
    return extremes.estimate_rain_return_levels(read_latest_days(spark, archive_dir))


def gridded_weather(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Interpolate the cities' daily temperature and precipitation onto a half-degree grid."""
    return gridding.gridded_weather(
        read_latest_days(spark, archive_dir), read_locations(spark, archive_dir)
    )


def nearest_cities(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find each city's five nearest neighbours within 50 km."""
    return neighbours.nearest_cities(read_locations(spark, archive_dir))


def neighbour_check(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Flag daily maximum temperatures that are outliers relative to nearby cities and are likely errors."""
    return homogeneity.find_spatial_outliers(
        read_latest_days(spark, archive_dir), read_locations(spark, archive_dir)
    )


def homogenize_series(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Correct each city's temperatures for site moves and source changes detected by comparison with its neighbours."""
    return homogeneity.homogenize(
        read_latest_days(spark, archive_dir), read_locations(spark, archive_dir)
    )


def homogenized_trend(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare each city's temperature trend before and after correcting for site moves."""
    return homogeneity.compute_homogenized_trend(
        read_latest_days(spark, archive_dir), read_locations(spark, archive_dir)
    )


def temperature_trend(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Fit each city's long-term temperature trend, controlling for seasonality."""
    return trends.fit_temperature_trend(read_latest_days(spark, archive_dir))


def level_shifts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Detect the most likely level shift in each city's temperature series."""
    return trends.detect_level_shifts(read_latest_days(spark, archive_dir))


def climate_zones(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Cluster cities into five zones by temperature, seasonality and rainfall."""
    return classification.cluster_climate_zones(read_latest_days(spark, archive_dir))


def climate_components(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reduce each city's yearly temperature profile to two principal components."""
    return classification.compute_principal_components(
        read_latest_days(spark, archive_dir)
    )
