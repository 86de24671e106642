"""Climate aggregations by month, year and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.dates import month_key, month_number, month_start
from climalake.functions.measures import WET_DAY_MM, sum_or_zero
from climalake.operators.neighbours import city_places
from climalake.operators.series import select_complete_series

# Standard climate index thresholds, in degrees Celsius.
FROST_THRESHOLD = 0.0
SUMMER_DAY_THRESHOLD = 25.0
DEGREE_DAY_BASE = 18.0

TROPIC_LATITUDE = 23.5


def _temperature_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_days"),
        F.avg("temp_avg").alias("mean_temp"),
        F.max("temp_max").alias("highest_max"),
        F.min("temp_min").alias("lowest_min"),
    ]


def compute_annual_summary(days: DataFrame) -> DataFrame:
    """Aggregate temperatures, frost/summer/wet day counts, precipitation and degree days by city and year."""
    degrees_above_base = F.col("temp_avg") - DEGREE_DAY_BASE
    return days.groupBy("city_code", F.year("date").alias("year")).agg(
        *_temperature_aggregates(),
        F.count_if(F.col("temp_min") < FROST_THRESHOLD).alias("frost_days"),
        F.count_if(F.col("temp_max") > SUMMER_DAY_THRESHOLD).alias("summer_days"),
        F.count_if(F.col("precip_mm") >= WET_DAY_MM).alias("wet_days"),
        sum_or_zero("precip_mm").alias("total_precip"),
        sum_or_zero(F.when(degrees_above_base < 0, -degrees_above_base)).alias(
            "heating_degree_days"
        ),
        sum_or_zero(F.when(degrees_above_base > 0, degrees_above_base)).alias(
            "cooling_degree_days"
        ),
    )


def compute_monthly_yoy(days: DataFrame) -> DataFrame:
    """Compute monthly metrics and year-to-date precipitation per city, with year-over-year comparisons."""
    monthly_df = (
        days.groupBy("city_code", month_start("date").alias("month"))
        .agg(*_temperature_aggregates(), sum_or_zero("precip_mm").alias("total_precip"))
        # Repartition by city so both windows share one shuffle.
        .repartition("city_code")
        .withColumn("number", month_number("month"))
    )
    ytd_window = Window.partitionBy("city_code", F.year("month")).orderBy("number")
    prior_year_window = (
        Window.partitionBy("city_code").orderBy("number").rangeBetween(-12, -12)
    )
    metric_cols = ("mean_temp", "total_precip", "precip_ytd")
    return (
        monthly_df.withColumn("precip_ytd", F.sum("total_precip").over(ytd_window))
        .select(
            "city_code",
            month_key(F.col("month")).alias("month"),
            "n_days",
            *metric_cols,
            *[
                F.first(name).over(prior_year_window).alias(f"{name}_ly")
                for name in metric_cols
            ],
        )
        .withColumn("temp_change", F.col("mean_temp") - F.col("mean_temp_ly"))
    )


def compute_dashboard_totals(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute monthly, annual and all-time metrics, both per latitude band and across all bands.

    Rolled-up dimensions are null. Rows are pre-aggregated by city and month before expanding into six grouping sets.
    """
    monthly_df = days.groupBy(
        "city_code",
        F.year("date").alias("year"),
        F.month("date").alias("month_of_year"),
    ).agg(
        *_temperature_aggregates(),
        *[F.sum(name).alias(f"sum_{name}") for name in ("temp_avg", "precip_mm")],
        *[F.count(name).alias(f"n_{name}") for name in ("temp_avg", "precip_mm")],
    )
    latitude = F.col("latitude")
    band = (
        F.when(latitude.isNull(), "unlisted")
        .when(latitude > TROPIC_LATITUDE, "north")
        .when(latitude < -TROPIC_LATITUDE, "south")
        .otherwise("tropics")
    )
    grouping_sets = [
        [*area, *period]
        for area in (["band"], [])
        for period in (["year", "month_of_year"], ["year"], [])
    ]

    def pooled_mean(name: str) -> Column:
        return F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}"))

    return (
        monthly_df.join(city_places(locations), "city_code", "left")
        .withColumn("band", band)
        .groupingSets(grouping_sets, "band", "year", "month_of_year")
        .agg(
            F.count_distinct("city_code").alias("n_cities"),
            F.sum("n_days").alias("n_days"),
            pooled_mean("temp_avg").alias("mean_temp"),
            F.max("highest_max").alias("highest_max"),
            F.min("lowest_min").alias("lowest_min"),
            pooled_mean("precip_mm").alias("mean_precip"),
        )
    )


def compute_area_temperature_index(
    days: DataFrame, locations: DataFrame, cell_degrees: int = 5, min_days: int = 20
) -> DataFrame:
    """Compute the area-weighted monthly temperature anomaly across the cities in ``locations``.

    A city's anomaly is its monthly mean minus its long-term mean for that calendar month. Anomalies are
    averaged per grid cell, and cells are weighted by the cosine of their latitude rather than by city count.
    """
    calendar_month_window = Window.partitionBy("city_code", "month_of_year")
    anomalies_df = (
        select_complete_series(days, "temp_avg")
        .groupBy("city_code", month_start("date").alias("month"))
        .agg(F.avg("temp_avg").alias("temperature"), F.count("*").alias("n_days"))
        .filter(F.col("n_days") >= min_days)
        # Repartition by city so the window and the join share one shuffle.
        .repartition("city_code")
        .withColumn("month_of_year", F.month("month"))
        .withColumns(
            {
                "anomaly": F.col("temperature")
                - F.avg("temperature").over(calendar_month_window),
                "n_years": F.count("*").over(calendar_month_window),
            }
        )
        .filter(F.col("n_years") >= 2)
    )
    cell_row = F.least(
        F.floor(F.col("latitude") / cell_degrees), F.lit(89 // cell_degrees)
    )
    weight = F.cos(F.radians((F.col("cell_row") + 0.5) * cell_degrees))
    return (
        anomalies_df.join(city_places(locations), "city_code")
        .groupBy(
            "month",
            cell_row.alias("cell_row"),
            F.floor(F.col("longitude") / cell_degrees),
        )
        .agg(F.count("*").alias("n_cities"), F.avg("anomaly").alias("anomaly"))
        .groupBy(month_key(F.col("month")).alias("month"))
        .agg(
            F.sum("n_cities").alias("n_cities"),
            F.count("*").alias("n_cells"),
            (F.sum(weight * F.col("anomaly")) / F.sum(weight)).alias("anomaly"),
        )
    )


def compute_approx_percentiles(
    days: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p1, p50 and p99 of the daily maximum temperature across cities, per month and overall (``all``).

    Each task builds small quantile sketches, so a month's raw values are never shuffled to a single partition.
    """
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    estimates = F.percentile_approx(
        "temp_max", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        select_complete_series(days, "temp_max")
        .withColumn("month", month_start("date"))
        .rollup("month")
        .agg(
            F.count("*").alias("n_values"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
        .withColumn("month", F.coalesce(month_key(F.col("month")), F.lit("all")))
    )
