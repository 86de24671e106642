"""Weather extremes: records, rankings, heat waves, dry and wet spells, rain events and rainfall return levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.dates import month_key, month_start
from climalake.functions.measures import WET_DAY_MM
from climalake.operators.contiguity import with_cluster
from climalake.operators.keyed import top_n_per_key
from climalake.operators.neighbours import city_places
from climalake.operators.series import (
    preceding_days_window,
    select_complete_series,
    consecutive_dates_group_id,
)
from climalake.schemas import CITY_DAY

# Sign to multiply each measure by so that larger always means more extreme.
_EXTREME_SIGN = {"temp_max": 1, "temp_min": -1, "precip_mm": 1}


def find_record_days(daily_df: DataFrame, min_history: int = 365) -> DataFrame:
    """Return days that broke a city's heat, cold or rain record, given at least ``min_history`` prior observations."""
    measure_by_kind = {"heat": "temp_max", "cold": "temp_min", "rain": "precip_mm"}
    candidates = []
    for kind, measure in measure_by_kind.items():
        score = _EXTREME_SIGN[measure] * F.col(measure)
        is_record = F.coalesce(
            score > F.max(score).over(preceding_days_window()), score.isNotNull()
        )
        n_prior = F.count(measure).over(preceding_days_window())
        candidates.append(
            F.struct(
                F.lit(kind).alias("kind"),
                F.col(measure).alias("value"),
                is_record.alias("leads"),
                n_prior.alias("n"),
            )
        )
    record_window = Window.partitionBy("city_code", "kind").orderBy("date")
    return (
        daily_df.withColumn("standings", F.array(*candidates))
        .select(*CITY_DAY, F.inline("standings"))
        .filter("leads")
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(record_window)
                for name in ("value", "date")
            }
        )
        .filter(F.col("n") >= min_history)
        .select("city_code", "kind", "date", "value", "previous_value", "previous_date")
    )


def rank_extreme_cities(daily_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each month's hottest, coldest and wettest cities by their most extreme day.

    Ties are broken by date, then city code.
    """
    measure_by_kind = {
        "hottest": "temp_max",
        "coldest": "temp_min",
        "wettest": "precip_mm",
    }
    agg_exprs = []
    for kind, measure in measure_by_kind.items():
        value = F.col(measure)
        sort_key = (-_EXTREME_SIGN[measure] * value).alias("mildness")
        candidate = F.struct(
            sort_key, "date", value.alias("value"), F.lit(kind).alias("kind")
        )
        agg_exprs.append(F.min(F.when(value.isNotNull(), candidate)))
    extremes_df = (
        daily_df.groupBy("city_code", month_start("date").alias("month"))
        .agg(F.array_compact(F.array(*agg_exprs)).alias("bests"))
        .select("city_code", "month", F.inline("bests"))
    )
    ranked_df = top_n_per_key(
        extremes_df,
        ["month", "kind"],
        ["mildness", "date", "city_code"],
        top_n,
        "place",
    )
    return ranked_df.select(
        month_key(F.col("month")).alias("month"), "kind", "place", *CITY_DAY, "value"
    )


def _filter_days_above_percentile(
    daily_df: DataFrame, measure: str, percentile: float
) -> DataFrame:
    """Return days above the city's ``threshold``, the nearest-rank percentile of its ``n_days`` observations.

    Consecutive days share a group ID in the ``stretch`` column.
    """
    value_window = Window.partitionBy("city_code").orderBy(measure)
    unbounded_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    threshold_candidate = F.when(
        F.cume_dist().over(value_window) >= percentile, F.col(measure)
    )
    return (
        select_complete_series(daily_df, measure)
        .withColumns(
            {
                "high_enough": threshold_candidate,
                "n_days": F.count("*").over(unbounded_window),
            }
        )
        .withColumn("threshold", F.min("high_enough").over(value_window))
        .filter(F.col(measure) > F.col("threshold"))
        .withColumn("stretch", consecutive_dates_group_id(["city_code"]))
    )


def find_heat_waves(
    daily_df: DataFrame, percentile: float = 0.9, min_days: int = 3
) -> DataFrame:
    """Find periods of at least ``min_days`` consecutive days with ``temp_max`` above the given per-city percentile."""
    return (
        _filter_days_above_percentile(daily_df, "temp_max", percentile)
        .groupBy("city_code", "stretch")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.min("threshold").alias("threshold"),
            F.max("temp_max").alias("peak_temp"),
            F.min_by("date", F.struct(-F.col("temp_max"), "date")).alias("peak_date"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("stretch")
    )


def summarize_dry_and_wet_spells(daily_df: DataFrame) -> DataFrame:
    """Count dry and wet spells per city and year, and find the longest of each. A missing value ends a spell."""
    group_keys = ("city_code", "year", "kind")
    kind = F.when(F.col("precip_mm") >= WET_DAY_MM, "wet").otherwise("dry")
    longest_spell = F.min(F.struct(-F.col("length"), "start_date", "end_date"))
    return (
        select_complete_series(daily_df, "precip_mm")
        .withColumns({"year": F.year("date"), "kind": kind})
        .withColumn("spell", consecutive_dates_group_id(group_keys))
        .groupBy(*group_keys, "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("length"),
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_spells"),
            F.sum("length").alias("n_days"),
            F.max("length").alias("longest_days"),
            *[longest_spell[name].alias(name) for name in ("start_date", "end_date")],
        )
    )


def find_rain_events(
    daily_df: DataFrame,
    locations_df: DataFrame,
    min_mm: float = 20.0,
    radius_m: int = 30_000,
) -> DataFrame:
    """Cluster heavy-rain days of the cities in ``locations_df`` into events.

    An event is a connected component of observations, linked when at most one day and ``radius_m`` apart.
    """
    heavy_rain_df = select_complete_series(daily_df, "precip_mm").filter(
        F.col("precip_mm") >= min_mm
    )
    geolocated_df = heavy_rain_df.join(
        city_places(locations_df).select("city_code", "place"), "city_code"
    )
    return (
        with_cluster(geolocated_df, radius_m)
        .groupBy("cluster")
        .agg(
            F.min("date").alias("start_date"),
            F.min(F.struct("date", "city_code"))["city_code"].alias("first_city"),
            F.max("date").alias("end_date"),
            F.count_distinct("city_code").alias("n_cities"),
            F.count("*").alias("n_city_days"),
            F.sum("precip_mm").alias("total_mm"),
            F.max("precip_mm").alias("peak_mm"),
        )
        .drop("cluster")
    )


def estimate_rain_return_levels(
    daily_df: DataFrame,
    return_years: Sequence[int] = (2, 10, 50),
    percentile: float = 0.95,
    min_days: int = 730,
    min_storms: int = 10,
) -> DataFrame:
    """Estimate each city's daily rainfall return levels using the peaks-over-threshold method.

    Consecutive days above the per-city percentile are declustered into one storm, represented by its peak.
    A generalized Pareto distribution is fitted to the peak excesses by the method of moments (Hosking and
    Wallis, 1987). Cities with too little history, too few storms or all-identical peaks are excluded.
    """
    group_keys = ("city_code", "n_days", "threshold")
    excess = F.col("excess")
    shape = F.col("shape")
    scale = F.col("scale")
    storms_in_period = (
        F.col("return_years") * 365.25 * F.col("n_storms") / F.col("n_days")
    )
    growth = F.when(F.abs(shape) <= 1e-9, F.log(storms_in_period)).otherwise(
        (storms_in_period**shape - 1) / shape
    )
    return (
        _filter_days_above_percentile(daily_df, "precip_mm", percentile)
        .filter(F.col("n_days") >= min_days)
        .groupBy(*group_keys, "stretch")
        .agg((F.max("precip_mm") - F.col("threshold")).alias("excess"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_storms"),
            F.avg(excess).alias("mean"),
            F.when(F.min(excess) < F.max(excess), F.var_samp(excess)).alias("variance"),
        )
        .filter((F.col("n_storms") >= min_storms) & F.col("variance").isNotNull())
        .withColumn("shape", (1 - F.col("mean") ** 2 / F.col("variance")) / 2)
        .withColumn("scale", F.col("mean") * (1 - shape))
        .withColumn("return_years", F.explode(F.lit(list(return_years))))
        .withColumn("level_mm", F.col("threshold") + scale * growth)
        .select(
            "city_code",
            "return_years",
            "n_days",
            "n_storms",
            "threshold",
            "shape",
            "scale",
            "level_mm",
        )
    )
