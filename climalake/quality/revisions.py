"""Analyze revisions between overlapping runs and their impact on published figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climalake.functions.dates import month_key, month_start
from climalake.functions.measures import round_tenths, sum_or_zero
from climalake.operators.columns import any_of, replace_nan_with_null
from climalake.operators.snapshots import (
    latest_daily_records,
    first_values,
    drop_null_keys,
    latest_first_order,
    run_snapshots,
)
from climalake.schemas import CITY_DAY, OBSERVED

# Published values are rounded to one decimal place, so they can differ by up to 0.05 without being stale.
DRIFT_TOLERANCE = 0.05


def revision_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per city-day; each version is valid from its first run until the run that changed it."""
    # A city-day has at most one snapshot per run, which bounds the size of these windows.
    run_window = Window.partitionBy(*CITY_DAY).orderBy("run_folder")
    full_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = F.struct(*OBSERVED)
    return (
        run_snapshots(silver)
        .withColumns(
            {
                "opens": ~values.eqNullSafe(F.lag(values).over(run_window)),
                "snapshot": F.row_number().over(run_window),
                "snapshots": F.count("*").over(full_window),
            }
        )
        .filter("opens")
        .select(
            *CITY_DAY,
            F.row_number().over(run_window).cast("long").alias("version"),
            F.col("run_folder").alias("valid_from"),
            F.lead("run_folder").over(run_window).alias("valid_to"),
            (
                F.coalesce(F.lead("snapshot").over(run_window), F.col("snapshots") + 1)
                - F.col("snapshot")
            ).alias("n_runs"),
            *OBSERVED,
        )
    )


def revision_by_age(silver: DataFrame) -> DataFrame:
    """Measure how often and by how much values differ from their final value, by age at fetch time.

    The age at which revisions stop is the lookback period that each run needs to refetch.
    """
    latest_first_window = Window.partitionBy(*CITY_DAY).orderBy(F.desc("run_folder"))
    abs_changes = [
        F.abs(F.col(name) - F.first(name).over(latest_first_window)).alias(name)
        for name in OBSERVED
    ]
    return (
        run_snapshots(silver)
        .select(
            F.datediff("run_folder", "date").cast("long").alias("age_days"),
            (F.row_number().over(latest_first_window) > 1).alias("superseded"),
            *abs_changes,
        )
        .filter("superseded")
        .unpivot("age_days", list(OBSERVED), "measure", "change")
        .filter(F.col("change").isNotNull())
        .groupBy("measure", "age_days")
        .agg(
            F.count("*").alias("n_compared"),
            F.count_if(F.col("change") > 0).alias("n_revised"),
            F.avg("change").alias("mean_abs_change"),
            F.max("change").alias("max_abs_change"),
        )
    )


def rain_overcount(silver: DataFrame) -> DataFrame:
    """Compare each city-month's precipitation total over all snapshots with the total over the latest record per day."""
    daily_totals = (
        drop_null_keys(silver)
        .groupBy(*CITY_DAY)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("precip_mm").alias("reported"),
            first_values(["precip_mm"], latest_first_order(silver))["precip_mm"].alias(
                "actual"
            ),
        )
    )
    actual = F.col("actual_mm")
    return (
        daily_totals.groupBy("city_code", month_start("date").alias("month"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_days"),
            round_tenths(sum_or_zero("reported")).alias("reported_mm"),
            round_tenths(sum_or_zero("actual")).alias("actual_mm"),
        )
        .withColumns(
            {
                "month": month_key(F.col("month")),
                "factor": F.when(actual > 0, F.col("reported_mm") / actual),
            }
        )
    )


def warehouse_drift(silver: DataFrame, published: DataFrame) -> DataFrame:
    """Reconcile published days with the latest silver, counting matching, stale, missing and orphaned days per city."""

    def pack_measures(df: DataFrame, name: str) -> DataFrame:
        return df.fillna(0.0, ["precip_mm"]).select(
            *CITY_DAY, F.struct(*OBSERVED).alias(name)
        )

    def differs(a: Column, b: Column) -> Column:
        return F.coalesce(F.abs(a - b) > DRIFT_TOLERANCE, a.isNull() != b.isNull())

    latest, stored = F.col("newest"), F.col("stored")
    state = (
        F.when(stored.isNull(), "missing")
        .when(latest.isNull(), "orphaned")
        .when(any_of(differs(latest[name], stored[name]) for name in OBSERVED), "stale")
        .otherwise("matching")
    )
    states = ("matching", "stale", "missing", "orphaned")
    return (
        pack_measures(latest_daily_records(silver), "newest")
        .join(
            pack_measures(replace_nan_with_null(published), "stored"),
            list(CITY_DAY),
            "full",
        )
        .withColumn("state", state)
        .groupBy("city_code")
        .agg(
            *[F.count_if(F.col("state") == name).alias(f"n_{name}") for name in states],
            F.max(F.when(F.col("state") == "stale", F.col("date"))).alias(
                "last_stale_date"
            ),
        )
    )
