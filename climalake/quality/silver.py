"""Per-run data quality checks on silver keys, values and columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake.operators.columns import (
    any_null,
    any_of,
    require_columns,
    replace_nan_with_null,
)
from climalake.operators.requests import LOOKBACK_DAYS
from climalake.schemas import CITY_DAY, OBSERVED, SILVER_COLUMNS


def key_violations(silver: DataFrame) -> DataFrame:
    """Find primary key violations: null keys and keys duplicated within a run.

    Duplicates are labelled ``conflicting`` if their observed values differ, and ``repeated`` otherwise.
    """
    row_count = F.count("*")
    has_conflict = any_of(
        (F.min(name) < F.max(name)) | F.count(name).between(1, row_count - 1)
        for name in OBSERVED
    )
    violation = (
        F.when(F.col("city_code").isNull(), "null_city")
        .when(F.col("date").isNull(), "null_date")
        .when(has_conflict, "conflicting")
        .when(row_count > 1, "repeated")
    )
    return (
        replace_nan_with_null(silver)
        .groupBy("run_folder", *CITY_DAY)
        .agg(
            violation.alias("violation"),
            row_count.alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
        )
        .filter(F.col("violation").isNotNull())
    )


def profile_runs(silver: DataFrame, days_back: int = LOOKBACK_DAYS) -> DataFrame:
    """Profile each run's size and coverage, counting rows that are incomplete, implausible or outside its lookback range."""
    checks = {
        "null_keys": any_null(CITY_DAY),
        "null_temps": any_null(("temp_max", "temp_min")),
        "null_precip": F.col("precip_mm").isNull(),
        "inverted": F.col("temp_max") < F.col("temp_min"),
        "negative_precip": F.col("precip_mm") < 0,
        "outside_window": ~F.datediff("run_folder", "date").between(1, days_back),
    }
    return (
        replace_nan_with_null(silver)
        .groupBy("run_folder")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("city_code").alias("n_cities"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *[F.count_if(condition).alias(name) for name, condition in checks.items()],
        )
    )


def schema_drift(
    silver: DataFrame, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """Report each run's all-null columns, along with extreme values that help detect swapped columns.

    Raises ``MissingColumnsError`` if a column is absent from every run.
    """
    missing_columns = [F.when(F.count(name) == 0, name) for name in columns]
    return (
        replace_nan_with_null(require_columns(silver, columns))
        .groupBy("run_folder")
        .agg(
            F.count("*").alias("n_rows"),
            F.concat_ws(",", *missing_columns).alias("missing_columns"),
            F.max("temp_max").alias("highest_max"),
            F.min("temp_min").alias("lowest_min"),
            F.max("precip_mm").alias("highest_precip"),
        )
    )
