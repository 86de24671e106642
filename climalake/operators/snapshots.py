"""Deduplicate records from overlapping runs.

Each run refetches the last thirty days, so silver has many rows per city and day. The latest run
takes precedence; within a run, the first row is kept.

Silver may be arbitrarily skewed by city, but :func:`latest_daily_records` partitions by city and date
and keeps one row for each. This bounds the downstream per-city windows and collected lists: a
century of data is 36,525 rows per city, regardless of the size of the lake.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.operators.columns import any_null, present_columns, replace_nan_with_null
from climalake.operators.keyed import first_per_key
from climalake.schemas import CITY_DAY, MEASURES


def run_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that order rows within a run: ``file_id``, then ``row_id``, where present."""
    return present_columns(df, ("file_id", "row_id"))


def earliest_first_order(df: DataFrame) -> list[Column]:
    return [F.col(name) for name in ("run_folder", *run_order_columns(df))]


def latest_first_order(df: DataFrame) -> list[Column]:
    return [-F.unix_date("run_folder"), *map(F.col, run_order_columns(df))]


def first_values(names: Sequence[str], order_by: Sequence[Column]) -> Column:
    """Return an aggregate that selects the named columns of each group's first row as a struct."""
    return F.min_by(F.struct(*names), F.struct(*order_by))


def drop_null_keys(silver: DataFrame) -> DataFrame:
    """Drop rows with a null city or date, and replace NaN with null."""
    return replace_nan_with_null(silver.filter(~any_null(CITY_DAY)))


def latest_daily_records(silver: DataFrame) -> DataFrame:
    """Return the latest record per city and day. Nulls are not filled from earlier runs."""
    return first_per_key(drop_null_keys(silver), CITY_DAY, latest_first_order(silver))


def run_snapshots(silver: DataFrame) -> DataFrame:
    """Return the first record per city and day within each run."""
    return first_per_key(
        drop_null_keys(silver), (*CITY_DAY, "run_folder"), run_order_columns(silver)
    )


def compact(silver: DataFrame) -> DataFrame:
    """Return the latest measures per city and day, with the first run, last run and number of runs containing it."""
    return (
        drop_null_keys(silver)
        .groupBy(*CITY_DAY)
        .agg(
            first_values(MEASURES, latest_first_order(silver)).alias("newest"),
            F.min("run_folder").alias("first_run"),
            F.max("run_folder").alias("last_run"),
            # There is at most one run per day, so the set stays small.
            F.size(F.collect_set("run_folder")).cast("long").alias("n_runs"),
        )
        .select(
            *CITY_DAY,
            *[f"newest.{name}" for name in MEASURES],
            "first_run",
            "last_run",
            "n_runs",
        )
    )
