"""Rebuild a lost warehouse to the state the daily schedule would have produced.

The scheduled job builds gold from all runs to date and loads it, skipping existing keys. Each key
therefore keeps the values from the first run that contained it. These can be computed for all runs
in a single pass instead of rebuilding gold once per run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake import schemas
from climalake.operators.columns import round_measures
from climalake.operators.gold import KPI_NAMES, finalize_monthly_kpis
from climalake.operators.keyed import OnConflict, first_per_key
from climalake.operators.snapshots import drop_null_keys
from climalake.operators.totals import (
    MERGE_AGGREGATES,
    DAILY_MEASURES,
    DAY_TOTALS,
    daily_values,
    day_totals,
    month_totals,
)
from climalake.plans.load import LOADED_SILVER_COLUMNS, load_rows
from climalake.schemas import CITY_DAY, CITY_MONTH
from climalake.session import cached, run_concurrently
from climalake.sources.lake import ParquetRuns
from climalake.sources.warehouse import Table, Warehouse


def totals_by_run(
    aggregate_fn: Callable[..., DataFrame], silver: DataFrame
) -> DataFrame:
    """Aggregate rows with non-null keys separately for each ``run_date``."""
    return aggregate_fn(drop_null_keys(silver), F.col("run_folder").alias("run_date"))


def _earliest_rows(silver: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first-ranked rows per group, including ties. Each task drops most other rows before the shuffle."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(order_by))
    return (
        drop_null_keys(silver)
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("_rank")
    )


def _finalize_daily_values(totals: DataFrame) -> DataFrame:
    return round_measures(totals.select("*", *daily_values()), DAILY_MEASURES)


def first_published_days(silver: DataFrame) -> DataFrame:
    """Return each city-day's gold values from the first run that contained it."""
    return _finalize_daily_values(
        totals_by_run(day_totals, _earliest_rows(silver, CITY_DAY, "run_folder"))
    )


def first_published_months(silver: DataFrame) -> DataFrame:
    """Return each city-month's KPIs from the first run that contained any of its days."""
    return finalize_monthly_kpis(
        first_per_key(totals_by_run(month_totals, silver), CITY_MONTH, ["run_date"])
    )


def oldest_day_totals(totals: DataFrame) -> DataFrame:
    """Filter totals per city, day and ``run_date`` to those that contribute to a city's oldest day as of any run.

    Any run so far that contains the running minimum date also has it as its own minimum. New rows can
    only move that date earlier, so the rows dropped here never become relevant.
    """
    oldest_per_run = first_per_key(totals, ("city_code", "run_date"), ["date"])
    running_min_date = F.min("date").over(
        Window.partitionBy("city_code").orderBy("run_date")
    )
    return (
        oldest_per_run.withColumn("oldest", running_min_date)
        .filter("date = oldest")
        .drop("oldest")
    )


def kpis_by_run(oldest_totals: DataFrame, runs: Sequence[date]) -> DataFrame:
    """Compute daily KPIs from :func:`oldest_day_totals` as of each run, for every city seen up to that run."""
    cumulative_window = Window.partitionBy(*CITY_DAY).orderBy("run_date")
    versions = oldest_totals.select(
        "city_code",
        F.col("run_date").alias("since"),
        F.lead("run_date")
        .over(Window.partitionBy("city_code").orderBy("run_date"))
        .alias("until"),
        *[
            MERGE_AGGREGATES[name](name).over(cumulative_window).alias(name)
            for name in DAY_TOTALS
        ],
    )
    covered_runs = F.filter(
        F.lit(list(runs)).cast("array<date>"),
        lambda run: (run >= F.col("since"))
        & (F.col("until").isNull() | (run < F.col("until"))),
    )
    return (
        _finalize_daily_values(versions)
        .withColumnsRenamed(KPI_NAMES)
        .withColumn("run_date", F.explode(covered_runs))
    )


def replay_runs(silver: DataFrame, warehouse: Warehouse, rejected: ParquetRuns) -> None:
    """Create and load the four warehouse tables. Silver rows with a null key are written to ``rejected``."""
    runs = [run for (run,) in silver.select("run_folder").distinct().collect()]
    silver_table, *gold_tables = (
        warehouse.table(spec) for spec in schemas.WAREHOUSE_TABLES
    )
    oldest_days = _earliest_rows(silver, ("city_code", "run_folder"), "date")
    kpis = kpis_by_run(oldest_day_totals(totals_by_run(day_totals, oldest_days)), runs)
    gold_dfs = (first_published_days(silver), first_published_months(silver), kpis)

    def load_table(table: Table, df: DataFrame) -> None:
        with cached(df.select(*table.spec.columns)) as source_df:
            table.merge(source_df, OnConflict.SKIP)

    run_concurrently(
        silver.sparkSession,
        partial(
            load_rows,
            silver,
            silver_table,
            LOADED_SILVER_COLUMNS,
            OnConflict.SKIP,
            rejected,
        ),
        *[
            partial(load_table, table, df)
            for table, df in zip(gold_tables, gold_dfs, strict=True)
        ],
    )
