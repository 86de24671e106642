"""Coverage and freshness checks for the cities and dates in the lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from climalake.operators.columns import any_null
from climalake.operators.keyed import OnConflict
from climalake.operators.requests import LOOKBACK_DAYS, lookback_range
from climalake.operators.series import preceding_days_window, full_series_window
from climalake.operators.snapshots import latest_daily_records, drop_null_keys
from climalake.schemas import CITY_DAY, DATE, LONG, OBSERVED, TableSpec, struct
from climalake.sources.warehouse import ParquetTable

# 2**14 registers: a sketch of at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14

_SUMMARIES = TableSpec(
    "run_summaries",
    struct(run_folder=DATE, n_rows=LONG, city_days=BinaryType(), cities=BinaryType()),
    keys=("run_folder",),
)


def missing_day_requests(
    silver: DataFrame,
    locations: DataFrame,
    run_date: date,
    days_back: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find each listed city's ranges of missing or incomplete days, up to the day before ``run_date``.

    A city's history is expected from its first date and must cover at least the run's lookback range.
    Gaps are derived from the intervals between complete days, which avoids generating a date spine.
    """
    lookback_start, lookback_end = lookback_range(run_date, days_back)
    latest_days = latest_daily_records(silver.filter(F.col("date") <= lookback_end))
    # A sentinel row on the run date, marked complete, closes each listed city's trailing gap.
    sentinels = (
        locations.select("city_code")
        .distinct()
        .select("city_code", F.lit(run_date), F.lit(True))
    )
    last_complete = F.max(F.when(F.col("complete"), F.col("date"))).over(
        preceding_days_window()
    )
    first_expected = F.least(
        F.min("date").over(full_series_window()), F.lit(lookback_start)
    )
    return (
        latest_days.select(*CITY_DAY, (~any_null(OBSERVED)).alias("complete"))
        .union(sentinels)
        .withColumns(
            {
                "listed": F.max("date").over(full_series_window()) == run_date,
                "start_date": F.coalesce(F.date_add(last_complete, 1), first_expected),
            }
        )
        .filter(
            F.col("listed") & F.col("complete") & (F.col("start_date") < F.col("date"))
        )
        .select(
            "city_code",
            "start_date",
            F.date_sub("date", 1).alias("end_date"),
            F.datediff("date", "start_date").cast("long").alias("n_days"),
        )
    )


def location_freshness(
    silver: DataFrame, locations: DataFrame, run_date: date
) -> DataFrame:
    """Classify each city as ``current``, ``lagging``, ``never_fetched`` or ``unlisted`` as of ``run_date``."""
    fetch_stats = (
        drop_null_keys(silver)
        .groupBy("city_code")
        .agg(
            F.count_distinct("run_folder").alias("n_runs"),
            F.max("run_folder").alias("last_run"),
            F.max("date").alias("last_date"),
        )
    )
    _, last_expected = lookback_range(run_date)
    state = (
        F.when(F.col("n_locations") == 0, "unlisted")
        .when(F.col("n_runs") == 0, "never_fetched")
        .when(F.col("days_behind") > 0, "lagging")
        .otherwise("current")
    )
    return (
        locations.groupBy("city_code")
        .agg(F.count("*").alias("n_locations"))
        .join(fetch_stats, "city_code", "full")
        .fillna(0, ["n_locations", "n_runs"])
        .withColumn(
            "days_behind", F.datediff(F.lit(last_expected), "last_date").cast("long")
        )
        .withColumn("state", state)
    )


class CoverageSummaries:
    """Compact per-run HyperLogLog sketches for estimating the lake's growth without scanning silver."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = ParquetTable.open(spark, folder, _SUMMARIES)

    def summarize(self, silver: DataFrame) -> None:
        """Compute and upsert a summary for each run in ``silver``."""
        summaries = (
            drop_null_keys(silver)
            .groupBy("run_folder")
            .agg(
                F.count("*").alias("n_rows"),
                F.hll_sketch_agg(F.xxhash64(*CITY_DAY), SKETCH_BITS).alias("city_days"),
                # Hash first because sketches ignore the empty string, which is a valid city code.
                F.hll_sketch_agg(F.xxhash64("city_code"), SKETCH_BITS).alias("cities"),
            )
        )
        self.table.merge(summaries, OnConflict.UPDATE)

    def add_new_runs(self, silver: DataFrame) -> None:
        """Summarize runs that have no summary yet, without reading the other runs' files."""
        summarized_runs = [
            run for (run,) in self.table.read().select("run_folder").collect()
        ]
        self.summarize(silver.filter(~F.col("run_folder").isin(summarized_runs)))

    def coverage(self) -> DataFrame:
        """Return each run's row count and estimated distinct city-days, plus cumulative city-day and city estimates."""
        cumulative_window = Window.partitionBy("counted").orderBy("run_folder")
        estimates = (
            self.table.read()
            .unpivot(
                ["run_folder", "n_rows"], ["city_days", "cities"], "counted", "sketch"
            )
            .withColumn("union", F.hll_union_agg("sketch").over(cumulative_window))
            .groupBy("run_folder", "n_rows")
            .pivot("counted", ["city_days", "cities"])
            .agg(
                F.max(F.hll_sketch_estimate("sketch")).alias("in_run"),
                F.max(F.hll_sketch_estimate("union")).alias("so_far"),
            )
        )
        run_city_days = F.col("city_days_in_run").alias("city_days")
        return estimates.select(
            "run_folder", "n_rows", run_city_days, "city_days_so_far", "cities_so_far"
        )
