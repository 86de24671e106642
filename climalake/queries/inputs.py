"""Input readers and run dates shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from climalake.operators.snapshots import latest_daily_records
from climalake.sources.archive import Archive

# Run dates for publishing gold and for the next two runs to fetch.
GOLD_RUN = date(2025, 3, 6)
FETCH_RUN = date(2025, 3, 11)
FOLLOWING_RUN = date(2025, 3, 12)


def read_silver(spark: SparkSession, archive_dir: str) -> DataFrame:
    return Archive(spark, archive_dir).read("silver_history")


def read_latest_days(spark: SparkSession, archive_dir: str) -> DataFrame:
    return latest_daily_records(read_silver(spark, archive_dir))


def read_locations(spark: SparkSession, archive_dir: str) -> DataFrame:
    return Archive(spark, archive_dir).read("locations")


def read_raw_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    return Archive(spark, archive_dir).read("raw_files")
