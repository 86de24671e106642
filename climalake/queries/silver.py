"""Queries that build, preview and compact the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.operators.columns import replace_nan_with_null
from climalake.plans import silver
from climalake.queries.inputs import read_silver
from climalake.schemas import DATE, SILVER, SILVER_COLUMNS, struct
from climalake.session import create_small_dataframe
from climalake.sources.archive import Archive
from climalake.sources.lake import Lake
from climalake.sources.previews import read_previews, write_run_previews
from climalake.sources.scratch import scratch_folder


def build_silver(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Flatten the latest raw run into typed daily rows and return the rows written to silver."""
    lake, _ = Archive(spark, archive_dir).restore("raw_files")
    report = silver.build_silver(spark, lake.root)
    return lake.silver.rows([report.run_date]).select(*SILVER_COLUMNS)


def rerun_silver(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reprocess every raw run into the existing silver layer, then summarize each stored run."""
    lake, _ = Archive(spark, archive_dir).restore("raw_files", "silver_history")
    cleaned_runs = [report.run_date for report in silver.clean_runs(spark, lake.root)]
    run_stats_df = (
        replace_nan_with_null(lake.silver.rows())
        .groupBy("run_folder")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("city_code").alias("n_cities"),
            F.count("precip_mm").alias("n_precip"),
            F.max("temp_max").alias("highest_temp"),
        )
    )
    return (
        create_small_dataframe(
            spark, [(run,) for run in lake.silver.runs()], struct(run_folder=DATE)
        )
        .withColumn("cleaned", F.col("run_folder").isin(cleaned_runs))
        .join(run_stats_df, "run_folder", "left")
        .fillna(0, ["n_rows", "n_cities", "n_precip"])
    )


def csv_previews(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write the first 200 rows of every silver run as CSV and read the previews back."""
    previews = Lake(spark, scratch_folder(spark)).previews("silver")
    write_run_previews(read_silver(spark, archive_dir), SILVER_COLUMNS, previews)
    return read_previews(previews, SILVER)


def compact_silver(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compact silver to one row per city and day, with its latest values and the runs that contained it."""
    return silver.compact_silver(
        Lake(spark, scratch_folder(spark)), read_silver(spark, archive_dir)
    )
