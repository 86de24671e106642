"""Data quality queries for raw files, silver runs, revisions and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climalake.quality import coverage, raw, revisions, silver, validation
from climalake.queries.inputs import (
    GOLD_RUN,
    read_locations,
    read_raw_files,
    read_silver,
)
from climalake.sources.archive import Archive
from climalake.sources.lake import Lake
from climalake.sources.scratch import scratch_folder


def raw_file_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Audit every landed file and quarantine the unreadable ones with their content."""
    return raw.audit_files(
        read_raw_files(spark, archive_dir),
        Lake(spark, scratch_folder(spark)).quarantine,
    )


def payload_metadata(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Extract the payload metadata that cleaning drops: coordinates, elevation, time zone, units and new fields."""
    return raw.payload_metadata(read_raw_files(spark, archive_dir))


def payload_defects(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find payloads that lose days or keys during cleaning."""
    return raw.payload_defects(read_raw_files(spark, archive_dir))


def unit_corrections(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List daily records delivered in Fahrenheit or inches, with their values converted to Celsius and mm."""
    return raw.unit_corrections(read_raw_files(spark, archive_dir))


def check_constraints(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the null and duplicate keys in each silver run before loading."""
    return silver.key_violations(read_silver(spark, archive_dir))


def silver_quality(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Profile each silver run: size, coverage, and missing and implausible values."""
    return silver.profile_runs(read_silver(spark, archive_dir))


def validate_silver(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Quarantine impossible values and spikes, and store each day's latest valid temperatures and precipitation."""
    report = validation.validate_silver(
        Lake(spark, scratch_folder(spark)), read_silver(spark, archive_dir)
    )
    return spark.read.parquet(report.path)


def rain_overcount(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure how much overlapping runs inflate each city's monthly precipitation."""
    return revisions.rain_overcount(read_silver(spark, archive_dir))


def revision_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return every version of each city-day with the range of runs in which it was valid (SCD Type 2)."""
    return revisions.revision_history(read_silver(spark, archive_dir))


def revision_by_age(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure the frequency and magnitude of revisions by observation age."""
    return revisions.revision_by_age(read_silver(spark, archive_dir))


def warehouse_drift(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile the warehouse with the latest silver: count matching, stale, missing and orphaned days per city."""
    archive = Archive(spark, archive_dir)
    return revisions.warehouse_drift(
        archive.read("silver_history"), archive.read("wh_daily")
    )


def missing_day_requests(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Convert the gaps in each listed city's history into date ranges to backfill."""
    return coverage.missing_day_requests(
        read_silver(spark, archive_dir), read_locations(spark, archive_dir), GOLD_RUN
    )


def location_freshness(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Classify each city as current, lagging, never fetched or no longer listed."""
    return coverage.location_freshness(
        read_silver(spark, archive_dir), read_locations(spark, archive_dir), GOLD_RUN
    )


def approx_coverage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate each run's distinct city-days and the lake's growth from a small stored summary per run."""
    summaries = coverage.CoverageSummaries(spark, scratch_folder(spark))
    summaries.add_new_runs(read_silver(spark, archive_dir))
    return summaries.coverage()
