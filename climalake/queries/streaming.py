"""Streaming queries that replay an archive in batches, stopping and restarting the stream between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climalake.schemas import MONTHLY_KPIS_TABLE, SILVER_COLUMNS, SILVER_TABLE
from climalake.sources.archive import ARCHIVED_TABLES, Archive
from climalake.sources.lake import Lake
from climalake.sources.scratch import scratch_folder
from climalake.streaming.arrivals import Inbox, split_into_batches, replay_batches
from climalake.streaming.cleaning import IncrementalSilver, LatestSilverUpsert
from climalake.streaming.job import StreamJob
from climalake.streaming.monitoring import FetchHealth, RunCompleteness
from climalake.streaming.publishing import IncrementalPublish
from climalake.streaming.weather import Alerts, CurrentConditions, DailyRollup

# Dataset name -> (arrival time column, number of batches).
_ARRIVAL_BATCH_CONFIG = {
    "raw_files": ("landed_at", 2),
    "silver_history": ("run_folder", 3),
    "api_responses": ("requested_at", 3),
}


def _arrival_batches(archive: Archive, dataset: str) -> list[DataFrame]:
    return split_into_batches(archive.read(dataset), *_ARRIVAL_BATCH_CONFIG[dataset])


def _replay_raw_files(job: StreamJob, archive: Archive, lake: Lake) -> None:
    replay_batches(
        job, lake.raw.stream(), lake.raw.append, _arrival_batches(archive, "raw_files")
    )


def _replay_silver_files(job: StreamJob, archive: Archive) -> None:
    lake, _ = archive.restore()
    replay_batches(
        job,
        lake.silver.stream(),
        lake.silver.append,
        _arrival_batches(archive, "silver_history"),
    )


def _replay_log(job: StreamJob, archive: Archive, dataset: str) -> None:
    inbox = Inbox(
        archive.spark, scratch_folder(archive.spark), archive.read(dataset).schema
    )
    replay_batches(
        job, inbox.stream(), inbox.append, _arrival_batches(archive, dataset)
    )


def incremental_silver(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Clean raw JSON files exactly once as they arrive and return the silver rows of all runs."""
    archive = Archive(spark, archive_dir)
    lake, _ = archive.restore()
    _replay_raw_files(IncrementalSilver(lake), archive, lake)
    return lake.silver.rows().select(*SILVER_COLUMNS)


def incremental_publish(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Refresh silver, gold and the four warehouse tables after each batch of raw files and return the monthly KPIs."""
    archive = Archive(spark, archive_dir)
    lake, warehouse = archive.restore(*ARCHIVED_TABLES)
    _replay_raw_files(IncrementalPublish(lake, warehouse), archive, lake)
    return warehouse.table(MONTHLY_KPIS_TABLE).read().drop("run_date")


def stream_upsert_silver(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Upsert the latest values into the warehouse's silver table. A late, older run never overwrites a newer one."""
    archive = Archive(spark, archive_dir)
    _, warehouse = archive.restore("wh_silver")
    table = warehouse.table(SILVER_TABLE)
    _replay_log(LatestSilverUpsert(table), archive, "raw_files")
    return table.read()


def stream_run_completeness(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Track how many listed cities each run has delivered, and whether it is complete."""
    archive = Archive(spark, archive_dir)
    job = RunCompleteness(spark, scratch_folder(spark), archive.read("locations"))
    _replay_log(job, archive, "raw_files")
    return job.result()


def stream_fetch_health(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Monitor API calls, retries, errors, timeouts and latency in ten-minute windows."""
    job = FetchHealth(spark, scratch_folder(spark))
    _replay_log(job, Archive(spark, archive_dir), "api_responses")
    return job.result()


def stream_daily_rollup(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Maintain the gold daily values from the silver stream, including backfills that arrive years late."""
    job = DailyRollup(spark, scratch_folder(spark))
    _replay_silver_files(job, Archive(spark, archive_dir))
    return job.result()


def stream_current_conditions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Maintain each city's latest daily record and rolling averages from the silver stream."""
    job = CurrentConditions(spark, scratch_folder(spark))
    _replay_silver_files(job, Archive(spark, archive_dir))
    return job.result()


def stream_alerts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Emit one alert per city-day with extreme weather, deduplicated across overlapping runs."""
    job = Alerts(spark, scratch_folder(spark))
    _replay_silver_files(job, Archive(spark, archive_dir))
    return job.result()
