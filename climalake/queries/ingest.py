"""Ingestion queries that plan, fetch and land raw runs."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.operators.requests import plan_requests
from climalake.plans import ingest
from climalake.queries.inputs import FETCH_RUN, FOLLOWING_RUN, read_locations
from climalake.sources.archive import Archive
from climalake.sources.service import (
    SERVICE_URL,
    HttpClient,
    HttpService,
    ReplayService,
    Service,
)

log = logging.getLogger(__name__)

SERVICE_URL_SETTING = "spark.climalake.serviceUrl"


def _try_ingest_run(
    archive: Archive, run_date: date | None, service: Service
) -> DataFrame:
    """Attempt to ingest a run and return each request's outcome, with a ``landed`` flag for the run."""
    lake, _ = archive.restore()
    try:
        report = ingest.ingest_raw(
            archive.spark, lake.root, run_date, archive.read("locations"), service
        )
    except ingest.FetchError as error:
        log.warning("%s", error)
        report = error.report
    return report.outcomes.withColumn("landed", F.lit(report.landed))


def ingest_raw(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Atomically ingest a run from recorded API responses and return the days fetched per location."""
    archive = Archive(spark, archive_dir)
    outcomes = _try_ingest_run(
        archive, FETCH_RUN, ReplayService(archive.read("api_responses"))
    )
    return outcomes.select(
        "location_id",
        "city_code",
        "start_date",
        "end_date",
        "response_id",
        "n_days",
        "landed",
    )


def ingest_raw_outage(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Attempt the following run from recorded API responses and return the failed requests that blocked it."""
    archive = Archive(spark, archive_dir)
    outcomes = _try_ingest_run(
        archive, FOLLOWING_RUN, ReplayService(archive.read("api_responses"))
    )
    return outcomes.filter(F.col("fault").isNotNull()).select(
        "location_id", "city_code", "attempts", "status", "fault"
    )


def ingest_live(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Fetch today's run from the remote service over HTTP and return the days fetched or the error per location.

    If the service is unreachable, every row has a ``fault`` and no data is landed.
    """
    service = HttpService(HttpClient(spark.conf.get(SERVICE_URL_SETTING, SERVICE_URL)))
    return _try_ingest_run(Archive(spark, archive_dir), None, service).drop(
        "response_id"
    )


def backfill_requests(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Plan requests to backfill 1,000 days of history for every location in 180-day chunks."""
    requests = plan_requests(
        read_locations(spark, archive_dir),
        FETCH_RUN,
        days_back=1000,
        days_per_request=180,
    )
    return requests.withColumns(
        {name: F.col(name).cast("string") for name in ("start_date", "end_date")}
    )
