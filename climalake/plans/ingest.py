"""Fetch a run from the weather service and land it as raw JSON."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climalake.operators.requests import (
    LOOKBACK_DAYS,
    build_raw_documents,
    plan_requests,
    resolve_request_outcomes,
)
from climalake.sources.lake import Lake
from climalake.sources.scratch import materialize
from climalake.sources.service import HttpService, Service, default_locations

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingestion run. ``outcomes`` has one row per request, with its day count or fault."""

    run_date: date
    requests: int
    failed: int
    days: int
    outcomes: DataFrame

    @property
    def landed(self) -> bool:
        return self.requests > 0 and self.failed == 0


class FetchError(RuntimeError):
    """Raised when a run cannot be landed. ``report.outcomes`` shows which requests failed and why."""

    def __init__(self, report: IngestReport) -> None:
        super().__init__(
            f"run {report.run_date} was not landed: {report.failed} of {report.requests} requests failed"
        )
        self.report = report


def ingest_raw(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    locations: DataFrame | None = None,
    service: Service | None = None,
    days_back: int = LOOKBACK_DAYS,
    days_per_request: int | None = None,
) -> IngestReport:
    """Fetch the days before ``run_date`` (today by default) for every location and land them, all or nothing.

    Outcomes are first materialized to shared storage. The run's raw folder is overwritten only if every
    request has a valid response; otherwise it is left unchanged and :class:`FetchError` is raised.
    """
    run_date = run_date or date.today()
    locations = default_locations(spark) if locations is None else locations
    requests = plan_requests(locations, run_date, days_back, days_per_request)
    outcomes = materialize(
        resolve_request_outcomes(requests, (service or HttpService())(requests))
    )
    counts = outcomes.agg(
        F.count("*"), F.count("fault"), F.coalesce(F.sum("n_days"), F.lit(0))
    ).first()
    report = IngestReport(run_date, *counts, outcomes.drop("payload"))
    if not report.landed:
        raise FetchError(report)
    # Write payloads in location order, which is the tie-breaker for locations that share a city code.
    Lake(spark, data_dir).raw.replace_runs(
        build_raw_documents(outcomes.orderBy("location_id", "start_date"), run_date)
    )
    log.info(
        "landed run %s: %d requests, %d days", run_date, report.requests, report.days
    )
    return report
