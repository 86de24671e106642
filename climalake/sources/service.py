"""Weather API services, which map a DataFrame of requests to a DataFrame of responses.

Responses follow ``schemas.RESPONSES``, with one row per attempt.
"""

from __future__ import annotations

import json
import sys
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Any
from urllib import error, parse, request

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from climalake.operators.requests import (
    MIN_ERROR_STATUS,
    REQUEST_KEY,
    REQUEST_PARAMETERS,
)
from climalake.schemas import LOCATIONS, RESPONSES
from climalake.session import create_small_dataframe
from climalake.sources.scratch import materialize

Service = Callable[[DataFrame], DataFrame]
Transport = Callable[[str, Mapping[str, Any], float], tuple[int | None, str | None]]

# Public forecast endpoint, with the default request timeout and retry limit.
SERVICE_URL = "https://api.open-meteo.com/v1/forecast"
TIMEOUT_SECONDS = 30
MAX_RETRIES = 3

# Locations fetched when none are provided: (city code, latitude, longitude).
DEFAULT_LOCATIONS = (
    ("BUE", -34.61, -58.38),
    ("SCL", -33.45, -70.66),
    ("MAD", 40.42, -3.70),
    ("MIA", 25.76, -80.19),
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def default_locations(spark: SparkSession) -> DataFrame:
    return create_small_dataframe(
        spark,
        [(index, *location) for index, location in enumerate(DEFAULT_LOCATIONS, 1)],
        LOCATIONS,
    )


@dataclass(frozen=True)
class ReplayService:
    """Serves responses from a log of earlier calls, so a run can be re-ingested offline."""

    log: DataFrame
    retries: int = MAX_RETRIES

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        return self.log.where(F.col("attempt") <= 1 + self.retries).join(
            requests_df, list(REQUEST_KEY), "left_semi"
        )


def http_get(
    url: str, parameters: Mapping[str, Any], timeout: float
) -> tuple[int | None, str | None]:
    """Send a GET request and return its status and body. Both are None if no response is received."""
    try:
        with request.urlopen(
            f"{url}?{parse.urlencode(parameters)}", timeout=timeout
        ) as response:
            return response.status, response.read().decode(errors="replace")
    except error.HTTPError as exc:
        return exc.code, str(exc.reason)
    except (OSError, HTTPException):
        return None, None


def _has_daily_data(status: int | None, body: str | None) -> bool:
    try:
        return status < MIN_ERROR_STATUS and isinstance(
            json.loads(body)["daily"]["time"], list
        )
    except (KeyError, TypeError, ValueError):
        return False


@dataclass(frozen=True)
class HttpClient:
    """Sends the requests of a single Spark task sequentially.

    After all requests are sent, the failed ones are retried together with exponential backoff, so
    during an outage a task sleeps ``retries`` times regardless of how many requests it has.
    """

    url: str = SERVICE_URL
    timeout: float = TIMEOUT_SECONDS
    retries: int = MAX_RETRIES
    first_pause: float = 1.0
    transport: Transport = http_get

    def fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(RESPONSES)
        pending = (
            request_row for batch in batches for request_row in batch.to_pylist()
        )
        for attempt in range(1, self.retries + 2):
            failed = []
            for request_row in pending:
                response = self._call(request_row, attempt)
                if not _has_daily_data(response["status"], response["body"]):
                    failed.append(request_row)
                yield pa.RecordBatch.from_pylist([response], schema)
            if failed and attempt <= self.retries:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            pending = failed

    def _call(self, request_row: Mapping[str, Any], attempt: int) -> dict[str, Any]:
        parameters = {name: str(request_row[name]) for name in REQUEST_PARAMETERS}
        requested_at = datetime.now(UTC).replace(tzinfo=None)
        start_time = time.monotonic()
        status, body = self.transport(self.url, parameters, self.timeout)
        return {
            **request_row,
            "response_id": uuid.uuid4().int >> 65,
            "attempt": attempt,
            "requested_at": requested_at,
            "status": status,
            "elapsed_ms": round(1000 * (time.monotonic() - start_time)),
            "body": body,
        }


@dataclass(frozen=True)
class HttpService:
    """Calls the API from the executors, using ``max_connections`` tasks to cap concurrent requests."""

    client: HttpClient = HttpClient()
    max_connections: int = 8

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        partitioned_df = requests_df.repartition(self.max_connections, *REQUEST_KEY)
        # Materialize eagerly so later actions or executor loss cannot repeat a completed task's API calls.
        return materialize(partitioned_df.mapInArrow(self.client.fetch, RESPONSES))
