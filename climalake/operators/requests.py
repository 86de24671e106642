"""Plan a run's API requests and validate the responses."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from climalake.functions.payloads import (
    envelope_line,
    parse_json_strict,
    tag_payload,
    valid_object_or_null,
)
from climalake.schemas import DAILY_VARIABLES, LOCATIONS, TEXT, struct

LOOKBACK_DAYS = 30
MIN_ERROR_STATUS = 400
REQUEST_KEY = ("location_id", "start_date", "end_date")

# Request columns sent to the service as parameters of the same name.
REQUEST_PARAMETERS = (
    "latitude",
    "longitude",
    "daily",
    "timezone",
    "start_date",
    "end_date",
)


def lookback_range(run_date: date, days_back: int = LOOKBACK_DAYS) -> tuple[date, date]:
    """Return the inclusive start and end dates of the ``days_back`` days before ``run_date``."""
    if days_back < 1:
        raise ValueError("days_back must be at least 1")
    return run_date - timedelta(days_back), run_date - timedelta(1)


def plan_requests(
    locations: DataFrame,
    run_date: date,
    days_back: int = LOOKBACK_DAYS,
    days_per_request: int | None = None,
) -> DataFrame:
    """Build requests that cover the lookback range exactly once per location.

    A range longer than ``days_per_request`` is split into chunks of that length, starting from its first day.
    """
    range_start, range_end = map(F.lit, lookback_range(run_date, days_back))
    if days_per_request is None or days_per_request >= days_back:
        start, end = range_start, range_end
    elif days_per_request >= 1:
        start = F.explode(
            F.sequence(
                range_start, range_end, F.make_dt_interval(F.lit(days_per_request))
            )
        )
        end = F.least(F.date_add("start_date", days_per_request - 1), range_end)
    else:
        raise ValueError("days_per_request must be at least 1")
    return locations.select(
        *LOCATIONS.names,
        F.lit(",".join(DAILY_VARIABLES.values())).alias("daily"),
        F.lit("auto").alias("timezone"),
        start.alias("start_date"),
    ).withColumn("end_date", end)


def with_fault(responses: DataFrame) -> DataFrame:
    """Add ``n_days`` (the length of a response's ``daily.time``) and ``fault`` (null for a valid response).

    ``fault`` is the first of ``timeout``, ``http_error``, ``bad_json`` and ``no_days`` that applies.
    """
    status, body = F.col("status"), F.col("body")
    days = F.from_json(body, struct(daily=struct(time=ArrayType(TEXT))))["daily"][
        "time"
    ]
    fault = (
        F.when(status.isNull(), "timeout")
        .when(status >= MIN_ERROR_STATUS, "http_error")
        .when(valid_object_or_null(F.col("_parsed")).isNull(), "bad_json")
        .when(F.col("n_days").isNull(), "no_days")
    )
    return (
        responses.withColumns(
            {
                "_parsed": parse_json_strict(body, struct()),
                "n_days": F.array_size(days).cast("long"),
            }
        )
        .withColumn("fault", fault)
        .drop("_parsed")
    )


def resolve_request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one outcome per request, with its distinct response count in ``attempts``.

    The first valid response supplies ``response_id``, ``n_days`` and the tagged ``payload``. If there is
    none, those are null and ``status`` and ``fault`` come from the last response. A request with no
    response at all gets the fault ``no_answer``.
    """
    sort_columns = ("attempt", "response_id", "status")
    response_summary = (
        with_fault(responses)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count_distinct("response_id").alias("attempts"),
            F.min(
                F.when(
                    F.col("fault").isNull(), F.struct(*sort_columns, "n_days", "body")
                )
            ).alias("good"),
            F.max(F.struct(*sort_columns, "fault")).alias("last"),
        )
    )
    failed = F.col("good").isNull()
    tags = {f"_{name}": F.col(name) for name in ("city_code", "start_date", "end_date")}
    return requests.join(response_summary, list(REQUEST_KEY), "left").select(
        *REQUEST_KEY,
        "city_code",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.when(failed, F.col("last.status"))
        .otherwise(F.col("good.status"))
        .alias("status"),
        F.when(failed, F.coalesce("last.fault", F.lit("no_answer"))).alias("fault"),
        "good.response_id",
        "good.n_days",
        tag_payload(F.col("good.body"), tags).alias("payload"),
    )


def build_raw_documents(outcomes: DataFrame, run_date: date) -> DataFrame:
    """Build a run's raw documents, with one envelope per payload so that no single row holds an entire run."""
    run_date_col = F.lit(run_date)
    return outcomes.select(
        run_date_col.alias("run_folder"),
        envelope_line(run_date_col, F.col("payload")).alias("content"),
    )
