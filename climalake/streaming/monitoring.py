"""Streaming jobs that monitor ingestion: run completeness and API health.

Both count events that may be duplicated, so each keeps a deduplication table alongside its summary.
The summary is updated first: if the job fails between the two writes, the replayed batch skips the
summary based on its label and writes only to the deduplication table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from climalake.functions.payloads import complete_day_count
from climalake.operators.flatten import unnest_payloads, with_envelope
from climalake.operators.keyed import rows_to_insert
from climalake.operators.requests import MIN_ERROR_STATUS
from climalake.schemas import TIMESTAMP_NTZ, DATE, INT, LONG, TEXT, TableSpec, struct
from climalake.session import cached
from climalake.sources.warehouse import ParquetTable
from climalake.streaming.job import StreamJob, batch_label

HEALTH_WINDOW = "10 minutes"

_DELIVERIES = TableSpec(
    "deliveries",
    struct(run_folder=DATE, city_code=TEXT),
    keys=("run_folder", "city_code"),
    time_key="run_folder",
    period="month",
)
_RUN_STATUS = TableSpec(
    "run_status",
    struct(
        run_folder=DATE,
        n_files=LONG,
        last_landed_at=TIMESTAMP_NTZ,
        n_delivered=LONG,
        n_missing=LONG,
        n_unlisted=LONG,
        complete=BooleanType(),
    ),
    keys=("run_folder",),
)

_CALLS = TableSpec(
    "calls",
    struct(response_id=LONG, requested_at=TIMESTAMP_NTZ),
    keys=("response_id", "requested_at"),
    time_key="requested_at",
    period="month",
)
_CALL_COUNTS = ("n_calls", "n_retries", "n_http_errors", "n_timeouts")
_CALL_SUMS = (*_CALL_COUNTS, "n_timed", "total_ms")
_HEALTH = TableSpec(
    "fetch_health",
    struct(window_start=TIMESTAMP_NTZ, **dict.fromkeys(_CALL_SUMS, LONG), max_ms=INT),
    keys=("window_start",),
    time_key="window_start",
    period="month",
)


class RunCompleteness(StreamJob):
    """Tracks how many of the expected cities have at least one day of data in each run."""

    def __init__(self, spark: SparkSession, folder: str, locations: DataFrame) -> None:
        super().__init__(spark, folder)
        self.listed = locations.select(
            "city_code", F.lit(True).alias("listed")
        ).distinct()
        self.n_listed = self.listed.count()
        self.deliveries = ParquetTable.open(spark, f"{folder}/deliveries", _DELIVERIES)
        self.status = ParquetTable.open(spark, f"{folder}/status", _RUN_STATUS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = (
            unnest_payloads(with_envelope(batch_df))
            .filter(
                F.col("payload._city_code").isNotNull()
                & (complete_day_count(F.col("payload.daily")) > 0)
            )
            .select("run_folder", F.col("payload._city_code").alias("city_code"))
            .distinct()
        )
        file_stats_df = batch_df.groupBy("run_folder").agg(
            F.count_distinct("file_id").alias("n_files"),
            F.max("landed_at").alias("last_landed_at"),
        )
        with cached(
            rows_to_insert(
                deliveries_df, self.deliveries.read_around(batch_df), _DELIVERIES.keys
            )
        ) as new_df:
            city_counts_df = (
                new_df.join(self.listed, "city_code", "left")
                .groupBy("run_folder")
                .agg(
                    F.count("listed").alias("n_delivered"),
                    F.count_if(F.col("listed").isNull()).alias("n_unlisted"),
                )
            )
            self.status.revise(
                file_stats_df.unionByName(city_counts_df, allowMissingColumns=True),
                self._add,
                batch_label(batch_id),
            )
            self.deliveries.append(new_df)

    def _add(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        n_missing = self.n_listed - F.col("n_delivered")
        return (
            existing_df.unionByName(incoming_df, allowMissingColumns=True)
            .groupBy("run_folder")
            .agg(
                F.max("last_landed_at").alias("last_landed_at"),
                *[
                    F.zeroifnull(F.sum(name)).alias(name)
                    for name in ("n_files", "n_delivered", "n_unlisted")
                ],
            )
            .withColumns({"n_missing": n_missing, "complete": n_missing == 0})
        )

    def result(self) -> DataFrame:
        return self.status.read()


class FetchHealth(StreamJob):
    """Aggregates API calls, retries, errors, timeouts and latency over ten-minute tumbling windows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.calls = ParquetTable.open(spark, f"{folder}/calls", _CALLS)
        self.health = ParquetTable.open(spark, f"{folder}/health", _HEALTH)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        calls_df = batch_df.select(
            *_CALLS.keys, "attempt", "status", "elapsed_ms"
        ).distinct()
        with cached(
            rows_to_insert(calls_df, self.calls.read_around(batch_df), _CALLS.keys)
        ) as new_df:
            metrics_df = new_df.groupBy(
                F.window("requested_at", HEALTH_WINDOW)["start"].alias("window_start")
            ).agg(
                F.count("*").alias("n_calls"),
                F.count_if(F.col("attempt") > 1).alias("n_retries"),
                F.count_if(F.col("status") >= MIN_ERROR_STATUS).alias("n_http_errors"),
                F.count_if(F.col("status").isNull()).alias("n_timeouts"),
                F.count("elapsed_ms").alias("n_timed"),
                F.sum("elapsed_ms").alias("total_ms"),
                F.max("elapsed_ms").alias("max_ms"),
            )
            self.health.revise(metrics_df, self._add, batch_label(batch_id))
            self.calls.append(new_df)

    @staticmethod
    def _add(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in _CALL_SUMS]
        return (
            existing_df.unionByName(incoming_df)
            .groupBy("window_start")
            .agg(*sums, F.max("max_ms").alias("max_ms"))
        )

    def result(self) -> DataFrame:
        mean_latency = F.try_divide("total_ms", "n_timed").alias("mean_ms")
        return self.health.read().select(
            "window_start", *_CALL_COUNTS, mean_latency, "max_ms"
        )
