"""Flatten raw JSON into silver rows without a shuffle.

The input has one row per landed document: ``file_id``, ``run_folder`` and the JSON text in ``content``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from climalake.functions.dates import parse_day
from climalake.functions.measures import temp_midpoint, temp_range
from climalake.functions.payloads import (
    complete_day_count,
    envelope_schema,
    length_or_zero,
    parse_json_strict,
    select_payload_schema,
    valid_object_or_null,
    zip_days,
)
from climalake.schemas import DAILY_VARIABLES

_CLEANED_FIELDS = select_payload_schema("_city_code", "daily")


def with_envelope(
    documents: DataFrame, payload: DataType = _CLEANED_FIELDS
) -> DataFrame:
    """Parse each document into an ``envelope`` column, which is null if any part fails to parse."""
    return (
        documents.withColumn(
            "_parsed", parse_json_strict(F.col("content"), envelope_schema(payload))
        )
        .withColumn("envelope", valid_object_or_null(F.col("_parsed")))
        .drop("_parsed")
    )


def payload_count() -> Column:
    """Return the number of payloads in ``envelope``."""
    return length_or_zero(F.col("envelope.data")).cast("long")


def row_count() -> Column:
    """Return the number of silver rows that ``envelope`` produces."""
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(
            "envelope.data",
            zero,
            lambda acc, payload: acc + complete_day_count(payload["daily"]),
        ),
        zero,
    )


def unnest_payloads(
    parsed: DataFrame, payloads: Column | str = "envelope.data"
) -> DataFrame:
    """Explode to one row per ``payload``, with its 1-based ``position`` in the document."""
    # A plain explode makes Spark add a filter for empty arrays, which would parse every document again.
    return (
        parsed.select(
            "file_id",
            "run_folder",
            F.posexplode_outer(payloads).alias("index", "payload"),
        )
        .filter(F.col("index").isNotNull())
        .select(
            "file_id",
            (F.col("index") + 1).cast("long").alias("position"),
            "run_folder",
            "payload",
        )
    )


def to_silver_rows(parsed: DataFrame) -> DataFrame:
    """Return one typed row per payload and day, with the eight silver columns plus lineage columns.

    The run date comes from the folder, not the envelope. Duplicates are kept, as are rows with a
    missing city or an invalid date. ``row_id`` increases in source order within each file.
    """
    day = F.col("day")
    measures = {name: day[variable] for name, variable in DAILY_VARIABLES.items()}
    return (
        unnest_payloads(parsed)
        .withColumn("day", F.explode(zip_days(F.col("payload.daily"))))
        .select(
            F.col("run_folder").alias("run_date"),
            F.col("payload._city_code").alias("city_code"),
            parse_day(day["time"]).alias("date"),
            *[value.alias(name) for name, value in measures.items()],
            temp_midpoint(measures["temp_max"], measures["temp_min"]).alias("temp_avg"),
            temp_range(measures["temp_max"], measures["temp_min"]).alias("temp_range"),
            "file_id",
            F.monotonically_increasing_id().alias("row_id"),
            "run_folder",
        )
    )
