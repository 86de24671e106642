"""Audit the contents of raw documents, including data that cleaning silently drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.functions.dates import parse_day
from climalake.functions.measures import round_tenths
from climalake.functions.payloads import (
    array_lengths,
    complete_day_count,
    length_or_zero,
    select_payload_schema,
    zip_days,
)
from climalake.operators.columns import any_of
from climalake.operators.flatten import (
    payload_count,
    row_count,
    unnest_payloads,
    with_envelope,
)
from climalake.schemas import DAILY_VARIABLES, PAYLOAD, TEXT
from climalake.sources.lake import ParquetRuns
from climalake.sources.scratch import materialize

_PAYLOAD_KEY = ("file_id", "position", "run_folder")
_SITE_FIELDS = ("latitude", "longitude", "elevation", "timezone", "utc_offset_seconds")

# Conversions to °C and mm as (unit, offset, scale), where metric = (value - offset) * scale.
_UNIT_CONVERSIONS = (("°F", 32, 5 / 9), ("inch", 0, 25.4))


def audit_files(documents: DataFrame, quarantine: ParquetRuns) -> DataFrame:
    """Report each document's state, payload and row counts, run date mismatch, and the file it duplicates, if any.

    Each run in ``quarantine`` is overwritten with its unreadable documents and their content, or cleared if it has none.
    Content is read once and never shuffled: duplicates within a run are detected by SHA-256 digest.
    """
    is_readable = F.col("envelope").isNotNull()
    run_date_matches = F.col("envelope.run_date").eqNullSafe(
        F.col("run_folder").cast("string")
    )
    audit_columns = {
        "state": F.when(~is_readable, "unreadable")
        .when(payload_count() == 0, "empty")
        .otherwise("ok"),
        "n_payloads": payload_count(),
        "n_rows": row_count(),
        "wrong_run_date": F.when(is_readable, ~run_date_matches),
    }
    audited = materialize(
        with_envelope(documents)
        .withColumns(
            {
                **audit_columns,
                "digest": F.sha2("content", 256),
                "content": F.when(~is_readable, F.col("content")),
            }
        )
        .drop("envelope")
    )
    is_unreadable = F.col("state") == "unreadable"
    valid_runs = {
        run
        for run, has_errors in audited.groupBy("run_folder")
        .agg(F.bool_or(is_unreadable))
        .collect()
        if not has_errors
    }
    quarantined = audited.filter(is_unreadable).select(
        "file_id", "content", "run_folder"
    )
    quarantine.replace_runs(quarantined, emptied=valid_runs & quarantine.runs().keys())
    originals = audited.groupBy("run_folder", "digest").agg(
        F.min("file_id").alias("original")
    )
    return audited.join(originals, ["run_folder", "digest"]).select(
        "file_id",
        "run_folder",
        *audit_columns,
        F.nullif("original", "file_id").alias("copy_of"),
    )


def payload_metadata(documents: DataFrame) -> DataFrame:
    """Extract each payload's grid position, elevation, time zone and units, and list fields not in the schema."""
    payload_json = F.col("payload")
    # Passing an option stops Spark from splitting this into one parse per field.
    fields = F.from_json(
        payload_json,
        select_payload_schema("_city_code", *_SITE_FIELDS, "daily_units"),
        {"mode": "PERMISSIVE"},
    )
    unknown_fields = F.array_except(
        F.json_object_keys(payload_json), F.lit(PAYLOAD.names)
    )
    units = F.col("fields.daily_units")
    return (
        unnest_payloads(with_envelope(documents, payload=TEXT))
        .withColumn("fields", fields)
        .select(
            *_PAYLOAD_KEY,
            F.col("fields._city_code").alias("city_code"),
            *[f"fields.{name}" for name in _SITE_FIELDS],
            units[DAILY_VARIABLES["temp_max"]].alias("temp_unit"),
            units[DAILY_VARIABLES["precip_mm"]].alias("precip_unit"),
            F.concat_ws(",", F.sort_array(unknown_fields)).alias("unknown_fields"),
        )
    )


def payload_defects(documents: DataFrame) -> DataFrame:
    """Find payloads with a null city code, no days, mismatched array lengths or unparseable dates."""
    daily = F.col("payload.daily")
    days_kept = complete_day_count(daily)
    bad_dates = F.filter(
        F.slice(daily["time"], 1, days_kept),
        lambda date_str: parse_day(date_str).isNull(),
    )
    return (
        unnest_payloads(with_envelope(documents))
        .select(
            *_PAYLOAD_KEY,
            F.col("payload._city_code").alias("city_code"),
            days_kept.cast("long").alias("days_kept"),
            (F.greatest(*array_lengths(daily)) - days_kept)
            .cast("long")
            .alias("days_lost"),
            length_or_zero(bad_dates).cast("long").alias("bad_dates"),
        )
        .filter("city_code IS NULL OR days_kept = 0 OR days_lost > 0 OR bad_dates > 0")
    )


def unit_corrections(documents: DataFrame) -> DataFrame:
    """Return daily values from payloads in Fahrenheit or inches, both raw and converted to °C and mm.

    Cleaning does not convert units, so the corresponding silver rows distort gold. The converted
    values are what those rows should contain.
    """
    day = F.col("day")
    units = {
        name: F.col("payload.daily_units")[variable]
        for name, variable in DAILY_VARIABLES.items()
    }
    raw_values = {name: day[variable] for name, variable in DAILY_VARIABLES.items()}

    def to_metric(name: str) -> Column:
        converted = (
            F.when(units[name] == unit, (raw_values[name] - offset) * scale)
            for unit, offset, scale in _UNIT_CONVERSIONS
        )
        return round_tenths(F.coalesce(*converted, raw_values[name]))

    return (
        unnest_payloads(
            with_envelope(
                documents, select_payload_schema("_city_code", "daily_units", "daily")
            )
        )
        .filter(
            any_of(
                source_unit.isin([unit for unit, _, _ in _UNIT_CONVERSIONS])
                for source_unit in units.values()
            )
        )
        .withColumn("day", F.explode(zip_days(F.col("payload.daily"))))
        .select(
            *_PAYLOAD_KEY,
            F.col("payload._city_code").alias("city_code"),
            parse_day(day["time"]).alias("date"),
            *[value.alias(f"sent_{name}") for name, value in raw_values.items()],
            *[to_metric(name).alias(name) for name in raw_values],
        )
    )
