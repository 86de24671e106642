"""Helpers for building test data and asserting on results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, timedelta
from pathlib import Path

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from climalake.schemas import LOCATIONS, SILVER_HISTORY
from climalake.session import create_small_dataframe

parse_date = date.fromisoformat


def make_date_range(start_date: str, n_days: int) -> list[date]:
    return [parse_date(start_date) + timedelta(offset) for offset in range(n_days)]


def _as_date(value: str | date | None) -> date | None:
    return parse_date(value) if isinstance(value, str) else value


def make_silver_records(rows: Iterable[tuple]) -> list[tuple]:
    """Build silver history records with sequential IDs from ``(run_date, city, day, temp_max, temp_min, rain)`` tuples."""
    records = []
    for row_id, (run_date, city, day, temp_max, temp_min, rain) in enumerate(rows):
        derived = (
            (None, None)
            if None in (temp_max, temp_min)
            else ((temp_max + temp_min) / 2, temp_max - temp_min)
        )
        records.append(
            (
                row_id,
                _as_date(run_date),
                _as_date(run_date),
                city,
                _as_date(day),
                temp_max,
                temp_min,
                rain,
                *derived,
            )
        )
    return records


def make_silver_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, make_silver_records(rows), SILVER_HISTORY)


def make_locations_df(spark: SparkSession, locations: Iterable[tuple]) -> DataFrame:
    """Build a locations DataFrame from ``(city, latitude, longitude)`` tuples."""
    return create_small_dataframe(
        spark,
        [(location_id, *location) for location_id, location in enumerate(locations, 1)],
        LOCATIONS,
    )


def make_daily_arrays(daily_rows: Iterable[tuple]) -> dict[str, list]:
    """Build a payload's ``daily`` arrays from ``(day, temp_max, temp_min, rain)`` tuples."""
    daily_rows = list(daily_rows)
    field_names = (
        "time",
        "temperature_2m_max",
        "temperature_2m_min",
        "precipitation_sum",
    )
    return {
        name: [row[index] for row in daily_rows]
        for index, name in enumerate(field_names)
    }


def make_payload(city: str | None, *daily_rows: tuple) -> dict:
    return {"_city_code": city, "daily": make_daily_arrays(daily_rows)}


def make_envelope(run_date: str | None, *payloads: dict | None) -> str:
    return json.dumps({"run_date": run_date, "data": payloads})


def write_raw_file(root: str, folder: str, filename: str, text: str) -> None:
    path = Path(root, "raw", folder, filename)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, converting dates to strings."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in rows
    )


def assert_rows(df: DataFrame, columns: str, expected: Iterable[tuple]) -> None:
    actual = collect_multiset(df, *columns.split())
    assert actual == Counter(expected), actual


def assert_rows_approx_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match on all columns, ignoring row order and rounding floats to six decimal places."""

    def round_floats(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual = round_floats(collect_multiset(df).elements())
    assert actual == round_floats(expected), actual


def with_read_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing ``rows_read`` each time they are read."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def snapshot_files(folder: str) -> dict[str, bytes]:
    return {
        str(path): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
