"""Build a small test archive of edge-case rows. All data, including the malformed JSON, is synthetic."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from climalake.sources.archive import ARCHIVE_SCHEMAS
from tests.rows import (
    make_daily_arrays,
    parse_date,
    make_date_range,
    make_envelope,
    make_payload,
    make_silver_records,
)

# Codes that differ only in case or whitespace, or that sort differently by code point and by UTF-16 code unit.
EDGE_CASE_CITY_CODES = (
    "OSL",
    "osl",
    " OSL",
    "OSL ",
    "",
    'a,"b" \\ c',
    "￮",
    "\U0001f327",
    "L" * 190,
    "two\nlines",
)


def _build_location_rows() -> list[tuple]:
    locations = [(code, 59.9, 10.7) for code in EDGE_CASE_CITY_CODES[:8]]
    locations += [
        (EDGE_CASE_CITY_CODES[8], 60.1, 10.7),
        (EDGE_CASE_CITY_CODES[9], 60.35, 10.7),
        ("OSL", -10.0, 20.0),
    ]
    locations += [
        ("POLE", 90.0, 12.0),
        ("POLE2", 90.0, -170.0),
        ("POLE3", 89.9, 100.0),
        ("SOUTH", -90.0, 0.0),
    ]
    locations += [
        ("EAST", -17.0, 180.0),
        ("WEST", -17.0, -180.0),
        ("WEST2", -17.1, -179.9),
        ("EDGE", 23.5, 5.0),
    ]
    return [
        (2**62 if index == 10 else index - 3, *location)
        for index, location in enumerate(locations)
    ]


def _build_silver_rows(rng: Random) -> list[tuple]:
    def make_noisy_reading(value: float) -> float | None:
        return rng.choices(
            [round(value, 1), None, math.nan, 0.0, round(value + 30, 1)],
            [94, 2, 1, 2, 1],
        )[0]

    def make_weather_row(run_date: str, city: str | None, day) -> tuple:
        seasonal_mean = (
            3 - 10 * math.cos(math.tau * day.timetuple().tm_yday / 365) if day else 0
        )
        temp_max = seasonal_mean + rng.gauss(0, 3)
        rain = rng.choice([0, 0, 0, -0.1, 1, rng.expovariate(0.05)])
        return (
            run_date,
            city,
            day,
            make_noisy_reading(temp_max),
            make_noisy_reading(temp_max - rng.uniform(-1, 9)),
            make_noisy_reading(rain),
        )

    rows = []
    for city in (*EDGE_CASE_CITY_CODES[:5], "POLE", "EAST", "UNLISTED", None):
        dates = [
            day for day in make_date_range("2022-12-01", 800) if rng.random() > 0.03
        ]
        del dates[300 : 300 + rng.randint(5, 12)]
        rows += [make_weather_row("2025-02-01", city, day) for day in dates]
    for run_date in ("2025-02-15", "2025-02-20", "2025-03-03", "2025-03-11"):
        has_nulls = run_date != "2025-03-03"
        for city in (
            *EDGE_CASE_CITY_CODES,
            "OSL",
            "WEST",
            "WEST2",
            "POLE2",
            "EDGE",
            *[None] * has_nulls,
        ):
            dates = [
                *make_date_range(str(parse_date(run_date) - timedelta(20)), 20),
                *[None] * has_nulls,
            ]
            rows += [
                make_weather_row(run_date, city, day)
                for day in dates
                if rng.random() > 0.05
            ]
    rows += [
        make_weather_row("2025-02-20", "osl", day)
        for day in make_date_range("2022-11-25", 10)
    ]
    rows += [
        make_weather_row("2025-03-11", "osl", day)
        for day in (parse_date("2022-11-25"), parse_date("2023-06-01"))
    ]
    rows += [("2025-02-15", "NO VALUES", "2025-01-01", None, None, None), *rows[-40:]]
    records = []
    for row_id, run_folder, _, *values in make_silver_records(rows):
        if run_folder == parse_date("2025-02-20"):
            values[4] = rng.choice([None, math.nan])
        declared_run_date = rng.choices(
            [run_folder, None, parse_date("2025-02-15")], [90, 5, 5]
        )[0]
        records.append(
            (
                rng.choice([-1, 1]) * (2**62 + row_id),
                run_folder,
                declared_run_date,
                *values,
            )
        )
    rng.shuffle(records)
    return records


def _build_raw_file_rows() -> list[tuple]:
    week = [
        (str(day), 10.5 + n, 1.0 - n, 0.3 * n)
        for n, day in enumerate(make_date_range("2025-02-25", 7))
    ]
    revised_week = [(day, temp_max + 1, None, rain) for day, temp_max, _, rain in week]
    invalid_dates = [
        "2025-02-30",
        "n/a",
        None,
        "2025-3-1",
        "2025-03-01T00:00",
        " 2025-03-01",
        "2025-03-01\n",
        "20250301",
    ]
    ragged_payload = {
        "_city_code": "osl",
        "daily": {
            **make_daily_arrays(week),
            "temperature_2m_min": [1, None],
            "wind": [3],
        },
    }
    payload_with_metadata = {
        **make_payload("\U0001f327", *week),
        "latitude": 59,
        "timezone": 'Europe/"Oslo"',
        "utc_offset_seconds": 3600,
        "daily_units": {
            "temperature_2m_max": "°F",
            "temperature_2m_min": "°F",
            "precipitation_sum": "inch",
        },
        "zeta": {"data": []},
        "Alpha": None,
    }
    valid_json = make_envelope(
        "2025-03-10",
        *(
            make_payload(code, *week)
            for code in (*EDGE_CASE_CITY_CODES, None, "UNLISTED")
        ),
    )
    files = [
        ("2025-03-10", text)
        for text in (
            valid_json,
            valid_json,
            valid_json[:-1],
            valid_json[: len(valid_json) // 2],
            valid_json + " and more",
            valid_json + valid_json,
            valid_json.replace('"', "'"),
            f"[{valid_json}]",
            "",
            "null",
            "42",
            "{}",
            '{"run_date": "2025-03-10", "data": null}',
            make_envelope(
                "2025-03-09",
                make_payload("OSL", *revised_week),
                ragged_payload,
                payload_with_metadata,
            ),
            make_envelope(
                None,
                {},
                None,
                {"_city_code": "EDGE", "daily": None},
                {"_city_code": "EDGE", "daily": {}},
            ),
            make_envelope(
                "2025-03-10",
                make_payload(
                    "WEST", *[(text, 1.0, 0.0, 0.0) for text in invalid_dates]
                ),
                make_payload("EAST"),
            ),
        )
    ]
    files += [
        ("2025-02-20", make_envelope("2025-02-20")),
        ("2025-03-03", valid_json),
        (
            "2025-03-07",
            make_envelope(
                "2025-03-07",
                make_payload("POLE", *revised_week),
                make_payload("POLE", *week),
                make_payload("OSL", *revised_week),
            ),
        ),
        ("2025-03-08", "cut off"),
    ]
    # Files with lower IDs get later landing timestamps.
    return [
        (n - 2, parse_date(run_date), datetime(2025, 3, 11) - timedelta(hours=n), text)
        for n, (run_date, text) in enumerate(files)
    ]


def _build_response_rows(rng: Random, locations: list[tuple]) -> list[tuple]:
    failures = [
        (None, None),
        (503, '{"daily": {"time": []}}'),
        (200, None),
        (200, '{"daily": {"time": ["2025-03-0'),
        (200, '{"daily": {"time": []}} and more'),
        (200, '[{"daily": {"time": []}}]'),
        (200, '{"daily": {"time": "[]"}}'),
        (200, '{"daily": {"time": null}}'),
        (200, '{"daily": [{"time": []}]}'),
        (200, '{"daily": 7}'),
    ]

    def make_valid_response() -> tuple:
        dates = make_date_range("2025-02-26", rng.choice([0, 13, 13, 13]))
        daily = make_daily_arrays(
            (str(day), rng.randint(0, 90) / 10, -1.5, None) for day in dates
        )
        status = rng.choice([200, 399])
        body = json.dumps({"daily": daily, "x": {}}, indent=rng.choice([None, 1]))
        return status, body + rng.choice(["", "\r\n"])

    calls = []
    for index, (location_id, *_) in enumerate(locations):
        eventual_success = [
            *rng.sample(failures, index % 4),
            make_valid_response(),
            make_valid_response(),
        ]
        retry_scenarios = [
            [],
            [*rng.sample(failures, 3), failures[index // 2], make_valid_response()],
            [failures[index // 2]],
            [make_valid_response()],
        ]
        for start, responses in (
            ("2025-02-09", eventual_success),
            ("2025-02-10", retry_scenarios[index if index < 4 else 1 + index % 2]),
        ):
            request_key = (
                location_id,
                parse_date(start),
                parse_date(start) + timedelta(29),
            )
            calls += [
                (*request_key, attempt, response)
                for attempt, response in enumerate(responses, 1)
            ]
        calls.append(
            (
                location_id,
                parse_date("2020-01-01"),
                parse_date("2025-03-10"),
                1,
                make_valid_response(),
            )
        )
    rows = []
    for index, (*request, (status, body)) in enumerate(calls):
        requested_at = datetime(2025, 3, 11, 8) + timedelta(
            seconds=150 * rng.randrange(60)
        )
        rows.append(
            (
                1000 - index,
                *request,
                requested_at,
                status,
                rng.choice([None, 2**31 - 1, 40]),
                body,
            )
        )
    return rows + rng.sample(rows, 30)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    locations = _build_location_rows()
    old_run_date = parse_date("2024-10-01")
    existing_keys = [
        (city, day)
        for city in ("OSL", "OSL ", "GONE", "POLE")
        for day in make_date_range("2025-02-24", 5)
    ]
    run_dates = [
        None,
        old_run_date,
        parse_date("2025-03-07"),
        parse_date("2025-03-10"),
        parse_date("2025-04-01"),
    ]
    return {
        "locations": locations,
        "api_responses": _build_response_rows(rng, locations),
        "raw_files": _build_raw_file_rows(),
        "silver_history": _build_silver_rows(rng),
        "wh_silver": [
            (*key, 1.0, None, 2.0, 9.9, 0.0, run_dates[(n + n // 5) % 5])
            for n, key in enumerate(existing_keys)
        ],
        "wh_daily": [
            (old_run_date, *key, 1.0, None, 2.0, 9.9, None)
            for key in (*existing_keys, ("NO VALUES", parse_date("2025-01-01")))
        ],
        "wh_monthly_kpis": [
            (old_run_date, city, month, None, 1.0, 2.0, 3.0)
            for city in ("OSL ", "GONE")
            for month in ("2025-02", "2019-01")
        ],
        "wh_daily_kpis": [
            (run_date, "OSL", 1.0, None, 2.0)
            for run_date in (old_run_date, parse_date("2025-03-06"))
        ],
    }


def write_archive(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    for name, schema in ARCHIVE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )


def write_edge_case_archive(output_dir: Path) -> None:
    write_archive(output_dir, build_edge_case_tables())
