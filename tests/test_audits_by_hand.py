"""Boundary tests for audits and gold aggregates, using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

import json
from math import nan

from climalake.operators import gold
from climalake.quality import coverage, raw, revisions, silver, validation
from climalake.schemas import DAILY_TABLE, RAW_FILES
from climalake.session import create_small_dataframe
from tests.rows import (
    assert_rows_approx_equal,
    assert_rows,
    parse_date,
    make_date_range,
    make_envelope,
    make_locations_df,
    make_payload,
    make_silver_df,
)

FIRST = "2025-02-01"
SECOND = "2025-02-02"
THIRD = "2025-02-03"
FOURTH = "2025-02-04"
DAY = "2025-01-31"


def make_raw_files_df(spark, *files):
    """Build a raw files DataFrame from ``(run_date, text)`` tuples, with file IDs starting at 1."""
    return create_small_dataframe(
        spark,
        [
            (file_id, parse_date(run_date), None, text)
            for file_id, (run_date, text) in enumerate(files, 1)
        ],
        RAW_FILES,
    )


def test_city_averages_deduplicate_dates_and_round_half_to_even(spark):
    rows = [
        (FIRST, "A", "2025-01-01", 10.0, 2.0, 1.0),
        (SECOND, "A", "2025-01-01", 12.0, 3.0, 2.0),
        (SECOND, "A", "2025-01-02", 12.5, 2.7, None),
        (SECOND, "A", None, 99.0, -99.0, 99.0),
        (FIRST, None, "2025-01-01", nan, None, nan),
    ]
    expected = [("A", 2, 2.4, 12.2, 1.5, THIRD), (None, 1, None, None, 0.0, THIRD)]
    assert_rows_approx_equal(
        gold.city_averages(make_silver_df(spark, rows), parse_date(THIRD)), expected
    )


def test_monthly_kpis_include_only_runs_on_or_before_as_of_date(spark):
    rows = [
        (FIRST, "A", DAY, 10.0, 0.0, 1.0),
        (THIRD, "A", DAY, 20.0, 2.0, nan),
        (FOURTH, "A", DAY, 99.0, 9.0, 9.0),
    ]
    rows += [(SECOND, None, "2024-02-29", None, 1.0, None)]
    expected = [
        (FIRST, "A", "2025-01", 1, 0.0, 10.0, 5.0, 1.0),
        (THIRD, "A", "2025-01", 2, 1.0, 15.0, 8.0, 1.0),
        (THIRD, None, "2024-02", 1, 1.0, None, None, 0.0),
    ]
    assert_rows_approx_equal(
        gold.monthly_kpis_as_of(
            make_silver_df(spark, rows), [parse_date(FIRST), parse_date(THIRD)]
        ),
        expected,
    )


def test_key_violations_are_classified_by_precedence(spark):
    rows = [
        (FIRST, None, None, 1.0, 0.0, 0.0),
        *[(FIRST, "A", None, temp_max, 0.0, 0.0) for temp_max in (1.0, 2.0)],
        *[(FIRST, "A", DAY, 1.0, 0.0, rain) for rain in (None, nan)],
        *[(FIRST, "B", DAY, 1.0, 0.0, rain) for rain in (None, 0.0)],
        *[(run_date, "a", DAY, 1.0, 0.0, 0.0) for run_date in (FIRST, SECOND)],
    ]
    expected = [
        (FIRST, None, None, "null_city", 1, 0),
        (FIRST, "A", None, "null_date", 2, 1),
        (FIRST, "A", DAY, "repeated", 2, 3),
        (FIRST, "B", DAY, "conflicting", 2, 5),
    ]
    assert_rows_approx_equal(
        silver.key_violations(make_silver_df(spark, rows)), expected
    )


def test_profile_runs_handles_window_boundaries(spark):
    rows = [
        (FIRST, "A", "2025-01-01", 1.0, 2.0, -0.1),
        (FIRST, "A", "2025-01-02", 2.0, 2.0, 0.0),
        (FIRST, "a", DAY, nan, 2.0, nan),
        (FIRST, None, FIRST, 3.0, None, 1.0),
        (SECOND, "A", None, 3.0, 1.0, 1.0),
    ]
    expected = [
        (FIRST, 4, 2, "2025-01-01", FIRST, 1, 2, 1, 1, 1, 2),
        (SECOND, 1, 1, None, None, 1, 0, 0, 0, 0, 0),
    ]
    assert_rows_approx_equal(silver.profile_runs(make_silver_df(spark, rows)), expected)


def test_audit_files_quarantines_unreadable_files_until_fixed(spark, lake):
    valid_json = make_envelope(
        FIRST, make_payload("A", (DAY, 1.0, 0.0, 0.0), (DAY, 1.0, 0.0, 0.0)), {}
    )
    files = [
        (FIRST, valid_json),
        (FIRST, valid_json),
        (SECOND, valid_json),
        (FIRST, "{}"),
        (FIRST, valid_json[:-1]),
        (SECOND, "[]"),
    ]
    expected = [
        (1, FIRST, "ok", 2, 2, False, None),
        (2, FIRST, "ok", 2, 2, False, 1),
        (3, SECOND, "ok", 2, 2, True, None),
        (4, FIRST, "empty", 0, 0, True, None),
        (5, FIRST, "unreadable", 0, 0, None, None),
        (6, SECOND, "unreadable", 0, 0, None, None),
    ]
    assert_rows_approx_equal(
        raw.audit_files(make_raw_files_df(spark, *files), lake.quarantine), expected
    )
    assert_rows(
        lake.quarantine.read(),
        "run_folder file_id content",
        [(FIRST, 5, valid_json[:-1]), (SECOND, 6, "[]")],
    )
    raw.audit_files(make_raw_files_df(spark, (FIRST, valid_json)), lake.quarantine)
    assert_rows(lake.quarantine.read(), "run_folder", [(SECOND,)])


def test_metadata_is_decoded_and_unknown_fields_are_sorted(spark):
    location_metadata = {
        "latitude": 1.5,
        "longitude": -2,
        "elevation": 3.0,
        "timezone": "Zürich/Ost",
        "utc_offset_seconds": -60,
    }
    full_payload = {
        **make_payload('"A"'),
        **location_metadata,
        "daily_units": {"temperature_2m_max": "°F"},
        "model": None,
        "Zone": 1,
    }
    expected = [
        (
            1,
            1,
            FIRST,
            '"A"',
            1.5,
            -2.0,
            3.0,
            "Zürich/Ost",
            -60,
            "°F",
            None,
            "Zone,model",
        ),
        (1, 2, FIRST, *[None] * 8, ""),
    ]
    assert_rows_approx_equal(
        raw.payload_metadata(
            make_raw_files_df(
                spark, (FIRST, make_envelope(None, full_payload, {})), (FIRST, "{")
            )
        ),
        expected,
    )


def test_only_defective_payloads_are_listed(spark):
    ragged_payload = make_payload(
        "RAGGED",
        *[(day, 1.0, 0.0, 0.0) for day in ("2025-02-29", None, "2024-02-29", "n/a")],
    )
    ragged_payload["daily"]["precipitation_sum"].pop()
    payloads = (
        make_payload("FINE", (DAY, None, None, None)),
        ragged_payload,
        make_payload(None, (DAY, 1.0, 0.0, 0.0)),
        make_payload("NONE"),
    )
    expected = [
        (1, 2, FIRST, "RAGGED", 3, 1, 2),
        (1, 3, FIRST, None, 1, 0, 0),
        (1, 4, FIRST, "NONE", 0, 0, 0),
    ]
    assert_rows_approx_equal(
        raw.payload_defects(
            make_raw_files_df(spark, (FIRST, make_envelope(None, *payloads)))
        ),
        expected,
    )


def test_only_non_metric_measures_are_converted(spark):
    def make_payload_with_units(city, temp_max_unit, temp_min_unit, rain_unit):
        units = {
            "temperature_2m_max": temp_max_unit,
            "temperature_2m_min": temp_min_unit,
            "precipitation_sum": rain_unit,
        }
        return {**make_payload(city, (DAY, 212.0, -40.0, 0.5)), "daily_units": units}

    payloads = [
        make_payload_with_units("US", "°F", "°F", "inch"),
        make_payload_with_units("MIXED", "°F", "°C", "mm"),
        make_payload_with_units("EU", "°C", "°C", "mm"),
    ]
    expected = [
        (1, 1, FIRST, "US", DAY, 212.0, -40.0, 0.5, 100.0, -40.0, 12.7),
        (1, 2, FIRST, "MIXED", DAY, 212.0, -40.0, 0.5, 100.0, -40.0, 0.5),
    ]
    assert_rows_approx_equal(
        raw.unit_corrections(
            make_raw_files_df(spark, (FIRST, json.dumps({"data": payloads})))
        ),
        expected,
    )


def test_rain_overcount_factor_is_null_when_actual_rain_is_zero(spark):
    rain_readings = [
        (FIRST, "A", 3.0),
        (SECOND, "A", 2.0),
        (SECOND, "A", 4.0),
        (FIRST, "B", 3.0),
        (SECOND, "B", None),
    ]
    silver_df = make_silver_df(
        spark,
        [
            (run_date, city, DAY, 1.0, 0.0, rain)
            for run_date, city, rain in rain_readings
        ],
    )
    expected = [
        ("A", "2025-01", 3, 1, 9.0, 2.0, 4.5),
        ("B", "2025-01", 2, 1, 3.0, 0.0, None),
    ]
    assert_rows_approx_equal(revisions.rain_overcount(silver_df), expected)


def test_reverting_to_earlier_values_creates_new_version(spark):
    rain_readings = [
        (FIRST, None),
        (FIRST, 7.0),
        (SECOND, nan),
        (THIRD, 0.0),
        (FOURTH, None),
    ]
    expected = [
        ("A", DAY, 1, FIRST, THIRD, 2, 1.0, 0.0, None),
        ("A", DAY, 2, THIRD, FOURTH, 1, 1.0, 0.0, 0.0),
        ("A", DAY, 3, FOURTH, None, 1, 1.0, 0.0, None),
    ]
    silver_df = make_silver_df(
        spark,
        [(run_date, "A", DAY, 1.0, 0.0, rain) for run_date, rain in rain_readings],
    )
    assert_rows_approx_equal(revisions.revision_history(silver_df), expected)


def test_revisions_are_measured_against_final_snapshot(spark):
    rows = [
        (FIRST, "A", DAY, 10.0, 1.0, 5.0),
        (SECOND, "A", DAY, 12.0, None, 5.0),
        (FOURTH, "A", DAY, 13.0, 1.0, None),
    ]
    rows += [(run_date, "B", DAY, 4.0, None, None) for run_date in (FIRST, SECOND)]
    expected = [
        ("temp_max", 1, 2, 1, 1.5, 3.0),
        ("temp_max", 2, 1, 1, 1.0, 1.0),
        ("temp_min", 1, 1, 0, 0.0, 0.0),
    ]
    assert_rows_approx_equal(
        revisions.revision_by_age(make_silver_df(spark, rows)), expected
    )


def test_drift_tolerates_rounding_and_treats_null_rain_as_zero(spark):
    day1, day2, day3, day4, day5 = make_date_range("2025-01-01", 5)
    silver_df = make_silver_df(
        spark, [(FIRST, "A", day, 10.0, 0.0, None) for day in (day1, day2, day3, day4)]
    )
    max_temps = [
        ("A", day1, 10.04),
        ("A", day2, 10.06),
        ("A", day3, None),
        ("A", day5, 10.0),
        ("B", day1, 10.0),
    ]
    warehouse_rows = [
        (parse_date(FIRST), city, day, 0.0, temp_max, None, None, 0.0)
        for city, day, temp_max in max_temps
    ]
    drift_df = revisions.warehouse_drift(
        silver_df, create_small_dataframe(spark, warehouse_rows, DAILY_TABLE.schema)
    )
    assert_rows_approx_equal(
        drift_df, [("A", 1, 2, 1, 1, "2025-01-03"), ("B", 0, 0, 0, 1, None)]
    )


def test_missing_and_incomplete_days_merge_into_date_ranges(spark):
    rain_readings = [
        ("A", "2024-12-30", 0.0),
        ("A", "2025-01-10", nan),
        ("A", "2025-01-30", 0.0),
        ("UNLISTED", DAY, None),
    ]
    silver_df = make_silver_df(
        spark, [(FIRST, city, day, 1.0, 0.0, rain) for city, day, rain in rain_readings]
    )
    locations_df = make_locations_df(
        spark, [(city, 0.0, 0.0) for city in ("A", "NEW", "NEW")]
    )
    expected = [
        ("A", "2024-12-31", "2025-01-29", 30),
        ("A", DAY, DAY, 1),
        ("NEW", "2025-01-02", DAY, 30),
    ]
    assert_rows_approx_equal(
        coverage.missing_day_requests(silver_df, locations_df, parse_date(FIRST)),
        expected,
    )


def test_location_freshness_reports_each_status(spark):
    keys = [
        (FIRST, "A", DAY),
        (SECOND, "A", FIRST),
        (SECOND, "B", DAY),
        (FIRST, "GONE", DAY),
        (FIRST, "NEW", None),
    ]
    silver_df = make_silver_df(spark, [(*key, None, None, None) for key in keys])
    locations_df = make_locations_df(
        spark, [(city, 0.0, 0.0) for city in ("A", "A", "B", "NEW")]
    )
    expected = [
        ("A", 2, 2, SECOND, FIRST, 0, "current"),
        ("B", 1, 1, SECOND, DAY, 1, "lagging"),
        ("GONE", 0, 1, FIRST, DAY, 1, "unlisted"),
        ("NEW", 1, 0, None, None, None, "never_fetched"),
    ]
    assert_rows_approx_equal(
        coverage.location_freshness(silver_df, locations_df, parse_date(SECOND)),
        expected,
    )


def test_validation_falls_back_to_older_snapshots_and_rerun_overwrites_output(
    spark, lake
):
    day1, day2, day3, day4, day5 = map(str, make_date_range("2025-01-01", 5))
    valid_rows = [
        (FIRST, "A", day, 10.0, 0.0, 1.0) for day in (day1, day2, day3, day4, day5)
    ]
    revised_rows = [
        (SECOND, "A", day2, 25.1, 0.0, 2.0),
        (SECOND, "A", day3, 25.0, 0.0, -1.0),
        (SECOND, "ALONE", day1, 99.0, 100.0, None),
        (SECOND, None, None, 1.0, 0.0, 0.0),
    ]
    report = validation.validate_silver(
        lake, make_silver_df(spark, valid_rows + revised_rows)
    )
    expected = [
        *[("A", day, 10.0, 0.0, 1.0, FIRST, FIRST, 0) for day in (day1, day4, day5)],
        ("A", day2, 10.0, 0.0, 2.0, FIRST, SECOND, 1),
        ("A", day3, 25.0, 0.0, 1.0, SECOND, FIRST, 1),
        ("ALONE", day1, None, None, None, None, None, 1),
    ]
    assert_rows_approx_equal(spark.read.parquet(report.path), expected)
    reasons = (
        "temp_max_spike",
        "negative_rain",
        "min_above_max",
        "null_city",
        "null_date",
    )
    assert report.quarantined == {(parse_date(SECOND), reason): 1 for reason in reasons}
    assert_rows(
        spark.read.parquet(report.quarantine_path), "row_id", [(5,), (6,), (7,), (8,)]
    )

    assert (
        validation.validate_silver(lake, make_silver_df(spark, valid_rows)).quarantined
        == {}
    )
    assert spark.read.parquet(report.path).count() == 5
