from __future__ import annotations

import math

import pytest

from climalake.operators import gold
from climalake.operators.snapshots import latest_daily_records
from tests.rows import (
    assert_rows,
    collect_multiset,
    parse_date,
    make_date_range,
    make_silver_df,
)

RUN_DATE = parse_date("2025-11-08")


def make_single_city_df(
    spark, max_temps: dict[str, float | None], city: str | None = "A"
):
    return make_silver_df(
        spark,
        [
            (RUN_DATE, city, day, temp_max, 0.0, 0.0)
            for day, temp_max in max_temps.items()
        ],
    )


def test_overlapping_runs_overcount_precipitation_unless_deduplicated(spark):
    revised_rows = [
        (run, "BUE", "2025-10-24", 25.1, 19.4, 34.3)
        for run in ("2025-11-01", "2025-11-04", "2025-11-05", RUN_DATE)
    ]
    silver_df = make_silver_df(
        spark, [("2025-10-31", "BUE", "2025-10-24", 26.1, 19.4, 18.7), *revised_rows]
    )
    measures = "temp_max temp_min temp_avg temp_range precip_mm"
    assert_rows(
        gold.daily_enriched(silver_df, RUN_DATE),
        measures,
        [(26.1, 19.4, 22.4, 5.9, 155.9)],
    )
    assert_rows(
        gold.daily_enriched(latest_daily_records(silver_df), RUN_DATE),
        measures,
        [(25.1, 19.4, 22.2, 5.7, 34.3)],
    )


def test_monthly_kpis_weight_days_by_snapshot_count(spark):
    snapshots = [
        ((4, 5, 8), 1, 27.2, 14.7, 0.0),
        ((4, 5, 8), 2, 24.3, 18.2, 2.1),
        ((4, 5, 8), 3, 27.8, 17.0, 0.1),
        ((5,), 4, 23.1, 16.7, 11.5),
        ((8,), 4, 23.1, 16.6, 11.5),
        ((8,), 5, 20.4, 13.4, 0.0),
        ((8,), 6, 18.2, 9.8, 0.1),
        ((8,), 7, 15.9, 13.3, 7.1),
    ]
    rows = [
        (RUN_DATE.replace(day=run), "BUE", RUN_DATE.replace(day=day), *values)
        for runs, day, *values in snapshots
        for run in runs
    ]
    silver_df = make_silver_df(spark, rows)
    assert collect_multiset(gold.monthly_kpis(silver_df, RUN_DATE)) == {
        ("BUE", "2025-11", 15.7, 24.2, 19.9, 36.8, "2025-11-08"): 1
    }
    assert_rows(
        gold.monthly_kpis(latest_daily_records(silver_df), RUN_DATE),
        "avg_temp_max total_precip",
        [(22.4, 20.9)],
    )


def test_rolling_windows_start_partial_then_slide(spark):
    max_temps = [
        21.5,
        19.5,
        22.9,
        22.6,
        24.5,
        19.4,
        21.7,
        21.8,
        21.3,
        20.4,
        19.7,
        18.2,
        18.7,
        20.1,
        22.1,
    ]
    expected_7d = [
        21.5,
        20.5,
        21.3,
        21.6,
        22.2,
        21.7,
        21.7,
        21.8,
        22.0,
        21.7,
        21.3,
        20.4,
        20.3,
        20.0,
        20.1,
    ]
    expected_14d = [*expected_7d[:7], 21.7, 21.7, 21.6, 21.4, 21.1, 20.9, 20.9, 20.9]
    dates = list(map(str, make_date_range("2025-04-30", 15)))
    enriched_df = gold.daily_enriched(
        make_single_city_df(spark, dict(zip(dates, max_temps, strict=True))), RUN_DATE
    )
    assert_rows(
        enriched_df,
        "date avg_max_7d avg_max_14d",
        zip(dates, expected_7d, expected_14d, strict=True),
    )


def test_rolling_means_span_date_gaps_skip_nan_and_require_city_code(spark):
    max_temps = {"2025-01-01": 10.0, "2025-02-01": math.nan, "2025-03-01": 20.0}
    enriched_df = gold.daily_enriched(
        make_single_city_df(spark, max_temps).union(
            make_single_city_df(spark, max_temps, None)
        ),
        RUN_DATE,
    )
    assert_rows(
        enriched_df,
        "city_code avg_max_7d",
        [("A", 10.0), ("A", 10.0), ("A", 15.0), *[(None, None)] * 3],
    )


def test_yoy_pct_divides_by_signed_prior_year_value(spark):
    last_year = {"2024-06-01": 20.0, "2024-06-02": -2.0, "2024-06-03": 0.0}
    this_year = {
        "2025-06-01": 25.0,
        "2025-06-02": -1.0,
        "2025-06-03": 5.0,
        "2025-06-04": 7.0,
    }
    enriched_df = gold.daily_enriched(
        make_single_city_df(spark, last_year | this_year), RUN_DATE
    ).filter("year(date) = 2025")
    assert_rows(
        enriched_df,
        "temp_max_ly temp_max_yoy_pct",
        [(20.0, 25.0), (-2.0, -50.0), (0.0, None), (None, None)],
    )


@pytest.mark.parametrize("leap_day_counts", [True, False])
def test_leap_day_duplicates_following_february_28_when_included(
    spark, leap_day_counts
):
    max_temps = {
        "2023-02-28": 1.0,
        "2023-03-01": 2.0,
        "2024-02-28": 3.0,
        "2024-02-29": 4.0,
        "2025-02-28": 5.0,
    }
    enriched_df = gold.daily_enriched(
        make_single_city_df(spark, max_temps), RUN_DATE, leap_day_counts
    )
    base_rows = [(1.0, None), (2.0, None), (3.0, 1.0), (4.0, None), (5.0, 3.0)]
    assert_rows(
        enriched_df, "temp_max temp_max_ly", base_rows + [(5.0, 4.0)] * leap_day_counts
    )
