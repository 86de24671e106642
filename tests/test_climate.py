"""Test analyses that have no SQL equivalent against their invariants and NumPy reference results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from climalake.climate import classification, homogeneity, normals, series, trends
from climalake.quality.coverage import CoverageSummaries
from climalake.queries import climate, quality, sql
from climalake.queries.inputs import read_latest_days, read_locations
from climalake.schemas import DATE, TEXT, struct
from climalake.session import create_small_dataframe
from tests.compare import run_sql
from tests.rows import (
    assert_rows,
    collect_multiset,
    make_date_range,
    make_locations_df,
    make_silver_df,
)

RUN_DATE = "2025-03-06"


@pytest.fixture(scope="module")
def days(medium_archive) -> pd.DataFrame:
    return run_sql(medium_archive, sql.with_views("FROM current_days")).to_pandas(
        date_as_object=False
    )


def make_city_temperatures_df(
    spark, temperatures: dict[str, np.ndarray], start_date: str = "2020-01-01"
):
    rows = [
        (RUN_DATE, city, day, float(value), float(value), 0.0)
        for city, values in temperatures.items()
        for day, value in zip(
            make_date_range(start_date, len(values)), values, strict=True
        )
    ]
    return make_silver_df(spark, rows)


def test_zone_clusters_are_converged_compact_ordered_and_deterministic(
    spark, medium_archive, days
):
    zones = (
        climate.climate_zones(spark, medium_archive)
        .toPandas()
        .set_index("city_code")
        .sort_index()
    )
    eligible_days = (
        days.dropna(subset=["temp_avg", "precip_mm"])
        .groupby("city_code")
        .filter(lambda group: len(group) >= 365)
    )
    features = eligible_days.groupby("city_code").agg(
        {"temp_avg": ["mean", "std"], "precip_mm": "mean"}
    )
    np.testing.assert_allclose(zones.drop(columns="zone"), features)

    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    centroids = np.array(
        [points[zones.zone == zone].mean(axis=0) for zone in range(1, 6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == zones.zone).mean() >= 0.99
    assert (np.diff(centroids[:, 0]) > 0).all()
    temperature_bands = np.array_split(points[points[:, 0].argsort()], 5)
    assert squared_distances.min(axis=1).sum() <= sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in temperature_bands
    )
    assert collect_multiset(
        climate.climate_zones(spark, medium_archive), "city_code", "zone"
    ).keys() == set(zones.zone.items())


@pytest.mark.parametrize(
    ("warmth", "zones"),
    [
        ([], []),
        ([7, 7], [1, 1]),
        ([3, 1, 3, 2], [3, 1, 3, 2]),
        ([0] * 12 + [1, 2, 3, 4], [1] * 12 + [2, 3, 4, 5]),
    ],
)
def test_zone_count_is_limited_by_distinct_climates(spark, warmth, zones):
    temperatures_df = make_city_temperatures_df(
        spark, {str(n): np.full(365, value + 0.1) for n, value in enumerate(warmth)}
    )
    expected = [(str(n), zone) for n, zone in enumerate(zones)]
    assert_rows(
        classification.cluster_climate_zones(temperatures_df),
        "city_code zone",
        expected,
    )


def test_principal_components_match_numpy_svd(spark, medium_archive, days):
    profiles = days.pivot_table("temp_avg", "city_code", days.date.dt.month).dropna()
    centred = (profiles - profiles.mean()).to_numpy()
    _, singular_values, axes = np.linalg.svd(centred)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])

    result = (
        climate.climate_components(spark, medium_archive)
        .toPandas()
        .set_index("city_code")
    )
    assert sorted(result.index) == sorted(profiles.index)
    np.testing.assert_allclose(
        result.loc[profiles.index, ["score_1", "score_2"]], centred @ axes.T, atol=1e-6
    )
    variance_ratios = result[["share_1", "share_2"]].drop_duplicates()
    np.testing.assert_allclose(
        variance_ratios, [singular_values[:2] ** 2 / (singular_values**2).sum()]
    )


def test_principal_components_are_empty_with_only_two_distinct_profiles(spark):
    result = classification.compute_principal_components(
        make_city_temperatures_df(
            spark, {str(n): np.full(366, n % 2) for n in range(4)}
        )
    )
    assert result.isEmpty() and result.columns == [
        "city_code",
        "score_1",
        "score_2",
        "share_1",
        "share_2",
    ]


def test_approx_percentiles_are_within_rank_error_bounds(spark, medium_archive, days):
    valid_days = days.dropna(subset="temp_max")
    groups = {
        "all": valid_days.temp_max,
        **dict(list(valid_days.groupby(valid_days.date.dt.strftime("%Y-%m")).temp_max)),
    }
    estimates = climate.approx_percentiles(spark, medium_archive).collect()
    assert {row.month: row.n_values for row in estimates} == {
        month: len(group) for month, group in groups.items()
    }
    for row in estimates:
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert (groups[row.month] < estimate).sum() <= (
                quantile + 0.002
            ) * row.n_values + 1
            assert (groups[row.month] <= estimate).sum() >= (
                quantile - 0.002
            ) * row.n_values - 1


def test_coverage_estimates_are_close_to_exact_counts(spark, medium_archive):
    history = pd.read_parquet(f"{medium_archive}/silver_history.parquet").dropna(
        subset=["city_code", "date"]
    )
    estimates = quality.approx_coverage(spark, medium_archive).collect()
    assert {row.run_folder: row.n_rows for row in estimates} == history.groupby(
        "run_folder"
    ).size().to_dict()
    for row in estimates:
        run_rows, cumulative_rows = (
            history[history.run_folder == row.run_folder],
            history[history.run_folder <= row.run_folder],
        )
        city_day_counts = [
            len(subset.drop_duplicates(["city_code", "date"]))
            for subset in (run_rows, cumulative_rows)
        ]
        exact_counts = [*city_day_counts, cumulative_rows.city_code.nunique()]
        assert [
            row.city_days,
            row.city_days_so_far,
            row.cities_so_far,
        ] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_coverage_updates_incrementally_without_rereading_earlier_runs(
    spark, lake, tmp_path
):
    summaries = CoverageSummaries(spark, str(tmp_path / "summaries"))
    lake.silver.append(
        make_silver_df(
            spark,
            [("2025-01-02", city, "2025-01-01", 1.0, 1.0, 1.0) for city in ("", "A")],
        )
    )
    summaries.add_new_runs(lake.silver.rows())

    # Corrupt the first run's files so that rereading them would fail.
    for path in tmp_path.glob("*/silver/run_folder=2025-01-02/*.parquet"):
        path.write_bytes(b"made-up damage")
    second_run = [
        ("2025-01-03", "A", day, 1.0, 1.0, 1.0)
        for day in make_date_range("2025-01-01", 2)
    ]
    lake.silver.append(make_silver_df(spark, second_run))
    summaries.add_new_runs(lake.silver.rows())
    assert collect_multiset(summaries.coverage()).keys() == {
        ("2025-01-02", 2, 2, 2, 2),
        ("2025-01-03", 2, 2, 3, 2),
    }


@pytest.mark.parametrize("weight", [0.01, 0.2, 0.95])
def test_smoothing_matches_recursive_ewma_on_long_series(spark, weight):
    values = np.random.default_rng(1).normal(0, 20, 15_000)
    smoothed_df = series.smooth_temperature(
        make_city_temperatures_df(spark, {"A": values}, "1980-01-01"), weight
    ).orderBy("date")
    expected = pd.Series(values).ewm(alpha=weight, adjust=False).mean()
    np.testing.assert_allclose(smoothed_df.toPandas().smoothed, expected, atol=1e-10)


def test_clipping_iterates_until_no_outliers_remain(spark):
    values = [*[0.0, 1.0] * 8, *[100.0**power for power in range(1, 13)]]
    clipped_df = normals.compute_clipped_normals(
        make_city_temperatures_df(spark, {"A": np.array(values), "B": np.array([5.0])})
    )
    assert_rows(
        clipped_df,
        "city_code n_values n_kept rounds mean_max",
        [("A", 28, 16, 12, 0.5), ("B", 1, 1, 0, 5.0)],
    )


def test_trend_fit_recovers_known_slope_and_seasonal_amplitude(spark):
    years = np.arange(1000) / 365.25
    temperatures = {
        "WARMING": 10 + 0.03 * years + 8 * np.sin(2 * np.pi * years + 1),
        "CONSTANT": np.full(1000, 20.3),
    }
    fits = {
        row[0]: row[2:]
        for row in trends.fit_temperature_trend(
            make_city_temperatures_df(spark, temperatures)
        ).collect()
    }
    assert fits == {
        "WARMING": pytest.approx((0.3, 8, 0), abs=1e-6),
        "CONSTANT": pytest.approx((0, 0, 0), abs=1e-6),
    }


def test_homogenize_corrects_only_cities_with_injected_level_shifts(spark):
    rng = np.random.default_rng(2)
    day_index = np.arange(1500)
    # The region-wide level shift is a real weather signal and must be preserved.
    regional_signal = (
        10 * np.sin(2 * np.pi * day_index / 365.25)
        + rng.normal(0, 3, len(day_index))
        + 1.5 * (day_index >= 750)
    )
    true_temps = {
        city: regional_signal * (1 + index / 20)
        + rng.normal(index, 0.5, len(day_index))
        for index, city in enumerate("ABCDEZ")
    }
    true_temps["C"][[100, 900]] += 25
    bias = {
        "A": -2.0 * (day_index < 400) + 1.2 * (day_index < 1100),
        "B": 1.5 * (day_index < 600),
        "Z": 3.0 * (day_index < 500),
    }
    observed_temps = {
        city: values + bias.get(city, 0) for city, values in true_temps.items()
    }
    location_rows = [
        (city, 50 + index / 50, 8.0) for index, city in enumerate("ABCDE")
    ] + [("Z", 0.0, 0.0)]

    temperatures_df = make_city_temperatures_df(spark, observed_temps)
    locations_df = make_locations_df(spark, location_rows)
    result = (
        homogeneity.homogenize(temperatures_df, locations_df).orderBy("date").toPandas()
    )
    by_city = dict(list(result.groupby("city_code")))
    segment_counts = {city: rows.segment.max() for city, rows in by_city.items()}
    assert segment_counts == {"A": 3, "B": 2, "C": 1, "D": 1, "E": 1, "Z": 1}
    statuses = {city: rows.status.max() for city, rows in by_city.items()}
    assert statuses == {
        **dict.fromkeys("AB", "corrected"),
        **dict.fromkeys("CDE", "no_step_found"),
        "Z": "unchecked",
    }
    assert (
        by_city["C"].checked.sum() == len(day_index) - 89
        and not by_city["Z"].checked.any()
    )
    for city in "AB":
        assert np.abs(by_city[city].homogenized - true_temps[city]).mean() < 0.1
    for city in "CDEZ":
        np.testing.assert_array_equal(by_city[city].homogenized, observed_temps[city])

    true_trends = {
        row.city_code: row
        for row in trends.fit_temperature_trend(
            make_city_temperatures_df(spark, true_temps)
        ).collect()
    }
    *checked_trends, unchecked_trend = (
        homogeneity.compute_homogenized_trend(temperatures_df, locations_df)
        .orderBy("city_code")
        .collect()
    )
    assert (unchecked_trend.status, unchecked_trend.bias_per_decade) == (
        "unchecked",
        None,
    )
    for row in checked_trends:
        assert row.trend_per_decade == pytest.approx(
            true_trends[row.city_code].trend_per_decade, abs=0.3
        )
        assert (abs(row.bias_per_decade) > 1) == (row.city_code in bias)


def test_homogenize_detects_level_shifts_injected_into_checked_archive_periods(
    spark, medium_archive
):
    daily_df = read_latest_days(spark, medium_archive)
    locations_df = read_locations(spark, medium_archive)
    before = homogeneity.homogenize(daily_df, locations_df).toPandas()
    checked_dates = (
        before[before.checked & (before.status == "no_step_found")]
        .sort_values("date")
        .groupby("city_code")
        .date
    )
    # Simulate station relocations: for every third city with at least 365 checked days, add 3 degrees from their midpoint on.
    relocations = [
        (city, dates.iloc[len(dates) // 2])
        for city, dates in checked_dates
        if len(dates) >= 365
    ][::3]
    shifted_df = daily_df.join(
        create_small_dataframe(
            spark, relocations, struct(city_code=TEXT, moved_on=DATE)
        ),
        "city_code",
        "left",
    )
    shifted_df = shifted_df.withColumn(
        "temp_avg", F.expr("temp_avg + if(date >= moved_on, 3, 0)")
    )
    after = homogeneity.homogenize(shifted_df, locations_df).toPandas()
    newly_corrected = set(after.city_code[after.status == "corrected"]) - set(
        before.city_code[before.segment > 1]
    )
    assert (
        len(relocations) >= 3
        and newly_corrected <= dict(relocations).keys()
        and len(newly_corrected) >= 0.8 * len(relocations)
    )


def test_homogenize_makes_no_adjustments_for_uncorrelated_neighbours(spark):
    noise = pd.DataFrame(np.random.default_rng(3).normal(0, 8, (1500, 8)))
    temperatures = {
        str(city): values.to_numpy()
        for city, values in noise.ewm(alpha=0.25).mean().items()
    }
    locations_df = make_locations_df(
        spark, [(city, 50.0, 8.0) for city in temperatures]
    )
    assert (
        homogeneity.homogenize(
            make_city_temperatures_df(spark, temperatures), locations_df
        )
        .where("adjustment != 0")
        .isEmpty()
    )
