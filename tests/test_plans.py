"""Test the physical plan properties required to run at scale."""

from __future__ import annotations

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from climalake import queries
from climalake.climate import homogeneity
from climalake.operators import components, gold
from climalake.operators.requests import plan_requests
from climalake.operators.skew import salted_join
from climalake.queries.inputs import FETCH_RUN, GOLD_RUN, read_latest_days, read_silver
from climalake.session import get_session
from climalake.sources import scratch
from climalake.sources.archive import Archive
from climalake.sources.service import HttpClient, ReplayService
from tests.rows import collect_multiset

# Queries that execute as a single plan from scan to result.
SINGLE_PLAN_QUERIES = """
    annual_summary approx_percentiles area_temperature_index backfill_requests calendar_rolling check_constraints
    city_daily_averages climate_normals clipped_normals daily_anomalies dashboard_totals dry_and_wet_spells
    extreme_cities fill_gaps forecast_backtest gold_monthly_as_of gridded_weather heat_waves level_shifts
    location_freshness missing_day_requests monthly_yoy payload_defects payload_metadata rain_overcount
    rain_return_levels record_days revision_by_age revision_history silver_quality smoothed_temperature
    temperature_trend two_week_forecast warehouse_drift
""".split()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_daily_enriched_plan_has_one_scan_two_shuffles_and_one_window(
    spark, small_archive, plan_of
):
    plan = plan_of(gold.daily_enriched(read_silver(spark, small_archive), GOLD_RUN))
    expected = {"FileScan": 1, "Exchange": 2, "Sort": 1, "Window": 1, "Join": 0}
    assert {
        node: len(re.findall(rf"- \w*{node} ", plan)) for node in expected
    } == expected
    assert "partial_max" in plan


def test_read_latest_days_uses_map_side_deduplication_filter_pushdown_and_column_pruning(
    spark, small_archive, plan_of
):
    temp_max_df = read_latest_days(spark, small_archive).select("temp_max")
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial", plan_of(temp_max_df)
    )
    formatted_plan = plan_of(temp_max_df, "formatted")
    assert "IsNotNull(city_code), IsNotNull(date)" in formatted_plan
    assert "temp_min" not in re.search("ReadSchema: .*", formatted_plan)[0]


def test_replay_service_pushes_start_date_filter_to_response_log_scan(
    spark, small_archive, plan_of
):
    archive = Archive(spark, small_archive)
    responses_df = ReplayService(archive.read("api_responses"))(
        plan_requests(archive.read("locations"), FETCH_RUN)
    )
    assert "EqualTo(start_date,2025-02-09)" in plan_of(responses_df, "formatted")


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 1 THEN id END AS key"
    )
    right_df = spark.range(10_000).selectExpr("id DIV 2 AS key", "id AS value")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = salted_join(
            skewed_df, right_df, ["key"], ["id"], "left"
        ).selectExpr("*", "spark_partition_id() AS task")
        assert collect_multiset(joined_df.drop("task")) == collect_multiset(
            skewed_df.join(right_df, "key", "left")
        )
        assert len(collect_multiset(joined_df.filter("key = 0"), "task")) >= 4
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_task_functions_unpickle_without_package_installed(tmp_path):
    task_functions = (
        HttpClient().fetch,
        components._find_local_representatives,
        homogeneity._adjust_city,
    )
    unpickle_script = "import pickle, sys; sys.modules['climalake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(task_functions),
        cwd=tmp_path,
        check=True,
    )


def test_session_defaults_do_not_override_explicit_config(spark):
    config_key = "spark.sql.shuffle.partitions"
    assert spark.conf.get(config_key) == "8"
    spark.conf.set(config_key, "5")
    try:
        assert get_session().conf.get(config_key) == "5"
    finally:
        spark.conf.set(config_key, "8")


def test_materialize_writes_to_configured_shared_folder(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        scratch, "SHARED_FOLDER_SETTING", "spark.climalake.test.sharedFolder"
    )
    spark.conf.set(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    try:
        assert scratch.materialize(spark.range(3)).count() == 3
    finally:
        spark.conf.unset(scratch.SHARED_FOLDER_SETTING)
    assert list(tmp_path.glob("climalake-*/rows/*.parquet"))


def test_scratch_folder_raises_on_cluster_without_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.climalake.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.scratch_folder(spark)
