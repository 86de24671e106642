"""Test shuffle volume, output size and partition size relative to input size."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from climalake.climate.series import smooth_temperature
from climalake.operators import gold
from climalake.operators.keyed import OnConflict
from climalake.plans.replay import replay_runs
from climalake.quality import validation
from climalake.queries.inputs import read_silver
from climalake.queries.quality import check_constraints
from climalake.schemas import DAILY_TABLE, MEASURES, SILVER_TABLE
from climalake.sources.lake import Lake
from climalake.streaming.weather import DailyRollup
from tests.rows import (
    assert_rows,
    collect_multiset,
    parse_date,
    make_date_range,
    snapshot_files,
    make_silver_df,
)

RUN = parse_date("2025-03-01")
LATER_RUN = parse_date("2025-03-02")
DAYS = make_date_range("2024-01-01", 400)


@pytest.fixture(autouse=True)
def as_if_no_table_were_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_history_df(spark, n_cities):
    """Build a single run with one row per city and day. Measures are pseudorandom so that they do not compress."""
    id_col = F.col("id")
    return spark.range(n_cities * len(DAYS), numPartitions=4).select(
        id_col.alias("row_id"),
        F.lit(RUN).alias("run_folder"),
        F.lit(RUN).alias("run_date"),
        F.floor(id_col / len(DAYS)).cast("string").alias("city_code"),
        F.date_add(F.lit(DAYS[0]), (id_col % len(DAYS)).cast("int")).alias("date"),
        *[
            F.abs(F.xxhash64(id_col, F.lit(name)) / 1e18).alias(name)
            for name in MEASURES
        ],
    )


def make_corrections_df(spark, temp_max=30.0):
    """Build a later run with corrections for one city in every month."""
    return make_silver_df(
        spark, [(LATER_RUN, "0", day, temp_max, 0.0, 1.0) for day in DAYS[::28]]
    )


def measure_shuffle_bytes(spark, action):
    """Return the shuffle bytes written by ``action``.

    Uses the local executor's counter because Spark may delete shuffle files before the action finishes.
    """
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor_source.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = counter.getCount()
    action()
    return counter.getCount() - bytes_before


def measure_shuffle_ratio(df, action):
    """Return the bytes shuffled by ``action`` relative to one full shuffle of ``df``."""
    baseline_df = df.repartition("city_code", "date")
    return measure_shuffle_bytes(df.sparkSession, action) / measure_shuffle_bytes(
        df.sparkSession, baseline_df.toArrow
    )


def test_shuffle_measurement_is_unaffected_by_shuffle_file_cleanup(spark):
    history_df = make_history_df(spark, 10)

    def shuffle_and_clean_up():
        shuffled_rdd = history_df.repartition("city_code", "date").rdd
        shuffled_rdd.count()
        shuffled_rdd.cleanShuffleDependencies(blocking=True)

    assert measure_shuffle_ratio(history_df, shuffle_and_clean_up) == 1


def test_silver_reads_use_small_partitions_unless_session_overrides_size(
    spark, lake, tmp_path
):
    lake.silver.append(make_history_df(spark, 1500))
    (tmp_path / "silver_history.parquet").symlink_to(lake.silver.root)
    for read in (
        lambda session: read_silver(session, str(tmp_path)),
        lambda session: Lake(session, lake.root).silver.rows(),
    ):
        default_session = spark.newSession()
        tuned_session = spark.newSession()
        tuned_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
        for session in (default_session, tuned_session):
            session.conf.set("spark.sql.files.minPartitionNum", "1")
        assert (
            read(default_session).rdd.getNumPartitions()
            > read(tuned_session).rdd.getNumPartitions()
            == 1
        )


def test_replay_shuffles_silver_once_per_daily_table(spark, lake, warehouse):
    lake.silver.append(history_df := make_history_df(spark, 600))
    assert (
        measure_shuffle_ratio(
            history_df,
            lambda: replay_runs(lake.silver.rows(), warehouse, lake.rejected("silver")),
        )
        < 2.6
    )
    assert warehouse.read(DAILY_TABLE.name).count() == 240_000


def test_micro_batch_shuffles_only_potentially_matching_stored_aggregates(
    spark, tmp_path
):
    history_df = make_history_df(spark, 600)
    job = DailyRollup(spark, str(tmp_path))
    assert measure_shuffle_ratio(history_df, lambda: job.process(history_df, 0)) < 1.5
    assert (
        measure_shuffle_ratio(
            history_df, lambda: job.process(make_corrections_df(spark), 1)
        )
        < 0.1
    )
    assert job.result().agg(F.count("*"), F.sum("n_rows")).first() == (240_000, 240_015)


def test_lake_files_are_smaller_than_default_parquet_output(spark, lake, tmp_path):
    history_df = make_history_df(spark, 100).withColumns(
        {name: F.round(name, 1) for name in MEASURES}
    )
    lake.silver.append(history_df)
    history_df.write.partitionBy("run_folder").parquet(
        baseline_path := f"{tmp_path}/usual"
    )
    lake_size, baseline_size = (
        sum(map(len, snapshot_files(folder).values()))
        for folder in (lake.silver.root, baseline_path)
    )
    assert lake_size < 0.8 * baseline_size


def test_validation_shuffles_non_skewed_cities_once(spark, lake):
    lake.silver.append(history_df := make_history_df(spark, 100))
    assert (
        measure_shuffle_ratio(
            history_df, lambda: validation.validate_silver(lake, lake.silver.rows())
        )
        < 1.5
    )


def test_rejection_reasons_are_unaffected_by_city_skew(spark):
    history_df = make_history_df(spark, 40).unionByName(make_corrections_df(spark))
    is_target_city = F.col("city_code") == "0"
    balanced_df = validation.with_rejection_reasons(history_df).filter(is_target_city)
    skewed_df = validation.with_rejection_reasons(history_df.filter(is_target_city))
    joined_reasons = F.array_join("reasons", ",")
    assert collect_multiset(
        balanced_df.withColumn("reasons", joined_reasons)
    ) == collect_multiset(skewed_df.withColumn("reasons", joined_reasons))
    assert skewed_df.filter(F.array_contains("reasons", "temp_max_spike")).count() == 15


def test_new_session_uses_small_shuffle_partitions(spark, tmp_path):
    session = Lake(spark.newSession(), str(tmp_path)).spark
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    assert (
        make_history_df(session, 1000).repartition("city_code").rdd.getNumPartitions()
        > 1
    )


def test_large_merge_shuffles_only_series_present_in_target(spark, warehouse):
    history_df = make_history_df(spark, 600)
    table = warehouse.table(SILVER_TABLE)
    table.merge(make_corrections_df(spark), OnConflict.SKIP)
    assert (
        measure_shuffle_ratio(
            history_df, lambda: table.merge(history_df, OnConflict.SKIP)
        )
        < 0.1
    )
    assert_rows(table.read().groupBy("run_date").count(), "count", [(239_985,), (15,)])


def write_padding_file(folder, megabytes):
    """Create a folder and inflate its size with a dummy file that readers ignore."""
    folder.mkdir()
    with (folder / "_padding").open("wb") as padding_file:
        padding_file.truncate(megabytes << 20)


def test_shuffle_partition_count_scales_with_lake_silver_size(spark, tmp_path, capsys):
    write_padding_file(tmp_path / "silver", 160)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    make_history_df(Lake(session, str(tmp_path)).spark, 1).groupBy(
        "city_code"
    ).count().explain()
    assert ", 20), ENSURE_REQUIREMENTS" in capsys.readouterr().out


def test_smoothing_plan_has_two_sorts(spark, capsys):
    smooth_temperature(make_history_df(spark, 1)).explain()
    assert capsys.readouterr().out.count("- Sort ") == 2


def with_skewed_city_key(df):
    """Skew ``city_code`` by mapping one fifth of the cities to a single hot key and another fifth to null."""
    bucket = F.col("city_code").cast("int") % 5
    return df.withColumn(
        "city_code", F.when(bucket == 0, "0").when(bucket > 1, F.col("city_code"))
    )


def test_shuffle_partition_count_scales_with_archive_silver_size_and_never_decreases(
    spark, tmp_path, capsys
):
    write_padding_file(tmp_path / "silver_history.parquet", 160)
    for configured, expected in [(2, 20), (50, 50)]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", configured)
        check_constraints(session, str(tmp_path)).explain()
        assert f", {expected}), ENSURE_REQUIREMENTS" in capsys.readouterr().out


def test_lake_files_are_splittable_and_encode_date_and_row_id_compactly(spark, lake):
    lake.silver.append(make_history_df(spark, 1500).coalesce(1))
    (metadata,) = map(pq.read_metadata, Path(lake.silver.root).rglob("*.parquet"))
    assert metadata.num_row_groups > 1
    row_group = metadata.row_group(0).to_dict()
    column_sizes = {
        column["path_in_schema"]: column["total_compressed_size"]
        for column in row_group["columns"]
    }
    assert column_sizes["date"] + column_sizes["row_id"] < 0.1 * row_group["num_rows"]
