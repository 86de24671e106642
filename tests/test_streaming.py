"""Test streaming jobs with out-of-order rows and crashes before a batch is checkpointed."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from climalake.operators import gold
from climalake.queries import sql
from climalake.queries.streaming import stream_alerts
from climalake.schemas import (
    DAILY_TABLE,
    MONTHLY_KPIS_TABLE,
    SILVER_TABLE,
    WAREHOUSE_TABLES,
)
from climalake.session import run_concurrently
from climalake.sources.archive import Archive
from climalake.streaming.arrivals import Inbox
from climalake.streaming.cleaning import IncrementalSilver, LatestSilverUpsert
from climalake.streaming.monitoring import FetchHealth, RunCompleteness
from climalake.streaming.publishing import IncrementalPublish
from climalake.streaming.weather import Alerts, CurrentConditions, DailyRollup
from tests.compare import assert_same_table, run_sql
from tests.rows import (
    assert_rows,
    collect_multiset,
    with_read_counter,
    parse_date,
    make_envelope,
    write_raw_file,
    make_payload,
    make_silver_df,
)

EXTREME_ROWS_SQL = """
SELECT city_code, date::VARCHAR AS date, kind, row_id, value
FROM (
    SELECT *, unnest(['heat', 'cold', 'rain']) AS kind, unnest([temp_max, temp_min, precip_mm]) AS value
    FROM silver_rows
)
WHERE city_code IS NOT NULL AND date IS NOT NULL
  AND CASE kind WHEN 'heat' THEN value >= 35 WHEN 'cold' THEN value <= -10 ELSE value >= 30 END
"""


@pytest.fixture
def archive(spark, odd_archive):
    return Archive(spark, odd_archive)


def feed_with_crash_and_replay(job_factory, source, batches):
    """Append each batch to the source and process it with a new job.

    The second batch's files are backdated by years. That batch is fully processed, but the job
    crashes before checkpointing, so a new job has to replay it.
    """
    source_dir = Path(source.folder if isinstance(source, Inbox) else source.root)
    for index, input_df in enumerate(batches):
        existing_paths = set(source_dir.rglob("*"))
        source.append(input_df)
        if index == 1:
            for path in set(source_dir.rglob("*")) - existing_paths:
                os.utime(path, (1e9, 1e9))
            failing_job = job_factory()
            original_process = failing_job.process

            def process_then_fail(
                batch_df, batch_id, original_process=original_process
            ):
                original_process(batch_df, batch_id)
                raise ConnectionError("stopped before the checkpoint")

            failing_job.process = process_then_fail
            with pytest.raises(
                StreamingQueryException, match="stopped before the checkpoint"
            ):
                failing_job.catch_up(source.stream())
        job_factory().catch_up(source.stream())


def split_by_key_hash(df, key):
    return [
        df.filter(F.pmod(F.xxhash64(key), F.lit(2)) == bucket) for bucket in range(2)
    ]


def assert_matches_sql(result_df, archive, query_name):
    assert_same_table(
        result_df, run_sql(archive.folder, sql.build_statement(query_name))
    )


def make_inbox(df, tmp_path):
    return Inbox(df.sparkSession, str(tmp_path / "inbox"), df.schema)


def test_ingests_file_with_old_modification_time(lake):
    content = make_envelope(None, make_payload("A", ("2025-01-01", 1.0, 0.0, 0.0)))
    for name in ("new.json", "restored.json"):
        write_raw_file(lake.root, "2025-01-02", name, content)
        if name == "restored.json":
            os.utime(f"{lake.raw.root}/2025-01-02/{name}", (1e9, 1e9))
        IncrementalSilver(lake).catch_up(lake.raw.stream(max_files_per_batch=1))
    assert_rows(lake.silver.rows(), "file_id", [("new.json",), ("restored.json",)])


def test_published_tables_are_independent_of_file_batching_and_order(spark, archive):
    files = [
        (
            "2025-01-03",
            "a.json",
            make_envelope(None, make_payload("A", ("2025-01-02", 9.0, 1.0, 1.0))),
        ),
        (
            "2025-01-04",
            "b.json",
            make_envelope(None, make_payload("A", ("2025-01-02", 7.0, 2.0, 2.0))),
        ),
        (
            "2025-01-03",
            "c.json",
            make_envelope(None, make_payload("B", ("2024-12-31", 5.0, 3.0, 4.0))),
        ),
    ]

    def publish(*batches):
        lake, warehouse = archive.restore()
        for batch in batches:
            for file in batch:
                write_raw_file(lake.root, *file)
            IncrementalPublish(lake, warehouse).catch_up(lake.raw.stream())
        return [
            collect_multiset(warehouse.read(spec.name)) for spec in WAREHOUSE_TABLES
        ]

    per_file_batches = [[file] for file in files]
    single_batch, in_order, reverse_order = run_concurrently(
        spark,
        lambda: publish(files),
        lambda: publish(*per_file_batches),
        lambda: publish(*reversed(per_file_batches)),
    )
    assert single_batch == in_order == reverse_order
    assert sorted(single_batch[-1].elements()) == [
        ("2025-01-03", "A", 1.0, 9.0, 1.0),
        ("2025-01-03", "B", 3.0, 5.0, 4.0),
        ("2025-01-04", "A", 1.0, 9.0, 3.0),
        ("2025-01-04", "B", 3.0, 5.0, 4.0),
    ]


def test_empty_file_is_quarantined_once_even_if_it_arrives_alone(lake):
    for name, content in (
        ("blank.json", ""),
        ("good.json", make_envelope(None)),
        ("another blank.json", ""),
    ):
        write_raw_file(lake.root, "2025-01-02", name, content)
        IncrementalSilver(lake).catch_up(lake.raw.stream())
    assert lake.quarantine.read().count() == 2
    assert collect_multiset(
        lake.quarantine.read(), "file_id", "content"
    ) == collect_multiset(lake.raw.empty_documents(), "file_id", "content")


def test_daily_rollup_aggregates_each_batch_once(spark, tmp_path):
    job = DailyRollup(spark, str(tmp_path / "job"))
    rows_read = spark.sparkContext.accumulator(0)
    silver_df = make_silver_df(
        spark, [("2025-01-02", "A", "2025-01-01", 9.0, 1.0, 4.0)] * 5
    )
    for batch_id in range(2):
        job.process(with_read_counter(silver_df, rows_read), batch_id)
    assert rows_read.value == 10
    assert_rows(job.result(), "n_rows precip_mm", [(10, 40.0)])


def test_new_stream_rejects_runs_already_in_silver(spark, lake, warehouse):
    lake.silver.append(
        make_silver_df(spark, [("2025-01-02", "A", "2025-01-01", 1.0, 0.0, 0.0)])
    )
    IncrementalSilver(lake)
    with pytest.raises(ValueError, match="has silver already"):
        IncrementalPublish(lake, warehouse)
    write_raw_file(lake.root, "2025-01-02", "a.json", "{}")
    with pytest.raises(ValueError, match="in silver already"):
        IncrementalSilver(lake)


def test_upsert_of_older_file_does_not_overwrite_newer_rows(archive, tmp_path):
    files_df, (_, warehouse) = archive.read("raw_files"), archive.restore("wh_silver")
    batches = [files_df.filter("file_id < 0"), files_df.filter("file_id >= 0")]
    feed_with_crash_and_replay(
        lambda: LatestSilverUpsert(warehouse.table(SILVER_TABLE)),
        make_inbox(files_df, tmp_path),
        batches,
    )
    assert_matches_sql(
        warehouse.read(SILVER_TABLE.name), archive, "stream_upsert_silver"
    )


def test_run_completeness_counts_each_city_once_per_run(spark, archive, tmp_path):
    def create_job():
        return RunCompleteness(spark, str(tmp_path / "job"), archive.read("locations"))

    files_df = archive.read("raw_files")
    feed_with_crash_and_replay(
        create_job,
        make_inbox(files_df, tmp_path),
        [files_df.filter("file_id = -2"), files_df.filter("file_id != -2")],
    )
    assert_matches_sql(create_job().result(), archive, "stream_run_completeness")


def test_fetch_health_deduplicates_late_arriving_api_calls(spark, archive, tmp_path):
    calls_df = archive.read("api_responses")
    job_dir = str(tmp_path / "job")
    feed_with_crash_and_replay(
        lambda: FetchHealth(spark, job_dir),
        make_inbox(calls_df, tmp_path),
        [calls_df.filter("attempt = 1"), calls_df],
    )
    assert_matches_sql(
        FetchHealth(spark, job_dir).result(), archive, "stream_fetch_health"
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (DailyRollup, "stream_daily_rollup"),
        (CurrentConditions, "stream_current_conditions"),
    ],
)
def test_out_of_order_silver_stream_matches_batch_result(
    spark, archive, lake, tmp_path, job, name
):
    job_dir = str(tmp_path / "job")
    feed_with_crash_and_replay(
        lambda: job(spark, job_dir),
        lake.silver,
        split_by_key_hash(archive.read("silver_history"), "row_id"),
    )
    assert_matches_sql(job(spark, job_dir).result(), archive, name)


def test_alerts_are_not_duplicated_or_retracted(spark, lake, tmp_path):
    batches = [
        make_silver_df(spark, [("2025-01-02", "A", "2025-01-01", 35.0, -10.0, 29.9)]),
        make_silver_df(
            spark,
            [
                ("2025-01-03", "A", "2025-01-01", 40.0, 0.0, 30.0),
                ("2025-01-03", "A", "2019-01-01", 36.0, 0.0, 0.0),
            ],
        ),
    ]
    job_dir = str(tmp_path / "job")
    feed_with_crash_and_replay(lambda: Alerts(spark, job_dir), lake.silver, batches)
    jan_2025_alerts = [
        ("2025-01-01", *alert)
        for alert in (("heat", 35.0), ("cold", -10.0), ("rain", 30.0))
    ]
    expected = [*jan_2025_alerts, ("2019-01-01", "heat", 36.0)]
    assert_rows(Alerts(spark, job_dir).result(), "date kind value", expected)


def test_each_extreme_event_has_one_alert_from_a_qualifying_row(spark, odd_archive):
    alerts = list(collect_multiset(stream_alerts(spark, odd_archive)).elements())
    extreme_rows = {
        tuple(row.values())
        for row in run_sql(odd_archive, sql.with_views(EXTREME_ROWS_SQL)).to_pylist()
    }
    assert set(alerts) <= extreme_rows
    assert sorted(alert[:3] for alert in alerts) == sorted(
        {row[:3] for row in extreme_rows}
    )
