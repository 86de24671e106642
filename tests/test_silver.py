from __future__ import annotations

import csv
import json
from pathlib import Path

import pandas as pd
import pytest

from climalake.operators.columns import MissingColumnsError
from climalake.plans.migrate import migrate_silver
from climalake.quality.silver import schema_drift
from climalake.schemas import RAW_FILES, SILVER_COLUMNS
from climalake.sources.lake import read_pattern
from tests.rows import (
    assert_rows,
    parse_date,
    write_raw_file,
    make_payload,
    make_silver_df,
)

TWO_DAY_PAYLOAD = make_payload(
    "BUE", ("2025-01-10", 30.0, 20.0, 0.0), ("2025-01-11", 28.0, 18.0, 5.2)
)


def read_preview_csv(lake, run_date: str) -> list[list[str]]:
    (path,) = Path(lake.previews("silver").folder(parse_date(run_date))).glob("*.csv")
    with path.open(newline="") as csv_file:
        return list(csv.reader(csv_file))


def test_listing_and_reading_avoid_per_file_py4j_calls(spark, lake, monkeypatch):
    gateway_client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = gateway_client.send_command
    monkeypatch.setattr(
        gateway_client,
        "send_command",
        lambda *args, **kwargs: calls.append(args) or original_send(*args, **kwargs),
    )

    def count_py4j_calls(n_files):
        Path(lake.silver.folder(parse_date("2025-01-15"))).mkdir(
            parents=True, exist_ok=True
        )
        for index in range(n_files):
            write_raw_file(lake.root, "2025-01-15", f"{index}.json", "")
            pd.DataFrame({"n": [index]}).to_parquet(
                f"{lake.silver.folder(parse_date('2025-01-15'))}/{index}.parquet"
            )
        calls.clear()
        assert (
            lake.raw.read().count()
            == read_pattern(spark, lake.root, "silver/*/*.parquet").count()
            == n_files
        )
        # Exclude Py4J memory commands (prefix "m"), which release Java objects whenever Python garbage collection runs.
        return sum(not command.startswith("m") for command, *_ in calls)

    assert count_py4j_calls(2) + 50 > count_py4j_calls(200)


def test_runs_with_different_schemas_are_merged_by_column_name(spark, lake):
    silver_df = make_silver_df(
        spark, [("2025-01-02", "A", "2025-01-01", 9.0, 1.0, 4.0)]
    ).select(*SILVER_COLUMNS)
    lake.silver.replace_run(
        parse_date("2025-01-02"),
        silver_df.select(*reversed(SILVER_COLUMNS)).drop("precip_mm"),
    )
    with pytest.raises(MissingColumnsError, match="precip_mm"):
        schema_drift(lake.silver.read())

    lake.silver.replace_run(
        parse_date("2025-01-03"), silver_df.drop("run_date", "temp_range")
    )
    expected = [
        ("2025-01-02", "precip_mm", 9.0, None),
        ("2025-01-03", "run_date,temp_range", 9.0, 4.0),
    ]
    assert_rows(
        schema_drift(lake.silver.read()),
        "run_folder missing_columns highest_max highest_precip",
        expected,
    )


def test_runs_with_mixed_partition_layouts_are_read_together(spark, lake):
    def make_run_df(run_date):
        return make_silver_df(spark, [(run_date, "A", "2025-01-01", 9.0, 1.0, 4.0)])

    writers = {
        "2025-01-02": lambda df: lake.silver.add_batch(df, 7),
        "2025-01-03": lake.silver.append,
        "2025-01-04": lambda df: df.select(*SILVER_COLUMNS).write.parquet(
            f"{lake.silver.root}/2025-01-04"
        ),
    }
    for n_runs, (run_date, write) in enumerate(writers.items(), 1):
        write(make_run_df(run_date))
        for silver_df in (lake.silver.read(), lake.silver.rows()):
            assert_rows(
                silver_df,
                "run_folder row_id",
                [(written_run, 0) for written_run in list(writers)[:n_runs]],
            )

    lake.silver.replace_runs(make_run_df("2025-01-04"))
    lake.silver.add_batch(make_run_df("2025-01-03"), 8)
    assert_rows(
        lake.silver.rows(),
        "run_folder",
        [(run_date,) for run_date in (*writers, "2025-01-03")],
    )
