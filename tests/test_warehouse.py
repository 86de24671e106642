from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import duckdb
import pytest

from climalake.operators.keyed import OnConflict
from climalake.plans.replay import replay_runs
from climalake.schemas import (
    DATE,
    DOUBLE,
    SILVER_TABLE,
    TEXT,
    WAREHOUSE_TABLES,
    TableSpec,
    struct,
)
from climalake.session import create_small_dataframe
from tests.rows import assert_rows, parse_date, snapshot_files

SPEC = TableSpec(
    "readings",
    struct(code=TEXT, date=DATE, value=DOUBLE, note=TEXT),
    ("code", "date"),
    time_key="date",
)
OLD, NEW = "2020-01-01", "2025-01-01"


def make_readings_df(spark, *rows):
    return create_small_dataframe(
        spark,
        [(code, parse_date(date_str), *values) for code, date_str, *values in rows],
        SPEC.schema,
    )


def test_uncommitted_load_is_not_visible_to_readers(spark, warehouse):
    table = warehouse.table(SPEC)
    for value in (1.0, 2.0):
        table.merge(make_readings_df(spark, ("a", NEW, value, None)), OnConflict.UPDATE)
    max(Path(table.folder).glob("load=*/_SUCCESS")).unlink()
    assert_rows(table.read(), "value", [(1.0,)])
    table.merge(make_readings_df(spark, ("b", NEW, 3.0, None)), OnConflict.UPDATE)
    assert_rows(table.read(), "value", [(1.0,), (3.0,)])


def test_upsert_rewrites_only_partitions_with_overwritten_rows(spark, warehouse):
    table = warehouse.table(SPEC)
    table.merge(
        make_readings_df(spark, ("a", OLD, 1.0, None), ("a", NEW, 1.0, None)),
        OnConflict.SKIP,
    )
    snapshot_df = table.read()
    table.merge(
        make_readings_df(spark, ("b", OLD, 2.0, None), ("a", NEW, 2.0, None)),
        OnConflict.UPDATE,
    )

    assert [folder.rsplit("/", 1)[1] for folder in table.superseded()] == [
        f"_period={NEW}"
    ]
    assert_rows(
        table.read(),
        "code date value",
        [("a", OLD, 1.0), ("b", OLD, 2.0), ("a", NEW, 2.0)],
    )
    assert_rows(snapshot_df, "value", [(1.0,), (1.0,)])


def test_upsert_rewrites_only_partitions_with_changed_values(spark, warehouse):
    table = warehouse.table(SPEC)
    table.merge(
        make_readings_df(spark, ("a", OLD, 1.0, None), ("a", NEW, 1.0, None)),
        OnConflict.SKIP,
    )
    updates_df = make_readings_df(spark, ("a", OLD, 1.0, None), ("a", NEW, None, None))
    table.merge(updates_df, OnConflict.UPDATE)
    assert [folder.rsplit("/", 1)[1] for folder in table.superseded()] == [
        f"_period={NEW}"
    ]

    files_before = snapshot_files(table.folder)
    table.merge(updates_df, OnConflict.UPDATE)
    assert snapshot_files(table.folder) == files_before


def test_compaction_supersedes_old_loads_but_retains_latest_label(spark, warehouse):
    table = warehouse.table(SPEC)
    for code in "abc":
        table.append(make_readings_df(spark, (code, NEW, 1.0, None)), label=code)
    table.compact()

    assert_rows(table.read(), "code", [("a",), ("b",), ("c",)])
    assert all("/load=000000004/" in path for path in table.read().inputFiles())
    superseded = [folder.split("/load=00000000")[1] for folder in table.superseded()]
    assert superseded == ["1-a", "2-b", f"3-c/_whole=false/_period={NEW}"]


def test_opening_table_with_different_keys_raises(warehouse):
    warehouse.table(SPEC)
    with pytest.raises(ValueError, match="keyed on"):
        warehouse.table(replace(SPEC, keys=("date",)))
