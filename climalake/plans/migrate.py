"""Migrate legacy silver data written by a single-machine pandas job, one Parquet folder per run.

The files cannot be read as a single table: dates are nanosecond timestamps, run dates are strings,
measure types were inferred from each run's values, and empty runs have no columns. Folders are
therefore grouped by schema, and each group is read in one scan.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from climalake.functions.dates import run_date_from_path
from climalake.operators.columns import conform_to_schema, replace_nan_with_null
from climalake.plans.load import fill_run_date
from climalake.schemas import DATE, SILVER_FILES, struct
from climalake.session import run_concurrently, create_small_dataframe
from climalake.sources import files
from climalake.sources.lake import Lake, RunFolders

log = logging.getLogger(__name__)

_NANOSECONDS_PER_DAY = 86_400 * 10**9

_READER_SETTINGS = {
    # Spark has no nanosecond timestamp type, so read these values as longs.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Without this, all-null columns are read as integers.
    "spark.sql.parquet.reader.respectUnknownTypeAnnotation.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

_MIGRATION_SCHEMA = struct(
    **{field.name: field.dataType for field in SILVER_FILES}, run_folder=DATE
)


@dataclass(frozen=True)
class MigrationReport:
    run_date: date
    path: str
    rows_read: int
    rows_written: int


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a new session with the caller's config, so the reader settings do not affect other sessions."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | _READER_SETTINGS).items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(pathGlobFilter="*.parquet", recursiveFileLookup="true")


def _conform_to_schema(rows: DataFrame) -> DataFrame:
    lineage_columns = {
        "run_folder": run_date_from_path(F.col("_metadata.file_path")),
        "file_id": F.col("_metadata.file_name"),
        "row_id": F.col("_metadata.row_index"),
    }
    rows = rows.withColumns(lineage_columns)
    if dict(rows.dtypes).get("date") == "bigint":
        epoch_days = F.expr(
            f"(date - pmod(date, {_NANOSECONDS_PER_DAY})) DIV {_NANOSECONDS_PER_DAY}"
        )
        rows = rows.withColumn("date", F.date_from_unix_date(epoch_days.cast("int")))
    return fill_run_date(
        replace_nan_with_null(conform_to_schema(rows, _MIGRATION_SCHEMA))
    )


def _sizes(rows: DataFrame) -> dict[date, int]:
    return dict(rows.groupBy("run_folder").count().collect())


def migrate_silver(
    spark: SparkSession, old_dir: str, data_dir: str
) -> list[MigrationReport]:
    """Migrate each ``YYYY-MM-DD`` folder of a legacy archive to a typed silver run in the lake.

    Folders are read from ``old_dir`` or its ``clean`` subfolder and are never modified. All rows and their
    order are preserved; non-Parquet files are ignored. NaN becomes null, and a missing run date defaults
    to the folder's date. Existing runs in the lake are overwritten, so the migration is idempotent.
    """
    session = _create_isolated_session(spark)
    folders = (
        RunFolders(session, f"{old_dir}/clean").runs()
        or RunFolders(session, old_dir).runs()
    )
    silver = Lake(session, data_dir).silver
    if not folders:
        return []
    folder_dfs = run_concurrently(
        session,
        *[partial(_reader(session).parquet, folder) for folder in folders.values()],
    )
    folders_by_schema = defaultdict(list)
    for folder, df in zip(folders.values(), folder_dfs, strict=True):
        if df.columns:
            folders_by_schema[df.schema].append(folder)
    scans = (
        files.read_parquet(_reader(session).schema(schema), paths)
        for schema, paths in folders_by_schema.items()
    )
    rows = reduce(
        DataFrame.union,
        map(_conform_to_schema, scans),
        create_small_dataframe(session, [], _MIGRATION_SCHEMA),
    )
    read_counts = _sizes(rows)
    silver.replace_runs(rows, emptied=folders.keys() - read_counts.keys())
    written_counts = _sizes(silver.rows(folders))
    reports = [
        MigrationReport(
            run, silver.folder(run), read_counts.get(run, 0), written_counts.get(run, 0)
        )
        for run in folders
    ]
    for report in reports:
        log.info("%s", report)
    return reports
