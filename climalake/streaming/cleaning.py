"""Streaming jobs that transform incoming raw documents into silver rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.functions.dates import run_date_from_path
from climalake.operators.flatten import to_silver_rows, with_envelope
from climalake.operators.snapshots import latest_daily_records
from climalake.plans.silver import CleanReport, count_by_run, decode, unreadable
from climalake.schemas import CITY_DAY, SILVER_COLUMNS, TableSpec
from climalake.session import cached, run_concurrently
from climalake.sources import files
from climalake.sources.lake import Lake
from climalake.sources.scratch import materialize
from climalake.sources.warehouse import ParquetTable
from climalake.streaming.job import StreamJob

_SOURCE_COLUMNS = (*CITY_DAY, "run_date", "file_id")


def decode_batch(lake: Lake, batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Parse a batch's documents, plus any empty files that no other batch has quarantined.

    Empty files produce no rows in the stream, so they are looked up separately.
    """
    files.make_folder(lake.spark, lake.quarantine.root)
    path = F.col("_metadata.file_path")
    quarantined_df = (
        lake.spark.read.schema("file_id string")
        .parquet(lake.quarantine.root, recursiveFileLookup=True)
        .filter(~path.contains(f"/_batch={batch_id}/"))
        .select("file_id", run_date_from_path(path).alias("run_folder"))
    )
    empty_files_df = lake.raw.empty_documents().join(
        quarantined_df, ["file_id", "run_folder"], "left_anti"
    )
    return decode(
        batch_df
        if empty_files_df.isEmpty()
        else batch_df.unionByName(materialize(empty_files_df), allowMissingColumns=True)
    )


def append_to_silver(
    lake: Lake, decoded_df: DataFrame, batch_id: int
) -> list[CleanReport]:
    """Append a batch's rows to their silver runs and quarantine its unreadable documents."""
    reports = count_by_run(lake, decoded_df)
    run_concurrently(
        lake.spark,
        lambda: lake.silver.add_batch(to_silver_rows(decoded_df), batch_id),
        lambda: lake.quarantine.add_batch(unreadable(decoded_df), batch_id),
    )
    return list(reports.values())


class IncrementalSilver(StreamJob):
    """Cleans each raw file exactly once into the run given by its directory, however late it arrives.

    Only one stream may write to a lake's silver layer. Runs are treated as append-only; if a run is
    re-fetched, use ``build_silver`` to replace it.
    """

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake.spark, f"{lake.root}/streams/silver")
        self.lake = lake
        if (
            not self.has_started()
            and lake.raw.runs().keys() & lake.silver.runs().keys()
        ):
            raise ValueError(
                f"some raw runs of {lake.root} are in silver already; a new stream would repeat them"
            )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(decode_batch(self.lake, batch_df, batch_id)) as decoded_df:
            append_to_silver(self.lake, decoded_df, batch_id)


def _is_newer_file(new: Column, old: Column) -> Column:
    same_run = new["run_date"] == old["run_date"]
    return (new["run_date"] > old["run_date"]) | (
        same_run & (new["file_id"] < old["file_id"])
    )


def _is_not_older_run(new: Column, old: Column) -> Column:
    return old["run_date"].isNull() | (new["run_date"] >= old["run_date"])


class LatestSilverUpsert(StreamJob):
    """Upserts the latest values into the warehouse's silver table, regardless of file arrival order.

    The latest run takes precedence, with ties broken by the lowest file ID. The table has no file ID
    column, so the job tracks the selected source for each city and day in its own state table. Rows from
    other writers are overwritten unless they have a later run date.
    """

    def __init__(self, table: ParquetTable) -> None:
        super().__init__(table.spark, f"{table.folder}/_stream")
        self.table = table

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            latest_daily_records(to_silver_rows(with_envelope(batch_df))).select(
                *SILVER_COLUMNS, "file_id"
            )
        ) as incoming_df:
            sources_df = incoming_df.select(*_SOURCE_COLUMNS)
            spec = TableSpec("origins", sources_df.schema, CITY_DAY, time_key="date")
            sources_table = ParquetTable.open(
                self.spark, f"{self.folder}/origins", spec
            )
            sources_table.update(sources_df, _is_newer_file)
            latest_df = incoming_df.join(
                sources_table.read_around(sources_df),
                list(_SOURCE_COLUMNS),
                "left_semi",
            )
            with cached(latest_df.select(*SILVER_COLUMNS)) as upserts_df:
                self.table.update(upserts_df, _is_not_older_run)
