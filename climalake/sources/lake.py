"""Data lake layout and I/O. Datasets share one root folder and are partitioned by run.

::

    raw/run_folder=<day>/                  JSON, one envelope per line
    silver/run_folder=<day>/               Parquet
    gold/<output>/run_folder=<day>/        Parquet: daily_enriched, daily_kpis, monthly_kpis
    gold/current/                          the same outputs as keyed tables, kept in sync with silver
    previews/<dataset>/run_folder=<day>/   one CSV file
    compacted/                             Parquet, one row per city and day
    validated/                             Parquet: valid values per city and day, and rows that failed validation
    quarantine/run_folder=<day>/           unreadable raw documents
    rejected/<table>/run_folder=<day>/     rows rejected during a load

A folder named just ``<day>`` is also read as that run, unless a ``run_folder=<day>`` folder supersedes it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F

from climalake.functions.dates import run_date_from_path
from climalake.functions.payloads import replace_line_breaks
from climalake.operators.flatten import with_envelope
from climalake.schemas import SILVER_FILES
from climalake.session import configure_scans, configure_shuffle_partitions
from climalake.sources import files

_RUN_FOLDER = re.compile(r"/(?:run_folder=)?(\d{4}-\d{2}-\d{2})$")
_PARQUET_ONLY = {"pathGlobFilter": "*.parquet"}
_RECURSIVE_LOOKUP = {"recursiveFileLookup": "true"}
_BUNDLED = "bundled"


def _with_source_metadata(df: DataFrame) -> DataFrame:
    """Add ``run_folder``, ``file_id`` and ``row_id``. Rows without a stored position fall back to file order."""
    dtypes = dict(df.dtypes)
    run = (
        F.col("run_folder")
        if "run_folder" in dtypes
        else run_date_from_path(F.col("_metadata.file_path"))
    )
    file_id, row_id = (
        F.col(name) if name in dtypes else F.lit(None) for name in ("file_id", "row_id")
    )
    if dtypes.get("file_id", "string") == "string":
        file_id = F.coalesce(
            file_id, F.when(row_id.isNull(), F.col("_metadata.file_name"))
        )
    row_id = F.coalesce(
        row_id, F.col("_metadata.row_index").cast(dtypes.get("row_id", "long"))
    )
    return df.withColumns(
        {"run_folder": run.cast("date"), "file_id": file_id, "row_id": row_id}
    )


def _scan(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Read runs with partition discovery where possible, as parsing the run from every row's path is slower."""
    reader = reader.options(**_PARQUET_ONLY)
    root, *other_roots = {path.rpartition("/run_folder=")[0] for path in paths} or {""}
    if root and not other_roots:
        # Partition discovery fails on folders of different depths, e.g. when only some runs were streamed.
        with suppress(SparkRuntimeException):
            return _with_source_metadata(
                files.read_parquet(reader.option("basePath", root), paths)
            ).drop("_batch")
    return _with_source_metadata(
        files.read_parquet(reader.options(**_RECURSIVE_LOOKUP), paths)
    )


def read_run_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame | None:
    """Read Parquet files or folders into one DataFrame with source metadata. Return None if there are no files.

    Schemas are merged by column name, and columns missing from a file are null in its rows.
    """
    try:
        return _scan(spark.read.option("mergeSchema", "true"), paths) if paths else None
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def read_pattern(spark: SparkSession, root: str, pattern: str) -> DataFrame | None:
    """Read the Parquet files or folders under ``root`` that match a glob, skipping hidden and uncommitted ones."""
    depth = pattern.strip("/").count("/") + 1
    matches = files.glob(spark, f"{root}/{pattern}")
    return read_run_files(
        spark,
        [
            path
            for path in matches
            if not any(map(files.is_hidden, path.split("/")[-depth:]))
        ],
    )


@dataclass(frozen=True)
class RunFolders:
    """A dataset with one folder per run."""

    spark: SparkSession
    root: str

    def folder(self, run: date) -> str:
        """Return the output path for a run."""
        return f"{self.root}/run_folder={run}"

    def runs(self) -> dict[date, str]:
        """Map each existing run date to its folder, earliest first."""
        matches = (
            (_RUN_FOLDER.search(path), path)
            for path in files.glob(self.spark, f"{self.root}/*")
        )
        return dict(
            sorted(
                (date.fromisoformat(match[1]), path) for match, path in matches if match
            )
        )

    def latest_run(self) -> date:
        runs = self.runs()
        if not runs:
            raise FileNotFoundError(f"no runs in {self.root}")
        return max(runs)

    def existing(self, runs: Iterable[date] | None = None) -> dict[date, str]:
        """Return the folders of the given runs (default: all). Raise FileNotFoundError if a run is missing."""
        folders = self.runs()
        try:
            return folders if runs is None else {run: folders[run] for run in runs}
        except KeyError as error:
            raise FileNotFoundError(f"no run {error.args[0]} in {self.root}") from None

    def versions(self) -> dict[date, str]:
        """Return a fingerprint for each run that changes whenever the run is written to."""
        return {
            run: files.folder_version(self.spark, folder)
            for run, folder in self.runs().items()
        }


def _raw_source_columns(path: Column) -> list[Column]:
    """Derive ``file_id`` and ``run_folder`` from a raw file's path.

    ``file_id`` is the ``file=<name>`` partition value, or the file name if there is none or the file is a bundle.
    """
    partition_value = F.regexp_extract(path, rf"/file=(?!{_BUNDLED}/)([^/]+)/[^/]+$", 1)
    file_id = F.when(partition_value != "", partition_value).otherwise(
        F.substring_index(path, "/", -1)
    )
    return [file_id.alias("file_id"), run_date_from_path(path).alias("run_folder")]


class RawRuns(RunFolders):
    """The raw JSON layer. Files are read as text so that malformed documents can be quarantined intact."""

    @staticmethod
    def _documents(lines: DataFrame) -> DataFrame:
        return lines.select(
            *_raw_source_columns(F.col("_metadata.file_path")),
            F.convert_timezone(
                None, F.lit("UTC"), "_metadata.file_modification_time"
            ).alias("landed_at"),
            F.col("value").alias("content"),
        )

    def read(
        self, runs: Iterable[date] | None = None, multi_line: bool = False
    ) -> DataFrame:
        """Read one document per line, or per file with ``multi_line``. An empty file yields an empty document."""
        folders = self.existing(runs)
        reader = self.spark.read.options(**_RECURSIVE_LOOKUP)
        documents = self._documents(
            reader.text(list(folders.values()), wholetext=multi_line, lineSep="\n")
        )
        return documents.unionByName(
            self.empty_documents(folders), allowMissingColumns=True
        )

    def empty_documents(self, runs: Iterable[date] | None = None) -> DataFrame:
        """Return an empty document for each zero-byte file."""
        paths_df = files.empty_files(self.spark, list(self.existing(runs).values()))
        return paths_df.select(
            *_raw_source_columns(F.col("path")), F.lit("").alias("content")
        )

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream documents from all runs as complete files arrive. An empty file triggers a batch but yields no row."""
        lines = files.stream_reader(self.spark, self.root, max_files_per_batch).text(
            self.root, lineSep="\n"
        )
        return self._documents(lines).filter(F.col("run_folder").isNotNull())

    def append(self, documents: DataFrame) -> None:
        """Append archived documents to their ``run_folder`` partitions.

        Parseable documents are bundled as JSON Lines. Each malformed one is written to its own file, identified
        by its ``file_id``, so that it cannot corrupt a bundle and can be traced when quarantined.
        """
        file_partition = F.when(
            F.col("envelope").isNull(), F.col("file_id").cast("string")
        ).otherwise(_BUNDLED)
        self._writer(
            with_envelope(documents).withColumn("file", file_partition), "file"
        ).mode("append").text(self.root)

    def replace_runs(self, documents: DataFrame) -> None:
        """Overwrite the runs present in ``documents``. A run's old files remain until all new ones are written."""
        self._writer(documents).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).text(self.root)

    @staticmethod
    def _writer(documents: DataFrame, *subpartition_cols: str) -> DataFrameWriter:
        part_cols = ("run_folder", *subpartition_cols)
        return documents.select(
            *part_cols, replace_line_breaks(F.col("content"))
        ).write.partitionBy(*part_cols)


class ParquetRuns(RunFolders):
    """A Parquet dataset partitioned by run."""

    def read(self, runs: Iterable[date] | None = None) -> DataFrame | None:
        """Read the given runs (default: all). Return None if there are no files."""
        return read_run_files(self.spark, list(self.existing(runs).values()))

    def replace_run(self, run: date, df: DataFrame) -> DataFrame:
        """Overwrite one run, even if ``df`` is empty, and read it back."""
        df = df.drop("run_folder")
        files.parquet_writer(df).mode("overwrite").parquet(self.folder(run))
        return self.spark.read.schema(df.schema).parquet(self.folder(run))

    def replace_runs(self, df: DataFrame, emptied: Iterable[date] = ()) -> None:
        """Overwrite the ``run_folder`` partitions present in ``df`` in one pass, and truncate the ``emptied`` runs."""
        self._replace_partitions(df, "run_folder")
        for run in emptied:
            self.replace_run(run, df.limit(0))

    def append(self, df: DataFrame) -> None:
        """Append rows to their ``run_folder`` partitions."""
        files.parquet_writer(df).mode("append").partitionBy("run_folder").parquet(
            self.root
        )

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its runs idempotently: a replayed batch overwrites its own files."""
        self._replace_partitions(
            df.withColumn("_batch", F.lit(batch_id)), "run_folder", "_batch"
        )

    def _replace_partitions(self, df: DataFrame, *part_cols: str) -> None:
        writer = (
            files.parquet_writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(*part_cols).parquet(self.root)


class SilverRuns(ParquetRuns):
    def rows(self, runs: Iterable[date] | None = None) -> DataFrame:
        """Like :meth:`read`, but always return a DataFrame with the silver schema, skipping schema inference."""
        return _scan(
            self.spark.read.schema(SILVER_FILES), list(self.existing(runs).values())
        )

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream rows from all runs as their files arrive."""
        reader = files.stream_reader(self.spark, self.root, max_files_per_batch)
        return _with_source_metadata(
            reader.schema(SILVER_FILES).options(**_PARQUET_ONLY).parquet(self.root)
        )


class Lake:
    """Entry point to the datasets under one data lake root."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        configure_scans(spark)
        self.spark = spark
        self.root = str(data_dir).rstrip("/")
        self.raw = RawRuns(spark, f"{self.root}/raw")
        self.silver = SilverRuns(spark, f"{self.root}/silver")
        self.daily_enriched = ParquetRuns(spark, f"{self.root}/gold/daily_enriched")
        self.daily_kpis = ParquetRuns(spark, f"{self.root}/gold/daily_kpis")
        self.monthly_kpis = ParquetRuns(spark, f"{self.root}/gold/monthly_kpis")
        self.quarantine = ParquetRuns(spark, f"{self.root}/quarantine")
        configure_shuffle_partitions(spark, files.size(spark, self.silver.root))

    def previews(self, dataset: str) -> RunFolders:
        return RunFolders(self.spark, f"{self.root}/previews/{dataset}")

    def rejected(self, table: str) -> ParquetRuns:
        return ParquetRuns(self.spark, f"{self.root}/rejected/{table}")
