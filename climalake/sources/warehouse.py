"""Keyed tables on plain Parquet.

Parquet has no primary keys or merge support, and a directory cannot safely be overwritten while it is
being read. Each load therefore writes a new directory, which is committed once Spark adds ``_SUCCESS``::

    <table>/load=000000003/_whole=false/_period=2025-01-01/   rows appended to the period partition
    <table>/load=000000004/_whole=true/_period=2025-01-01/    full rewrite of the period partition

Incomplete loads are never visible, and readers keep the snapshot they opened. Nothing is deleted;
:meth:`ParquetTable.superseded` lists what a retention policy may remove. A table supports only one
writer at a time.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from climalake.operators.columns import conform_to_schema
from climalake.operators.keyed import (
    OnConflict,
    rows_to_insert,
    changed_rows,
    matching_rows,
    split_by_keys,
    unmatched_rows,
)
from climalake.schemas import TableSpec
from climalake.session import (
    cached,
    initial_partitions,
    shuffle_partitions,
    create_small_dataframe,
)
from climalake.sources import files

_LOAD = re.compile(r"/load=(\d+)(?:-([^/]+))?$")
_PERIOD = re.compile(r"(.*)/_whole=(true|false)/_period=([^/]+)$")
_UNDATED = "undated"

# Shuffle partitions per salt bucket. Each period is written by one task per bucket.
_PARTITIONS_PER_SALT = 8

# Large loads are coalesced instead of shuffled. Each task gets at least the minimum row count, and up to
# the target before the number of tasks grows beyond the number of cores.
_MIN_ROWS_PER_TASK = 100_000
_TARGET_ROWS_PER_TASK = 1_000_000

# Maximum shuffle partitions coalesced into one task, since each allocates its own sort buffers.
_MAX_MERGED_LOADS = 8


class Table(Protocol):
    spec: TableSpec

    def read(self) -> DataFrame:
        """Return the stored rows."""

    def merge(self, df: DataFrame, on_conflict: OnConflict) -> None:
        """Atomically merge rows into the table. Their keys must be unique and non-null."""


class Warehouse(Protocol):
    def table(self, spec: TableSpec) -> Table:
        """Open the named table with its stored definition, creating it from ``spec`` if it does not exist."""


@dataclass(frozen=True)
class ParquetTable:
    spark: SparkSession
    folder: str
    spec: TableSpec

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> ParquetTable | None:
        """Return the table in ``folder``, or None if it does not exist."""
        spec_json = files.read_text_file(spark, f"{folder}/_table.json")
        if not spec_json:
            return None
        fields = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(spec_json).items()
        }
        return cls(
            spark,
            folder,
            TableSpec(**{**fields, "schema": StructType.fromJson(fields["schema"])}),
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str, spec: TableSpec) -> ParquetTable:
        """Open the table in ``folder`` with its stored definition, creating it from ``spec`` if it does not exist."""
        table = cls.find(spark, folder) or cls(spark, folder, spec)._define()
        if set(table.spec.keys) != set(spec.keys):
            raise ValueError(
                f"table {spec.name} is keyed on {table.spec.keys}, not on {spec.keys}"
            )
        return table

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Return the stored rows, optionally limited to the given periods."""
        active = self._live_folders()
        return self._scan(
            [
                path
                for period in active
                if periods is None or period in periods
                for path in active[period]
            ]
        )

    def periods_of(self, df: DataFrame) -> set[str]:
        """Return the distinct periods in ``df``."""
        if not self.spec.time_key:
            return {_UNDATED}
        return {period for (period,) in df.select(self._period()).distinct().collect()}

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions for the periods present in ``df``."""
        return self.read(self.periods_of(df) if self._finished_loads() else ())

    def merge(self, df: DataFrame, on_conflict: OnConflict) -> None:
        """Insert new keys and optionally update existing ones. ``df`` is read repeatedly, so cache it if expensive."""
        if OnConflict(on_conflict) is OnConflict.UPDATE:
            self.update(df)
            return
        row_counts = self._sizes(df)
        existing_df = self.read(row_counts)
        n_rows = sum(row_counts.values())
        min_new_rows = (
            n_rows - existing_df.count() if n_rows > _MIN_ROWS_PER_TASK else 0
        )
        if _MIN_ROWS_PER_TASK < min_new_rows < n_rows:
            # Only rows whose series may already be in the table are shuffled for the anti-join.
            candidates_df, new_df = split_by_keys(df, existing_df, self._series())
            parts = [new_df, rows_to_insert(candidates_df, existing_df, self.spec.keys)]
        else:
            parts = [rows_to_insert(df, existing_df, self.spec.keys)]
        self.append(
            reduce(
                DataFrame.union, [self._arranged(part, min_new_rows) for part in parts]
            ),
            arranged=True,
        )

    def update(
        self,
        df: DataFrame,
        should_update: Callable[[Column, Column], Column] | None = None,
    ) -> None:
        """Upsert rows, overwriting the supplied columns of existing keys, subject to ``should_update(new, old)``.

        Only periods with changed values are rewritten, so upserting the same rows again writes nothing.
        """
        if not self._finished_loads():
            self.append(df)
            return
        with cached(
            changed_rows(df, self.read_around(df), self.spec.keys, should_update)
        ) as changes_df:
            self.apply(changes_df, F.col("_action") == "updated")

    def apply(
        self,
        df: DataFrame,
        key_exists: Column,
        is_deleted: Column | None = None,
        label: str = "",
    ) -> None:
        """Upsert or delete full rows by key. Cache ``df`` if it is expensive to compute.

        Only periods with a row matching ``key_exists`` are rewritten. Nothing is written if ``df`` is
        empty and there is no label.
        """
        period_stats = (
            df.groupBy(self._period())
            .agg(F.bool_or(key_exists), F.count("*"))
            .collect()
        )
        if period_stats or label:
            rewrite_periods = [
                period for period, has_existing, _ in period_stats if has_existing
            ]
            n_rows = sum(row_count for *_, row_count in period_stats)
            candidates_df, copied_df = self._to_rewrite(
                rewrite_periods, df.filter(key_exists)
            )
            unchanged_df = unmatched_rows(
                candidates_df, df.filter(key_exists), self.spec.keys
            )
            upserts_df = df if is_deleted is None else df.filter(~is_deleted)
            merged_df = self._arranged(
                unchanged_df.unionByName(
                    conform_to_schema(upserts_df, self.spec.schema)
                ),
                n_rows,
            )
            self.replace(rewrite_periods, merged_df.unionByName(copied_df), label, True)

    def append(self, df: DataFrame, label: str = "", arranged: bool = False) -> None:
        """Append rows whose keys are known to be new."""
        self.replace((), df, label, arranged)

    def revise(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Write ``combine(existing rows, df)``, which must return one row per key present in either input.

        Only periods with overlapping keys are fully read and rewritten; all others are appended to.
        If the table has a time key, ``combine`` may be called on separate subsets of the keys and
        ``df`` is read repeatedly, so cache it if expensive. A load with a ``label`` is idempotent:
        it is skipped if that label is already committed.
        """
        if label and label in self.labels():
            return
        if not self.spec.time_key:
            self.replace(set(self._live_folders()), combine(self.read(), df), label)
            return
        row_counts = self._sizes(df)
        rewrite_periods = set()
        existing_df, _ = split_by_keys(self.read(row_counts), df, self._series())
        candidates_df, new_df = split_by_keys(df, existing_df, self._series())
        if row_counts.keys() & self._live_folders():
            rewrite_periods = self.periods_of(
                matching_rows(existing_df, candidates_df, self.spec.keys)
            )
        existing_candidates_df, copied_df = self._to_rewrite(rewrite_periods, df)
        combined_df = combine(existing_candidates_df, candidates_df).unionByName(
            combine(self.read(()), new_df)
        )
        self.replace(
            rewrite_periods,
            self._arranged(combined_df, sum(row_counts.values())).unionByName(
                copied_df
            ),
            label,
            True,
        )

    def replace(
        self,
        periods: Collection[str],
        df: DataFrame,
        label: str = "",
        arranged: bool = False,
    ) -> None:
        """In a single load, overwrite ``periods`` with their rows in ``df`` and append the remaining rows.

        A listed period with no rows in ``df`` is emptied. If ``arranged`` is true, ``df`` is not shuffled
        again and each task writes one file per period it contains.
        """
        load_ids = [
            int(_LOAD.search(load)[1])
            for load in files.glob(self.spark, f"{self.folder}/load=*")
        ]
        load_path = f"{self.folder}/load={max(load_ids, default=0) + 1:09d}" + (
            f"-{label}" if label else ""
        )
        for period in periods:
            files.make_folder(self.spark, f"{load_path}/_whole=true/_period={period}")
        df = conform_to_schema(df, self.spec.schema) if arranged else self._arranged(df)
        output_df = df.withColumn("_period", self._period()).withColumn(
            "_whole", F.col("_period").isin(list(periods))
        )
        (
            files.parquet_writer(output_df)
            .mode("append")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy("_whole", "_period")
            .parquet(load_path)
        )

    def labels(self) -> list[str]:
        """Return the labels of committed loads, oldest first, skipping unlabelled loads."""
        return [
            label for load in self._finished_loads() if (label := _LOAD.search(load)[2])
        ]

    def written_by(self, label: str) -> tuple[DataFrame, dict[str, bool]]:
        """Return the rows written by the labelled load and, for each of its periods, whether it was overwritten."""
        matches = [
            match
            for match in self._finished_periods()
            if _LOAD.search(match[1])[2] == label
        ]
        return self._scan([match[0] for match in matches]), {
            match[3]: match[2] == "true" for match in matches
        }

    def compact(self) -> None:
        """Rewrite each period that spans multiple directories into a single directory."""
        fragmented_periods = [
            period
            for period, folders in self._live_folders().items()
            if len(folders) > 1
        ]
        if fragmented_periods:
            self.replace(fragmented_periods, self.read(fragmented_periods))

    def superseded(self) -> list[str]:
        """List obsolete directories. The last labelled load is retained because it may be replayed."""
        active = {
            folder for folders in self._live_folders().values() for folder in folders
        }
        loads = self._finished_loads()
        periods = self._finished_periods()
        labelled_loads = [load for load in loads if _LOAD.search(load)[2]]
        retained_loads = {
            *labelled_loads[-1:],
            *(match[1] for match in periods if match[0] in active),
        }
        stale_partitions = [
            match[0]
            for match in periods
            if match[1] in retained_loads and match[0] not in active
        ]
        return sorted([*stale_partitions, *set(loads) - retained_loads])

    def _define(self) -> ParquetTable:
        definition = {**vars(self.spec), "schema": self.spec.schema.jsonValue()}
        files.write_text_file(
            self.spark, f"{self.folder}/_table.json", json.dumps(definition)
        )
        return self

    def _first_day(self) -> Column:
        time_col = F.col(self.spec.time_key) if self.spec.time_key else F.lit(None)
        return F.trunc(time_col.try_cast("date"), self.spec.period)

    def _period(self) -> Column:
        return F.coalesce(self._first_day().cast("string"), F.lit(_UNDATED))

    def _series(self) -> list[Column]:
        """Return the key columns with the time key truncated to its period, for much lower-cardinality filtering."""
        non_time_keys = [key for key in self.spec.keys if key != self.spec.time_key]
        return [
            self._first_day(),
            *(F.col(key).cast(self.spec.schema[key].dataType) for key in non_time_keys),
        ]

    def _sizes(self, df: DataFrame) -> dict[str, int]:
        """Return the row count for each period present in ``df``."""
        # Formatting the period is slow, so pre-aggregate by day instead of formatting it for every row.
        daily_counts_df = df.groupBy(*filter(None, [self.spec.time_key])).agg(
            F.count("*").alias("_rows")
        )
        return dict(
            daily_counts_df.groupBy(self._period()).agg(F.sum("_rows")).collect()
        )

    def _arranged(self, df: DataFrame, min_rows: int = 0) -> DataFrame:
        """Conform ``df`` to the schema and partition it to write few files. Known large inputs skip the shuffle."""
        df = conform_to_schema(df, self.spec.schema)
        if (max_tasks := min_rows // _MIN_ROWS_PER_TASK) > 1:
            cores = self.spark.sparkContext.defaultParallelism
            required_tasks = max(
                min_rows / _TARGET_ROWS_PER_TASK,
                initial_partitions(self.spark) / _MAX_MERGED_LOADS,
            )
            return df.coalesce(min(max_tasks, max(cores, math.ceil(required_tasks))))
        n_salts = math.ceil(shuffle_partitions(self.spark) / _PARTITIONS_PER_SALT)
        salted_key = F.hash(
            self._first_day(), F.pmod(F.xxhash64(*self.spec.keys), n_salts)
        )
        # Cluster each period into a few files. AQE splits partitions that are still too large after salting.
        return (
            df.withColumn("_part", salted_key).hint("rebalance", "_part").drop("_part")
        )

    def _to_rewrite(
        self, periods: Collection[str], df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split the stored rows of ``periods`` into possible key matches with ``df`` and the rest, ready to write.

        The rest are copied without a shuffle, unless earlier loads have fragmented them across too many files.
        """
        existing_df = self.read(periods)
        candidates_df, unmatched_df = split_by_keys(existing_df, df, self._series())
        is_fragmented = files.count_files(existing_df) > 2 * shuffle_partitions(
            self.spark
        ) * len(periods)
        return candidates_df, (
            self._arranged(unmatched_df) if is_fragmented else unmatched_df
        )

    def _finished_loads(self) -> list[str]:
        return [
            marker.removesuffix("/_SUCCESS")
            for marker in files.glob(self.spark, f"{self.folder}/load=*/_SUCCESS")
        ]

    def _finished_periods(self) -> list[re.Match[str]]:
        committed_loads = set(self._finished_loads())
        matches = map(
            _PERIOD.match,
            files.glob(self.spark, f"{self.folder}/load=*/_whole=*/_period=*"),
        )
        return [match for match in matches if match[1] in committed_loads]

    def _live_folders(self) -> dict[str, list[str]]:
        """Map each period to the directories of its latest full rewrite and any later appends."""
        active: dict[str, list[str]] = {}
        for match in self._finished_periods():
            _, overwrite_flag, period = match.groups()
            active[period] = (
                [match[0]]
                if overwrite_flag == "true"
                else [*active.get(period, []), match[0]]
            )
        return active

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self.spec.schema)
        return files.read_parquet(self.spark.read.schema(self.spec.schema), paths)


@dataclass(frozen=True)
class ParquetWarehouse:
    """A directory of keyed Parquet tables."""

    spark: SparkSession
    folder: str

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable.open(self.spark, f"{self.folder}/{spec.name}", spec)

    def read(self, name: str) -> DataFrame:
        """Read an existing table by name."""
        table = ParquetTable.find(self.spark, f"{self.folder}/{name}")
        if table is None:
            raise FileNotFoundError(f"no table {name} in {self.folder}")
        return table.read()
