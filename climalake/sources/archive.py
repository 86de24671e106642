"""Archives: a lake and its warehouse exported to one folder, with one Parquet table per dataset.

Read-only queries use an archive directly. Jobs that write run on a row-for-row copy restored into a
new scratch folder, so the archive is never modified.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from climalake import schemas
from climalake.operators.keyed import OnConflict
from climalake.session import (
    run_concurrently,
    configure_scans,
    configure_shuffle_partitions,
)
from climalake.sources import files
from climalake.sources.lake import Lake
from climalake.sources.scratch import scratch_folder
from climalake.sources.warehouse import ParquetWarehouse

# Archive dataset name -> warehouse table spec, in load order.
ARCHIVED_TABLES = {
    "wh_silver": schemas.SILVER_TABLE,
    "wh_daily": schemas.DAILY_TABLE,
    "wh_monthly_kpis": schemas.MONTHLY_KPIS_TABLE,
    "wh_daily_kpis": schemas.DAILY_KPIS_TABLE,
}

ARCHIVE_SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "api_responses": schemas.RESPONSES,
    "raw_files": schemas.RAW_FILES,
    "silver_history": schemas.SILVER_HISTORY,
    **{name: spec.schema for name, spec in ARCHIVED_TABLES.items()},
}


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        configure_scans(self.spark)
        configure_shuffle_partitions(
            self.spark, files.size(self.spark, f"{self.folder}/silver_history.parquet")
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its expected schema, which avoids opening files for schema inference."""
        return self.spark.read.schema(ARCHIVE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for jobs that validate its columns."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def restore(self, *names: str) -> tuple[Lake, ParquetWarehouse]:
        """Restore the named datasets (raw files, silver or warehouse tables) into a new lake and warehouse."""
        root = scratch_folder(self.spark)
        lake = Lake(self.spark, f"{root}/lake")
        warehouse = ParquetWarehouse(self.spark, f"{root}/warehouse")

        def restore_dataset(name: str) -> None:
            if name == "raw_files":
                lake.raw.append(self.read(name))
            elif name == "silver_history":
                lake.silver.append(self.read_as_stored(name))
            else:
                warehouse.table(ARCHIVED_TABLES[name]).merge(
                    self.read(name), OnConflict.SKIP
                )

        run_concurrently(
            self.spark, *[partial(restore_dataset, name) for name in names]
        )
        return lake, warehouse
