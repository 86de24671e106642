"""Spark session configuration and execution helpers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# None of these settings affect results, so the jobs can run in any session.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Compile generated code once and share it across all jobs and micro-batches in the application.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive query execution (AQE) size the partitions of cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached DataFrames are short-lived and mostly doubles, which the cache's encodings cannot compress.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Local mode has few cores, and listing files on the driver is faster than launching a listing job.
_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Weather rows compress to about 8 bytes each. Spark's default of 128 MB would give one task 16 million
# rows to sort or aggregate, which takes gigabytes of memory and spills to disk.
_SCAN_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxPartitionBytes": "16m",
    # Sorted rows compress equally well in a shuffle, so coalescing to the default 64 MB would also spill.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # One open writer per run or period buffers a task's rows compressed. Sorting by output partition would not.
    "spark.sql.maxConcurrentOutputFileWriters": "48",
}

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# About one million weather rows on disk.
_BYTES_PER_PARTITION = 8 << 20

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# About one million rows in the silver files written by the lake.
_SMALL_PARTITION_BYTES = 6 << 20

_MAX_CONCURRENT_ACTIONS = 8


def is_local(master: str) -> bool:
    """Return whether the master URL specifies single-process local mode."""
    return master.partition("[")[0] == "local"


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and spark-submit configuration take precedence over the defaults."""
    builder = SparkSession.builder.appName("climalake").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_defaults(
        spark,
        _DEFAULTS | (_LOCAL_DEFAULTS if is_local(spark.sparkContext.master) else {}),
    )
    configure_scans(spark)
    return spark


def configure_scans(spark: SparkSession) -> None:
    """Default to scan partitions of about two million rows and unsorted writes, unless already configured."""
    _set_defaults(spark, _SCAN_DEFAULTS)


@contextmanager
def small_scan_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the scan partition size, for tasks that hold their entire input in memory."""
    previous_value = spark.conf.get(_MAX_PARTITION_BYTES_SETTING, None)
    number, unit = re.search(
        r"(\d+)([kmgtp]?)", spark.conf.get(_MAX_PARTITION_BYTES_SETTING).lower()
    ).groups()
    current_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    spark.conf.set(
        _MAX_PARTITION_BYTES_SETTING, str(min(current_bytes, _SMALL_PARTITION_BYTES))
    )
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MAX_PARTITION_BYTES_SETTING)
        else:
            spark.conf.set(_MAX_PARTITION_BYTES_SETTING, previous_value)


def configure_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Raise the initial shuffle partition count to fit the silver data size. AQE coalesces any excess."""
    if (
        required_partitions := stored_bytes // _BYTES_PER_PARTITION
    ) > initial_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, str(required_partitions))


def _set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def initial_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces them."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None) or shuffle_partitions(spark)
    )


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    if frame.is_cached:
        yield frame
        return
    try:
        yield frame.persist(level)
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a job report, via Arrow so that reading it needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
