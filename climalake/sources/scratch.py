"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from climalake.session import is_local
from climalake.sources.files import make_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    return make_temporary_folder(spark, _shared_folder(spark), "climalake")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, computing it once and truncating its lineage."""
    spark = df.sparkSession
    folder = f"{scratch_folder(spark)}/rows"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
