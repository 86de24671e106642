"""Replay archived rows through a stream in their original arrival order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from climalake.sources import files
from climalake.streaming.job import StreamJob


@dataclass(frozen=True)
class Inbox:
    """A streaming source directory that receives a log of landed files or API calls as Parquet."""

    spark: SparkSession
    folder: str
    schema: StructType

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.folder)

    def stream(self) -> DataFrame:
        return (
            files.stream_reader(self.spark, self.folder)
            .schema(self.schema)
            .parquet(self.folder)
        )


def split_into_batches(
    df: DataFrame, arrival_col: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches of similar size by a non-null date or timestamp column."""
    quantiles = [index / n_batches for index in range(1, n_batches)]
    (cutoffs,) = df.agg(
        F.percentile_approx(arrival_col, quantiles, 100).cast("array<string>")
    ).first()
    predicates = [
        F.col(arrival_col) <= F.lit(cutoff).cast(df.schema[arrival_col].dataType)
        for cutoff in cutoffs or ()
    ]
    return [
        df.filter(~up_to_start & up_to_end)
        for up_to_start, up_to_end in pairwise([F.lit(False), *predicates, F.lit(True)])
    ]


def replay_batches(
    job: StreamJob,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    batches: list[DataFrame],
) -> None:
    """Write batches one at a time. After each, the job resumes from its checkpoint, catches up and stops."""
    for batch_df in batches:
        write_batch(batch_df)
        job.catch_up(stream_df)
