"""Helpers for running Python on executors: per-worker caching and batched text UDFs."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from climalake.llm.arrays import iter_text_slices


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Return a getter that tasks can call to lazily build and cache ``factory(*args)``.

    The arguments are broadcast, so they must be of bounded size. Each Python worker builds the object
    once and reuses it, including any internal caches, for as long as its tasks keep using it.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps((factory, args))}
    )

    def get_or_create() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            worker_factory, worker_args = cloudpickle.loads(state["recipe"])
            state["built"] = worker_factory(*worker_args)
        return state["built"]

    return get_or_create


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *other_columns: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF, slicing each batch to limit the amount of text per call."""

    @F.arrow_udf(return_type)
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*[column[rows] for column in columns])
            for rows in iter_text_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return apply_in_slices(text, *other_columns)
