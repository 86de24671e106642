"""Skewed key detection and salted joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.session import initial_partitions
from climalake.sources.scratch import materialize


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more rows than half an average partition, with their salt bucket count in ``_parts``.

    There are fewer such keys than twice the shuffle partition count, so they are safe to broadcast or collect.
    """
    total_buckets = 2 * initial_partitions(df.sparkSession)
    key_counts = df.groupBy(*keys).count()
    num_buckets = F.ceil(
        F.col("count") * total_buckets / key_counts.agg(F.sum("count")).scalar()
    )
    return key_counts.select(*keys, num_buckets.alias("_parts")).filter("_parts > 1")


def has_skewed_key(df: DataFrame, key: str) -> Column:
    """Return a non-null predicate for rows whose ``key`` is skewed. Collects :func:`find_skewed_keys` eagerly."""
    skewed_keys = {value for value, _ in find_skewed_keys(df, [key]).collect()}
    return F.when(F.col(key).isNull(), None in skewed_keys).otherwise(
        F.col(key).isin(sorted(skewed_keys - {None}))
    )


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting so no key of ``df`` sends a task more than about half an average partition.

    A first pass counts rows per key. Rows with a skewed key are then salted with a hash of the
    ``spread_by`` columns, and the matching rows of ``other`` are replicated for every salt value.
    """
    skewed_keys = F.broadcast(materialize(find_skewed_keys(df, keys)))
    num_buckets = F.coalesce("_parts", F.lit(1))
    salted = df.join(skewed_keys, list(keys), "left").withColumn(
        "_part", F.pmod(F.xxhash64(*spread_by), num_buckets)
    )
    replicated = other.join(skewed_keys, list(keys), "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # Force a sort-merge join: Spark's size estimates ignore explode, so it could broadcast a large side.
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts").hint("merge"), [*keys, "_part"], how)
        .drop("_part")
    )


def join_lookup_table(
    df: DataFrame, key: str, lookup: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Left join a lookup table with one row per key, salting any skewed keys in ``df``."""
    return salted_join(df, lookup, [key], spread_by, "left")
