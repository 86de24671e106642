"""Key-based deduplication, filtering and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climalake.operators.columns import any_of, present_columns

# Number of 64-bit words in the key bitmap, which bounds the broadcast size.
_BITMAP_WORDS = 1 << 18


class OnConflict(StrEnum):
    """How a load handles a key that already exists in the target table."""

    SKIP = "skip"
    UPDATE = "update"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most ``n``
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order; ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_condition = [
        F.col(f"frame.`{key}`").eqNullSafe(F.col(f"other.`{key}`")) for key in keys
    ]
    return df.alias("frame").join(
        other.select(*keys).alias("other"), join_condition, how
    )


def matching_rows(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``other``, using a null-safe semi join."""
    return _filter_by_keys(df, other, keys, "left_semi")


def unmatched_rows(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other``, using a null-safe anti join."""
    return _filter_by_keys(df, other, keys, "left_anti")


def split_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``other`` and rows whose key definitely is not (null-safe).

    Broadcasts a single-hash Bloom filter instead of shuffling ``df``, so a later exact join only shuffles the
    candidates. Key types must match on both sides. False positives increase with the number of keys in ``other``.
    """
    position = F.pmod(F.xxhash64(*keys), 64 * _BITMAP_WORDS)
    word_index = F.shiftright(position, 6)
    bit_index = (position % 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_marks")
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left").drop(
        "_word"
    )
    might_match = F.getbit("_marks", bit_index).eqNullSafe(1)
    return joined.filter(might_match).drop("_marks"), joined.filter(~might_match).drop(
        "_marks"
    )


def rows_to_insert(
    incoming: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in the target."""
    return incoming.join(target.select(*keys), list(keys), "left_anti")


def _join_target_and_incoming(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    old = target.select(*keys, F.struct("*").alias("_old"))
    new = incoming.select(*keys, F.struct("*").alias("_new"))
    return old.join(new, list(keys), how)


def _merge_joined_rows(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    old, new = F.col("_old"), F.col("_new")
    target_columns, incoming_columns = (
        joined.schema[side].dataType.names for side in ("_old", "_new")
    )

    def merge_column(name: str) -> Column:
        if name in keys:
            return F.col(name)
        return (
            F.when(new.isNotNull(), new[name]).otherwise(old[name])
            if name in incoming_columns
            else old[name]
        )

    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNotNull(), "updated")
        .otherwise("kept")
    )
    return joined.select(
        *[merge_column(name).alias(name) for name in target_columns],
        action.alias("_action"),
    )


def upsert(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the target with new keys inserted and existing keys updated, plus an ``_action`` column.

    Both inputs must have one row per key. Only columns present in ``incoming`` are overwritten,
    including with null. ``_action`` is ``inserted``, ``updated`` or ``kept``.
    """
    return _merge_joined_rows(
        _join_target_and_incoming(target, incoming, keys, "full"), keys
    )


def changed_rows(
    incoming: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    update_condition: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Return only the :func:`upsert` rows that are new or differ from the target.

    ``update_condition(new, old)`` optionally restricts which target rows may be overwritten.
    """
    old, new = F.col("_old"), F.col("_new")

    def to_comparable(row: Column, name: str) -> Column:
        # Spark cannot compare maps, so values containing one are compared as JSON.
        return (
            F.to_json(row[name]) if "map<" in dict(target.dtypes)[name] else row[name]
        )

    shared_columns = present_columns(incoming, target.columns)
    has_changed = any_of(
        ~to_comparable(new, name).eqNullSafe(to_comparable(old, name))
        for name in shared_columns
    )
    should_update = (
        has_changed & update_condition(new, old) if update_condition else has_changed
    )
    return _merge_joined_rows(
        _join_target_and_incoming(target, incoming, keys, "right").filter(
            old.isNull() | should_update
        ),
        keys,
    )
