"""Text and array column expressions shared by the operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Two word definitions: runs delimited by ASCII whitespace, and runs of digits, a-z and non-ASCII characters.
# Java matches the second pattern ten times as fast as the equivalent negated character class.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALNUM_WORD_PATTERN = "[0-9a-z\x80-\U0010ffff]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case only A-Z, so that results do not depend on the Unicode version."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def regex_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, or an empty array for null input."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def subarray(values: Column, start: Column, length: Column) -> Column:
    """Return ``length`` elements from index ``start``, with nulls for out-of-bounds indices.

    Avoids ``slice``, which would copy the entire array on every call.
    """
    return F.transform(
        index_range(length), lambda offset: F.get(values, start + offset)
    )


def shingle(words: Column, start: Column, length: int) -> Column:
    """Join up to ``length`` words with spaces, beginning at index ``start``."""
    return F.concat_ws(" ", *[F.get(words, start + offset) for offset in range(length)])


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Sum the integer-valued ``func`` over the elements of an array."""
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda acc, value: acc + func(value)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), body)[0]


def folded_literal(value: Any, data_type: str) -> Column:
    """Build a nested or large literal from a single JSON string that is constant-folded into the plan."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def packed_array_subquery(spark: SparkSession, values: np.ndarray) -> Column:
    """Wrap a large numeric array in a scalar subquery. Lambdas can reference it only through a named column.

    The array stays in one contiguous buffer. A literal needs an object per element, repeated in every copy of the plan.
    """
    return spark.createDataFrame(pa.table({"values": [values]})).scalar()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row: a generator stops Spark from inlining it into later filters and projections.
    """
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, F.explode(F.array(fields)))
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
