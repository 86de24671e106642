"""Column-level validation and projection helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from climalake.functions.measures import nan_to_null, round_tenths


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""

    def __init__(self, names: list[str]) -> None:
        super().__init__(f"missing required columns: {', '.join(names)}")
        self.names = names


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with :class:`MissingColumnsError` if any column is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
    return df


def present_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the order given."""
    return [name for name in names if name in df.columns]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, cast and order columns to match ``schema``, filling missing columns with null."""
    columns = {
        name: F.col(name) if name in df.columns else F.lit(None)
        for name in schema.names
    }
    return df.select(
        *[
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        (name, dtype) for name, dtype in df.dtypes if dtype in ("double", "float")
    ]
    return df.withColumns(
        {name: nan_to_null(name).cast(dtype) for name, dtype in float_columns}
    )


def round_measures(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Round the named measures to one decimal place. This is the last step before publishing."""
    return df.withColumns({name: round_tenths(F.col(name)) for name in names})


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def any_null(names: Iterable[str]) -> Column:
    return any_of(F.col(name).isNull() for name in names)
