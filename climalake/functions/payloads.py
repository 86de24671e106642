"""JSON parsing and serialization for weather API responses.

A *payload* is a single API response, tagged with the requested city and date range. An *envelope*
is a document in the landing zone: ``{"run_date": ..., "data": [payload, ...]}``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from climalake.schemas import DAILY_ARRAYS, PAYLOAD, TEXT, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_json_strict(text: Column, schema: StructType) -> Column:
    """Parse a JSON object, retaining the validation fields that :func:`valid_object_or_null` needs.

    By default ``from_json`` ignores trailing content and returns partial results for malformed
    input. To detect both, the text is wrapped in an outer document whose final field parses
    without error only if the entire text is well formed.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}'))
    return F.from_json(
        wrapped,
        struct(values=ArrayType(schema), closed=BooleanType(), error=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def valid_object_or_null(parsed: Column) -> Column:
    """Unwrap a :func:`parse_json_strict` result; return null unless it is one valid object matching the schema."""
    is_valid = (
        parsed["closed"] & parsed["error"].isNull() & (F.size(parsed["values"]) == 1)
    )
    return F.when(is_valid, F.get(parsed["values"], 0))


def envelope_schema(payload_type: DataType) -> StructType:
    return struct(run_date=TEXT, data=ArrayType(payload_type))


def select_payload_schema(*field_names: str) -> StructType:
    """Prune the payload schema to the given fields so the parser can skip the rest."""
    return StructType([PAYLOAD[name] for name in field_names])


def length_or_zero(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.lit(0))


def array_lengths(daily: Column) -> list[Column]:
    """Return the lengths of a payload's four daily arrays, treating null arrays as empty."""
    return [length_or_zero(daily[name]) for name in DAILY_ARRAYS.names]


def complete_day_count(daily: Column) -> Column:
    """Return the length of the shortest of the four daily arrays."""
    return F.least(*array_lengths(daily))


def zip_days(daily: Column) -> Column:
    """Zip the daily arrays into an array of structs, truncated to the shortest array."""
    padded = F.arrays_zip(*[daily[name].alias(name) for name in DAILY_ARRAYS.names])
    return F.slice(padded, 1, complete_day_count(daily))


def replace_line_breaks(text: Column) -> Column:
    """Replace line breaks with tabs. JSON allows both in the same places, so validity is unchanged."""
    return F.replace(
        F.replace(text, F.lit("\n"), F.lit("\t")), F.lit("\r"), F.lit("\t")
    )


def tag_payload(body: Column, tags: Mapping[str, Column]) -> Column:
    """Append fields to a non-empty JSON object, using string concatenation to preserve fields outside the schema."""
    tags_json = F.to_json(
        F.struct(*[value.alias(name) for name, value in tags.items()])
    )
    return F.concat(
        F.regexp_replace(body, r"\}\s*\z", ","), F.substr(tags_json, F.lit(2))
    )


def envelope_line(run_date: Column, payload: Column) -> Column:
    """Wrap one payload in an envelope, serialized as a single line of JSON."""
    return replace_line_breaks(
        F.format_string(
            '{"run_date":"%s","data":[%s]}', run_date.cast("string"), payload
        )
    )
