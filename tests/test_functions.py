from __future__ import annotations

import json
import math
from fractions import Fraction
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from climalake.functions import dates, measures, payloads
from climalake.schemas import DATE, DOUBLE, TEXT, struct
from climalake.session import create_small_dataframe
from tests.rows import parse_date, make_date_range, make_envelope, make_payload


def evaluate(spark, column_fn, data_type, values):
    df = create_small_dataframe(
        spark, [(value,) for value in values], struct(value=data_type)
    )
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_round_tenths_rounds_half_to_even_despite_floating_point_error(spark):
    cases = {
        17.25: 17.2,
        13.850000000000001: 13.8,
        14.149999999999999: 14.2,
        -0.35: -0.4,
        0.2500001: 0.3,
        None: None,
    }
    assert evaluate(spark, measures.round_tenths, DOUBLE, cases) == list(cases.values())


def test_round_tenths_does_not_return_negative_zero(spark):
    (rounded,) = evaluate(spark, measures.round_tenths, DOUBLE, [-0.01])
    assert math.copysign(1, rounded) == 1


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-900, 900), min_size=1, max_size=14),
        min_size=20,
        max_size=60,
    )
)
def test_rounded_means_match_exact_arithmetic(spark, groups):
    means = [sum(tenths / 10 for tenths in group) / len(group) for group in groups]
    expected = [round(Fraction(sum(group), len(group))) / 10 for group in groups]
    assert evaluate(spark, measures.round_tenths, DOUBLE, means) == expected


def test_parse_day_accepts_only_valid_dates_in_strict_format(spark):
    invalid = [
        "2025-02-29",
        "2025-2-28",
        "2025-02-28 ",
        "2025-02-28T00:00",
        "2025-02",
        "0000-01-01",
        "n/a",
        "",
        None,
    ]
    assert evaluate(spark, dates.parse_day, TEXT, ["2024-02-29", *invalid]) == [
        parse_date("2024-02-29"),
        *[None] * len(invalid),
    ]


def test_calendar_slots_preserve_date_order_with_fixed_yearly_offset(spark):
    date_range = make_date_range("2023-01-01", 1200)
    slots = dict(
        zip(
            date_range,
            evaluate(spark, dates.calendar_slot, DATE, date_range),
            strict=True,
        )
    )
    assert list(slots.values()) == sorted(set(slots.values()))
    assert slots[parse_date("2024-02-29")] == slots[parse_date("2024-02-28")] + 1
    for day in set(date_range[365:]) - {parse_date("2024-02-29")}:
        assert (
            slots[day] - slots[day.replace(year=day.year - 1)] == dates.SLOTS_PER_YEAR
        )


def test_run_date_from_path_uses_innermost_dated_folder(spark):
    cases = {
        "s3a://lake/silver/run_folder=2025-03-01/part-0.parquet": parse_date(
            "2025-03-01"
        ),
        "file:/2020-01-01/silver/run_folder=2025-03-01/_batch=4/part-0.parquet": parse_date(
            "2025-03-01"
        ),
        "file:/2020-01-01/raw/2025-03-02/2025-03-09.json": parse_date("2025-03-02"),
        "file:/lake/run_date=2025-03-03/part-0.parquet": parse_date("2025-03-03"),
        "file:/lake/other/part-0.parquet": None,
    }
    assert evaluate(spark, dates.run_date_from_path, TEXT, cases) == list(
        cases.values()
    )


def test_strict_json_parsing_matches_stdlib_on_corrupted_input(spark):
    # Fuzz the input with truncation at every position, plus random insertions and deletions.
    rng = Random(1)
    text = make_envelope(
        "2025-01-02",
        make_payload('a"b', ("2025-01-01", 1.5, None, 0)),
        make_payload(None),
    )
    fuzzed_inputs = [text[:end] for end in range(len(text) + 1)]
    for _ in range(1500):
        position = rng.randrange(len(text) + 1)
        fuzzed_inputs.append(
            text[:position]
            + rng.choice(["", *"{}[],:\"\\'x \t"])
            + text[position + rng.randint(0, 1) :]
        )

    def is_json_object(candidate):
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    def passes_strict_parsing(column):
        return payloads.valid_object_or_null(
            payloads.parse_json_strict(column, struct())
        ).isNotNull()

    assert evaluate(spark, passes_strict_parsing, TEXT, fuzzed_inputs) == [
        is_json_object(candidate) for candidate in fuzzed_inputs
    ]
