"""Synthetic texts and DataFrame helpers for the tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from climalake.llm.tokenizing import get_tokenizer_path
from climalake.session import create_small_dataframe

SYLLABLES = {
    "en": ("the", "ing", "and", "wh", "sh", "ly", "tion", "ea", "ble", "ou"),
    "de": ("sch", "ung", "keit", "ein", "ü", "ß", "lich", "zu", "pf", "ge"),
    "es": ("ción", "ñ", "que", "os", "ado", "ll", "ja", "mente", "í", "rr"),
}


def generate_prose(seed: int, n_words: int, lang: str = "en") -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1])[0] for word in words
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two  Words",
    "ÉCOLE École école \u212a İ ΟΔΟΣ e\u0301 non\u00a0breaking\u2003space\x85 \x1f",
    "汉字没有空格。😀👍🏽 it's we'll 1234567 \x00 <|endoftext|> a <|startoftext|>b",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "a" * 3000,
    generate_prose(0, 30_000),
)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return one row per edge-case text, followed by a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 9000),
        (9003, "One"),
        (9004, "another text, same id"),
        (None, "a text without an id"),
    ]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_small_dataframe(spark, list(rows), StructType.fromDDL(schema))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns. Each column's value is its name."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in (*names, "fields", "odd.name")]
    )


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
