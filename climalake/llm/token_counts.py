"""Token counts per field or section, based on the tokenization of the whole document.

Encoding sections separately changes the tokens at their boundaries, so the counts do not add up. Instead,
each document is encoded once and its tokens' character spans are joined to the section intervals.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.llm.arrays import (
    lengths_to_offsets,
    list_array,
    list_offsets,
    parent_indices,
    expand_ranges,
    struct_array,
)
from climalake.llm.expressions import named_struct
from climalake.llm.tasks import map_text_batches
from climalake.llm.tokenizing import Encoder, broadcast_encoder

SECTIONS_SCHEMA = "array<struct<name:string,start:long,end:long>>"

# Matches the first line as the title and each later line as a paragraph, including trailing empty lines.
TITLE_AND_PARAGRAPHS = re.compile(
    r"(?P<title>\A(?=[\s\S])[^\n]*\n*)|(?P<paragraph>[^\n]+\n*)"
)

AttributionRule = Literal["first", "middle", "last"]

# Position of each rule's anchor character, in halves of the distance from a token's first character to its last.
_ANCHOR_HALVES_BY_RULE = {"first": 0, "middle": 1, "last": 2}

_COUNTS_SCHEMA = (
    "doc_tokens long, sections array<struct<"
    "section:long,name:string,start:long,end:long,n_tokens:long,n_crossing:long,token_share:double>>"
)


def _match_sections(pattern: re.Pattern[str], texts: pa.Array) -> pa.Array:
    arrow_type = pa.list_(
        pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    matches_per_text = (pattern.finditer(text or "") for text in texts.to_pylist())
    return pa.array(
        [
            [(match.lastgroup, *match.span()) for match in matches]
            for matches in matches_per_text
        ],
        arrow_type,
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the columns concatenated with ``separator``, and one section per column. Nulls are treated as empty."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    start, sections = F.lit(0), []
    for name, value in zip(fields, values, strict=True):
        sections.append(
            named_struct(name=F.lit(name), start=start, end=start + F.length(value))
        )
        start = start + F.length(value) + len(separator)
    return F.concat_ws(separator, *values), F.array(*sections)


def _compute_token_overlaps(
    token_start: np.ndarray, token_end: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each interval's number of partially overlapping tokens and its overlap-weighted token count."""
    first = np.searchsorted(token_end, start, "right")
    stop = np.searchsorted(token_start, end)
    stop = np.maximum(first, stop)
    first_inside = np.searchsorted(token_start, start).clip(first, stop)
    stop_inside = np.searchsorted(token_end, end, "right").clip(first_inside, stop)
    token_indices, range_indices = expand_ranges(
        np.concatenate([first, stop_inside]), np.concatenate([first_inside, stop])
    )
    interval_indices = np.tile(np.arange(len(start)), 2)[range_indices]
    overlap = np.minimum(token_end[token_indices], end[interval_indices]) - np.maximum(
        token_start[token_indices], start[interval_indices]
    )
    partial_shares = np.bincount(
        interval_indices,
        overlap / np.maximum(token_end[token_indices] - token_start[token_indices], 1),
        len(start),
    )
    return np.bincount(
        interval_indices[overlap > 0], minlength=len(start)
    ), partial_shares + (stop_inside - first_inside).astype(float)


def _attribute_tokens(
    encoder: Encoder, rule: AttributionRule, texts: pa.Array, sections: pa.Array
) -> pa.Array:
    token_start, token_end, token_offsets = encoder.spans(texts)
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    section_offsets = list_offsets(sections)
    doc_indices = parent_indices(section_offsets)
    name, raw_start, raw_end = sections.flatten().flatten()
    doc_start = text_offsets[doc_indices]
    doc_length = np.diff(text_offsets)[doc_indices]
    start = raw_start.fill_null(0).to_numpy().clip(0, doc_length)
    end = raw_end.fill_null(text_offsets[-1]).to_numpy().clip(start, doc_length)
    anchors = (
        token_start
        + np.maximum(token_end - token_start - 1, 0) * _ANCHOR_HALVES_BY_RULE[rule] // 2
    )
    n_crossing, token_share = _compute_token_overlaps(
        token_start, token_end, doc_start + start, doc_start + end
    )
    counts = struct_array(
        section=np.arange(len(doc_indices)) - section_offsets[doc_indices],
        name=name,
        start=start,
        end=end,
        n_tokens=np.searchsorted(anchors, doc_start + end)
        - np.searchsorted(anchors, doc_start + start),
        n_crossing=n_crossing,
        token_share=token_share,
    )
    return struct_array(
        doc_tokens=np.diff(token_offsets), sections=list_array(counts, section_offsets)
    )


def count_section_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    text: Column,
    sections: Column | re.Pattern[str],
    rule: AttributionRule = "last",
) -> DataFrame:
    """Return one row of token counts for each section of each document.

    ``sections`` is a column of (name, start, end) structs: zero-based, end-exclusive code point ranges
    that may leave gaps, overlap or nest. It can also be a regex, where each match is a section named
    after the group that matched. The result has ``doc_id``, ``doc_tokens`` (the document total),
    ``section`` (a zero-based index), ``name``, ``start``, ``end`` and:

    * ``n_tokens``: the number of tokens whose anchor character is in the section. ``rule`` selects the
      ``first``, ``middle`` (rounded down) or ``last`` character, so sections that partition a text sum to
      ``doc_tokens``. The default attributes a word with a leading space to the word's section.
    * ``n_crossing``: the number of tokens that cross a boundary of the section.
    * ``token_share``: the token count with boundary-crossing tokens prorated by character overlap.

    Null text is treated as empty. Sections are clipped to the text, and a null start or end defaults to the
    text boundary. A document without sections produces one row with null section columns. Texts are not
    truncated, duplicate rows are counted independently, other columns are ignored, and empty input
    produces empty output. No shuffle is required.
    """
    if rule not in _ANCHOR_HALVES_BY_RULE:
        raise ValueError(f"rule must be one of: {', '.join(_ANCHOR_HALVES_BY_RULE)}")
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    pattern, section_columns = (
        (sections, [])
        if isinstance(sections, re.Pattern)
        else (None, [sections.cast(SECTIONS_SCHEMA)])
    )

    def count_batch_tokens(
        texts: pa.Array, explicit_sections: pa.Array | None = None
    ) -> pa.Array:
        return _attribute_tokens(
            get_encoder(),
            rule,
            texts,
            _match_sections(pattern, texts) if pattern else explicit_sections,
        )

    counts = map_text_batches(
        count_batch_tokens, _COUNTS_SCHEMA, text, *section_columns
    )
    doc_counts = documents.select("doc_id", counts.alias("counts"))
    return doc_counts.select("doc_id", "counts.*").select(
        "doc_id", "doc_tokens", F.inline_outer("sections")
    )
