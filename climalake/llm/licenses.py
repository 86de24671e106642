"""Detect license notices in documents using a positional inverted index of their rarest words.

Each word in a notice is weighted by its inverse document frequency (IDF) in the corpus. The highest-weighted
words are indexed with their positions, until a passage containing none of them cannot match. Each
occurrence of an indexed word in a document yields a candidate notice and start position. A candidate is
scored by the weight of all notice words found at their expected offsets from that start, and is
accepted only if the notice's key phrases are also present. The scan runs row by row in Spark SQL.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.llm.expressions import (
    ALNUM_WORD_PATTERN,
    folded_literal,
    let,
    lower_ascii,
    regex_matches,
    subarray,
    index_range,
    named_struct,
    total,
    with_struct_fields,
)
from climalake.llm.license_notices import FAMILY_NAMES, NOTICES, Notice

# Weights are fixed-point integers so that a complete match scores exactly 1.
_UNITS_PER_NAT = 1000

_TEMPLATES_SCHEMA = "array<struct<label:string,words:array<string>,weights:array<long>,weight:long,key_phrases:array<string>>>"
_POSTINGS_SCHEMA = "map<string,array<struct<template:int,position:int>>>"


@dataclass(frozen=True)
class Template:
    """A tokenized notice with its per-word weights and total weight."""

    label: str
    words: list[str]
    weights: list[int]
    weight: int
    key_phrases: list[str]


@dataclass(frozen=True)
class LicenseIndex:
    """Inverted index whose ``postings`` map each word to its ``template`` index and ``position`` pairs."""

    templates: list[Template]
    postings: dict[str, list[dict[str, int]]]
    min_score: float


def _split_words(text: str) -> list[str]:
    return re.findall(ALNUM_WORD_PATTERN, text.encode().lower().decode())


def _words(text: Column) -> Column:
    return regex_matches(lower_ascii(text), ALNUM_WORD_PATTERN)


def build_license_index(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES, min_score: float = 0.75
) -> LicenseIndex:
    """Build an index that finds matches covering at least ``min_score`` of a notice's total weight.

    Document frequencies include all rows and the notices themselves, so an empty corpus still produces
    a usable index. Only words in the notices are counted, which bounds the data collected to the driver.
    """
    notice_words = [_split_words(notice.wording) for notice in notices]
    if not all(notice_words) or not 0 < min_score <= 1:
        raise ValueError(
            "every notice must have words, and min_score must be above 0 and at most 1"
        )
    doc_freq = Counter(word for words in notice_words for word in set(words))
    vocab_words = F.array_distinct(
        F.filter(_words(F.col("text")), lambda word: word.isin(list(doc_freq)))
    )
    doc_freq.update(
        dict(
            documents.select(F.explode(vocab_words).alias("word"))
            .groupBy("word")
            .count()
            .collect()
        )
    )
    n_texts = documents.count() + len(notices)
    templates, postings = [], defaultdict(list)
    for template_id, (notice, words) in enumerate(
        zip(notices, notice_words, strict=True)
    ):
        weights = [
            round(_UNITS_PER_NAT * math.log1p(n_texts / doc_freq[word]))
            for word in words
        ]
        phrases = [
            f" {' '.join(_split_words(phrase))} " for phrase in notice.key_phrases
        ]
        templates.append(Template(notice.label, words, weights, sum(weights), phrases))
        unindexed_weight = sum(weights)
        for position in sorted(
            range(len(words)), key=weights.__getitem__, reverse=True
        ):
            if unindexed_weight / sum(weights) < min_score:
                break
            postings[words[position]].append(
                {"template": template_id, "position": position}
            )
            unindexed_weight -= weights[position]
    return LicenseIndex(templates, dict(postings), min_score)


def _find_word_positions(words: Column, target_words: Iterable[str]) -> Column:
    return F.filter(
        index_range(F.size(words)),
        lambda position: words[position].isin(list(target_words)),
    )


def _find_candidates(words: Column, index: LicenseIndex) -> Column:
    """Return the distinct (``template``, ``start``) candidates implied by the postings of each indexed word."""
    postings = folded_literal(index.postings, _POSTINGS_SCHEMA)

    def get_candidates_at(position: Column) -> Column:
        return F.transform(
            postings[words[position]],
            lambda posting: named_struct(
                template=posting["template"], start=position - posting["position"]
            ),
        )

    # Deduplicate after sorting, since array_distinct would compare all pairs of structs.
    def deduplicate_sorted(candidates: Column) -> Column:
        return F.filter(
            candidates,
            lambda candidate, i: ~candidate.eqNullSafe(F.get(candidates, i - 1)),
        )

    return let(
        F.sort_array(
            F.flatten(
                F.transform(
                    _find_word_positions(words, index.postings), get_candidates_at
                )
            )
        ),
        deduplicate_sorted,
    )


def _match_notices(words: Column, index: LicenseIndex, max_drift: int) -> Column:
    templates = folded_literal(
        [asdict(template) for template in index.templates], _TEMPLATES_SCHEMA
    )

    def verify_candidate(candidate: Column) -> Column:
        template = templates[candidate["template"]]
        start = candidate["start"]
        length = F.size(template["words"])

        def get_matched_weight(position: Column) -> Column:
            window = subarray(
                words, start + position - max_drift, F.lit(2 * max_drift + 1)
            )
            is_match = F.array_contains(window, template["words"][position])
            return F.when(is_match, template["weights"][position]).otherwise(0)

        def build_match_if_valid(score: Column) -> Column:
            passage = F.concat_ws(
                " ",
                F.lit(""),
                subarray(words, start - max_drift, length + 2 * max_drift),
                F.lit(""),
            )
            has_phrases = F.forall(
                template["key_phrases"], lambda phrase: passage.contains(phrase)
            )
            notice = named_struct(
                start=F.greatest(start, F.lit(0)).cast("long"),
                label=template["label"],
                score=score,
            )
            return F.when((score >= index.min_score) & has_phrases, notice)

        return let(
            total(index_range(length), get_matched_weight) / template["weight"],
            build_match_if_valid,
        )

    return F.sort_array(
        F.array_compact(F.transform(_find_candidates(words, index), verify_candidate))
    )


def _find_mentions(words: Column, names: Mapping[str, str]) -> Column:
    by_first_word = defaultdict(list)
    for name, label in names.items():
        by_first_word[_split_words(name)[0]].append(
            {"words": _split_words(name), "label": label}
        )
    phrases = folded_literal(
        by_first_word, "map<string,array<struct<words:array<string>,label:string>>>"
    )

    def get_mentions_at(position: Column) -> Column:
        def is_match(phrase: Column) -> Column:
            return subarray(words, position, F.size(phrase["words"])) == phrase["words"]

        matches = F.filter(phrases[words[position]], is_match)
        return F.transform(
            matches,
            lambda phrase: named_struct(
                start=position.cast("long"), label=phrase["label"]
            ),
        )

    return F.flatten(
        F.transform(_find_word_positions(words, by_first_word), get_mentions_at)
    )


def scan_licenses(
    documents: DataFrame,
    index: LicenseIndex,
    names: Mapping[str, str] = FAMILY_NAMES,
    max_drift: int = 2,
) -> DataFrame:
    """Scan ``text`` and add ``n_words``, the matched license ``notices`` and ``mentions`` of license names.

    Tokenization lowercases A-Z and splits on non-alphanumeric ASCII characters. Both arrays are sorted by
    ``start``, a zero-based word offset, and each entry has a ``label``. Notices also have a ``score``: the
    fraction of their weight matched within ``max_drift`` words of the expected positions. A mention is an
    exact match of the word sequence of one of ``names``.

    Overlapping and tied notices are all returned. Null text is treated as empty, and text is never truncated.
    Duplicate rows are scanned independently, and empty input produces empty output. Existing columns are
    preserved unless they share a name with an output column. No shuffle is required.
    """

    def scan_words(words: Column) -> Column:
        n_words = F.size(words).cast("long")
        return named_struct(
            n_words=n_words,
            notices=_match_notices(words, index, max_drift),
            mentions=_find_mentions(words, names),
        )

    return with_struct_fields(documents, let(_words(F.col("text")), scan_words))
