from __future__ import annotations

import re
from random import Random

from climalake.llm.license_notices import FAMILY_NAMES, NOTICES, Notice
from climalake.llm.licenses import build_license_index, scan_licenses
from tests.llm.texts import (
    edge_case_rows,
    split_normalized_words,
    get_executed_plan,
    generate_prose,
    table,
    with_conflicting_columns,
)


def labels(spark, texts):
    documents = table(spark, enumerate(texts))
    result = scan_licenses(documents, build_license_index(documents)).collect()
    return [{notice.label for notice in row.notices} for row in result]


def brute_force_alignments(words, index):
    """Yield matches by scoring every template at every offset, without using the inverted index or allowing drift."""
    for template in index.templates:
        for start in range(1 - len(template.words), len(words)):
            window = [
                words[pos] if 0 <= pos < len(words) else None
                for pos in range(start, start + len(template.words))
            ]
            aligned = zip(window, template.words, template.weights, strict=True)
            score = (
                sum(
                    weight
                    for word, template_word, weight in aligned
                    if word == template_word
                )
                / template.weight
            )
            padded_text = f" {' '.join(filter(None, window))} "
            if score >= index.min_score and all(
                phrase in padded_text for phrase in template.key_phrases
            ):
                yield max(start, 0), template.label, score


def test_detects_every_notice_without_false_positives(spark):
    texts = [
        f"{generate_prose(seed, 30)}/* {notice.wording.upper()} */ {generate_prose(seed, 5)}"
        for seed, notice in enumerate(NOTICES)
    ]
    families = {"gpl-2.0": {"gpl"}, "gpl-3.0": {"gpl"}}
    assert labels(spark, texts) == [
        {notice.label, *families.get(notice.label, ())} for notice in NOTICES
    ]


def test_small_edits_are_tolerated_but_key_phrases_are_mandatory(spark):
    mit, bsd = (
        next(notice.wording for notice in NOTICES if notice.label == label)
        for label in ("mit", "bsd")
    )
    # Synthetic variations of real license notices.
    texts = [
        mit.replace("any person", "any natural person").replace("a copy", "one copy"),
        bsd.replace("are permitted", "are not permitted"),
        " ".join(reversed(mit.split())),
        " and then some more ".join(bsd.split()),
        f"{mit} {bsd} All rights reserved.",
    ]
    assert labels(spark, texts) == [
        {"mit"},
        set(),
        set(),
        set(),
        {"mit", "bsd", "all-rights-reserved"},
    ]


def test_indexed_alignments_match_brute_force(spark):
    rng = Random(3)

    def add_noise(notice):
        return " ".join(
            word if rng.random() < 0.9 else "other"
            for word in split_normalized_words(notice.wording)
        )

    texts = [
        " of the ".join(map(add_noise, rng.sample(NOTICES, 2)))[rng.randrange(12) :]
        for _ in range(80)
    ]
    documents = table(spark, enumerate(texts))
    index = build_license_index(documents)
    result = scan_licenses(documents, index, max_drift=0).collect()
    assert sum(notice.score < 1 for row in result for notice in row.notices) > 20
    for row in result:
        assert list(map(tuple, row.notices)) == sorted(
            brute_force_alignments(split_normalized_words(row.text), index)
        )


def test_frequent_corpus_words_are_not_indexed(spark):
    documents = table(spark, enumerate(["alpha beta delta"] * 50))
    index = build_license_index(
        documents, [Notice("greek", "alpha beta gamma delta", ())]
    )
    assert index.postings == {"gamma": [{"template": 0, "position": 2}]}


def test_mentions_match_brute_force_for_edge_cases(spark):
    texts = [
        "CC-BY cc cc_by",
        "MIT\nLicense, apache licensed; GNU general public",
        "émit license mit license",
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(texts),
        (4, "Released under the MIT License. " * 2000),
    ]
    documents = with_conflicting_columns(
        table(spark, rows), "notices", "n_words", "word"
    )
    scanned_df = scan_licenses(documents, build_license_index(documents))
    assert len(result := scanned_df.collect()) == len(rows)
    for row in result:
        words = split_normalized_words(row.text)
        expected = [
            (start, label)
            for start in range(len(words))
            for name, label in FAMILY_NAMES.items()
            if words[start : start + len(name.split())] == name.split()
        ]
        assert (row.n_words, list(map(tuple, row.mentions)), row.word) == (
            len(words),
            expected,
            "word",
        )
    assert sum(notice.score == 1 for notice in result[-1].notices) == 2000
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(scanned_df))


def test_empty_corpus_yields_no_rows_and_usable_index(spark):
    index = build_license_index(table(spark, []))
    assert scan_licenses(table(spark, []), index).count() == 0
    assert (
        scan_licenses(table(spark, [(1, "All rights reserved")]), index)
        .first()
        .notices[0]
        .score
        == 1
    )
