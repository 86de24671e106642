from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from climalake.llm.decontamination import MAX_PART_BYTES, WuManber, find_contamination
from tests.llm.texts import (
    edge_case_rows,
    split_normalized_words,
    get_executed_plan,
    generate_prose,
    table,
    with_conflicting_columns,
)

ITEMS = "item_id long, text string"


def brute_force_contamination(text, items):
    words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_normalized_words(item_text)
        length = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@settings(deadline=None, database=None)
@given(st.integers(1, 6), st.integers(2, 6), st.integers(0, 900), st.integers(0, 1000))
def test_wu_manber_search_matches_brute_force(length, vocab_size, text_length, seed):
    rng = np.random.default_rng(seed)
    words, text = (
        rng.integers(0, vocab_size, size, np.uint32) for size in (30, text_length)
    )
    starts = np.arange(len(words) - length + 1)
    matcher = WuManber(words, starts, length)
    matches = [
        (pos, window)
        for pos, pattern in zip(*matcher.search(text), strict=True)
        for window in matcher.windows[
            matcher.window_bounds[pattern] : matcher.window_bounds[pattern + 1]
        ]
    ]
    words, text = words.tolist(), text.tolist()
    expected = [
        (pos, w)
        for pos in range(len(text))
        for w in starts
        if text[pos : pos + length] == words[w : w + length]
    ]
    assert sorted(matches) == expected


def test_shift_table_prunes_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    words, text = (rng.integers(0, 5000, size, np.uint32) for size in (2000, 100_000))
    assert len(WuManber(words, np.arange(1991), 10).candidates(text)) < 1000


@pytest.mark.parametrize("max_part_bytes", [MAX_PART_BYTES, 700])
def test_contamination_matches_brute_force_regardless_of_benchmark_sharding(
    spark, max_part_bytes
):
    rng = Random(2)
    items = [
        (item_id, generate_prose(100 + item_id, 25, "de")) for item_id in (2, 10, 33)
    ]
    items += [items[0], (7, items[1][1]), (8, "Two, WORDS!"), (9, "école")]
    items += [(None, "without an"), (11, None), (12, "?!")]
    rows = edge_case_rows()
    for doc_id in range(60):
        words = split_normalized_words(rng.choice(items[:3])[1])
        start = rng.randrange(14)
        passage = rng.choice([" ", " - ", "\n"]).join(
            words[start : start + rng.randint(9, 12)]
        )
        prefix = generate_prose(doc_id, doc_id % 3 * 20)
        suffix = generate_prose(doc_id, doc_id % 2)
        rows.append((doc_id, f"{prefix}{passage.replace('e', 'E')} {suffix}"))
    # An n-gram must not match across the boundary between adjacent documents.
    rows += [
        (100, " ".join(split_normalized_words(items[0][1])[:5])),
        (101, " ".join(split_normalized_words(items[0][1])[5:10])),
    ]
    documents = with_conflicting_columns(
        table(spark, rows).coalesce(1), "n_words", "hits", "identity", "stored_hits"
    )
    result = find_contamination(
        documents, table(spark, items, ITEMS), max_part_bytes=max_part_bytes
    ).collect()
    assert (
        len(result) == len(rows) and 30 < sum(row.contaminated for row in result) < 60
    )
    for row in result:
        assert (
            row.n_words,
            row.hit_words,
            row.item_ids,
            row.contaminated,
        ) == brute_force_contamination(row.text, items)
        assert (row.hits, row.identity, row.stored_hits) == (
            "hits",
            "identity",
            "stored_hits",
        )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result = find_contamination(table(spark, edge_case_rows()), table(spark, [], ITEMS))
    assert [row.contaminated for row in result.collect()] == [False] * len(
        edge_case_rows()
    )
    assert "Exchange" not in get_executed_plan(result)
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a question")], ITEMS)
        ).count()
        == 0
    )
