from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, batched, groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from climalake.llm.corpus import PACKING_TOKENIZER
from climalake.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    chunk_documents,
    pack_chunks,
    plan_sequences,
)
from climalake.llm.tokenizing import get_tokenizer_path
from tests.llm.texts import (
    edge_case_rows,
    encode,
    generate_prose,
    table,
    unpack_token_ids,
    with_conflicting_columns,
)

PIECES = "doc_id long, start long, length long"


def pack(documents, capacity):
    return pack_chunks(
        chunk_documents(documents, get_tokenizer_path(PACKING_TOKENIZER), 1, capacity),
        capacity,
    )


def collect_validated_sequences(packed_chunks, capacity):
    """Group chunks by sequence, asserting consecutive sequence IDs, contiguous offsets and lengths within capacity."""
    sorted_chunks = sorted(
        packed_chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    sequences = [
        list(chunks)
        for _, chunks in groupby(sorted_chunks, key=lambda chunk: chunk.sequence_id)
    ]
    for i, chunks in enumerate(sequences):
        *offsets, length = accumulate((chunk.length for chunk in chunks), initial=0)
        assert (
            chunks[0].sequence_id == i
            and [chunk.offset for chunk in chunks] == offsets
            and length <= capacity
        )
    return sequences


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force_optimum(counts, capacity):
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in counts.items())
    )
    solution = solve_subset_sum(counts, capacity)
    assert solution <= Counter(counts)
    assert sum(solution.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(0, 10**12)))
def test_plan_covers_all_chunks_with_bounded_pattern_count(histogram):
    plan = plan_sequences(histogram, 50)
    planned_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 50
        planned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert planned_counts == Counter(histogram) and len(plan) <= 7 * len(histogram)


def test_plan_finds_exact_fits_missed_by_first_fit_decreasing():
    assert plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 1, 3: 2}, 1),
    ]


def test_packs_every_token_exactly_once_for_edge_cases(spark):
    rows = [*edge_case_rows(), *((i, generate_prose(i, i)) for i in range(200))]
    packed_df = pack(
        with_conflicting_columns(
            table(spark, rows), "length", "start", "ids", "offset"
        ),
        128,
    )
    chunks = packed_df.collect()
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode(PACKING_TOKENIZER, text), 1]
        expected.update(
            (doc_id, 128 * i, chunk_tokens, len(ids))
            for i, chunk_tokens in enumerate(batched(ids, 128))
        )
    assert (
        Counter(
            (
                chunk.doc_id,
                chunk.start,
                tuple(unpack_token_ids(chunk.ids)),
                chunk.doc_tokens,
            )
            for chunk in chunks
        )
        == expected
    )
    sequences = collect_validated_sequences(chunks, 128)
    assert len(sequences) <= math.ceil(sum(chunk.length for chunk in chunks) / 128) + 1
    assembled = (
        assemble_sequences(packed_df, 128, pad_id=49407)
        .orderBy("sequence_id")
        .collect()
    )
    for row, sequence in zip(assembled, sequences, strict=True):
        ids = [
            token_id for chunk in sequence for token_id in unpack_token_ids(chunk.ids)
        ]
        assert unpack_token_ids(row.ids) == ids + [49407] * (128 - len(ids))
        assert list(zip(row.doc_ids, row.lengths, strict=True)) == [
            (chunk.doc_id, chunk.length) for chunk in sequence
        ]


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rows = [(doc_id, 0, 7 if doc_id % 2 else 1 + doc_id % 19) for doc_id in range(3000)]
    chunks_df = with_conflicting_columns(
        table(spark, rows, PIECES), "sequence_id", "rank", "piece", "group"
    )
    packed_chunks = pack_chunks(chunks_df, 20).collect()
    # This is optimal: a sequence can fit at most two blocks of seven tokens.
    assert len(collect_validated_sequences(packed_chunks, 20)) == math.ceil(
        sum(length // 7 for *_, length in rows) / 2
    )
    assert sorted(packed_chunks) == sorted(
        pack_chunks(chunks_df.repartition(5), 20).collect()
    )
    assert len(packed_chunks) == 3000 and {
        (row.rank, row.piece) for row in packed_chunks
    } == {("rank", "piece")}


def test_handles_empty_input(spark):
    assert pack(table(spark, []), 16).count() == 0


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack_chunks(table(spark, [(1, 0, length)], PIECES), 16)
