from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from climalake.llm.simhash import (
    _assign_tiles,
    drop_near_duplicates,
    embed_fingerprint,
    cluster_fingerprints,
    grid_masks,
    find_near_duplicates,
)
from tests.llm.texts import (
    edge_case_rows,
    lower_ascii,
    get_executed_plan,
    generate_prose,
    split_on_whitespace,
    table,
    with_conflicting_columns,
)

ALL_BITS = (1 << 64) - 1


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def simhash(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
        )
    )


def group_fingerprints(fingerprints, max_distance):
    clusters = {bits: frozenset([bits]) for bits in fingerprints}
    for a, b in combinations(clusters, 2):
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance and clusters[
            a
        ] is not clusters[b]:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return clusters


def flip_bits(bits, positions):
    return bits ^ sum(1 << position for position in positions)


def rows_with_duplicates():
    words = generate_prose(1, 900).split(" ")
    near_duplicates = [
        " ".join([*words[:index], "EDIT", *words[index + 1 :]])
        for index in range(0, 800, 8)
    ]
    texts = [
        *near_duplicates,
        *[generate_prose(2, 40)] * 60,
        generate_prose(2, 40).upper(),
        *(generate_prose(seed, 60) for seed in range(3, 60)),
    ]
    return [
        *edge_case_rows(),
        *((500 - index, text) for index, text in enumerate(texts)),
        (None, generate_prose(2, 40)),
    ]


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(3, 512), (3, 6), (0, 512), (5, 512)]
)
def test_components_match_brute_force_with_skewed_cells(
    spark, max_distance, block_size
):
    rng = Random(4)
    centres = [rng.getrandbits(64) for _ in range(120)]
    fingerprints = {
        flip_bits(centre, rng.sample(range(64), rng.randint(0, 5)))
        for centre in centres
        for _ in range(4)
    }
    fingerprints |= {
        flip_bits(centres[0], rng.sample(range(20), rng.randint(3, 9)))
        for _ in range(150)
    }
    # These fingerprints share one embedding, although most are far apart in Hamming distance.
    fingerprints |= {
        sum(rng.choice((1, 2)) << 2 * axis for axis in range(8)) for _ in range(40)
    }
    fingerprints = set(map(to_signed_int64, fingerprints | {0, ALL_BITS}))
    fingerprints_df = table(
        spark, [(bits,) for bits in fingerprints], "fingerprint long"
    )
    components_df = cluster_fingerprints(fingerprints_df, max_distance, block_size)
    actual_df = components_df.groupBy("component").agg(F.collect_set("fingerprint"))
    expected = {
        cluster
        for cluster in group_fingerprints(fingerprints, max_distance).values()
        if len(cluster) > 1
    }
    assert {frozenset(members) for _, members in actual_df.collect()} == expected


@pytest.mark.parametrize("n_connected", [500, 2000])
def test_only_points_outside_largest_component_are_compared_across_blocks(
    spark, n_connected
):
    component_ids = dict.fromkeys(range(n_connected), 0) | {
        -i: -(i // 2) - 1 for i in range(1, 21)
    }
    rows = [
        (0, 7, bits, component_id) for bits, component_id in component_ids.items()
    ] + [(1, 7, bits, 0) for bits in range(100)]
    tiled_df = _assign_tiles(
        table(spark, rows, "grid int, cell long, fingerprint long, component long"), 10
    )
    tiles = (
        tiled_df.groupBy("grid", "tile")
        .agg(F.collect_list("fingerprint").alias("members"))
        .collect()
    )
    candidate_pairs = {
        pair for tile in tiles for pair in combinations(sorted(tile.members), 2)
    }
    assert all(
        (a, b) in candidate_pairs
        for a, b in combinations(sorted(component_ids), 2)
        if component_ids[a] != component_ids[b]
    )
    assert {tile.grid for tile in tiles} == {0}
    assert sum(len(tile.members) for tile in tiles) == 4 * n_connected + 20


@pytest.mark.parametrize("n_points", [0, 10**6, 10**8, 10**11])
def test_any_three_axes_are_masked_out_by_at_least_one_grid(n_points):
    masks = grid_masks(n_points, 3)
    for axes in combinations(range(32), 3):
        assert any(not mask & sum(0b11 << 2 * axis for axis in axes) for mask in masks)


def test_embedding_distance_equals_manhattan_distance_of_segment_popcounts(spark):
    rng = Random(5)
    pairs = [(rng.getrandbits(64), rng.getrandbits(64)) for _ in range(50)]
    pairs_df = table(
        spark, [map(to_signed_int64, pair) for pair in pairs], "a long, b long"
    )
    distances = pairs_df.select(
        F.bit_count(
            embed_fingerprint(F.col("a")).bitwiseXOR(embed_fingerprint(F.col("b")))
        )
    ).collect()
    for (a, b), (distance,) in zip(pairs, distances, strict=True):
        assert distance == sum(
            abs((a >> shift & 3).bit_count() - (b >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )
        assert distance <= (a ^ b).bit_count()


def test_find_near_duplicates_matches_brute_force(spark):
    rows = [(doc_id, simhash(text)) for doc_id, text in rows_with_duplicates()]
    clusters = group_fingerprints({bits for _, bits in rows}, 3)

    def get_min_doc_id(bits):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in clusters[bits] and doc_id is not None
            ),
            default=None,
        )

    documents_df = with_conflicting_columns(
        table(spark, rows_with_duplicates()), "fingerprint", "identity", "component_id"
    )
    assert max(map(len, clusters.values())) > 10
    expected = Counter((doc_id, bits, get_min_doc_id(bits)) for doc_id, bits in rows)
    assert Counter(map(tuple, find_near_duplicates(documents_df).collect())) == expected


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = rows_with_duplicates()
    clusters = group_fingerprints({simhash(text) for _, text in rows}, 3)
    documents_df = with_conflicting_columns(
        table(spark, rows), "row", "identity", "fingerprint", "_rank"
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert get_executed_plan(deduped_df).count(
        "Exchange hashpartitioning(identity"
    ) <= 2 and "hashpartitioning(cast" not in get_executed_plan(deduped_df)
    deduped_rows = deduped_df.collect()
    assert Counter(clusters[simhash(row.text)] for row in deduped_rows) == Counter(
        set(clusters.values())
    )
    assert [
        row.doc_id
        for row in deduped_rows
        if simhash(row.text) == simhash(generate_prose(2, 40))
    ] == [340]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).count() == 0
