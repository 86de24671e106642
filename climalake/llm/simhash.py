"""Near-duplicate detection using the Hamming distance between SimHash fingerprints (Charikar, 2002).

Each fingerprint is split into segments and embedded as a *point* whose coordinates are the segment popcounts.
Flipping a bit changes one coordinate by one, so the Manhattan distance between points is a lower bound
on the Hamming distance between fingerprints. A grid-based range join finds candidate pairs, which are
then verified against the exact Hamming distance.

In 32 dimensions a cell has too many neighbours to scan. However, points within distance ``d`` differ on at
most ``d`` axes. The axes are therefore split into groups, with one grid of unit cells for each way to
exclude ``d`` groups: every matching pair shares a cell in at least one grid.

Fingerprints are deduplicated before the join. Points are compared in tiles of bounded size, and each tile
emits a spanning forest instead of all matching pairs. Oversized cells are first searched block by block,
which connects most of a near-duplicate cluster at linear cost. Cross-block comparisons are then only needed
for points outside the cell's largest component. None of these optimisations affect connectivity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.llm.arrays import list_offsets, parent_indices, iter_slices
from climalake.llm.expressions import (
    WHITESPACE_WORD_PATTERN,
    folded_literal,
    let,
    lower_ascii,
    regex_matches,
    index_range,
    named_struct,
    shingle,
    with_struct_fields,
)
from climalake.operators.components import (
    connected_components,
    find_min_connected_nodes,
)
from climalake.operators.keyed import first_per_key
from climalake.operators.skew import join_lookup_table
from climalake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Cells with more points than this are split into blocks of about this size; a tile is one or two blocks.
BLOCK_SIZE = 512

_CELL_KEYS = ["grid", "cell"]

# Segments are two bits wide. Popcounts of wider segments would be too similar to keep cells small.
_N_AXES = 32
_LOW_BITS = 0x5555555555555555
_EQUAL_COUNT_PROBABILITY = 3 / 8

# Shuffling a point costs about as much as this many comparisons inside a task.
_COMPARISONS_PER_ROW = 64
_POINTS_PER_BATCH = 1 << 14
_HASHES_PER_BATCH = 1 << 18

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _majority_bits(hashes: pa.Array) -> pa.Array:
    def compute_fingerprints(hash_lists: pa.Array) -> np.ndarray:
        offsets = list_offsets(hash_lists)
        bin_offsets = 256 * parent_indices(offsets)
        hash_bytes = hash_lists.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        histograms = (
            np.bincount(bin_offsets + byte, minlength=256 * len(hash_lists))
            for byte in hash_bytes.T
        )
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
        )
        return np.packbits(
            2 * bit_counts > np.diff(offsets)[:, None], bitorder="little"
        ).view(np.int64)

    return pa.array(
        np.concatenate(
            [
                compute_fingerprints(hashes[rows])
                for rows in iter_slices(list_offsets(hashes), _HASHES_PER_BATCH)
            ]
        )
    )


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a 64-bit ``fingerprint``: the bits set in over half of the XXH64 hashes (seed 42) of the text's shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each time.
    A text with fewer than ``shingle_words`` words forms one shingle; a text with no words has fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        starts = index_range(
            F.greatest(
                F.size(words) - (shingle_words - 1), F.least(F.size(words), F.lit(1))
            )
        )
        return F.transform(
            starts, lambda start: F.xxhash64(shingle(words, start, shingle_words))
        )

    hashed = with_struct_fields(
        documents,
        named_struct(
            fingerprint=let(
                regex_matches(lower_ascii(F.col("text")), WHITESPACE_WORD_PATTERN),
                hash_shingles,
            )
        ),
    )
    return hashed.withColumn(
        "fingerprint", F.arrow_udf(_majority_bits, "long")("fingerprint")
    )


def embed_fingerprint(fingerprint: Column) -> Column:
    """Embed a fingerprint as a point by replacing each segment with its unary-encoded popcount.

    In this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the bits that identify a point's cell.

    More axis groups mean more grids but fewer points per cell. Every group count finds the same pairs,
    so the one with the lowest estimated cost for ``n_points`` is used.
    """

    def estimate_cost(n_groups: int) -> float:
        expected_cell_size = n_points * _EQUAL_COUNT_PROBABILITY ** (
            _N_AXES * (1 - max_distance / n_groups)
        )
        return math.comb(n_groups, max_distance) * (
            _COMPARISONS_PER_ROW + expected_cell_size
        )

    # Real fingerprints cluster more than random ones, so each grid uses at least two axis groups.
    n_groups = min(range(max_distance + 2, _N_AXES + 1), key=estimate_cost)
    group_masks = [
        sum(0b11 << 2 * axis for axis in range(group, _N_AXES, n_groups))
        for group in range(n_groups)
    ]
    masks = [
        sum(selected_masks)
        for selected_masks in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_grid_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each ``fingerprint`` into one row per ``grid``, with its ``cell`` in that grid."""
    masks = folded_literal(
        grid_masks(fingerprints.count(), max_distance), "array<long>"
    )
    fingerprint = F.col("fingerprint")
    exploded = fingerprints.select(
        fingerprint, F.posexplode(masks).alias("grid", "mask")
    )
    return exploded.select(
        fingerprint,
        "grid",
        embed_fingerprint(fingerprint).bitwiseAND(F.col("mask")).alias("cell"),
    )


def _n_blocks(n_points: Column, block_size: int) -> Column:
    return F.ceil(n_points / block_size).cast("int")


def _block(n_blocks: Column) -> Column:
    """Hash a point to a block. Salting by grid lets the blocks of one grid connect those of the others."""
    return F.pmod(F.hash("fingerprint", "grid"), n_blocks)


def _assign_tiles(points: DataFrame, block_size: int) -> DataFrame:
    """Replicate points so that any two in the same cell with a different ``component`` share a ``tile``.

    The cell's largest component is assigned to *inner* blocks, which need not be compared with each other.
    """
    size, n_inner, n_outer, other_block = map(
        F.col, ("count", "n_inner", "n_outer", "other")
    )
    component_sizes = points.groupBy(*_CELL_KEYS, "component").count()
    cell_stats = component_sizes.groupBy(*_CELL_KEYS).agg(
        F.max(F.struct(size, "component"))["component"].alias("largest"),
        _n_blocks(F.max(size), block_size).alias("n_inner"),
        _n_blocks(F.sum(size) - F.max(size), block_size).alias("n_outer"),
    )
    is_inner = F.col("component") == F.col("largest")
    block = F.when(is_inner, n_outer + _block(n_inner)).otherwise(_block(n_outer))
    other_blocks = F.array_remove(
        index_range(F.when(is_inner, n_outer).otherwise(n_outer + n_inner)), block
    )
    paired = points.join(cell_stats.filter(n_outer > 0), _CELL_KEYS).withColumn(
        "other", F.explode(other_blocks)
    )
    return paired.withColumn(
        "tile",
        named_struct(
            low=F.least(block, other_block), high=F.greatest(block, other_block)
        ),
    )


def _build_spanning_forest(tiles: pa.Array, max_distance: int) -> pa.RecordBatch:
    """Return spanning forest edges with the same node connectivity as the matching pairs within these tiles."""
    offsets = list_offsets(tiles)
    fingerprints, points, node_ids = (
        field.to_numpy().view(np.uint64) for field in tiles.flatten().flatten()
    )
    nodes, node_indices = np.unique(node_ids.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(fingerprints))
    tile_end = offsets[1:][parent_indices(offsets)]
    for gap in range(1, np.diff(offsets).max(initial=0)):
        left = left[left + gap < tile_end[left]]
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + gap]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + gap])
            <= max_distance
        ]
        left_roots = roots[node_indices[matches]]
        right_roots = roots[node_indices[matches + gap]]
        if (left_roots != right_roots).any():
            roots = find_min_connected_nodes(left_roots, right_roots, len(nodes))[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _build_spanning_forests(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(list_offsets(batch["members"]), _POINTS_PER_BATCH):
            yield _build_spanning_forest(batch["members"][rows], max_distance)


def _find_edges(points: DataFrame, node_col: str, max_distance: int) -> DataFrame:
    """Return edges between ``node_col`` values that connect the matching pairs within each ``tile`` of each cell."""
    fingerprint = F.col("fingerprint")
    return (
        # Repartition first: a tile's points are rarely co-located, so map-side aggregation would be wasted.
        points.repartition(*_CELL_KEYS, "tile")
        .groupBy(*_CELL_KEYS, "tile")
        .agg(
            F.collect_list(
                named_struct(
                    bits=fingerprint,
                    point=embed_fingerprint(fingerprint),
                    node=F.col(node_col),
                )
            ).alias("members")
        )
        .filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(partial(_build_spanning_forests, max_distance), "a long, b long")
        .distinct()
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each distinct ``fingerprint`` within ``max_distance`` of another, with its connected ``component``."""
    if not 0 <= max_distance <= _N_AXES - 2:
        raise ValueError(f"max_distance must be from 0 to {_N_AXES - 2}")
    points = _assign_grid_cells(fingerprints, max_distance)
    oversized_cells = materialize(
        points.groupBy(*_CELL_KEYS).count().filter(F.col("count") > block_size)
    )
    block = F.coalesce(_block(_n_blocks(F.col("count"), block_size)), F.lit(0))
    tiled_points = points.join(oversized_cells, _CELL_KEYS, "left").withColumn(
        "tile", block
    )
    components = connected_components(
        _find_edges(tiled_points, "fingerprint", max_distance)
    ).toDF("fingerprint", "component")
    if oversized_cells.isEmpty():
        return components
    oversized_cell_points = points.join(oversized_cells, _CELL_KEYS, "left_semi").join(
        components, "fingerprint", "left"
    )
    oversized_cell_points = materialize(
        oversized_cell_points.withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    cross_block_edges = _find_edges(
        _assign_tiles(oversized_cell_points, block_size), "component", max_distance
    )
    return connected_components(cross_block_edges.union(components)).toDF(
        "fingerprint", "component"
    )


def _document_sort_key() -> Column:
    """Build the key that identifies and orders documents: id with nulls last, then text hash."""
    return named_struct(
        no_id=F.isnull("doc_id"), doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
    )


def _group_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints, and the ``component`` and ``first`` document of each distinct fingerprint."""
    texts = documents.select(_document_sort_key().alias("identity"), "text")
    fingerprinted = materialize(with_fingerprints(texts, shingle_words).drop("text"))
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    clustered = distinct_fingerprints.join(
        cluster_fingerprints(distinct_fingerprints, max_distance), "fingerprint", "left"
    )
    return fingerprinted, clustered.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Documents match if their fingerprints differ in at most ``max_distance`` bits. Null and empty texts have
    fingerprint 0 and are matched like any other. Texts are read once, without truncation. Duplicate rows
    are preserved. ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input produces empty output.
    """
    fingerprinted, clustered = _group_documents(documents, shingle_words, max_distance)
    clustered = materialize(
        clustered.select("fingerprint", "component", "first.doc_id")
    )
    component_ids = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    component_lookup = join_lookup_table(
        clustered.drop("doc_id"), "component", component_ids, spread_by=["fingerprint"]
    )
    labelled = join_lookup_table(
        fingerprinted.select("identity.doc_id", "fingerprint"),
        "fingerprint",
        component_lookup,
        spread_by=["doc_id"],
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component, preserving all columns regardless of name.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by text hash, then by
    the remaining columns.
    """
    _, clustered = _group_documents(documents, shingle_words, max_distance)
    keys_to_keep = clustered.groupBy("component").agg(F.min("first").alias("identity"))
    # Materialized fields are all nullable. Cast up front, since casting the join key later would reshuffle the texts.
    join_key = _document_sort_key().cast(keys_to_keep.schema["identity"].dataType)
    keyed_rows = documents.select(
        join_key.alias("identity"), F.struct("*").alias("row")
    )
    # Deduplicate before the shuffle so that repeated rows cannot skew the join.
    deduplicated = first_per_key(
        keyed_rows, ["identity"], [F.col("row").dropFields("text").cast("string")]
    )
    return deduplicated.join(keys_to_keep, "identity").select("row.*")
