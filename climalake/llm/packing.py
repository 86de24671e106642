"""Pack documents into fixed-length training sequences with little padding and few splits.

A document is split only if it is longer than a full sequence. The chunks are then bin-packed using *minimum
bin slack* (Gupta and Ho, 1999): each sequence takes the longest remaining chunk, plus the multiset of other
remaining lengths that leaves the least padding, found by subset-sum over a bitset.

Chunks of equal length are interchangeable, so the packing plan needs only the length histogram.
The histogram covers every chunk and has at most ``capacity`` entries regardless of corpus size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climalake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    expand_ranges,
    iter_text_slices,
)
from climalake.llm.tokenizing import ID_TYPE, Encoder, broadcast_encoder
from climalake.schemas import LONG, struct
from climalake.session import create_small_dataframe
from climalake.sources.scratch import materialize

# Target group size for ranking equal-length chunks. Groups grow as needed to bound the group count.
_GROUP_SIZE = 64
_MAX_GROUPS = 1 << 18

_SLOT_SCHEMA = struct(
    length=LONG,
    first_rank=LONG,
    end_rank=LONG,
    per_sequence=LONG,
    first_sequence=LONG,
    first_offset=LONG,
)


def _chunk_batches(
    encoder: Callable[[], Encoder],
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            ids, offsets = encoder().ids(batch["text"][row_slice], end_id)
            doc_lengths = np.diff(offsets)
            chunk_index, doc_index = expand_ranges(
                np.zeros_like(doc_lengths), -(-doc_lengths // capacity)
            )
            chunk_lengths = np.minimum(
                doc_lengths[doc_index] - chunk_index * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_index),
                    "start": chunk_index * capacity,
                    "length": chunk_lengths,
                    "doc_tokens": doc_lengths[doc_index],
                    "ids": binary_array(ids, lengths_to_offsets(chunk_lengths)).cast(
                        pa.binary()
                    ),
                }
            )


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of ``capacity`` tokens plus any remainder.

    Each chunk has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (binary: little-endian unsigned 32-bit integers). Null or empty text produces one chunk containing only
    ``end_id``. Every row is processed regardless of length, including rows with a null or duplicate
    ``doc_id``. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(
        partial(
            _chunk_batches,
            broadcast_encoder(documents.sparkSession, tokenizer_path),
            end_id,
            capacity,
        ),
        f"doc_id {dict(texts.dtypes)['doc_id']}, start long, length long, doc_tokens long, ids binary",
    )


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return how many of each available length to use for the largest sum not exceeding ``capacity``.

    Bit ``s`` of the bitset is set if the lengths seen so far can sum to ``s``. Lengths are tried longest first
    and the search stops at an exact fit, which saves short chunks for gaps that only they can fill.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted(
        (length for length in counts if length <= capacity), reverse=True
    ):
        # Binary splitting: batches of 1, 2, 4, ... copies plus the remainder can form any count.
        remaining_copies = min(counts[length], capacity // length)
        batch_size = 1
        while remaining_copies:
            copies = min(batch_size, remaining_copies)
            steps.append((length, copies, reachable))
            reachable |= (reachable << length * copies) & capacity_mask
            remaining_copies = remaining_copies - copies
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break
    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, copies, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected[length] += copies
            remaining_sum -= length * copies
    return selected


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter[int], int]]:
    """Return (packing pattern, sequence count) pairs that cover every chunk in the length histogram.

    Each pattern is reused while enough chunks remain, so there are only a few patterns per length.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"pieces must have from 1 to {capacity} ids")
    remaining = {length: count for length, count in sorted(histogram.items()) if count}
    plan = []
    while remaining:
        longest = max(remaining)
        pattern = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        n_sequences = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        plan.append((pattern, n_sequences))
        for length, copies in pattern.items():
            remaining[length] -= copies * n_sequences
            if not remaining[length]:
                del remaining[length]
    return plan


def _slots(plan: list[tuple[Counter[int], int]]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_SCHEMA`` rows mapping rank ranges within each chunk length to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + copies * n_sequences, copies, sequence_id, offset
            next_rank[length] += copies * n_sequences
            offset += copies * length
        sequence_id += n_sequences


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return ``piece``, ``length`` and a zero-based ``rank`` per length, salting to spread each length across tasks."""
    group_size = max(_GROUP_SIZE, sum(histogram.values()) / _MAX_GROUPS)
    n_groups = [
        (length, math.ceil(count / group_size)) for length, count in histogram.items()
    ]
    group_counts = create_small_dataframe(
        chunks.sparkSession, n_groups, struct(length=LONG, n_groups=LONG)
    )
    salted = chunks.join(F.broadcast(group_counts), "length").withColumn(
        "group", F.pmod("draw", "n_groups")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    group_offsets = (
        salted.groupBy("length", "group")
        .count()
        .select("length", "group", rank_offset.alias("earlier"))
    )
    rank_in_group = (
        F.row_number().over(
            Window.partitionBy("length", "group").orderBy("draw", "piece")
        )
        - 1
    )
    # Safe to broadcast: there are at most _MAX_GROUPS groups, plus one per length.
    with_offsets = salted.join(F.broadcast(group_offsets), ["length", "group"])
    return with_offsets.select(
        "piece", "length", (F.col("earlier") + rank_in_group).alias("rank")
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    The input must have a ``length`` column. All columns are preserved through a single shuffle, except that
    existing ``sequence_id`` and ``offset`` columns are replaced. Equal-length chunks are ordered by row hash,
    which mixes documents and makes the result independent of input order and partitioning. Duplicate rows
    are each assigned a position, and empty input produces empty output. Raises ``ValueError`` if a length
    is null or outside 1 to ``capacity``.
    """
    nested = chunks.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), "length"
    )
    chunks = materialize(nested.withColumn("draw", F.xxhash64("piece")))
    histogram = dict(chunks.groupBy("length").count().collect())
    slots = create_small_dataframe(
        chunks.sparkSession,
        list(_slots(plan_sequences(histogram, capacity))),
        _SLOT_SCHEMA,
    )
    return (
        _rank_within_length(chunks, histogram)
        # Safe to broadcast: the size of the packing plan depends only on the capacity.
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .select(
            "piece.*",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``capacity`` and per-chunk ``doc_ids`` and ``lengths``."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    # Only the SQL form of rpad pads bytes rather than characters.
    padded = F.call_function(
        "rpad", concatenated, F.lit(capacity * ID_TYPE.itemsize), padding
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(chunks.alias("pieces"))
    output_columns = {
        "ids": padded,
        "doc_ids": F.col("pieces.doc_id"),
        "lengths": F.col("pieces.length"),
    }
    return sequences.withColumns(output_columns).drop("pieces")
