"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search (1994).

The alphabet is the benchmark's vocabulary, and the patterns are all sliding windows (word n-grams) of
its items. The search inspects the two-word block at the end of a potential match. A shift table gives
the distance it can skip without missing a match, which in unrelated text is nearly a full window. When
the shift is zero, the block's hash selects a bucket of patterns, a prefix hash filters the bucket, and
the remaining candidates are verified word by word.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    list_array,
    expand_ranges,
    struct_array,
)
from climalake.llm.expressions import (
    let,
    named_struct,
    unique_column_name,
    with_struct_fields,
)
from climalake.llm.tasks import map_text_batches, cache_per_worker
from climalake.sources.scratch import materialize

WINDOW_WORDS = 10

# Maximum bytes of benchmark text to index and broadcast at once.
MAX_PART_BYTES = 8 << 20

_BLOCK_WORDS = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The search is vectorised over many cursors, each scanning a lane of this many words.
_LANE_WORDS = 256

# Byte normalisation table: lower-cases A-Z and maps non-alphanumeric ASCII (word separators) to 0.
_WORD_BYTE_TABLE = np.array(
    [
        bytes([b]).lower()[0] if b > 0x7F or bytes([b]).isalnum() else 0
        for b in range(256)
    ],
    np.uint8,
)

_HITS_SCHEMA = "struct<n_words:long,hit_words:array<long>,item_ids:array<string>>"


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of normalised words, and return it with each text's offsets into it."""
    data, text_offsets = flatten_to_bytes(texts)
    data = _WORD_BYTE_TABLE.take(data)
    in_word = data > 0
    is_boundary = np.append(True, ~in_word)
    is_boundary[text_offsets] = True
    is_start = is_boundary[:-1] & in_word
    word_offsets = np.flatnonzero(np.append(is_start[in_word], True))
    return binary_array(data[in_word], word_offsets), np.searchsorted(
        np.flatnonzero(is_start), text_offsets
    )


def _hash_windows(
    words: np.ndarray, starts: np.ndarray, length: int, bits: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + words[starts + offset]) * _HASH_MULTIPLIER
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _windows_equal(
    a: np.ndarray,
    a_starts: np.ndarray,
    b: np.ndarray,
    b_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    return reduce(
        np.logical_and,
        (a[a_starts + offset] == b[b_starts + offset] for offset in range(length)),
    )


class WuManber:
    """Matcher for fixed-length windows, specified by their ``starts`` in an array of unsigned word ids.

    Identical windows are deduplicated into one pattern. ``windows[window_bounds[p]:window_bounds[p + 1]]``
    holds the windows for pattern ``p``, as indices into ``starts``.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int) -> None:
        self.length, self._words = length, words
        self._block = min(_BLOCK_WORDS, length)
        self._prefix = length - self._block
        self._bits = (len(starts) * length).bit_length() + 1
        self._shifts = np.full(
            1 << self._bits, self._prefix + 1, np.min_scalar_type(length)
        )
        for offset in range(self._prefix + 1):
            self._shifts[
                _hash_windows(words, starts + offset, self._block, self._bits)
            ] = (self._prefix - offset)
        keys = self._key(words, starts)
        self.windows = np.argsort(keys)
        starts = starts[self.windows]
        self.window_bounds = np.flatnonzero(
            np.r_[
                True,
                ~_windows_equal(words, starts[1:], words, starts[:-1], length),
                True,
            ]
        )
        first_idx = self.window_bounds[:-1]
        self._starts, self._keys = starts[first_idx], keys[self.windows[first_idx]]

    def search(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        starts = self.candidates(word_ids)
        keys = self._key(word_ids, starts)
        pattern_idx, candidate_idx = expand_ranges(
            np.searchsorted(self._keys, keys),
            np.searchsorted(self._keys, keys, "right"),
        )
        is_match = _windows_equal(
            word_ids,
            starts[candidate_idx],
            self._words,
            self._starts[pattern_idx],
            self.length,
        )
        return starts[candidate_idx][is_match], pattern_idx[is_match]

    def candidates(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the start positions that the shift table cannot rule out."""
        n_starts = len(word_ids) - self.length + 1
        cursor = np.arange(0, n_starts, _LANE_WORDS)
        lane_end = np.minimum(cursor + _LANE_WORDS, n_starts)
        candidate_starts = [cursor[:0]]
        while len(cursor):
            shift = self._shifts[
                _hash_windows(word_ids, cursor + self._prefix, self._block, self._bits)
            ]
            candidate_starts.append(cursor[shift == 0])
            cursor = cursor + np.maximum(shift, 1)
            cursor, lane_end = cursor[cursor < lane_end], lane_end[cursor < lane_end]
        return np.concatenate(candidate_starts)

    def _key(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each window's lookup key: its last block's bucket in the high bits and its prefix hash in the low 32."""
        bucket = _hash_windows(words, starts + self._prefix, self._block, self._bits)
        return bucket << 32 | _hash_windows(words, starts, self._prefix, 32)


class BenchmarkIndex:
    """Search index over benchmark item windows. Each window length has its own matcher to keep shifts long."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words, offsets = _words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy().astype(np.uint32)
        lengths = np.minimum(np.diff(offsets), window_words)
        self._searches: list[tuple[WuManber, np.ndarray]] = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx = np.flatnonzero(lengths == length)
            starts, range_idx = expand_ranges(
                offsets[item_idx], offsets[item_idx + 1] - length + 1
            )
            self._searches.append(
                (WuManber(word_ids, starts, length), item_idx[range_idx])
            )

    def hits(self, texts: pa.Array) -> pa.Array:
        words, offsets = _words(texts)
        word_ids = (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
            .astype(np.uint32)
        )
        is_hit = np.zeros(len(words), bool)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for matcher, window_to_item in self._searches:
            starts, pattern_idx = matcher.search(word_ids)
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            within_text = starts + matcher.length <= offsets[text_idx + 1]
            is_hit[starts[within_text, None] + np.arange(matcher.length)] = True
            text_idx, pattern_idx = np.unique(
                np.stack([text_idx, pattern_idx])[:, within_text], axis=1
            )
            window_idx, match_idx = expand_ranges(
                matcher.window_bounds[pattern_idx],
                matcher.window_bounds[pattern_idx + 1],
            )
            text_item_pairs.append(
                np.stack(
                    [text_idx[match_idx], window_to_item[matcher.windows[window_idx]]]
                )
            )
        text_idx, item_idx = np.unique(np.hstack(text_item_pairs), axis=1)
        hit_positions = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hit_positions, offsets)
        return struct_array(
            n_words=np.diff(offsets),
            hit_words=list_array(
                hit_positions - np.repeat(offsets[:-1], np.diff(hit_offsets)),
                hit_offsets,
            ),
            item_ids=list_array(
                self._item_ids.take(item_idx),
                np.searchsorted(text_idx, np.arange(len(offsets))),
            ),
        )


def _split_benchmark(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition items into one or more parts, each holding at most ``max_bytes`` or a single item."""
    item_bytes = F.octet_length("text") + F.coalesce(
        F.octet_length("item_id"), F.lit(0)
    )
    n_parts = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / max_bytes)
    while n_parts > 1:
        part_key = F.pmod(F.xxhash64("item_id", "text"), n_parts)
        size_checks = (
            items.distinct()
            .groupBy(part_key)
            .agg((F.sum(item_bytes) <= max_bytes) | (F.count("*") == 1))
            .collect()
        )
        if all(within_limit for _, within_limit in size_checks):
            return [
                items.filter(part_key == part_id).distinct()
                for part_id, _ in size_checks
            ]
        n_parts += 1 + n_parts // 4
    return [items]


def _find_hits(part: DataFrame, window_words: int) -> Column:
    get_index = cache_per_worker(
        part.sparkSession, BenchmarkIndex, part.toArrow(), window_words
    )
    return map_text_batches(
        lambda texts: get_index().hits(texts), _HITS_SCHEMA, F.col("text")
    )


def _with_stored_hits(
    documents: DataFrame, parts: list[DataFrame], window_words: int, output_col: str
) -> DataFrame:
    """Add a column listing each row's hits in ``parts``. Scans the documents once per part and materializes only hits."""
    key_col = unique_column_name(documents, "identity")
    join_key = named_struct(doc_id=F.col("doc_id"), digest=F.sha2("text", 256))
    texts = documents.select(join_key.alias(key_col), "text")
    scans = (
        with_struct_fields(
            texts, named_struct(hits=_find_hits(part, window_words))
        ).drop("text")
        for part in parts
    )
    part_hits = [
        materialize(scan.filter(F.size("hits.hit_words") > 0)) for scan in scans
    ]
    hits_by_key = (
        reduce(DataFrame.union, part_hits)
        .groupBy(key_col)
        .agg(F.collect_set("hits").alias(output_col))
    )
    joined = (
        documents.withColumn(key_col, join_key)
        .join(hits_by_key, key_col, "left")
        .drop(key_col)
    )
    return joined.withColumn(output_col, F.coalesce(output_col, F.array()))


def _merge_hits(hits: Column) -> Column:
    def union_field(name: str) -> Column:
        return F.sort_array(F.array_compact(F.array_distinct(F.flatten(hits[name]))))

    return named_struct(
        n_words=hits[0]["n_words"],
        hit_words=union_field("hit_words"),
        item_ids=union_field("item_ids"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Annotate each document with the benchmark items (``item_id``, ``text``) it overlaps and the match positions.

    A-Z are lower-cased, and words are split on non-alphanumeric ASCII. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. The added columns are
    ``n_words``, ``hit_words`` (zero-based positions of the words in any matched window),
    ``item_ids`` (distinct, as sorted strings) and ``contaminated``.

    A benchmark of up to ``max_part_bytes`` is broadcast, avoiding a shuffle. A larger one is split into
    parts of that size and takes one scan per part, with the same result.

    Null and empty texts have no words, in both documents and items. An item with a null id produces hits but
    is omitted from ``item_ids``, and duplicate items count once. Texts are never truncated, and duplicate
    document rows are searched independently. An empty benchmark produces no hits, and empty ``documents``
    produces empty output. Existing columns are preserved unless an added column has the same name.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text") != ""
    )
    *other_parts, last_part = _split_benchmark(items, max_part_bytes)
    hits = F.array(_find_hits(last_part, window_words))
    stored_hits_col = unique_column_name(documents, "stored_hits")
    if other_parts:
        documents = _with_stored_hits(
            documents, other_parts, window_words, stored_hits_col
        )
        hits = F.concat(hits, stored_hits_col)
    annotated = with_struct_fields(documents, let(hits, _merge_hits)).drop(
        stored_hits_col
    )
    return annotated.withColumn("contaminated", F.size("hit_words") > 0)
