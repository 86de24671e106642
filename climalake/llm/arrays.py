"""NumPy and Arrow helpers for vectorized text processing within a Spark task.

Variable-length sequences are stored as a flat array of values plus an array of *offsets*: sequence
``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2 << 20

_CACHE_BYTES = 40 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence for each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges, returning their integers and the range index of each."""
    offsets = lengths_to_offsets(ends - starts)
    range_indices = parent_indices(offsets)
    return (
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
        range_indices,
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each sequence."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets into ``lists.flatten()``, treating nulls as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(offsets: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole sequences, about ``target_size`` elements per slice. Always yields at least one."""
    split_points = np.flatnonzero(np.diff(offsets[:-1] // target_size)) + 1
    return (
        slice(*pair) for pair in pairwise([0, *split_points.tolist(), len(offsets) - 1])
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a text batch, releasing unused Arrow memory after each so idle workers do not retain it."""
    for row_slice in iter_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    ):
        yield row_slice
        pa.default_memory_pool().release_unused()


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute each word's tabulation hash by summing a random value for each (position, byte) pair."""
    lookup_table = np.random.default_rng(0).integers(
        1 << 64, size=1 << 16, dtype=np.uint64
    )
    data, offsets = flatten_to_bytes(words)
    positions = np.arange(len(data), dtype=np.uint16) - np.repeat(
        offsets[:-1].astype(np.uint16), np.diff(offsets)
    )
    # The prepended term cancels out when the prefix sums are differenced.
    terms = lookup_table[np.append(np.uint16(0), positions << 8 | data)]
    return np.diff(np.cumsum(terms, out=terms)[offsets])


class WordCache:
    """Memory-bounded cache for an expensive per-word function.

    Words and values are stored in Arrow arrays, which use a quarter of the memory of a dict. Lookups
    binary-search a sorted hash array, then compare the stored word to guard against collisions. When the
    cache is full, the newest quarter of its entries is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = _CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        # The empty word is a sentinel that is never evicted, so every lookup resolves to a valid slot.
        self._words = pa.array([b""])
        self._values = compute(self._words)
        self._hashes = _hash_words(self._words)
        self._slots = np.zeros(1, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing it only for distinct words missing from the cache."""
        encoded = words.cast(pa.binary()).dictionary_encode()
        hashes = _hash_words(encoded.dictionary)
        sort_order = np.argsort(hashes)
        distinct_words = encoded.dictionary.take(sort_order)
        hashes = hashes[sort_order]
        insertion_points = np.searchsorted(self._hashes, hashes)
        slots = self._slots.take(insertion_points, mode="clip")
        is_miss = pc.not_equal(self._words.take(slots), distinct_words).to_numpy(
            zero_copy_only=False
        )
        slots[is_miss] = self._add(
            distinct_words.filter(is_miss), hashes[is_miss], insertion_points[is_miss]
        )
        slots[sort_order] = slots.copy()
        values = self._values.take(slots).take(encoded.indices)
        self._shrink()
        return values

    def size(self) -> int:
        return sum(
            array.nbytes
            for array in (self._words, self._values, self._hashes, self._slots)
        )

    def _add(
        self, words: pa.Array, hashes: np.ndarray, insertion_points: np.ndarray
    ) -> np.ndarray:
        slots = len(self._words) + np.arange(len(words))
        self._values = pa.concat_arrays([self._values, self._compute(words)])
        self._words = pa.concat_arrays([self._words, words])
        self._hashes, self._slots = np.insert(
            self._hashes, insertion_points, hashes
        ), np.insert(self._slots, insertion_points, slots)
        return slots

    def _shrink(self) -> None:
        while len(self._words) > 1 and self.size() > self._max_bytes:
            n_retained = len(self._words) * 3 // 4
            is_retained = self._slots < n_retained
            self._words, self._values = (
                self._words[:n_retained],
                self._values[:n_retained],
            )
            self._hashes, self._slots = (
                self._hashes[is_retained],
                self._slots[is_retained],
            )
