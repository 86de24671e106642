"""Text encoding from a ``tokenizers`` file, with caching to avoid re-tokenizing repeated words.

Many tokenizers pre-tokenize text into words before applying merges. For these, text can be split
into segments at guaranteed word boundaries, and concatenating the segments' tokens gives exactly
the tokens of the whole text. Segments repeat far more often than texts, so their tokens are cached.
All other tokenizers receive each text unsplit.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import batched, chain, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from climalake.llm.arrays import (
    WordCache,
    binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    list_array,
    list_offsets,
    struct_array,
)
from climalake.llm.tasks import cache_per_worker

# Token id format in binary columns: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Tokenizer pipeline steps whose output for a segment does not depend on the surrounding text.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPING = {"type": "ByteLevel", "add_prefix_space": False}

# These pre-tokenizers always split between a visible character and whitespace, and between a letter and the punctuation below.
_SPACES, _STOPS = " \n", ",.!?:;"
_LETTER, _VISIBLE = 1, 2
_BYTE_CLASSES = np.array(
    [_LETTER * bytes([b]).isalpha() + _VISIBLE * (0x20 < b < 0x7F) for b in range(256)],
    np.uint8,
)
_SPLITS_AFTER = np.array(
    [_LETTER * (chr(b) in _STOPS) + _VISIBLE * (chr(b) in _SPACES) for b in range(256)],
    np.uint8,
)

_SEGMENTS_PER_CALL = 1024


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _splits_into_words(config: dict[str, Any]) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict[str, Any]]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    def all_supported(
        steps: list[dict[str, Any]], supported: tuple[dict[str, Any], ...]
    ) -> bool:
        return all(
            any(spec.items() <= step.items() for spec in supported) for step in steps
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and all_supported(pre_tokenizers[:1], _WORD_SPLITTERS)
        and all_supported(pre_tokenizers[1:], (_BYTE_MAPPING,))
        and all_supported(get_steps("normalizer", "normalizers"), _LOCAL_NORMALIZERS)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(_SPACES + _STOPS)
            for token in config.get("added_tokens", ())
        )
    )


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[1:]`` marking the bytes that the pre-tokenizer is guaranteed to split before."""
    byte_classes = _BYTE_CLASSES.take(data)
    # No character from U+00C0 to U+07FF is whitespace.
    byte_classes[1:][(data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)] = _VISIBLE
    return (byte_classes[:-1] & _SPLITS_AFTER.take(data[1:])) != 0


def _encode_segments(
    encode: Callable[..., list[Encoding]], stretches: pa.Array
) -> Iterator[Encoding]:
    for batch in batched(stretches.to_numpy(zero_copy_only=False), _SEGMENTS_PER_CALL):
        yield from encode(
            [segment.decode(errors="replace") for segment in batch],
            add_special_tokens=False,
        )


def _segment_token_ids(tokenizer: Tokenizer, stretches: pa.Array) -> pa.Array:
    ids = [
        encoding.ids
        for encoding in _encode_segments(tokenizer.encode_batch_fast, stretches)
    ]
    return pa.array(ids, pa.list_(pa.uint32()))


def _segment_token_spans(tokenizer: Tokenizer, stretches: pa.Array) -> pa.Array:
    offsets = [
        encoding.offsets
        for encoding in _encode_segments(tokenizer.encode_batch, stretches)
    ]
    flat_offsets = np.fromiter(
        chain.from_iterable(chain.from_iterable(offsets)), np.int32
    )
    return list_array(
        struct_array(start=flat_offsets[::2], end=flat_offsets[1::2]),
        lengths_to_offsets([len(spans) for spans in offsets]),
    )


def _get_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes for each id of a byte-level vocabulary, which maps non-visible bytes to U+0100 and up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    token_bytes = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]
    return pa.array(token_bytes, pa.large_binary())


class Encoder:
    """Caching tokenizer wrapper with special token insertion, truncation, padding and offset trimming disabled."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(tokenizer_json) | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self.tokenizer = Tokenizer.from_str(json.dumps(config))
        self._may_cut = _splits_into_words(config)
        self._is_byte_level = (config.get("decoder") or {}).get("type") == "ByteLevel"
        self._ids = WordCache(partial(_segment_token_ids, self.tokenizer))
        self._spans = WordCache(partial(_segment_token_spans, self.tokenizer))

    def ids(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if set. Nulls are treated as empty."""
        data, text_offsets = flatten_to_bytes(texts)
        segment_offsets = self._cuts(data, text_offsets)
        tokens = self._ids(binary_array(data, segment_offsets))
        ids = tokens.flatten().to_numpy()
        offsets = list_offsets(tokens)[np.searchsorted(segment_offsets, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends, in code points of the concatenated texts, and per-text token offsets."""
        data, text_offsets = flatten_to_bytes(texts)
        segment_offsets = self._cuts(data, text_offsets)
        tokens = self._spans(binary_array(data, segment_offsets))
        token_offsets = list_offsets(tokens)
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        segment_char_starts = np.repeat(
            segment_offsets[:-1]
            - np.searchsorted(continuation_bytes, segment_offsets[:-1]),
            np.diff(token_offsets),
        )
        starts, ends = (
            segment_char_starts + field.to_numpy()
            for field in tokens.flatten().flatten()
        )
        return (
            starts,
            ends,
            token_offsets[np.searchsorted(segment_offsets, text_offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to text."""
        if self._is_byte_level:
            data, byte_offsets = flatten_to_bytes(self._token_bytes.take(ids))
            texts = [
                text.decode(errors="replace")
                for text in binary_array(data, byte_offsets[offsets]).to_pylist()
            ]
        else:
            sequences = [ids[start:end].tolist() for start, end in pairwise(offsets)]
            texts = self.tokenizer.decode_batch(sequences, skip_special_tokens=False)
        return pa.array(texts, pa.string())

    @cached_property
    def _token_bytes(self) -> pa.Array:
        return _get_token_bytes(self.tokenizer)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[1:-1] = _find_safe_splits(data)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Return an :class:`Encoder` getter for tasks. The file is broadcast, so it only needs to exist on the driver."""
    return cache_per_worker(
        spark, Encoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
