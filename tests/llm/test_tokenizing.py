from __future__ import annotations

import json
import subprocess
import sys
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from climalake.llm import (
    chat_trees,
    decontamination,
    language,
    packing,
    simhash,
    token_counts,
    token_files,
)
from climalake.llm.arrays import WordCache, lengths_to_offsets
from climalake.llm.corpus import BYTE_TOKENIZER, PACKING_TOKENIZER
from climalake.llm.sampling import bounded_sample
from climalake.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, table, tokenizer

FRAGMENTS = [
    *" \n\t\r,.!?:;'aZ7|<é×ßΣ汉😀\u0301\u00a0\u2003\x85\x1f",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(get_tokenizer_path(name)).read_text())


def assert_encodes_like(
    custom_encoder: Encoder, reference: Tokenizer, texts: list[str | None]
) -> None:
    expected = reference.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    ids, offsets = custom_encoder.ids(pa.array(texts, pa.string()))
    assert [sequence.tolist() for sequence in np.split(ids, offsets[1:])[:-1]] == [
        encoding.ids for encoding in expected
    ]
    starts, ends, span_offsets = custom_encoder.spans(pa.array(texts, pa.string()))
    text_offsets = accumulate((len(text or "") for text in texts), initial=0)
    expected_spans = [
        (base + start, base + end)
        for encoding, base in zip(expected, text_offsets, strict=False)
        for start, end in encoding.offsets
    ]
    assert list(zip(starts.tolist(), ends.tolist(), strict=True)) == expected_spans
    assert span_offsets.tolist() == offsets.tolist()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
    )
)
def test_splitting_and_caching_preserve_tokens(name, texts):
    assert_encodes_like(encoder(name), tokenizer(name), texts)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PACKING_TOKENIZER])
def test_edge_case_encodings_match_reference_tokenizer(name):
    assert_encodes_like(encoder(name), tokenizer(name), list(EDGE_CASE_TEXTS))


def test_split_sensitive_tokenizer_encodes_unsplit_texts():
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    assert_encodes_like(
        Encoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
        ["one, two.\nthree", "", None],
    )


def assert_decodes_like(
    custom_encoder: Encoder, reference: Tokenizer, sequences: list[list[int]]
) -> None:
    ids = np.array(
        [token_id for sequence in sequences for token_id in sequence], np.int32
    )
    decoded = custom_encoder.decode(
        ids, lengths_to_offsets([len(sequence) for sequence in sequences])
    )
    assert decoded.to_pylist() == reference.decode_batch(
        sequences, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, PACKING_TOKENIZER])
def test_decode_matches_reference_for_all_ids_and_arbitrary_sequences(name):
    vocab_size = tokenizer(name).get_vocab_size()
    random_sequences = np.random.default_rng(0).integers(300, size=(500, 6)).tolist()
    encoded_texts = [tokenizer(name).encode(text or "").ids for text in EDGE_CASE_TEXTS]
    assert_decodes_like(
        encoder(name),
        tokenizer(name),
        [
            *([token_id] for token_id in range(vocab_size)),
            *random_sequences,
            *encoded_texts,
        ],
    )
    assert_decodes_like(encoder(name), tokenizer(name), [[], []])


def test_unsupported_decoder_falls_back_to_tokenizers_library():
    tokenizer_json = json.dumps(
        json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
        | {"decoder": None}
    )
    assert_decodes_like(
        Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json), [[464, 3290], []]
    )


def test_cache_computes_each_word_once_and_respects_size_limit():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words.to_pylist())
        return pc.binary_length(words)

    word_cache = WordCache(compute_lengths, max_bytes=5000)
    computed_words.clear()
    for start in range(0, 400, 20):
        words = [
            b"common",
            *(b"w" * 3 + str(n).encode() for n in range(start, start + 20)),
            b"common",
        ]
        assert word_cache(pa.array(words, pa.large_binary())).to_pylist() == list(
            map(len, words)
        )
        assert word_cache.size() <= 5000
    assert len(computed_words) == len(set(computed_words)) == 401


def test_cache_handles_hash_collisions():
    # Positions 256 bytes apart share the same random hash values, so the first two words collide.
    words = pa.array([b"a" + b"x" * 255 + b"b", b"b" + b"x" * 255 + b"a", b""])
    word_cache = WordCache(lambda batch: batch)
    assert all(word_cache(words[start:]) == words[start:] for start in (1, 0, 0))


def test_task_code_unpickles_without_package_installed(tmp_path):
    tasks = (
        Encoder,
        chat_trees._merge_into_trees,
        decontamination.BenchmarkIndex,
        language.LanguageIdentifier,
        packing._chunk_batches,
        simhash._build_spanning_forests,
        token_counts._attribute_tokens,
        token_files._write_shard,
    )
    unpickle_script = "import pickle, sys; sys.modules['climalake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(tasks),
        cwd=tmp_path,
        check=True,
    )


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    labelled_rows = [(n, "big" if n % 100 else "small") for n in range(3000)]
    df = table(spark, labelled_rows + [(1, "big")] * 500, "n long, l string")
    sample_df = bounded_sample(df, 50, "l")
    assert dict(sample_df.groupBy("l").count().collect()) == {"big": 50, "small": 30}
    assert set(sample_df.collect()) == set(
        bounded_sample(df.repartition(7), 50, "l").collect()
    )
    assert bounded_sample(df, 10).distinct().count() == 10
    assert bounded_sample(df.limit(0), 10).count() == 0


def test_duplicates_do_not_reduce_sample_size(spark):
    distinct_rows = [(n, "big" if n % 100 else "small") for n in range(1000)]
    df = table(spark, distinct_rows + distinct_rows[:2] * 20_000, "n long, l string")
    sample_df = bounded_sample(df, 50, "l")
    assert dict(sample_df.groupBy("l").count().collect()) == {"big": 50, "small": 10}
    assert set(sample_df.collect()) == set(
        bounded_sample(df.distinct(), 50, "l").collect()
    )
    assert bounded_sample(df, 50).count() == 50
