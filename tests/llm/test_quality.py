from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random
from string import punctuation

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from climalake.llm.quality import (
    UNITS_PER_NAT,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tests.llm.texts import (
    edge_case_rows,
    get_executed_plan,
    generate_prose,
    split_on_whitespace,
    table,
    with_conflicting_columns,
)
from tests.test_data_moved import measure_shuffle_bytes

NEUTRAL_MODEL = QualityModel((0,))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_statistics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_buckets(text, n_buckets):
    escaped_punctuation = re.escape(punctuation)
    tokens = re.findall(
        rf"(?a)[^\s{escaped_punctuation}]+|[{escaped_punctuation}]+", text or ""
    )
    unigram_hashes = [xxh64_intdigest(token.encode(), 42) for token in tokens]
    hash_bytes = [hash_value.to_bytes(8, "little") for hash_value in unigram_hashes]
    bigram_hashes = [
        xxh64_intdigest(second, xxh64_intdigest(first, 42))
        for first, second in pairwise(hash_bytes)
    ]
    return [hash_value % n_buckets for hash_value in unigram_hashes + bigram_hashes]


def numbered_words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def ids(spark, values):
    return table(spark, [(value,) for value in values], "doc_id long")


def test_statistics_match_brute_force_for_edge_cases(spark):
    repetitive_texts = [
        "x " * 8,
        "x " * 9,
        f"{numbered_words(0, 7)} a {numbered_words(0, 7)} b",
    ]
    repetitive_texts += [f"{numbered_words(0, 12)} a {numbered_words(2, 9)} #<|>"]
    rows = [
        *edge_case_rows(),
        *enumerate(repetitive_texts),
        (5, generate_prose(1, 3000) + generate_prose(2, 50) + generate_prose(1, 100)),
    ]
    scored_df = score_quality(
        with_conflicting_columns(table(spark, rows), "kept", "N_WORDS"), NEUTRAL_MODEL
    )
    assert len(result := scored_df.collect()) == len(rows)
    for row in result:
        assert tuple(row[name] for name in STATISTICS) == reference_statistics(row.text)
        assert row.kept is not row.base_failed and (row.fields, row["odd.name"]) == (
            "fields",
            "odd.name",
        )
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(scored_df))


def test_thresholds_are_inclusive(spark):
    texts = [
        numbered_words(0, 19),
        numbered_words(0, 20),
        *(f"{numbered_words(0, n)} {numbered_words(0, 9)}" for n in (51, 50)),
    ]
    documents = table(spark, enumerate(texts))
    assert [row.kept for row in score_quality(documents, NEUTRAL_MODEL).collect()] == [
        False,
        True,
        True,
        False,
    ]
    for weight, expected in [
        (-UNITS_PER_NAT // 4, True),
        (-UNITS_PER_NAT // 4 - 1, False),
    ]:
        assert (
            score_quality(documents, QualityModel((weight,))).collect()[1].kept
            is expected
        )


def test_large_model_weights_are_not_inlined_in_query_plan(spark):
    model = QualityModel(tuple(range(1 << 20)))
    text = generate_prose(1, 50)
    scored_df = score_quality(table(spark, [(1, text)]), model)
    assert len(get_executed_plan(scored_df)) < 100_000
    assert scored_df.first().log_ratio == pytest.approx(
        np.mean(reference_buckets(text, 1 << 20)) / UNITS_PER_NAT
    )


def test_scores_match_brute_force(spark):
    rows = [
        *edge_case_rows(),
        *(
            (doc_id, generate_prose(doc_id, 80, "de" if doc_id % 3 else "es"))
            for doc_id in range(30)
        ),
    ]
    trusted_ids = {0, 3, 6, 9003}
    trusted_texts = {text for doc_id, text in rows if doc_id in trusted_ids}
    raw_counts = Counter(
        bucket
        for text in {text for _, text in rows}
        for bucket in reference_buckets(text, 256)
    )
    target_counts = Counter(
        bucket for text in trusted_texts for bucket in reference_buckets(text, 256)
    )
    documents = with_conflicting_columns(
        table(spark, rows), "is_trusted", "hash", "bucket"
    )
    model = fit_quality_model(
        documents, ids(spark, [*trusted_ids, 0, None, 777]), n_buckets=256, smoothing=2
    )
    for row in score_quality(documents, model).collect():
        buckets = reference_buckets(row.text, 256)
        ratios = [
            (target_counts[b] + 2)
            / (raw_counts[b] * target_counts.total() / raw_counts.total() + 2)
            for b in buckets
        ]
        assert row.log_ratio == pytest.approx(
            sum(map(math.log, ratios)) / max(len(buckets), 1), abs=1e-5
        )
    target_share = target_counts.total() / raw_counts.total()
    leave_one_out_scores = []
    for buckets in (Counter(reference_buckets(text, 256)) for text in trusted_texts):
        ratios = [
            (target_counts[b] - buckets[b] + 2) / (raw_counts[b] * target_share + 2)
            for b in buckets.elements()
        ]
        leave_one_out_scores.append(np.log(ratios).mean())
    stddev = np.log(
        [
            (target_counts[b] + 2) / (raw_counts[b] * target_share + 2)
            for b in target_counts.elements()
        ]
    ).std()
    assert model.min_log_ratio == pytest.approx(
        np.quantile(leave_one_out_scores, 0.01) - 2 * stddev, abs=5e-5
    )


def test_rejects_junk_and_keeps_unlabelled_prose(spark):
    # Synthetic junk: prose with a pipe character between words.
    rows = [
        (
            doc_id,
            generate_prose(doc_id, 150).replace(
                " ", " | " if doc_id % 10 == 9 else " "
            ),
        )
        for doc_id in range(200)
    ]
    documents = table(spark, rows)
    model = fit_quality_model(documents, ids(spark, range(0, 200, 2)), max_trusted=60)
    assert [
        row.doc_id for row in score_quality(documents, model).collect() if not row.kept
    ] == list(range(9, 200, 10))


def test_rejects_rare_junk_in_imbalanced_corpus(spark):
    # Synthetic vocabulary; junk texts use the same words, each followed by one of 64 symbol pairs.
    rng = Random(1)
    words = numbered_words(0, 5000).split()
    symbol_pairs = [first + second for first in "#*$%&|<>" for second in "#*$%&|<>"]
    clean_texts = [" ".join(rng.choices(words, k=400)) for _ in range(4995)]
    junk_texts = [
        " ".join(
            f"{word} {rng.choice(symbol_pairs)}" for word in rng.choices(words, k=400)
        )
        for _ in range(5)
    ]
    documents = table(spark, enumerate(clean_texts + junk_texts)).repartition(4)
    scored_df = score_quality(
        documents, fit_quality_model(documents, ids(spark, range(0, 4995, 3)))
    )
    assert {row.doc_id for row in scored_df.where("NOT kept").collect()} == set(
        range(4995, 5000)
    )


def test_clean_unlabelled_duplicates_are_kept_and_do_not_affect_model(spark):
    rows = [(doc_id, generate_prose(min(doc_id, 400), 150)) for doc_id in range(600)]
    documents = table(spark, rows)
    trusted_ids = ids(spark, range(0, 400, 2))
    model = fit_quality_model(documents, trusted_ids)
    assert score_quality(documents, model).where("kept").count() == 600
    assert model == fit_quality_model(
        table(spark, rows[:401] + rows[:1] * 50), trusted_ids
    )


def test_model_is_neutral_for_empty_trusted_set_or_corpus(spark):
    assert set(
        fit_quality_model(
            table(spark, [(1, generate_prose(1, 50))]), ids(spark, [])
        ).weights
    ) == {0}
    model = fit_quality_model(table(spark, []), ids(spark, [1]))
    assert (
        set(model.weights) == {0}
        and score_quality(table(spark, []), model).count() == 0
    )


def test_shuffle_size_does_not_scale_with_partition_count(spark):
    parallelism = spark.sparkContext.defaultParallelism

    def measure_fit_shuffle_bytes(n_partitions):
        text = F.concat_ws(" ", F.lit(numbered_words(0, 2000)), "id").alias("text")
        documents = spark.range(8 * parallelism, numPartitions=n_partitions).select(
            F.col("id").alias("doc_id"), text
        )
        return measure_shuffle_bytes(
            spark,
            lambda: fit_quality_model(documents, ids(spark, [0, 1]), n_buckets=4096),
        )

    assert measure_fit_shuffle_bytes(8 * parallelism) < 2 * measure_fit_shuffle_bytes(
        parallelism
    )
