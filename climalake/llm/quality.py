"""Score document quality by similarity to trusted text relative to the raw corpus.

Unigrams and bigrams are hashed into buckets, and separate multinomial distributions are fitted to the
trusted text and the full corpus (Xie et al., 2023). A document's score is its mean log-likelihood ratio
per n-gram, and the threshold is calibrated on the scores of the trusted texts. Heuristic length and
repetition filters take precedence. Everything runs in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from string import punctuation, whitespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.llm.expressions import (
    let,
    regex_matches,
    packed_array_subquery,
    index_range,
    named_struct,
    shingle,
    total,
    unique_column_name,
    with_struct_fields,
)
from climalake.llm.sampling import bounded_sample
from climalake.session import shuffle_partitions
from climalake.sources.scratch import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# N-gram tokens are words or runs of punctuation. Case is preserved because all-caps text signals low quality.
# Java regex checks enumerated characters with one table lookup, but tests classes and ranges sequentially.
TOKEN_PATTERN = f"[^{re.escape(whitespace + punctuation)}]+|[{re.escape(punctuation)}]+"

# Java regex treats only ASCII whitespace as whitespace.
_WORD_PATTERN = r"\S+"

# Weights are fixed-point integers so that sums are exact and filtering decisions do not depend on rounding.
UNITS_PER_NAT = 100_000

# Number of hash buckets used to flag duplicate texts, which bounds the broadcast size.
_DEDUP_BUCKETS = 1 << 22

# Shuffle partitions per n-gram counting task. Tasks are limited because each fills and shuffles nearly all buckets.
_PARTITIONS_PER_COUNTER = 8


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-probability ratios of trusted text to the raw corpus, in fixed point.

    ``min_log_ratio`` is the minimum passing score, in nats. Its default is only for weights that were not fitted.
    """

    weights: tuple[int, ...]
    min_log_ratio: float = -0.25


def _paired_hashes(
    values: Column,
    distance: int,
    hash_fn: Callable[[Column, Column], Column] = F.xxhash64,
) -> Column:
    """Hash every pair of values that are ``distance`` positions apart."""

    def hash_pairs(array: Column) -> Column:
        count = F.greatest(F.size(array) - distance, F.lit(0))
        return F.zip_with(
            F.slice(array, 1, count),
            F.slice(array, 1 + distance, count),
            lambda a, b: hash_fn(a, b),
        )

    return let(values, hash_pairs)


def _double_window_hashes(hashes: Column, length: int) -> Column:
    """Combine hashes of windows of size ``length`` into hashes of windows twice as long, without rehashing."""
    return _paired_hashes(
        hashes,
        length,
        lambda first, second: first.bitwiseXOR(F.shiftleft(second, length)),
    )


def _ngram_hashes(text: Column) -> Column:
    unigrams = F.transform(
        regex_matches(text, TOKEN_PATTERN), lambda token: F.xxhash64(token)
    )
    return let(unigrams, lambda hashes: F.concat(hashes, _paired_hashes(hashes, 1)))


def _deduplicate_texts(flagged_docs: DataFrame) -> DataFrame:
    """Deduplicate by ``text``, setting ``fitted`` if any copy has it. Only texts in buckets with duplicates are shuffled."""
    dup_hashes = (
        flagged_docs.groupBy(F.xxhash64("text").alias("hash"))
        .count()
        .filter("count > 1")
    )
    dup_buckets = F.broadcast(
        materialize(
            dup_hashes.select(F.pmod("hash", _DEDUP_BUCKETS).alias("slot")).distinct()
        )
    )
    bucketed = flagged_docs.select(
        "text", "fitted", F.pmod(F.xxhash64("text"), _DEDUP_BUCKETS).alias("slot")
    )
    deduplicated = (
        bucketed.join(dup_buckets, "slot", "left_semi")
        .groupBy("text")
        .agg(F.max("fitted").alias("fitted"))
    )
    spark = flagged_docs.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions(spark) // _PARTITIONS_PER_COUNTER,
    )
    return (
        bucketed.join(dup_buckets, "slot", "left_anti")
        .drop("slot")
        .coalesce(n_partitions)
        .unionByName(deduplicated)
    )


def _sorted_buckets(text: Column, n_buckets: int) -> Column:
    """Return a text's sorted n-gram buckets. Outside a lambda, Spark sorts non-nullable numbers without boxing."""
    return F.sort_array(
        F.transform(
            _ngram_hashes(text), lambda h: F.coalesce(F.pmod(h, n_buckets), F.lit(0))
        )
    )


def _bucket_counts(buckets: Column) -> Column:
    """Run-length encode a sorted array as (``bucket``, ``times``) structs."""

    def encode_runs(run_ends: Column) -> Column:
        prev_ends = F.slice(F.concat(F.array(F.lit(-1)), run_ends), 1, F.size(run_ends))
        return F.zip_with(
            run_ends,
            prev_ends,
            lambda end, prev: named_struct(
                bucket=F.get(buckets, end), times=end - prev
            ),
        )

    indices = index_range(F.size(buckets))
    return let(
        F.filter(
            indices, lambda i: ~F.get(buckets, i).eqNullSafe(F.get(buckets, i + 1))
        ),
        encode_runs,
    )


def _bucket_weight(target_count: Column, smoothing: float) -> Column:
    return F.rint(
        UNITS_PER_NAT
        * F.log((target_count + smoothing) / (F.col("expected") + smoothing))
    ).cast("long")


def _collect_by_bucket(counts: DataFrame, value: Column, n_buckets: int) -> np.ndarray:
    """Collect ``value`` into a dense array indexed by bucket, with 0 for empty buckets."""
    buckets, values = (
        column.to_numpy() for column in counts.select("bucket", value).toArrow().columns
    )
    dense = np.zeros(n_buckets, values.dtype)
    dense[buckets] = values
    return dense


def _first_percentile_score(
    trusted: DataFrame, counts: dict[str, np.ndarray], n_buckets: int, smoothing: float
) -> float:
    """Return the first-percentile score of the distinct trusted texts, in fixed point.

    Texts flagged as ``fitted`` use leave-one-out scoring: their own n-grams are subtracted from the target
    counts. Otherwise they would score higher than unlabeled text of equal quality.
    """
    occurrences = F.col("times")
    target_count = F.col("in_target")
    leave_one_out_sum, full_sum = (
        F.sum(occurrences * _bucket_weight(count, smoothing))
        for count in (target_count - occurrences, target_count)
    )
    doc_bucket_counts = F.inline_outer(_bucket_counts(F.col("buckets")))
    bucket_lookups = {
        name: packed_array_subquery(trusted.sparkSession, values)[F.col("bucket")]
        for name, values in counts.items()
    }
    return (
        trusted.withColumns(
            {
                "identity": F.xxhash64("text"),
                "buckets": _sorted_buckets(F.col("text"), n_buckets),
            }
        )
        .select("identity", "fitted", doc_bucket_counts)
        .filter(F.col("bucket").isNotNull())
        .withColumns(bucket_lookups)
        .groupBy("identity")
        .agg(
            F.floor(
                F.when(F.bool_or("fitted"), leave_one_out_sum).otherwise(full_sum)
                / F.sum(occurrences)
            ).alias("units")
        )
        # Integer scores bound the number of distinct values the exact percentile holds in memory.
        .agg(F.percentile("units", 0.01))
        .first()[0]
    )


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    n_buckets: int = 1 << 20,
    smoothing: float = 10.0,
    max_trusted: int = 500_000,
) -> QualityModel:
    """Fit n-gram weights and a score threshold, using documents whose ``doc_id`` is in ``trusted`` as the target.

    Both distributions are fitted on deduplicated text, so a document is not penalized for its exact duplicates.
    Near duplicates are not removed, so a large unlabeled cluster of them does score low. The bucket count is
    high so that hash collisions with clean n-grams do not mask rare low-quality ones. The target is fitted on
    at most ``max_trusted`` labeled IDs, which keeps them small enough to broadcast.

    The threshold is the first-percentile score of all trusted documents, regardless of ``max_trusted``, minus two
    standard deviations of the target's n-gram weights. This margin allows for clean text on other topics.

    Both distributions get the same additive smoothing: ``smoothing`` n-grams per bucket at the target's size.
    Low-count buckets therefore have near-zero weight. With no trusted text, all weights and the threshold
    are 0. Null IDs are not trusted, null texts have no n-grams, and other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    trusted_ids = trusted.select("doc_id").dropna().distinct()
    within_limit = trusted_ids.count() <= max_trusted
    training_ids = F.broadcast(
        (
            trusted_ids if within_limit else bounded_sample(trusted_ids, max_trusted)
        ).withColumn("fitted", F.lit(True))
    )
    flagged_docs = documents.join(training_ids, "doc_id", "left")
    counts = materialize(
        _deduplicate_texts(flagged_docs)
        .select("fitted", _ngram_hashes(F.col("text")).alias("hashes"))
        # An inner explode would add a filter that hashes every text a second time.
        .select("fitted", F.explode_outer("hashes").alias("hash"))
        .groupBy(F.pmod("hash", n_buckets).alias("bucket"))
        .agg(F.count("fitted").alias("in_target"), F.count("*").alias("in_corpus"))
    ).dropna()
    n_target, n_corpus = counts.agg(F.sum("in_target"), F.sum("in_corpus")).first()
    if not n_target:
        return QualityModel((0,), 0.0)
    counts = counts.select(
        "bucket",
        "in_target",
        (F.col("in_corpus") * (n_target / n_corpus)).alias("expected"),
    )
    dense_counts = {
        name: _collect_by_bucket(counts, F.col(name), n_buckets)
        for name in ("in_target", "expected")
    }
    weights = _collect_by_bucket(
        counts, _bucket_weight(F.col("in_target"), smoothing), n_buckets
    )
    weight_stddev = np.sqrt(
        np.cov(weights, fweights=dense_counts["in_target"], bias=True)
    )
    trusted_docs = (
        flagged_docs.filter("fitted")
        if within_limit
        else flagged_docs.join(trusted_ids, "doc_id", "left_semi")
    )
    threshold = round(
        _first_percentile_score(trusted_docs, dense_counts, n_buckets, smoothing)
        - 2 * weight_stddev
    )
    return QualityModel(tuple(weights.tolist()), threshold / UNITS_PER_NAT)


def _log_ratio(text: Column, weights: Column, n_buckets: int) -> Column:
    def compute_mean_weight(hashes: Column) -> Column:
        total_weight = total(hashes, lambda h: weights[F.pmod(h, n_buckets)])
        return total_weight / F.greatest(F.size(hashes), F.lit(1)) / UNITS_PER_NAT

    return let(_ngram_hashes(text), compute_mean_weight)


def with_log_ratio(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``log_ratio``: the mean log-likelihood ratio of the n-grams of ``text``, in nats; 0 if it has none."""
    temp_col = unique_column_name(documents, "working")
    with_weights = documents.withColumn(
        temp_col,
        packed_array_subquery(
            documents.sparkSession, np.array(model.weights, np.int64)
        ),
    )
    # Reference the weights only once so Spark collapses the two projections instead of copying them into each row.
    score = let(
        F.col(temp_col),
        lambda weights: _log_ratio(F.col("text"), weights, len(model.weights)),
    )
    return with_struct_fields(
        with_weights.withColumn(temp_col, score),
        named_struct(log_ratio=F.col(temp_col)),
    ).drop(temp_col)


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda array: F.size(array) - F.size(F.array_distinct(array)))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate windows. A hash prefilter skips the exact comparison for most texts."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_windows, index + step)["words"] for step in (-1, 1)
            )
            return (window["words"] == prev_words) | (window["words"] == next_words)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        gaps = F.transform(
            dup_starts, lambda start, index: start - F.get(dup_starts, index - 1)
        )
        return total(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW)))

    starts = index_range(F.size(words) - (REPEAT_WINDOW - 1))
    windows = F.transform(
        starts,
        lambda start: named_struct(
            words=shingle(words, start, REPEAT_WINDOW), start=start
        ),
    )
    window_sizes = [1 << power for power in range(1, REPEAT_WINDOW.bit_length() - 1)]
    has_dup_hashes = (
        _count_duplicates(
            reduce(_double_window_hashes, window_sizes, _paired_hashes(words, 1))
        )
        > 0
    )
    return F.when(
        has_dup_hashes,
        let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _text_statistics(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(f"[{re.escape(SYMBOLS)}]")),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
        }
        return named_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    return let(regex_matches(text, _WORD_PATTERN), compute_statistics)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    min_log_ratio: float | None = None,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add text statistics, the ``log_ratio`` score and a ``kept`` flag to each document.

    Words are split on ASCII whitespace. The statistics are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in 8-word windows that occur more than once). ``base_failed`` flags texts
    with too few words or too high a percentage of repeated words. Other texts are marked ``kept`` if their
    ``log_ratio`` is at least ``min_log_ratio``, which defaults to the model's threshold.

    Values equal to a threshold pass. Null text is treated as empty and fails, and text is never truncated.
    Duplicate rows are scored independently, and empty input produces empty output. Existing columns are
    preserved unless they share a name with an output column. No shuffle is required.
    """
    threshold = model.min_log_ratio if min_log_ratio is None else min_log_ratio
    scored = with_log_ratio(
        with_struct_fields(documents, _text_statistics(F.coalesce("text", F.lit("")))),
        model,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= threshold),
        }
    )
