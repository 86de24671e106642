"""URL filtering with allow and block rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it
generalises to unseen hosts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.llm.expressions import (
    lower_ascii,
    named_struct,
    unique_column_name,
    with_struct_fields,
)
from climalake.llm.sampling import bounded_sample

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_URLS_PER_TRAINING_TASK = 20_000


@dataclass(frozen=True)
class Rule:
    """Rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def split_url(url: Column) -> Column:
    """Extract the ASCII-lowercased ``host`` and the ``path`` after the first ``://``. Both are empty if it is missing."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return named_struct(host=lower_ascii(host), path=path)


def _ngrams(input_col: str) -> Column:
    """Return a column's character n-grams with boundary markers, prefixed by the column name to avoid collisions."""
    padded = F.concat(F.lit("^"), lower_ascii(F.col(input_col)), F.lit("$"))
    ngrams = F.concat(
        *[
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
            for n in _NGRAM_LENGTHS
        ]
    )
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(f"{input_col}:"), ngram))


def _with_features(
    parsed_urls: DataFrame, output_col: str, n_features: int
) -> DataFrame:
    ngrams_col = unique_column_name(parsed_urls, "ngrams")
    hashing_tf = HashingTF(
        inputCol=ngrams_col, outputCol=output_col, numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(
        parsed_urls.withColumn(ngrams_col, F.concat(_ngrams("host"), _ngrams("path")))
    ).drop(ngrams_col)


def fit_url_classifier(
    labelled: DataFrame,
    *,
    max_per_verdict: int = 50_000,
    n_features: int = 1 << 16,
    regularisation: float = 1e-3,
) -> LogisticRegressionModel | None:
    """Train a model to predict block probability from the ``url`` and ``verdict`` (``allow`` or ``block``) columns.

    At most ``max_per_verdict`` distinct URLs are sampled per verdict. Rows with a null URL or any other
    verdict are ignored, as are other columns. Returns None unless both verdicts are present, since
    training requires two classes.
    """
    valid_rows = labelled.select("url", "verdict").filter(
        F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    class_counts = dict(valid_rows.distinct().groupBy("verdict").count().collect())
    if len(class_counts) < 2:
        return None
    n_partitions = (
        1
        + sum(min(count, max_per_verdict) for count in class_counts.values())
        // _URLS_PER_TRAINING_TASK
    )
    sample = bounded_sample(
        valid_rows, max_per_verdict, "verdict", class_counts
    ).repartition(n_partitions)
    training_data = _with_features(
        with_struct_fields(sample, split_url(F.col("url"))), "features", n_features
    )
    estimator = LogisticRegression(
        regParam=regularisation, standardization=False, family="binomial"
    )
    return estimator.fit(
        training_data.select(
            "features", (F.col("verdict") == BLOCK).cast("double").alias("label")
        )
    )


def _with_block_probability(
    parsed_urls: DataFrame, classifier: LogisticRegressionModel | None
) -> DataFrame:
    if classifier is None:
        return parsed_urls.withColumn("block_probability", F.lit(0.0))
    features_col = unique_column_name(parsed_urls, "features")
    probability_col = unique_column_name(parsed_urls, "chances")
    model = (
        classifier.copy()
        .setFeaturesCol(features_col)
        .setProbabilityCol(probability_col)
    )
    model = model.setRawPredictionCol("").setPredictionCol("")
    scored = model.transform(
        _with_features(parsed_urls, features_col, classifier.numFeatures)
    )
    return scored.withColumn(
        "block_probability", vector_to_array(F.col(probability_col))[1]
    ).drop(features_col, probability_col)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: LogisticRegressionModel | None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_probability``, the matching ``rule`` and the ``verdict`` for each ``url``.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches,
    ``rule`` is null and the URL is blocked when its probability exceeds ``threshold``; without a classifier
    it is allowed. Rules are inlined into the query plan, so they should be a small, manually curated list.

    A null URL, or one without ``://``, is classified with an empty host and path. URLs are not truncated,
    duplicate rows are classified independently, and empty input produces empty output. Existing columns
    are preserved unless an output column has the same name. No shuffle is required.
    """
    scored = _with_block_probability(
        with_struct_fields(pages, split_url(F.col("url"))), classifier
    )
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            named_struct(rule=F.lit(str(rule)), verdict=F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
        )
    ]
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return with_struct_fields(
        scored,
        F.coalesce(
            *rule_matches,
            named_struct(rule=F.lit(None).cast("string"), verdict=predicted_verdict),
        ),
    )
