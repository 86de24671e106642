"""Size-limited sampling of labeled rows for classifier training."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake.llm.expressions import folded_literal
from climalake.operators.keyed import top_n_per_key

_HASH_RANGE = 1 << 62


def bounded_sample(
    df: DataFrame,
    limit: int,
    label_col: str | None = None,
    distinct_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Sample up to ``limit`` distinct rows, per value of the non-null string column ``label_col`` if given.

    Rows with the smallest hashes are selected, so the sample is independent of input partitioning and
    cannot be filled by duplicates. Rows whose hash is far too large to qualify are filtered out before
    the shuffle. Pass ``distinct_counts`` to skip counting the distinct rows per label. These counts must
    exclude duplicates, or the sample will be too small.
    """
    stratum = F.col(label_col) if label_col else F.lit("")
    row_hash = F.pmod(F.xxhash64(*df.columns), _HASH_RANGE)
    distinct_counts = distinct_counts or dict(
        df.groupBy(stratum).agg(F.count_distinct(row_hash)).collect()
    )
    if max(distinct_counts.values(), default=0) <= limit:
        return df.distinct()
    fractions = folded_literal(
        {
            label: (1.5 * limit + 100) / count
            for label, count in distinct_counts.items()
        },
        "map<string,double>",
    )
    candidates = df.filter(row_hash / _HASH_RANGE < fractions[stratum]).distinct()
    return top_n_per_key(candidates, [stratum], [row_hash], limit, "_rank").drop(
        "_rank"
    )
