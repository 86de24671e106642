"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climalake.operators.skew import join_lookup_table
from climalake.sources.scratch import materialize

# Approximate number of edges a task processes at a time, which bounds its memory use.
EDGES_PER_BATCH = 1_000_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_min_connected_nodes(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node ID in each node's component, given zero-based edge endpoints ``src`` and ``dst``."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_representatives(
    edges_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within each batch of edges."""
    for edges in _rebatch(batches, edges_at_once):
        endpoints = pa.concat_arrays(
            [*edges["a"].chunks, *edges["b"].chunks]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        indices = endpoints.indices.to_numpy()
        rank = np.empty(len(nodes), np.int64)
        rank[indices] = np.concatenate(
            [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
        )
        by_rank = np.argsort(rank)
        roots = by_rank[
            find_min_connected_nodes(
                *np.split(np.argsort(by_rank)[indices], 2), len(nodes)
            )
        ]
        yield pa.record_batch(
            {
                "node": nodes.take(by_rank),
                "component": nodes.take(roots),
                "rank": rank[roots],
            }
        )


def _find_representatives(edges: DataFrame, seed: int, edges_at_once: int) -> DataFrame:
    dtype = dict(edges.dtypes)["a"]
    ranked = edges.withColumns(
        {
            f"rank_{endpoint}": F.xxhash64(endpoint, F.lit(seed))
            for endpoint in ("a", "b")
        }
    )
    return ranked.mapInArrow(
        partial(_find_local_representatives, edges_at_once),
        f"node {dtype}, component {dtype}, rank long",
    )


def _replace_with_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if any. The column may be heavily skewed."""
    lookup = representatives.select(
        F.col("node").alias(column), F.col("component").alias("_next")
    )
    joined = join_lookup_table(df, column, lookup, spread_by=df.columns)
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each string or numeric ``node`` of the edges ``(a, b)`` to the representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2018). Each iteration maps a node to the node
    of lowest random rank that any task can connect it to, then merges nodes that share a representative.
    The graph shrinks geometrically regardless of its diameter, and no task needs all edges of a node.
    The final iteration runs once at most ``edges_at_once`` edges remain.
    """
    mappings: list[DataFrame] = []
    edges = materialize(edges.select("a", "b"))
    while edges.count() > edges_at_once:
        candidates = _find_representatives(edges, len(mappings), edges_at_once)
        mapping = materialize(
            candidates.groupBy("node").agg(
                F.min_by("component", "rank").alias("component")
            )
        )
        mappings.append(mapping)
        edges = materialize(
            _replace_with_representatives(
                _replace_with_representatives(edges, "a", mapping), "b", mapping
            )
            .filter("a != b")
            .distinct()
        )
    components = materialize(
        _find_representatives(edges.coalesce(1), len(mappings), edges_at_once).drop(
            "rank"
        )
    )
    for mapping in reversed(mappings):
        components = materialize(
            _replace_with_representatives(mapping, "component", components)
        )
    return components.select("node", "component")
