"""Test spatial searches against brute-force pairwise comparison on dense and edge-case layouts."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from climalake.operators.components import connected_components
from climalake.schemas import LONG, TEXT, struct
from climalake.session import create_small_dataframe


def compute_distance_matrix(points) -> np.ndarray:
    lat, lon = np.radians(points).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return np.floor(
        2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1))) + 0.5
    ).astype(int)


def generate_nearby_points(
    rng: Random, latitude: float, longitude: float, max_offset_deg: float, count: int
) -> list[tuple]:
    def jitter(value):
        return value + rng.uniform(-max_offset_deg, max_offset_deg)

    return [
        (min(jitter(latitude), 90.0), (jitter(longitude) + 180) % 360 - 180)
        for _ in range(count)
    ]


def partition(labels) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in labels:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return set(map(frozenset, component_by_node.values()))


@pytest.mark.parametrize("batch_size", [2, 10_000])
def test_connected_components_handles_long_chains_and_hubs(spark, batch_size):
    rng = Random(8)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(2000)] + [
        ("hub", f"spoke{n}") for n in range(500)
    ]
    edges += [(f"n{rng.randrange(600)}", f"n{rng.randrange(600)}") for _ in range(300)]
    rng.shuffle(edges)
    # Small batches limit each task to a small subgraph.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    try:
        edges_df = create_small_dataframe(spark, edges, struct(a=TEXT, b=TEXT))
        components = connected_components(edges_df, edges_at_once=batch_size).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert partition(components) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
