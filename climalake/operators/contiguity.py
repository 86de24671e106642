"""Spatiotemporal clustering of places without enumerating every neighbouring pair.

Space is divided into a grid of cubes small enough that all places in a cube are linked. A *patch*
is one cube on one date, and has a bounded number of neighbours in range regardless of point density.
Two patches are linked if at least one pair of their places is.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.functions import geo
from climalake.operators.components import connected_components
from climalake.operators.keyed import top_n_per_key
from climalake.operators.skew import join_lookup_table
from climalake.sources.scratch import materialize

# Maximum number of places compared per block (a subdivision of a patch). Denser blocks are split as needed.
_PLACES_PER_BLOCK = 24


def _coarsen_cube(cube: Column, levels: int) -> Column:
    return F.struct(
        *[F.shiftright(cube[axis], levels).alias(axis) for axis in geo.AXES]
    )


def _build_blocks(df: DataFrame, cube_size: float) -> DataFrame:
    """Split each patch into one block per cube of side ``cube_size``, each with a bounded sample of its places."""
    places = df.select(
        "patch", "date", "place", geo.cube(F.col("point"), cube_size).alias("cube")
    ).distinct()
    return (
        top_n_per_key(
            places,
            ["patch", "cube"],
            [F.xxhash64("place"), "place"],
            _PLACES_PER_BLOCK,
            "rank",
        )
        .groupBy("patch", "date", "cube")
        .agg(F.collect_list("place").alias("places"))
    )


def _rename_for_join(blocks: DataFrame, suffix: str) -> DataFrame:
    return blocks.withColumnsRenamed(
        {"patch": suffix, "cube": f"cube_{suffix}", "places": f"places_{suffix}"}
    )


def _find_candidate_patch_pairs(patches: DataFrame) -> DataFrame:
    """Return pairs of patches on the same or consecutive days that may be within the radius.

    The radius is less than two cubes, and five consecutive cubes overlap two cells of a 4x coarser grid.
    """
    probes = _rename_for_join(patches, "a").withColumn(
        "days_later", F.explode(F.lit([0, 1]))
    )
    for axis in geo.AXES:
        first_cell = F.shiftright(F.col("cube_a")[axis] - 2, 2)
        probes = probes.withColumn(axis, F.explode(F.array(first_cell, first_cell + 1)))
    targets = _rename_for_join(patches, "b").withColumns(
        {axis: F.shiftright(f"cube_b.{axis}", 2) for axis in geo.AXES}
    )
    return (
        probes.withColumn("date", F.date_add("date", "days_later"))
        # Force a sort-merge join: Spark's size estimates ignore explode, so it could broadcast a large side.
        .join(targets.hint("merge"), ["date", *geo.AXES]).filter(
            "days_later = 1 OR a < b"
        )
    )


def _split_block_pairs(pairs: DataFrame, child_blocks: DataFrame) -> DataFrame:
    """Replace both blocks of each pair with their child blocks at half the cube size."""
    for suffix in ("a", "b"):
        children = _rename_for_join(child_blocks.drop("date"), suffix).withColumn(
            "parent", _coarsen_cube(F.col(f"cube_{suffix}"), 1)
        )
        pairs = (
            pairs.withColumnRenamed(f"cube_{suffix}", "parent")
            .join(children, [suffix, "parent"])
            .drop("parent")
        )
    return pairs


def _filter_block_pairs(pairs: DataFrame, cube_size: float, radius_m: int) -> DataFrame:
    """Keep block pairs that are ``linked`` or could still be linked through places outside the sample."""
    in_range = (
        geo.cube_gap_m(F.col("cube_a"), F.col("cube_b"), cube_size) <= radius_m + 1
    )
    is_linked = F.exists(
        "places_a",
        lambda a: F.exists("places_b", lambda b: geo.distance_m(a, b) <= radius_m),
    )
    at_capacity = (
        F.greatest(F.size("places_a"), F.size("places_b")) == _PLACES_PER_BLOCK
    )
    filtered = (
        pairs.filter(in_range)
        .withColumn("linked", is_linked)
        .filter(at_capacity | F.col("linked"))
    )
    return materialize(filtered.select("a", "b", "cube_a", "cube_b", "linked"))


def _find_patch_edges(df: DataFrame, cube_size: float, radius_m: int) -> DataFrame:
    """Return linked patch pairs, splitting full blocks until a link is found or all places in range are compared."""
    pairs = _find_candidate_patch_pairs(_build_blocks(df, cube_size))
    edge_dfs = []
    while True:
        filtered = _filter_block_pairs(pairs, cube_size, radius_m)
        edge_dfs.append(filtered.filter("linked").select("a", "b"))
        unresolved = (
            filtered.filter("NOT linked")
            .join(edge_dfs[-1], ["a", "b"], "left_anti")
            .drop("linked")
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        cube_size /= 2
        pairs = _split_block_pairs(unresolved, _build_blocks(df, cube_size))


def with_cluster(df: DataFrame, radius_m: int) -> DataFrame:
    """Add a ``cluster`` column to a DataFrame with ``place`` and ``date`` columns.

    Rows at most ``radius_m`` and one day apart are linked, and each connected component is a cluster.
    """
    cube_size = geo.chord_m(radius_m) / math.sqrt(3)
    cube = geo.cube(F.col("point"), cube_size)
    patch_id = F.concat_ws(" ", F.unix_date("date"), *[cube[axis] for axis in geo.AXES])
    points = materialize(
        df.withColumn("point", geo.point(F.col("place"))).withColumn("patch", patch_id)
    )
    components = connected_components(
        _find_patch_edges(points, cube_size, radius_m)
    ).withColumnRenamed("node", "patch")
    cluster_id = F.coalesce("component", "patch").alias("cluster")
    return join_lookup_table(points, "patch", components, spread_by=df.columns).select(
        *df.columns, cluster_id
    )
