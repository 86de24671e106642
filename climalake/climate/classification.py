"""Climate classification of cities using k-means clustering and principal component analysis (PCA).

Aggregation runs in Spark; only small results, such as centroids or a covariance matrix, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climalake.operators.columns import any_null
from climalake.operators.series import select_complete_series
from climalake.sources.scratch import materialize

_ZONE_FEATURES = ("mean_temp", "sd_temp", "mean_precip")
_COORDINATES = tuple(f"standard_{name}" for name in _ZONE_FEATURES)

# K-means has converged once at most this fraction of the cities would be reassigned.
_CONVERGENCE_FRACTION = 0.005

# Differences beyond this many decimal places are floating-point noise from summation order.
_DECIMALS = 9

Point = Sequence[float]


def _squared_distances(centroids: list[Point]) -> Column:
    def distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(_COORDINATES, centroid, strict=True)
        )

    return F.array(*[F.expr(distance_sql(centroid)) for centroid in centroids])


def _initial_zone_by_temperature(
    cities_df: DataFrame, n_cities: int, n_zones: int
) -> Column:
    """Bucket cities into near-equal zones by mean temperature quantile, with the larger buckets first."""
    size, remainder = divmod(n_cities, n_zones)
    quantiles = [
        (zone * size + min(zone, remainder) - 0.5) / n_cities
        for zone in range(1, n_zones + 1)
    ]
    (boundaries,) = cities_df.agg(
        F.percentile_approx("mean_temp", quantiles, 100_000)
    ).first()
    return sum(
        ((F.col("mean_temp") > boundary).cast("int") for boundary in boundaries[:-1]),
        F.lit(0),
    )


def _reseed_empty_clusters(
    points_df: DataFrame, centroids: dict[int, Point], n_zones: int
) -> dict[int, Point]:
    """Reseed each empty cluster at the point farthest from its nearest centroid, unless all points lie on centroids."""
    centroids = dict(centroids)
    for zone in sorted(set(range(n_zones)) - centroids.keys()):
        nearest_distance = F.array_min(_squared_distances(list(centroids.values())))
        ((distance, *farthest_point),) = points_df.agg(
            F.max(F.struct(nearest_distance, *_COORDINATES))
        ).first()
        if distance > 10.0 ** (2 - 2 * _DECIMALS):
            centroids[zone] = farthest_point
    return centroids


def _fit_k_means(
    points_df: DataFrame, zone: Column, n_points: int, n_zones: int
) -> tuple[Column, dict[int, Point]]:
    """Run Lloyd's algorithm from an initial assignment and return the final assignment and its centroids.

    Each iteration computes the centroids in a single aggregation.
    """
    prev: tuple[Column, dict[int, Point]] | None = None
    while True:
        changed = zone != prev[0] if prev else F.lit(True)
        summary = (
            points_df.groupBy(zone.alias("zone"))
            .agg(F.count_if(changed), *map(F.avg, _COORDINATES))
            .collect()
        )
        centroids = {
            row[0]: [round(value, _DECIMALS) for value in row[2:]]
            for row in sorted(summary)
        }
        if (
            sum(row[1] for row in summary) <= _CONVERGENCE_FRACTION * n_points
            and centroids.keys() == prev[1].keys()
        ):
            return prev
        prev = zone, centroids
        reseeded = _reseed_empty_clusters(points_df, centroids, n_zones)
        distances = _squared_distances(list(reseeded.values()))
        zone = F.element_at(
            F.lit(list(reseeded)),
            F.array_position(distances, F.array_min(distances)).cast("int"),
        )


def cluster_climate_zones(
    daily_df: DataFrame, n_zones: int = 5, min_days: int = 365
) -> DataFrame:
    """Cluster cities with k-means on standardized mean temperature, seasonality and precipitation.

    Zones are numbered from coldest to warmest. Clusters are initialized from equal-sized temperature
    buckets rather than at random, so the result is deterministic and its within-cluster variance is
    no greater than that of the initial buckets.
    """
    cities_df = materialize(
        select_complete_series(daily_df, "temp_avg", "precip_mm")
        .groupBy("city_code")
        .agg(
            F.avg("temp_avg"),
            F.stddev_samp("temp_avg"),
            F.avg("precip_mm"),
            F.count("*"),
        )
        .toDF("city_code", *_ZONE_FEATURES, "n_days")
        .filter(F.col("n_days") >= max(min_days, 2))
        .drop("n_days")
    )
    n_cities, means, stddevs = cities_df.agg(
        F.count("*"),
        F.array(*map(F.avg, _ZONE_FEATURES)),
        F.array(*map(F.stddev_pop, _ZONE_FEATURES)),
    ).first()
    if not n_cities:
        return cities_df.withColumn("zone", F.lit(1))
    standardized = [
        (F.col(name) - mean) / stddev if round(stddev, _DECIMALS) else F.lit(0.0)
        for name, mean, stddev in zip(_ZONE_FEATURES, means, stddevs, strict=True)
    ]
    points_df = cities_df.withColumns(
        dict(zip(_COORDINATES, standardized, strict=True))
    )
    zone, centroids = _fit_k_means(
        points_df,
        _initial_zone_by_temperature(cities_df, n_cities, n_zones),
        n_cities,
        n_zones,
    )
    zones_by_temp = F.lit(sorted(centroids, key=centroids.get))
    return points_df.select(
        *cities_df.columns,
        F.array_position(zones_by_temp, zone).cast("int").alias("zone"),
    )


def compute_principal_components(
    daily_df: DataFrame, n_components: int = 2
) -> DataFrame:
    """Return PCA scores and explained variance ratios for each city's twelve monthly mean temperatures.

    Cities with a missing month are excluded. The result is empty unless there are more distinct
    profiles than components.
    """
    months = [f"month_{month}" for month in range(1, 13)]
    profiles_df = materialize(
        select_complete_series(daily_df, "temp_avg")
        .withColumn("month", F.month("date"))
        .groupBy("city_code")
        .agg(
            *[
                F.avg(F.when(F.col("month") == n, F.col("temp_avg"))).alias(name)
                for n, name in enumerate(months, 1)
            ]
        )
        .filter(~any_null(months))
    )
    components = range(1, n_components + 1)
    distinct_df = profiles_df.select(
        *[F.round(name, _DECIMALS) for name in months]
    ).distinct()
    if distinct_df.limit(n_components + 1).count() <= n_components:
        columns = [
            F.lit(None).cast("double").alias(f"{kind}_{n}")
            for kind in ("score", "share")
            for n in components
        ]
        return profiles_df.select("city_code", *columns).limit(0)

    moments_df = (
        profiles_df.select(
            *months, F.posexplode(F.array(*months)).alias("row", "value")
        )
        .groupBy("row")
        .agg(F.avg("value"), F.array(*[F.covar_pop("value", name) for name in months]))
    )
    _, means, covariance = zip(*sorted(moments_df.collect()), strict=True)
    variances, eigenvectors = np.linalg.eigh(covariance)
    score_cols, ratio_cols = [], []
    for component in components:
        loadings = eigenvectors[:, -component]
        loadings = loadings * np.sign(
            loadings[np.abs(loadings).round(_DECIMALS).argmax()]
        )
        terms = zip(months, means, loadings.tolist(), strict=True)
        score = sum((F.col(name) - mean) * weight for name, mean, weight in terms)
        score_cols.append(score.alias(f"score_{component}"))
        ratio_cols.append(
            F.lit(float(max(variances[-component], 0) / variances.sum())).alias(
                f"share_{component}"
            )
        )
    return profiles_df.select("city_code", *score_cols, *ratio_cols)
