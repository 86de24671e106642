"""Least squares regression for small feature sets, using only aggregates so all groups are fitted in one pass."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = date(2020, 1, 1)
_DAYS_PER_YEAR = 365.25


def time_terms(day: Column) -> dict[str, Column]:
    """Return the time features: ``years`` since 2020 and the ``sine`` and ``cosine`` of the annual cycle."""
    years = F.datediff(day, F.lit(_EPOCH)) / _DAYS_PER_YEAR
    return {
        "years": years,
        "sine": F.sin(math.tau * years),
        "cosine": F.cos(math.tau * years),
    }


def _covariance_name(a: str, b: str) -> str:
    return "cov_{}_{}".format(*sorted((a, b)))


def _covariance(a: str, b: str) -> Column:
    return F.col(_covariance_name(a, b))


def covariances(columns: Sequence[str]) -> dict[str, Column]:
    """Return covariance aggregates, keyed by the column names :func:`slopes` and :func:`residual_variance` expect."""
    return {
        _covariance_name(a, b): F.covar_pop(a, b)
        for a, b in combinations_with_replacement(columns, 2)
    }


def _determinant(matrix: list[list[Column]]) -> Column:
    if len(matrix) == 1:
        return matrix[0][0]
    minors = (
        _determinant([row[:col] + row[col + 1 :] for row in matrix[1:]])
        for col in range(len(matrix))
    )
    return sum(
        (-1) ** index * matrix[0][index] * minor for index, minor in enumerate(minors)
    )


def slopes(features: Sequence[str], target: str) -> dict[str, Column]:
    """Return the ``slope_<feature>`` coefficients of a fit with an intercept, or 0 if the features are collinear."""

    def cramer_det(replaced: str | None) -> Column:
        return _determinant(
            [
                [_covariance(a, target if b == replaced else b) for b in features]
                for a in features
            ]
        )

    denominator = cramer_det(None)
    return {
        f"slope_{name}": F.coalesce(
            F.try_divide(cramer_det(name), denominator), F.lit(0.0)
        )
        for name in features
    }


def residual_variance(features: Sequence[str], target: str) -> Column:
    """Return the mean squared residual. Requires the columns produced by :func:`slopes`."""
    explained_variance = sum(
        F.col(f"slope_{name}") * _covariance(name, target) for name in features
    )
    return F.greatest(_covariance(target, target) - explained_variance, F.lit(0.0))
