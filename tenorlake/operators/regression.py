"""Per-group linear regression that scales to any number and size of groups."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.rates import dot
from tenorlake.functions.values import ColumnOrName, all_not_null
from tenorlake.operators.vectorized import RaggedArray, apply_kernel

# Eigenvalues below this fraction of the largest are treated as zero (exact collinearity).
_COLLINEARITY_TOLERANCE = 1e-12


def least_squares(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    ridge: float = 0.0,
    weight: Column | None = None,
) -> DataFrame:
    """Regress ``target`` on ``features`` and an intercept per group, skipping rows with nulls.

    Spark aggregates each group to its means and covariances, which are all the solver needs.
    Collinear features get the minimum-norm solution. ``ridge`` is the L2 penalty on the slopes,
    relative to the sum of squared errors, and ``weight`` is an optional positive sample weight.
    Returns the keys, ``row_count``, ``intercept`` and an array of ``slopes``.
    """
    variables = [*features, target]
    triu_idx = np.triu_indices(len(variables))

    def mean(value: Column) -> Column:
        return F.avg(value) if weight is None else F.sum(weight * value) / F.sum(weight)

    def covariance(x: Column, y: Column) -> Column:
        return F.covar_pop(x, y) if weight is None else mean(x * y) - mean(x) * mean(y)

    columns = list(map(F.col, variables))
    covariances = [
        covariance(columns[i], columns[j]) for i, j in zip(*triu_idx, strict=True)
    ]
    moments_df = (
        df.filter(all_not_null(*variables))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") if weight is None else F.sum(weight)).alias("total_weight"),
            F.array(*map(mean, columns)).alias("means"),
            F.array(*covariances).alias("covariances"),
        )
        .filter(F.col("row_count") > 0)
    )

    def solve(
        total_weight: np.ndarray, means: RaggedArray, cov_triu: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        cov_matrix = np.zeros((len(total_weight), len(variables), len(variables)))
        cov_matrix[:, triu_idx[0], triu_idx[1]] = cov_matrix[
            :, triu_idx[1], triu_idx[0]
        ] = cov_triu.padded()
        penalty = ridge / total_weight[:, None, None] * np.eye(len(features))
        inverse = np.linalg.pinv(
            cov_matrix[:, :-1, :-1] + penalty, _COLLINEARITY_TOLERANCE, hermitian=True
        )
        slopes = np.vecdot(inverse, cov_matrix[:, None, :-1, -1])
        mean_matrix = means.padded()
        return mean_matrix[:, -1] - np.vecdot(mean_matrix[:, :-1], slopes), slopes

    return apply_kernel(
        moments_df,
        solve,
        ["total_weight", "means", "covariances"],
        "intercept double, slopes array<double>",
        keep=[*keys, "row_count"],
    )


def fitted_value(features: Sequence[ColumnOrName]) -> Column:
    """Return the prediction for a row joined to its group's :func:`least_squares` coefficients."""
    return F.col("intercept") + dot(
        features, [F.col("slopes")[i] for i in range(len(features))]
    )
