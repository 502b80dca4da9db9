"""Least-squares regression in a single aggregation, deterministic under any partitioning."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Products are summed as integer multiples of this step, since integer sums are order-independent.
_ROUNDING_STEP = 1e-6


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str, l2_penalty: float = 1.0
) -> dict[str, float]:
    """Fit a ridge regression of ``target`` on ``features`` and return the coefficients by feature.

    Features and target are SQL expressions whose values should be on the order of 1.
    ``l2_penalty`` shrinks the coefficients towards 0. Empty input yields all-zero coefficients.
    """
    terms = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    product_sums = df.selectExpr(
        *(
            f"sum(bigint(rint(({terms[i]}) * ({terms[j]}) / {_ROUNDING_STEP:e})))"
            for i, j in index_pairs
        )
    ).first()
    gram_matrix = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(index_pairs, product_sums):
        gram_matrix[i, j] = gram_matrix[j, i] = (total or 0) * _ROUNDING_STEP
    weights = np.linalg.solve(
        gram_matrix[:-1, :-1] + l2_penalty * np.eye(len(features)), gram_matrix[:-1, -1]
    )
    return dict(zip(features, weights.tolist()))


def predict_linear(coefficients: dict[str, float]) -> Column:
    """Return the predicted value as a column expression over the fitted features."""
    return sum(expr(feature) * weight for feature, weight in coefficients.items())
