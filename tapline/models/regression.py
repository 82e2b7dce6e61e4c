"""Single-pass weighted least squares that scales to any number of rows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame


class NormalEquations(NamedTuple):
    """The weighted Gram matrix X'WX (`products`) and moment vector X'Wy (`moments`)."""

    products: np.ndarray
    moments: np.ndarray

    def solve(
        self, prior: np.ndarray | None = None, prior_weight: float = 0.0
    ) -> np.ndarray:
        """Solve for the coefficients with a ridge penalty of `prior_weight` toward `prior`.

        If the system is rank-deficient, return the solution closest to the prior (default zero).
        """
        prior = np.zeros(len(self.moments)) if prior is None else prior
        regularised = self.products + prior_weight * np.eye(len(prior))
        return (
            prior
            + np.linalg.lstsq(regularised, self.moments - self.products @ prior, 1e-12)[
                0
            ]
        )


def compute_normal_equations(
    df: DataFrame, terms: Sequence[Column], target: Column, weight: Column
) -> NormalEquations:
    """Aggregate the normal equations for `target` on `terms`; pass any intercept as a term."""
    names = [f"x{index}" for index in range(len(terms) + 1)]
    design_df = df.select(weight, *(x.cast("double") for x in (*terms, target))).toDF(
        "w", *names
    )
    row_idx, col_idx = np.triu_indices(len(names))
    sums = design_df.selectExpr(
        *(f"nvl(sum(w * x{i} * x{j}), 0)" for i, j in zip(row_idx, col_idx))
    )
    matrix = np.zeros((len(names), len(names)))
    matrix[row_idx, col_idx] = matrix[col_idx, row_idx] = sums.first()
    return NormalEquations(matrix[:-1, :-1], matrix[:-1, -1])
