"""Bayesian ridge regression from a moment matrix (MacKay, "Bayesian Interpolation", 1992)."""

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VAGUE_PRIOR = 2e-6
_VARIANCE_FLOOR = 2.2e-16
_WEIGHT_TOLERANCE = 1e-3
_MAX_ITERATIONS = 300


class RidgeFit(NamedTuple):
    """`design @ weights` predicts the centred target; `noise_scale` is the residual standard deviation."""

    weights: np.ndarray
    noise_scale: float


def fit_ridge(
    moments: np.ndarray, target: int, rng: np.random.Generator | None = None
) -> RidgeFit:
    """Regress column `target` on all others, choosing the penalty that maximises the marginal likelihood.

    `moments` uses the layout of `group_moments`. The weights follow the same layout, with 0 for the target and the
    intercept last. If `rng` is given, they are sampled from the posterior; otherwise they are the posterior mean.
    """
    n, sums = moments[-1, -1], moments[-1, :-1]
    scatter = moments[:-1, :-1] - np.outer(sums, sums) / n
    is_feature = np.arange(len(sums)) != target
    eigenvalues, eigenvectors = np.linalg.eigh(scatter[is_feature][:, is_feature])
    eigenvalues = np.maximum(eigenvalues, 0.0)
    rotated_xty = eigenvectors.T @ scatter[is_feature, target]
    total_sum_squares = max(scatter[target, target], 0.0)

    weight_precision = 1.0
    noise_precision = 1 / (total_sum_squares / n + _VARIANCE_FLOOR)
    previous_coef = np.inf
    for _ in range(_MAX_ITERATIONS):
        ridge_diag = eigenvalues + weight_precision / noise_precision
        rotated_coef = rotated_xty / ridge_diag
        squared_error = max(
            total_sum_squares
            - rotated_coef @ (2 * rotated_xty - eigenvalues * rotated_coef),
            0.0,
        )
        effective_dof = min((eigenvalues / ridge_diag).sum(), n)
        weight_precision = (effective_dof + _VAGUE_PRIOR) / (
            rotated_coef @ rotated_coef + _VAGUE_PRIOR
        )
        noise_precision = (n - effective_dof + _VAGUE_PRIOR) / (
            squared_error + _VAGUE_PRIOR
        )
        coef = eigenvectors @ rotated_coef
        if np.abs(coef - previous_coef).sum() < _WEIGHT_TOLERANCE:
            break
        previous_coef = coef

    ridge_diag = eigenvalues + weight_precision / noise_precision
    noise_scale = noise_precision**-0.5
    coef = eigenvectors @ (rotated_xty / ridge_diag)
    target_mean = sums[target] / n
    if rng is not None:
        coef += (
            noise_scale
            * eigenvectors
            @ (eigenvectors.T @ rng.standard_normal(len(coef)) / np.sqrt(ridge_diag))
        )
        target_mean += noise_scale * rng.standard_normal() / np.sqrt(n)

    weights = np.zeros(len(moments))
    weights[:-1][is_feature] = coef
    weights[-1] = target_mean - coef @ sums[is_feature] / n
    return RidgeFit(weights, noise_scale)
