"""In-memory, single-machine reference implementations of the statistical steps."""

from typing import NamedTuple

import numpy as np
import pandas as pd


def fit_bayesian_ridge(features: np.ndarray, target: np.ndarray):
    """Fit a Bayesian ridge regression on the full feature matrix and return its prediction function."""
    x_mean = features.mean(axis=0)
    y_mean = target.mean()
    x, y = features - x_mean, target - y_mean
    eigenvalues = np.linalg.svd(x, compute_uv=False) ** 2
    penalty, precision, prev_weights = 1.0, 1 / (y.var() + 2.2e-16), None

    def solve_weights() -> np.ndarray:
        return np.linalg.solve(
            x.T @ x + penalty / precision * np.eye(x.shape[1]), x.T @ y
        )

    for _ in range(300):
        weights = solve_weights()
        gamma = (precision * eigenvalues / (penalty + precision * eigenvalues)).sum()
        penalty = (gamma + 2e-6) / (weights @ weights + 2e-6)
        precision = (len(y) - gamma + 2e-6) / (((y - x @ weights) ** 2).sum() + 2e-6)
        if prev_weights is not None and np.abs(weights - prev_weights).sum() < 0.001:
            break
        prev_weights = weights
    weights = solve_weights()
    return lambda x_new: (x_new - x_mean) @ weights + y_mean


class ChainedImputationResult(NamedTuple):
    completed: pd.DataFrame
    changes: list[tuple[float, float]]
    threshold: float


def impute_chained(
    df: pd.DataFrame, bounds: dict, training=None, max_rounds: int = 10_000
) -> ChainedImputationResult:
    """Impute by chained equations. Rows outside the `training` mask are imputed but excluded from fitting."""
    values = df[list(bounds)].to_numpy(float, copy=True)
    training = np.ones(len(values), bool) if training is None else np.asarray(training)
    missing = np.isnan(values)
    threshold = 0.001 * np.nanmax(np.abs(values[training]))
    values = np.where(missing, np.nanmean(values[training], axis=0), values)
    changes = []
    while len(changes) < max_rounds and not (changes and changes[-1][0] < threshold):
        prev_values = values.copy()
        for column in np.argsort(missing[training].sum(axis=0), kind="stable"):
            features = np.delete(values, column, axis=1)
            observed = training & ~missing[:, column]
            estimates = fit_bayesian_ridge(
                features[observed], values[observed, column]
            )(features[missing[:, column]])
            values[missing[:, column], column] = estimates.clip(
                *list(bounds.values())[column]
            )
        row_changes = np.abs(values - prev_values).sum(axis=1)[training]
        changes.append((row_changes.max(), row_changes.sum()))
    return ChainedImputationResult(
        df.assign(**dict(zip(bounds, values.T, strict=True))), changes, threshold
    )


def build_imputed_panel(panel: pd.DataFrame, bounds: dict) -> pd.DataFrame:
    imputed = impute_chained(panel, bounds).completed.round(dict.fromkeys(bounds, 6))
    return imputed[imputed.ssr_all > 0]


def calibrate_staffing(
    imputed: pd.DataFrame, sessional_multiplier: float = 1, ssr_multiplier: float = 1
) -> pd.DataFrame:
    groups = imputed.groupby(["subsector", "ref_year"])
    result = imputed.copy()
    for measure, multiplier in (
        ("sessional_prop", sessional_multiplier),
        ("ssr_all", ssr_multiplier),
    ):
        offset = groups[f"{measure}_type_avg"].transform("mean") - groups[
            measure
        ].transform("mean")
        calibrated = multiplier * (imputed[measure] + offset)
        result[measure] = imputed[measure].where(
            imputed.subsector == "university", calibrated
        )
    return result.assign(
        ssr_salaried=result.ssr_all / (1 - result.sessional_prop).replace(0, np.nan)
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]
