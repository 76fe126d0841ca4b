"""Fit a bounded chained-regression imputer in a few passes over the data.

Imputation by chained equations (van Buuren and Groothuis-Oudshoorn, 2011) is sequential. Each visit regresses one
column on the current values of the others and immediately re-imputes its missing values, which the next visit depends
on. A naive implementation runs one Spark job per column per round: hundreds of passes. This one fits speculatively.

1. Forecast. A visit applies the same linear map to all rows with the same pattern of missing and clamped values. One
   moment matrix per pattern therefore predicts the models for many rounds without scanning any rows.
2. Verify. One pass applies the forecast models to all rows, including clamping, and measures the moments on which
   each visit should have been fitted.
3. Accept the leading visits whose forecast was correct, update the rest from the measured moments, and repeat.

A model is only accepted once verified against the data, so the result matches the sequential method; a poor forecast
only costs extra passes. Each pass confirms at least one more visit, and about ten passes usually confirm all of them.
"""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import element_at

from campanel.operators.imputation.forecast import MomentForecaster
from campanel.operators.imputation.model import ChainedImputer, BatchReplay
from campanel.operators.imputation.simple import Bounds, profile_and_validate
from campanel.operators.moments import group_moments, aggregate_batches
from campanel.sources.scratch import materialize, rebalance_if_skewed

logger = logging.getLogger(__name__)

MAX_ROUNDS = 10_000
TOLERANCE = 0.001

_ROUNDING_TOLERANCE = 1e-11
_PATTERNS = 1000
_FIRST_HORIZON = 20
_LONGEST_HORIZON = 40
# Every pass replays the completed rounds, so long fits checkpoint the imputed values at this interval.
_ROUNDS_BETWEEN_SAVES = 100


def fit_chained(
    df: DataFrame,
    bounds: Bounds,
    max_rounds: int = MAX_ROUNDS,
    tolerance: float = TOLERANCE,
    resume: ChainedImputer | None = None,
    on_progress: Callable[[ChainedImputer], None] | None = None,
) -> ChainedImputer:
    """Fit an imputer for the columns named in `bounds`. `df` is read many times, so materialize it first.

    Missing values start at the column means. Fitting stops after the first round in which every row's total absolute
    change is below `tolerance` times the largest observed magnitude, or after `max_rounds`. `on_progress` is called
    with the imputer whenever more rounds complete; pass that imputer as `resume` to continue fitting from it.
    """
    imputer = init_imputer(df, bounds, tolerance)
    if resume is not None:
        _check_resume_compatible(imputer, resume)
        imputer = resume
    imputer = fit_remaining_rounds(df, imputer, max_rounds, on_progress)
    if imputer.converged:
        logger.info("imputation settled after %d rounds", imputer.n_rounds)
    else:
        logger.warning("imputation had not settled after %d rounds", imputer.n_rounds)
    return imputer


def init_imputer(df: DataFrame, bounds: Bounds, tolerance: float) -> ChainedImputer:
    """Create an imputer with no fitted rounds, which fills missing values with the column means of `df`."""
    columns = list(bounds)
    summary = profile_and_validate(df, columns)
    lower, upper = np.array(list(bounds.values()), dtype=float).T
    threshold = tolerance * float(summary.magnitudes.max())
    models = np.empty((0, len(columns) + 2))
    changes = np.empty((0, 2))
    return ChainedImputer(
        columns,
        summary.n_observed,
        summary.means,
        lower,
        upper,
        threshold,
        models,
        changes,
    )


def fit_remaining_rounds(
    df: DataFrame,
    imputer: ChainedImputer,
    max_rounds: int,
    on_progress: Callable[[ChainedImputer], None] | None = None,
) -> ChainedImputer:
    """Forecast and verify until the imputer converges or reaches `max_rounds` rounds.

    A visit is confirmed if the moments it was fitted on match the measured moments within rounding error.
    """
    n_rows = int(imputer.n_observed.max())
    rows = rebalance_if_skewed(df.select(*imputer.inputs), n_rows)
    n_columns = len(imputer.columns)
    forecaster = MomentForecaster(imputer, _ROUNDING_TOLERANCE)
    horizon = _FIRST_HORIZON
    unconfirmed = imputer.models[:0]
    n_saved = 0
    while not imputer.converged and imputer.n_rounds < max_rounds:
        if imputer.n_rounds - n_saved >= _ROUNDS_BETWEEN_SAVES:
            rows = rebalance_if_skewed(
                materialize(imputer.with_estimates(rows)), n_rows
            )
            n_saved = imputer.n_rounds
        if forecaster.is_stale():
            trial_models = unconfirmed[: (horizon + 1) // 2 * n_columns]
            forecaster.start_from(
                _pattern_moments(rows, imputer, trial_models), unconfirmed
            )
        models = forecaster.models(
            min(horizon, max_rounds - imputer.n_rounds) * n_columns
        )
        measured_moments, changes = _verify(rows, imputer, models)
        n_confirmed, n_nearly_confirmed = forecaster.confirm(measured_moments)

        # Extend the horizon while the forecast stays accurate, but not far past the expected convergence round.
        horizon = min(2 * (n_nearly_confirmed + 1) - n_confirmed, _LONGEST_HORIZON)
        if (converged_rounds := np.flatnonzero(changes[:, 0] < imputer.threshold)).size:
            n_confirmed = min(n_confirmed, converged_rounds[0] + 1)
            horizon = min(horizon, converged_rounds[0] + 2 - n_confirmed)
        logger.debug(
            "verified %d rounds and finished %d of them", len(changes), n_confirmed
        )

        confirmed, unconfirmed = np.split(models, [n_confirmed * n_columns])
        if n_confirmed:
            forecaster.advance(confirmed)
            imputer = imputer.extended(confirmed, changes[:n_confirmed])
            if on_progress:
                on_progress(imputer)
    return imputer


def _pattern_moments(
    rows: DataFrame, imputer: ChainedImputer, models: np.ndarray
) -> dict[bytes, np.ndarray]:
    """Compute the most common patterns' moments in one pass. Rarer patterns are not forecast but are still verified."""
    moments = group_moments(
        rows,
        "binary",
        lambda batch: BatchReplay(imputer, batch).common_patterns(models, _PATTERNS),
    )
    top_patterns = moments.orderBy(element_at("moments", -1).desc(), "group").take(
        _PATTERNS
    )
    return {
        bytes(row.group): np.reshape(row.moments, (len(imputer.columns) + 1, -1))
        for row in top_patterns
    }


def _verify(
    rows: DataFrame, imputer: ChainedImputer, models: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the actual moments for each model and the maximum and total change per round, in one pass."""
    moments, max_change, total_change = aggregate_batches(
        rows,
        lambda batch: BatchReplay(imputer, batch).trace(models),
        ["sum", "max", "sum"],
    )
    dim = len(imputer.columns) + 1
    return moments.reshape(-1, dim, dim), np.column_stack([max_change, total_change])


def _check_resume_compatible(current: ChainedImputer, stored: ChainedImputer) -> None:
    fields = ("n_observed", "means", "lower", "upper", "threshold")
    if current.columns != stored.columns or not all(
        np.allclose(
            getattr(current, field), getattr(stored, field), rtol=1e-11, atol=1e-12
        )
        for field in fields
    ):
        raise ValueError(
            "cannot resume: the stored rounds were fitted on other data or with other settings"
        )
