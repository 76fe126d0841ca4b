"""Forecast upcoming chained imputation steps using only small moment matrices."""

from itertools import cycle

import numpy as np

from campanel.operators.imputation.model import ESTIMATED, OBSERVED, ChainedImputer
from campanel.operators.imputation.ridge import fit_ridge

# Both thresholds are relative to the scale of the moments.
_NEAR_MISS_THRESHOLD = 0.1
_MAX_SHIFT = 100.0

# Recompute pattern moments once they have been used for this many passes and a pass cuts the error by less than
# this factor.
_MIN_PASSES_PER_START = 4
_MIN_GAIN = 10.0


class MomentForecaster:
    """Forecasts per-pattern moments assuming no cell reaches or leaves a bound, corrected by measured moments.

    Call `start_from` whenever `is_stale` is true, alternate `models` and `confirm`, and call `advance` once rounds
    are final.
    """

    def __init__(self, imputer: ChainedImputer, tolerance: float):
        self._order = imputer.order
        self._seed = imputer.seed
        self._precision = tolerance
        self._visits_done = len(imputer.models)
        # Per-column scale for normalising errors. Initialised from the mean so it stays positive for constant columns.
        self._squares = (
            imputer.n_observed.max() * np.append(imputer.means / 1000, 1.0) ** 2
        )

        # Per pattern: the cell states, and the moments after the completed rounds.
        self._cells = self._start = np.empty(0)
        # Per column: the moments of its observed rows at the time the patterns were measured.
        self._fallback = []
        # Per upcoming step: the last pattern-based forecast, the moments used for fitting, and the best known moments.
        self._linear = []
        self._assumed = []
        self._known = []
        self._n_exact = 0
        self._worst_errors = []

    def is_stale(self) -> bool:
        errors = self._worst_errors
        stalled = (
            len(errors) >= _MIN_PASSES_PER_START and errors[-1] * _MIN_GAIN > errors[-2]
        )
        return stalled or not self._start.size

    def start_from(
        self, moments_by_pattern: dict[bytes, np.ndarray], pending_models: np.ndarray
    ) -> None:
        """Restart from newly measured pattern moments. `pending_models` are the last forecast's unfinished steps."""
        self._cells = np.array([list(pattern) for pattern in moments_by_pattern])
        self._start = np.array(list(moments_by_pattern.values()))
        self._squares = np.maximum(self._squares, self._start.sum(axis=0).diagonal())
        self._fallback = [
            self._observed(self._start, column) for column in range(len(self._order))
        ]
        self._linear = self._follow(self._start.copy(), pending_models)
        self._worst_errors = []

    @np.errstate(over="ignore", invalid="ignore")
    def models(self, n_steps: int) -> np.ndarray:
        """Fit the next steps, each on its best known moments adjusted for the preceding refitted models."""
        pattern_moments = self._start.copy()
        previous_forecasts, self._linear, self._assumed, models = (
            self._linear,
            [],
            [],
            [],
        )
        for step in range(n_steps):
            column = self._order[step % len(self._order)]
            forecast = self._observed(pattern_moments, column)
            if step < self._n_exact:
                train_moments = self._known[step]
            elif step < len(self._known):
                train_moments = self._shifted(
                    self._known[step], forecast - previous_forecasts[step]
                )
            else:
                train_moments = self._shifted(
                    self._fallback[column], forecast - self._fallback[column]
                )

            rng = (
                None
                if self._seed is None
                else np.random.default_rng([self._seed, self._visits_done + step])
            )
            models.append(np.append(*fit_ridge(train_moments, column, rng)))
            self._linear.append(forecast)
            self._assumed.append(train_moments)
            self._apply(pattern_moments, column, models[-1])
        return np.array(models)

    def confirm(self, measured: np.ndarray) -> tuple[int, int]:
        """Record the measured moments for the last forecast.

        Returns the number of leading rounds within tolerance and the number within the near-miss threshold.
        """
        n_columns = len(self._order)
        self._squares = np.maximum(
            self._squares, measured[:n_columns].diagonal(axis1=1, axis2=2).max(axis=0)
        )
        errors = (np.abs(measured - self._assumed) / self._scale()).max(axis=(1, 2))
        errors[: self._n_exact] = 0.0
        self._worst_errors.append(errors.max())
        n_valid, n_near = (
            int((errors <= limit).cumprod().sum())
            for limit in (self._precision, _NEAR_MISS_THRESHOLD)
        )

        self._known = [*self._assumed[:n_valid], *measured[n_valid:]]
        # The first mispredicted step depends only on valid steps, so its measured moments are also final.
        self._n_exact = min(n_valid + 1, len(measured))
        return n_valid // n_columns, n_near // n_columns

    def advance(self, models: np.ndarray) -> None:
        """Advance the start of the forecast past the given completed rounds."""
        self._follow(self._start, models)
        self._linear, self._known = (
            self._linear[len(models) :],
            self._known[len(models) :],
        )
        self._n_exact = max(self._n_exact - len(models), 0)
        self._visits_done += len(models)

    @np.errstate(over="ignore", invalid="ignore")
    def _follow(
        self, pattern_moments: np.ndarray, models: np.ndarray
    ) -> list[np.ndarray]:
        """Apply `models` to the pattern moments in place and return the forecast training moments for each step."""
        forecasts = []
        for column, model in zip(cycle(self._order), models):
            forecasts.append(self._observed(pattern_moments, column))
            self._apply(pattern_moments, column, model)
        return forecasts

    def _observed(self, pattern_moments: np.ndarray, column: int) -> np.ndarray:
        """Sum the moments of patterns where `column` is observed, or of all patterns if only rare ones observe it."""
        is_observed = self._cells[:, column] == OBSERVED
        return (
            pattern_moments[is_observed] if is_observed.any() else pattern_moments
        ).sum(axis=0)

    def _apply(
        self, pattern_moments: np.ndarray, column: int, model: np.ndarray
    ) -> None:
        """Update, in place, the moments of the patterns where the model imputes `column`."""
        weights, noise_scale = model[:-1], model[-1]
        is_estimated = self._cells[:, column] == ESTIMATED
        cross_products = pattern_moments[is_estimated] @ weights
        cross_products[:, column] = cross_products @ weights
        if self._seed is not None:
            cross_products[:, column] += (
                pattern_moments[is_estimated, -1, -1] * noise_scale**2
            )
        pattern_moments[is_estimated, column, :] = pattern_moments[
            is_estimated, :, column
        ] = cross_products

    def _shifted(self, moments: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Add `shift` unless the forecast diverged: the shift is too large or the result not positive semidefinite."""
        scale = self._scale()
        if not (np.abs(shift) <= _MAX_SHIFT * scale).all():
            return moments
        try:
            np.linalg.cholesky(moments + shift + 1e-9 * np.diag(scale.diagonal()))
        except np.linalg.LinAlgError:
            return moments
        return moments + shift

    def _scale(self) -> np.ndarray:
        norms = np.sqrt(self._squares) + np.finfo(float).eps
        return np.outer(norms, norms)
