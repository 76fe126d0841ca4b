"""Fitted chained imputer: the initial means and the sequence of regression models, one per imputation step."""

import sys
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from campanel.operators.moments import as_matrix, centred_design

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_ID = "_row_id"
_ESTIMATES, _VISITS = "_estimates", "_visits"

# Cell states. A row's pattern holds one state byte per column.
OBSERVED, ESTIMATED, CLAMPED = range(3)


@dataclass(frozen=True, eq=False)
class ChainedImputer:
    """Imputes each row independently by replaying the fitted steps, so it can be saved and applied to new data.

    A step (or visit) imputes one column, and a round runs one step per column, in `order`. Row i of `models` holds
    the `fit_ridge` weights for step i, followed by the noise scale. Row r of `changes` holds the maximum and total
    change over the training rows in round r. If `seed` is set, estimates include random noise that is deterministic
    given the step and the `ROW_ID` column.
    """

    columns: list[str]
    n_observed: np.ndarray
    means: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    threshold: float
    models: np.ndarray
    changes: np.ndarray
    seed: int | None = None

    @property
    def order(self) -> np.ndarray:
        """Column indices sorted by ascending missing count, with ties broken by column order."""
        return np.argsort(-self.n_observed, kind="stable")

    @property
    def n_rounds(self) -> int:
        return len(self.changes)

    @property
    def converged(self) -> bool:
        return self.n_rounds > 0 and bool(self.changes[-1, 0] < self.threshold)

    @property
    def inputs(self) -> list[str]:
        return self.columns if self.seed is None else [*self.columns, ROW_ID]

    def extended(self, models: np.ndarray, changes: np.ndarray) -> "ChainedImputer":
        return replace(
            self,
            models=np.vstack([self.models, models]),
            changes=np.vstack([self.changes, changes]),
        )

    def from_round(self, start: int) -> "ChainedImputer":
        """Return a copy with only the rounds from `start` onward, to append to the earlier rounds via `extended`."""
        return replace(
            self,
            models=self.models[start * len(self.columns) :],
            changes=self.changes[start:],
        )

    def with_estimates(self, df: DataFrame) -> DataFrame:
        """Return the `inputs` columns plus their state after all fitted steps, so a later replay can resume from it."""

        def append_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {name: batch[name] for name in self.inputs}
                    | BatchReplay(self, batch).state()
                )

        input_ddl = df.select(*self.inputs).schema.toNullable().toDDL()
        return df.mapInArrow(
            append_state, f"{input_ddl}, {_ESTIMATES} array<double>, {_VISITS} bigint"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values in the imputer's columns, which must be doubles. Other columns are unchanged."""

        def impute_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                imputed = dict(
                    zip(
                        self.columns,
                        BatchReplay(self, batch).completed().T,
                        strict=True,
                    )
                )
                yield pa.record_batch(
                    {
                        name: imputed.get(name, batch[name])
                        for name in batch.schema.names
                    }
                )

        return df.mapInArrow(impute_batches, df.schema)

    def to_document(self) -> dict:
        return {
            name: np.asarray(value).tolist() for name, value in asdict(self).items()
        }

    @classmethod
    def from_document(cls, document: dict) -> "ChainedImputer":
        array_fields = ("n_observed", "means", "lower", "upper", "models", "changes")
        return cls(
            **{**document, **{name: np.array(document[name]) for name in array_fields}}
        )


class BatchReplay:
    """Replays the imputer's fitted steps on one Arrow batch within a task, and applies further steps on request."""

    def __init__(self, imputer: ChainedImputer, batch: pa.RecordBatch):
        self._imputer = imputer
        self._order = imputer.order
        self._observed = as_matrix(batch, imputer.columns)
        self._gap_rows = [
            np.flatnonzero(np.isnan(column)) for column in self._observed.T
        ]
        self._row_ids = (
            None if imputer.seed is None else batch[ROW_ID].to_numpy().astype(np.uint64)
        )
        self._design = centred_design(self._observed, imputer.means)
        self._lower = imputer.lower - imputer.means
        self._upper = imputer.upper - imputer.means
        self._visits = 0
        if _ESTIMATES in batch.schema.names and len(batch):
            self._design = np.array(batch[_ESTIMATES].flatten()).reshape(
                self._design.shape
            )
            self._visits = batch[_VISITS][0].as_py()
        for model in imputer.models[self._visits :]:
            self._visit(model)

    def state(self) -> dict:
        n_rows, width = self._design.shape
        estimates = pa.ListArray.from_arrays(
            np.arange(n_rows + 1) * width, self._design.ravel()
        )
        return {_ESTIMATES: estimates, _VISITS: np.full(n_rows, self._visits)}

    def completed(self) -> np.ndarray:
        """Return the matrix with missing values set to the current estimates and observed values preserved exactly."""
        estimates = np.clip(
            self._design[:, :-1] + self._imputer.means,
            self._imputer.lower,
            self._imputer.upper,
        )
        return np.where(np.isnan(self._observed), estimates, self._observed)

    def trace(self, models: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run further rounds and return each step's training moments and each round's maximum and total change."""
        train_moments, changes = [], []
        for round_models in models.reshape(-1, len(self._order), models.shape[1]):
            initial_design = self._design.copy()
            moments = initial_design.T @ initial_design
            for model in round_models:
                column, missing_rows, estimates = self._visit(model)
                train_moments.append(moments - missing_rows.T @ missing_rows)
                missing_rows[:, column] = estimates
                moments[column, :] = moments[:, column] = (
                    train_moments[-1][column] + estimates @ missing_rows
                )
            changes.append(np.abs(self._design - initial_design).sum(axis=1))
        return np.array(train_moments), np.max(changes, axis=1), np.sum(changes, axis=1)

    def common_patterns(
        self, models: np.ndarray, limit: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the pattern and current design row of each row in the batch's `limit` most frequent patterns.

        A cell is marked as clamped, and set to its bound, if it ends at that bound after applying `models`.
        """
        design = self._design.copy()
        for model in models:
            self._visit(model)
        is_missing = np.isnan(self._observed)
        final_values = self._design[:, :-1]
        is_clamped = is_missing & (
            (final_values == self._lower) | (final_values == self._upper)
        )
        design[:, :-1][is_clamped] = final_values[is_clamped]

        states = np.select(
            [is_clamped, is_missing], [CLAMPED, ESTIMATED], OBSERVED
        ).astype(np.uint8, order="C")
        patterns, _, pattern_indices, counts = np.unique_all(
            states.view(f"V{is_missing.shape[1]}").ravel()
        )
        is_common = np.isin(pattern_indices, np.argsort(-counts)[:limit])
        return (
            pa.array(patterns.tolist(), pa.binary()).take(pattern_indices[is_common]),
            design[is_common],
        )

    def _visit(self, model: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        """Impute the next column. Return its index, a pre-update copy of the affected rows, and the estimates."""
        column = self._order[self._visits % len(self._order)]
        missing_indices = self._gap_rows[column]
        missing_rows = self._design.take(missing_indices, axis=0)
        # Unlike a BLAS product, einsum gives identical rows identical results regardless of position in the batch.
        estimates = np.einsum("ij,j->i", missing_rows, model[:-1])
        if self._imputer.seed is not None:
            estimates += model[-1] * _standard_normal(
                self._row_ids[missing_indices], self._imputer.seed, self._visits
            )
        estimates = estimates.clip(self._lower[column], self._upper[column])
        self._design[missing_indices, column] = estimates
        self._visits += 1
        return column, missing_rows, estimates


def _standard_normal(row_ids: np.ndarray, seed: int, step: int) -> np.ndarray:
    """Generate noise that is reproducible across task retries and repartitioning, using SplitMix64 and Box-Muller."""
    bits = row_ids * np.uint64(0x9E3779B97F4A7C15) + np.random.SeedSequence(
        [seed, step]
    ).generate_state(1, np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    radius = ((bits >> 32) + 0.5) / 2**32
    angle = (bits & 0xFFFFFFFF) / 2**32
    return np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle)
