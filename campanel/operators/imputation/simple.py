"""Single-step mean and regression imputation, with holdout evaluation."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from campanel.functions.numeric import clamp
from campanel.operators.imputation.ridge import fit_ridge
from campanel.operators.joins import broadcast_if_small, lookup_join
from campanel.operators.moments import (
    Profile,
    as_matrix,
    centred_design,
    group_moments,
    profile_columns,
    table_moments,
)

Range = tuple[float, float]
Bounds = Mapping[str, Range]


class UnusableColumnError(ValueError):
    """Raised when a column cannot be used to fit a model."""


def profile_and_validate(df: DataFrame, columns: Sequence[str]) -> Profile:
    """Profile the columns, raising `UnusableColumnError` if any is all null or contains infinity or NaN."""
    profile = profile_columns(df, columns)
    if all_null := [
        column
        for column, count in zip(columns, profile.n_observed, strict=True)
        if count == 0
    ]:
        raise UnusableColumnError(
            f"cannot impute without any observed value of: {', '.join(all_null)}"
        )
    if non_finite := [
        column
        for column, x in zip(columns, profile.magnitudes, strict=True)
        if not np.isfinite(x)
    ]:
        raise UnusableColumnError(
            f"cannot impute with values that are not finite in: {', '.join(non_finite)}"
        )
    return profile


def missingness_pattern(columns: Sequence[str]) -> Column:
    """Build a string with one character per column: '1' if the value is null and '0' otherwise."""
    null_flags = ", ".join(f"if(`{column}` IS NULL, '1', '0')" for column in columns)
    return expr(f"concat({null_flags})")


def missing_count(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across `columns`."""
    return expr(" + ".join(f"int(`{column}` IS NULL)" for column in columns))


def fill_with_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values with the column mean. All-null columns stay null. `df` is read twice."""
    means = profile_columns(df, columns).means.tolist()
    fill_values = {
        column: mean
        for column, mean in zip(columns, means, strict=True)
        if not np.isnan(mean)
    }
    return df.fillna(fill_values) if fill_values else df


def fill_by_regression(
    df: DataFrame, target: str, features: Sequence[str], bounds: Range
) -> DataFrame:
    """Fill nulls in `target` with clamped predictions from the mean-imputed features. `df` is read three times."""
    columns = [*features, target]
    means = profile_and_validate(df, columns).means
    moments = table_moments(df.filter(col(target).isNotNull()), columns, means)
    weights = fit_ridge(moments, len(features)).weights
    prediction = clamp(_linear_prediction(features, means), *bounds)
    return (
        df.withColumn("_weights", lit(weights.tolist()))
        .withColumn(target, coalesce(target, prediction))
        .drop("_weights")
    )


def holdout_error(
    df: DataFrame, group_col: str, target: str, features: Sequence[str], bounds: Range
) -> DataFrame:
    """Evaluate the `fill_by_regression` model on observed targets using leave-one-group-out cross-validation.

    Returns one row per non-null group with at least two training rows. Training moments are the table's moments
    minus the held-out group's, so the number of passes over `df` does not depend on the number of groups.
    """
    columns = [*features, target]
    means = np.nan_to_num(profile_columns(df, columns).means)
    observed_df = df.filter(col(target).isNotNull())
    total_moments = table_moments(observed_df, columns, means)
    test_df = observed_df.filter(col(group_col).isNotNull()).select(group_col, *columns)

    def get_keys_and_design(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        return batch[group_col], centred_design(as_matrix(batch, columns), means)

    def fit_holdout_models(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train_moments = total_moments - batch[
                "moments"
            ].flatten().to_numpy().reshape(-1, *total_moments.shape)
            has_min_rows = train_moments[:, -1, -1] >= 2
            train_moments = train_moments[has_min_rows]
            weights = [
                fit_ridge(moments, len(features)).weights for moments in train_moments
            ]
            yield pa.record_batch(
                {
                    group_col: batch["group"].filter(has_min_rows),
                    "n_train": train_moments[:, -1, -1].astype(np.int64),
                    "_train_mean": means[-1]
                    + train_moments[:, -1, -2] / train_moments[:, -1, -1],
                    "_weights": pa.array(weights, pa.list_(pa.float64())),
                }
            )

    group_type = df.schema[group_col].dataType.simpleString()
    models_df = group_moments(test_df, group_type, get_keys_and_design).mapInArrow(
        fit_holdout_models,
        f"`{group_col}` {group_type}, n_train bigint, _train_mean double, _weights array<double>",
    )
    errors_df = lookup_join(
        test_df, broadcast_if_small(models_df), [group_col], "inner"
    ).select(
        group_col,
        "n_train",
        (clamp(_linear_prediction(features, means), *bounds) - col(target)).alias(
            "error"
        ),
        (col("_train_mean") - col(target)).alias("baseline_error"),
    )
    return errors_df.groupBy(group_col, "n_train").agg(
        F.count("*").alias("n_test"),
        expr("sqrt(avg(error * error))").alias("rmse"),
        avg("error").alias("bias"),
        expr("sqrt(avg(baseline_error * baseline_error))").alias("baseline_rmse"),
    )


def _linear_prediction(features: Sequence[str], means: np.ndarray) -> Column:
    """Apply the `_weights` array column to the features. The last element of `means` is the target mean."""
    *feature_means, target_mean = means.tolist()
    terms = [
        f"_weights[{i}] * coalesce(`{feature}` - double('{mean!r}'), 0)"
        for i, (feature, mean) in enumerate(zip(features, feature_means, strict=True))
    ]
    return expr(" + ".join([*terms, "element_at(_weights, -1)"])) + target_mean
