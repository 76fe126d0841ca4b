"""Pairwise correlation, ordinary least squares (OLS) with standard errors, and logistic regression."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    least,
    lit,
    stddev_pop,
    when,
)

from campanel.operators.moments import pair_extents, pair_scatter, aggregate_batches
from campanel.sources.scratch import materialize, create_small_df

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_MIN_EIGENVALUE = 1e-12
_MAX_ITERATIONS = 1000


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    Returns `column_a`, `column_b`, `n_pairs` and `correlation` for every pair, including those with no complete
    rows. Undefined correlations are null.
    """
    values_df = materialize(df.select(*columns))
    n_columns = len(columns)
    pairs = list(combinations(range(n_columns), 2))
    schema = "column_a string, column_b string, n_pairs bigint, correlation double"
    if not (
        extents := aggregate_batches(
            values_df, pair_extents, ["sum", "sum", "max", "max"]
        )
    )[0].size:
        return create_small_df(
            df.sparkSession,
            [(columns[a], columns[b], 0, None) for a, b in pairs],
            schema,
        )

    n, sums, maxima, negated_minima = (
        array.reshape(n_columns, n_columns) for array in extents
    )
    scatter = aggregate_batches(
        values_df, partial(pair_scatter, means=sums / np.maximum(n, 1)), ["sum", "sum"]
    )
    sum_squares, cross_products = (
        array.reshape(n_columns, n_columns) for array in scatter
    )
    with np.errstate(all="ignore"):
        norms = np.where(maxima > -negated_minima, np.sqrt(sum_squares), np.nan)
        correlations = (
            np.ma.masked_invalid(cross_products / norms / norms.T).clip(-1, 1).tolist()
        )
    result_rows = [
        (columns[a], columns[b], int(n[a, b]), correlations[a][b]) for a, b in pairs
    ]
    return create_small_df(df.sparkSession, result_rows, schema)


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Regress `target` on `features` and an intercept in one pass over the complete rows. Returns one row per term.

    Estimates are null if there are too few rows, the target is constant or the terms are collinear.
    """
    columns = [*features, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    n, all_nonconstant, means, covariances = (
        df.dropna(subset=columns)
        .agg(
            count("*"),
            least(*(F.min(column) < F.max(column) for column in columns)),
            F.array(*(avg(column) for column in columns)),
            F.array(*(covar_pop(columns[a], columns[b]) for a, b in pairs)),
        )
        .first()
    )
    estimates = None
    if n > len(columns) and all_nonconstant:
        covariance = np.empty((len(columns), len(columns)))
        for (a, b), value in zip(pairs, covariances, strict=True):
            covariance[a, b] = covariance[b, a] = value
        estimates = _solve_ols(n, np.array(means), covariance)

    terms = ["intercept", *features]
    coefficients, std_errors, r_squared = estimates or (
        [None] * len(terms),
        [None] * len(terms),
        None,
    )
    return create_small_df(
        df.sparkSession,
        [
            (*row, n, r_squared)
            for row in zip(terms, coefficients, std_errors, strict=True)
        ],
        "term string, coefficient double, std_error double, n_rows bigint, r_squared double",
    )


def _solve_ols(
    n: int, means: np.ndarray, covariance: np.ndarray
) -> tuple[list[float], list[float], float] | None:
    """Return the coefficients, standard errors and R-squared, or None if the features are collinear.

    The target must be last in `means` and `covariance`.
    """
    stddevs = np.sqrt(covariance.diagonal()[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _MIN_EIGENVALUE:
        return None
    inv_covariance = np.linalg.inv(correlation) / np.outer(stddevs, stddevs)
    slopes = inv_covariance @ covariance[:-1, -1]
    residual_variance = max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0.0)
    variance_factors = np.append(
        1 + means[:-1] @ inv_covariance @ means[:-1], inv_covariance.diagonal()
    )
    std_errors = np.sqrt(variance_factors * residual_variance / (n - len(means)))
    return (
        [means[-1] - slopes @ means[:-1], *slopes],
        list(std_errors),
        1 - residual_variance / covariance[-1, -1],
    )


def fit_logistic(df: DataFrame, label: str, features: Sequence[str]) -> Column:
    """Fit a logistic regression for a boolean `label` on complete rows and return the predicted probability column.

    Features are standardised, and an L2 penalty of half the sum of squared weights is added to the summed log loss.
    The result is null if any feature is null, and for all rows if either class is absent. `df` is read twice.
    """
    training_df = df.dropna(subset=[label, *features])
    n, n_positive, means, scales = training_df.agg(
        count("*"),
        count_if(label),
        F.array(*(avg(name) for name in features)),
        F.array(
            *(
                when(F.min(name) < F.max(name), 1 / stddev_pop(name)).otherwise(0.0)
                for name in features
            )
        ),
    ).first()
    if n_positive in (0, n):
        return lit(None).cast("double")

    standardised = [
        (col(name) - mean) * scale
        for name, mean, scale in zip(features, means, scales, strict=True)
    ]
    examples = training_df.select(
        col(label).cast("double").alias("label"),
        array_to_vector(F.array(*standardised)).alias("features"),
    )
    model = LogisticRegression(
        regParam=1 / n, standardization=False, tol=1e-12, maxIter=_MAX_ITERATIONS
    ).fit(examples)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the model of {label} had not converged after {_MAX_ITERATIONS} iterations"
        )
    terms = (
        weight * value
        for weight, value in zip(
            model.coefficients.toArray().tolist(), standardised, strict=True
        )
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))
