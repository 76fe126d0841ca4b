"""Multiple imputation: generate several randomly imputed datasets and pool them by Rubin's rules (Rubin, 1987)."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    var_samp,
    xxhash64,
)

from campanel.operators.imputation.chained import fit_remaining_rounds, init_imputer
from campanel.operators.imputation.model import ROW_ID
from campanel.operators.imputation.simple import Bounds, missingness_pattern
from campanel.operators.joins import repeat_rows, stack
from campanel.session import run_concurrently
from campanel.sources.scratch import materialize


def multiple_impute(
    df: DataFrame, bounds: Bounds, n_imputations: int, n_rounds: int, seed: int
) -> DataFrame:
    """Return the union of `n_imputations` imputed copies of `df`, indexed by the `imputation` column.

    Each imputation is an independent chain of `n_rounds` rounds. Every step samples its regression weights from
    their posterior and adds residual noise to each estimate before clamping it. The noise is derived from the
    seed and the row's content, so the result does not depend on row order or partitioning.
    """
    numbered_df = repeat_rows(
        df.groupBy(*df.columns).agg(count("*").alias("_copies")), col("_copies")
    )
    row_id = xxhash64(missingness_pattern(df.columns), *df.columns, "copy_no")
    keyed_df = materialize(numbered_df.select(*df.columns, row_id.alias(ROW_ID)))
    initial_imputer = init_imputer(keyed_df, bounds, tolerance=0.0)

    def run_imputation(imputation: int) -> DataFrame:
        seeded_imputer = replace(
            initial_imputer, seed=seed * n_imputations + imputation
        )
        imputer = fit_remaining_rounds(keyed_df, seeded_imputer, n_rounds)
        return imputer.transform(keyed_df).withColumn("imputation", lit(imputation))

    return stack(
        run_concurrently(df.sparkSession, run_imputation, range(n_imputations))
    ).drop(ROW_ID)


def pool_means(imputed_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Pool each group's mean of `value_col`, with a standard error that includes between-imputation variance.

    `within_variance` is the complete-data sampling variance of the mean, `between_variance` is its variance across
    imputations, and `missing_information` is the fraction of the total variance due to missing values.
    """
    estimates_df = imputed_df.groupBy(*keys, "imputation").agg(
        count(value_col).alias("n_rows"),
        avg(value_col).alias("mean"),
        try_divide(var_samp(value_col), count(value_col)).alias("variance"),
    )
    pooled_df = estimates_df.groupBy(*keys).agg(
        F.max("n_rows").alias("n_rows"),
        count("*").cast("int").alias("n_imputations"),
        avg("mean").alias("pooled_mean"),
        avg("variance").alias("within_variance"),
        var_samp("mean").alias("between_variance"),
    )
    added_variance = (1 + 1 / col("n_imputations")) * col("between_variance")
    total_variance = col("within_variance") + added_variance
    return pooled_df.withColumns(
        {
            "std_error": sqrt(total_variance),
            "missing_information": try_divide(added_variance, total_variance),
        }
    )
