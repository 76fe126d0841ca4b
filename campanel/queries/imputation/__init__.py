"""Alternative imputation methods for the panel, and imputation diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from campanel.jobs.impute import fit_and_save_imputer, impute_to_folder, load_imputer
from campanel.operators.imputation.chained import fit_chained
from campanel.plans import imputed
from campanel.plans.panel import FINAL_YEAR, MEASURE_BOUNDS, MEASURES, build_raw_panel
from campanel.sources.extracts import Data, Extracts
from campanel.sources.scratch import materialize, scratch_folder


def impute_mean(spark: SparkSession, data: Data) -> DataFrame:
    """Impute each measure with its overall mean: a cheap baseline and the initial state for chained imputation."""
    return imputed.impute_with_mean(
        _materialize_measures(spark, data, *imputed.ROW_ID_COLUMNS)
    )


def impute_regression(spark: SparkSession, data: Data) -> DataFrame:
    """Impute the student-to-staff ratio with a single Bayesian ridge regression on the other measures."""
    return imputed.impute_with_regression(
        _materialize_measures(spark, data, *imputed.ROW_ID_COLUMNS), "ssr_all"
    )


def imputation_convergence(spark: SparkSession, data: Data) -> DataFrame:
    """Run the resumable imputation job and report convergence across iterations."""
    panel_df = materialize(build_raw_panel(Extracts(spark, data)))
    return imputed.build_convergence_report(
        spark, impute_to_folder(panel_df, scratch_folder(spark))
    )


def imputed_value_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Compare imputed and observed values by sub-sector and measure, and report estimates clipped to a bound."""
    panel_df = _materialize_measures(spark, data, "subsector")
    return imputed.compare_imputed_to_observed(
        panel_df, fit_chained(panel_df, MEASURE_BOUNDS)
    )


def imputation_holdout_error(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the imputation error on held-out staffing values for each sub-sector."""
    return imputed.compute_staffing_holdout_error(
        _materialize_measures(spark, data, "subsector")
    )


def imputer_fit_and_apply(spark: SparkSession, data: Data) -> DataFrame:
    """Fit and save an imputer on the years before 2017, then load it and impute the rows from 2017 onward."""
    panel_df = _materialize_measures(spark, data, *imputed.ROW_ID_COLUMNS)
    model_dir = scratch_folder(spark)
    is_training_year = col("ref_year") < FINAL_YEAR
    fit_and_save_imputer(panel_df.filter(is_training_year), model_dir)
    return imputed.impute_new_rows(
        panel_df.filter(~is_training_year), load_imputer(spark, model_dir)
    )


def multiple_imputation_pooled(spark: SparkSession, data: Data) -> DataFrame:
    """Pool sub-sector means over five stochastic imputations, with standard errors that account for missing data."""
    return imputed.pool_subsector_means(build_raw_panel(Extracts(spark, data)))


def _materialize_measures(spark: SparkSession, data: Data, *labels: str) -> DataFrame:
    return materialize(
        build_raw_panel(Extracts(spark, data)).select(*labels, *MEASURES)
    )
