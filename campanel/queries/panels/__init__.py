"""Queries for each stage of the panel, from raw to published."""

from pyspark.sql import DataFrame, SparkSession

from campanel.jobs import publish
from campanel.plans import calibrated
from campanel.plans.imputed import SURVIVOR_BOUNDS, fit_and_impute_panel
from campanel.plans.panel import (
    MEASURES,
    unpivot_measures,
    build_raw_panel,
    build_survivor_panel,
)
from campanel.plans.providers import BENCHMARK_KEYS
from campanel.sources.extracts import Data, Extracts
from campanel.sources.scratch import materialize, scratch_folder


def panel_raw(spark: SparkSession, data: Data) -> DataFrame:
    """Build the provider-year panel of rates, staffing, load features and sub-sector averages, without imputation."""
    return build_raw_panel(Extracts(spark, data))


def panel_long_form(spark: SparkSession, data: Data) -> DataFrame:
    """Unpivot the raw panel to one row per measure for reporting tools, keeping null values."""
    return unpivot_measures(
        panel_raw(spark, data), ["code_year", "prv", "subsector", "ref_year"]
    )


def panel_survivors(spark: SparkSession, data: Data) -> DataFrame:
    """Return the raw panel for providers still reporting in 2017, with each year's decision outcome."""
    return build_survivor_panel(Extracts(spark, data))


def panel_imputed(spark: SparkSession, data: Data) -> DataFrame:
    """Impute all missing measures in the raw panel with bounded chained regression."""
    imputed_df, _ = fit_and_impute_panel(materialize(panel_raw(spark, data)))
    return imputed_df


def panel_survivors_imputed(spark: SparkSession, data: Data) -> DataFrame:
    """Impute the survivor panel with its tighter bounds, dropping rows whose imputed student-to-staff ratio is 0."""
    imputed_df, _ = fit_and_impute_panel(
        materialize(panel_survivors(spark, data)), SURVIVOR_BOUNDS
    )
    return imputed_df


def staffing_adjusted(spark: SparkSession, data: Data) -> DataFrame:
    """Build the analysis table: the imputed panel with non-university staffing calibrated to published averages."""
    return calibrated.build_analysis_table(panel_imputed(spark, data))


def calibrate_observed_staffing(spark: SparkSession, data: Data) -> DataFrame:
    """Calibrate only observed staffing values to the published averages, for users who do not want imputed data."""
    return calibrated.build_observed_staffing_table(panel_raw(spark, data))


def multiplier_sensitivity(spark: SparkSession, data: Data) -> DataFrame:
    """Measure how halving and doubling the multiplier affects calibrated staffing, and count out-of-range values."""
    imputed_df, _ = fit_and_impute_panel(
        materialize(panel_raw(spark, data).select(*BENCHMARK_KEYS, *MEASURES))
    )
    return calibrated.compute_multiplier_sensitivity(imputed_df)


def publish_analysis_table(spark: SparkSession, data: Data) -> DataFrame:
    """Publish the survivor analysis table as CSV and return the rows read back from the output."""
    return publish.publish_analysis_table(Extracts(spark, data), scratch_folder(spark))


def publish_three_tables(spark: SparkSession, data: Data) -> DataFrame:
    """Publish the raw panel, analysis table and decision counts as CSV, and summarize the output files."""
    return publish.describe_outputs(
        publish.publish_three_tables(Extracts(spark, data), scratch_folder(spark))
    )
