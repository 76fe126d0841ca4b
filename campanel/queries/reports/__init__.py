"""Reports on the raw panel and on student load."""

from pyspark.sql import DataFrame, SparkSession

from campanel.plans import panel_reports
from campanel.plans.panel import build_raw_panel
from campanel.sources.extracts import Data, Extracts


def panel_measure_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Profile each measure's missing values, mean, spread and range by sub-sector and year."""
    return panel_reports.profile_measures(build_raw_panel(Extracts(spark, data)))


def approx_measure_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Compute approximate benchmark quantiles of each measure by sub-sector and year."""
    return panel_reports.compute_measure_quantiles(
        build_raw_panel(Extracts(spark, data))
    )


def missing_patterns(spark: SparkSession, data: Data) -> DataFrame:
    """Count how often each combination of missing measures occurs."""
    return panel_reports.count_missing_patterns(build_raw_panel(Extracts(spark, data)))


def measure_correlations(spark: SparkSession, data: Data) -> DataFrame:
    """Compute pairwise correlations between measures to identify the strongest predictors for imputation."""
    return panel_reports.measure_correlations(build_raw_panel(Extracts(spark, data)))


def benchmark_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """Compare mean reported staffing with the published averages by sub-sector and year."""
    extracts = Extracts(spark, data)
    return panel_reports.compare_to_benchmarks(
        build_raw_panel(extracts), extracts["sector_averages"]
    )


def peer_percentile_ranks(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each provider's exact percentile rank for success, attrition and size within its sub-sector and year."""
    return panel_reports.compute_peer_ranks(build_raw_panel(Extracts(spark, data)))


def affiliation_weighted_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Compute unweighted and load-weighted success and attrition rates by affiliation and year."""
    return panel_reports.compute_affiliation_rates(
        build_raw_panel(Extracts(spark, data))
    )


def provider_entry_exit(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize providers entering and leaving the panel, and the survivorship bias in attrition."""
    return panel_reports.summarize_entries_and_exits(
        build_raw_panel(Extracts(spark, data))
    )


def attrition_regression(spark: SparkSession, data: Data) -> DataFrame:
    """Fit a least squares regression of attrition on staffing and student mix, using observed values."""
    return panel_reports.fit_attrition_regression(
        build_raw_panel(Extracts(spark, data))
    )
