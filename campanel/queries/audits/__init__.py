"""Data-quality audits of the extracts."""

from pyspark.sql import DataFrame, SparkSession

from campanel.jobs.ingest import validate_load
from campanel.plans import audits
from campanel.plans.rates import performance_rates
from campanel.sources.extracts import Data, Extracts
from campanel.sources.scratch import scratch_folder


def load_validation(spark: SparkSession, data: Data) -> DataFrame:
    """Split load lines into valid and quarantine tables, and return the quarantined keys and rejection reasons."""
    result = validate_load(
        *Extracts(spark, data).require("student_load", "providers"),
        scratch_folder(spark)
    )
    return result.quarantine.select(
        "line_id", "code_year", "provider_code", "ref_year", "reasons"
    )


def load_reconciliation(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile each provider-year's total load with the subtotals used for its field mix and two student shares."""
    return audits.reconcile_load(Extracts(spark, data)["student_load"])


def staff_return_checks(spark: SparkSession, data: Data) -> DataFrame:
    """Find staff returns that are incomplete, inconsistent or suppressed, or that the panel would nullify or drop."""
    return audits.check_staff_returns(
        *Extracts(spark, data).require("academic_staff", "student_load")
    )


def rate_checks(spark: SparkSession, data: Data) -> DataFrame:
    """Find published rates that are invalid or inconsistent with their domestic and international rates."""
    return audits.check_rates(performance_rates(Extracts(spark, data)))


def orphan_key_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Report each extract's IDs that match no provider, and whether cleaning the provider list would resolve them."""
    return audits.find_orphan_keys(Extracts(spark, data))


def repeated_key_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Find duplicate keys in the extracts that fan out panel rows or inflate decision counts."""
    return audits.find_duplicate_keys(Extracts(spark, data))


def register_outcome_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Report which IDs appear only in the provider register, only in the regulator outcomes, or in both."""
    return audits.register_coverage(
        *Extracts(spark, data).require("regulator_outcomes", "provider_register")
    )


def decision_keyword_hits(spark: SparkSession, data: Data) -> DataFrame:
    """List the whole words that trigger each keyword rule, to help find false positives such as 'Professional'."""
    return audits.keyword_hits(Extracts(spark, data)["regulator_outcomes"])


def keyword_false_matches(spark: SparkSession, data: Data) -> DataFrame:
    """Measure how much false-positive keyword matches inflate each decision flag."""
    return audits.keyword_false_positives(Extracts(spark, data)["regulator_outcomes"])


def panel_row_funnel(spark: SparkSession, data: Data) -> DataFrame:
    """Count the rows and provider-years dropped or added at each stage of the panel build."""
    return audits.row_funnel(Extracts(spark, data))
