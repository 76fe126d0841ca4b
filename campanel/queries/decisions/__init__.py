"""Queries on regulator decisions, both standalone and joined to provider statistics."""

from pyspark.sql import DataFrame, SparkSession

from campanel.plans import decision_reports, decisions
from campanel.plans.panel import build_raw_panel, build_survivor_panel
from campanel.sources.extracts import Data, Extracts

_DECISION_SOURCES = ("regulator_outcomes", "provider_register")


def outcome_title_parse(spark: SparkSession, data: Data) -> DataFrame:
    """Clean each outcome's provider ID and parse its title into a description and year."""
    parsed_df = decisions.parse_outcomes(Extracts(spark, data)["regulator_outcomes"])
    return parsed_df.select("outcome_id", "prv", "description", "year_text", "ref_year")


def decision_flags(spark: SparkSession, data: Data) -> DataFrame:
    """Flag registration and accreditation decisions for rejection, conditions and four topics of concern."""
    return decisions.decision_flags(*Extracts(spark, data).require(*_DECISION_SOURCES))


def decision_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count adverse decisions and their topics by provider, year and decision type."""
    return _load_decision_counts(Extracts(spark, data))


def undated_decisions(spark: SparkSession, data: Data) -> DataFrame:
    """Return decisions excluded from the counts and the panel because their title does not end in a year."""
    return decisions.undated_decisions(Extracts(spark, data)["regulator_outcomes"])


def adverse_rate_by_subsector(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the rate of formally adverse decisions by sub-sector, year and decision type."""
    extracts = Extracts(spark, data)
    return decision_reports.compute_adverse_rates(
        _load_decision_counts(extracts), extracts["providers"]
    )


def measures_by_decision_outcome(spark: SparkSession, data: Data) -> DataFrame:
    """Compare average measures across provider-years with a negative decision, another decision or no decision."""
    return decision_reports.average_measures_by_outcome(
        build_survivor_panel(Extracts(spark, data))
    )


def panel_with_decision_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Join decision counts to the raw panel. Unlike the survivor panel, this neither drops nor duplicates rows."""
    extracts = Extracts(spark, data)
    return decision_reports.with_decision_counts(
        build_raw_panel(extracts), _load_decision_counts(extracts)
    )


def decisions_with_latest_measures(spark: SparkSession, data: Data) -> DataFrame:
    """Join each year's decisions to the provider's latest panel measures, including years after the panel ends."""
    extracts = Extracts(spark, data)
    return decision_reports.with_latest_measures(
        _load_decision_counts(extracts), build_raw_panel(extracts)
    )


def course_load_under_adverse_decisions(spark: SparkSession, data: Data) -> DataFrame:
    """Sum each provider's yearly student load in courses that have received a negative decision."""
    load_df, outcomes_df = Extracts(spark, data).require(
        "student_load", "regulator_outcomes"
    )
    return decision_reports.sum_load_under_adverse_decisions(
        load_df, decisions.flag_decisions(outcomes_df)
    )


def adverse_decision_model(spark: SparkSession, data: Data) -> DataFrame:
    """Predict each provider's risk of a negative decision in 2017 with a logistic regression fitted on prior years."""
    extracts = Extracts(spark, data)
    return decision_reports.predict_adverse_risk(build_raw_panel(extracts), extracts)


def _load_decision_counts(extracts: Extracts) -> DataFrame:
    return decisions.decision_counts(*extracts.require(*_DECISION_SOURCES))
