"""Reports that join regulator decisions to sub-sectors, panel measures and student load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from campanel.functions.numeric import total
from campanel.operators.joins import broadcast_if_small, as_of_join, lookup_join
from campanel.operators.regression import fit_logistic
from campanel.plans.decisions import COUNT_KEYS, get_yearly_decision_outcomes
from campanel.plans.panel import FINAL_YEAR, unpivot_measures, get_survivor_ids
from campanel.plans.providers import deduplicate_by_regulator_id
from campanel.sources.extracts import Extracts
from campanel.sources.scratch import materialize

CONTEXT_MEASURES = ("success_all", "attrition_all", "sessional_prop", "ssr_all")
RISK_FEATURES = ("success_all", "attrition_all", "postgrad_prop", "int_prop")


def compute_adverse_rates(counts: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute the share of providers with a formal adverse decision per sub-sector, year and decision type.

    Only providers that received a decision are counted. Unmatched provider ids are grouped under a null sub-sector,
    so the counts reconcile with the published totals.
    """
    n_adverse = count_if(col("dec_formal_adverse") > 0)
    return (
        lookup_join(
            counts, deduplicate_by_regulator_id(providers, ["subsector"]), ["prv"]
        )
        .groupBy("subsector", "ref_year", "decision_type")
        .agg(
            count("*").alias("n_providers"),
            count_if(col("provider_code").isNull()).alias("n_unmatched"),
            n_adverse.alias("n_adverse"),
            (n_adverse / count("*")).alias("adverse_share"),
            F.sum("dec_formal_adverse").alias("dec_formal_adverse"),
            F.sum("dec_any_adverse").alias("dec_any_adverse"),
        )
    )


def average_measures_by_outcome(survivors: DataFrame) -> DataFrame:
    """Average each measure by sub-sector and yearly outcome: negative, non-negative or no decision (null)."""
    keys = ["subsector", "dec_negative"]
    groups = unpivot_measures(survivors, keys).groupBy(*keys, "measure")
    return groups.agg(
        count("*").alias("n_rows"),
        count("measure_value").alias("n_values"),
        avg("measure_value").alias("mean_value"),
    )


def with_decision_counts(panel: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each provider-year's decision counts, summed over decision types. Counts are null if it has no decisions."""
    totals = [
        F.sum(column).alias(column)
        for column in counts.columns
        if column not in COUNT_KEYS
    ]
    return lookup_join(
        panel, counts.groupBy("prv", "ref_year").agg(*totals), ["prv", "ref_year"]
    )


def with_latest_measures(counts: DataFrame, panel: DataFrame) -> DataFrame:
    """As-of join decision counts to the provider's latest panel measures in or before the decision year."""
    history = panel.groupBy("prv", "ref_year").agg(
        *(avg(measure).alias(measure) for measure in CONTEXT_MEASURES)
    )
    decisions = counts.select(*COUNT_KEYS, "dec_any_adverse", "dec_formal_adverse")
    return as_of_join(decisions, history, "prv", "ref_year", "measures_year")


def sum_load_under_adverse_decisions(
    load_lines: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Sum each provider-year's load in courses that received a negative decision in or before that year.

    `decisions` must already be flagged. Provider-years with no affected courses are excluded.
    """
    first_adverse = (
        decisions.filter("dec_negative")
        .groupBy("course_id")
        .agg(F.min("ref_year").alias("adverse_since"))
    )
    valid_lines = load_lines.filter(
        col("provider_code").isNotNull() & col("ref_year").isNotNull()
    )
    # Nearly all lines belong to unaffected courses. Null their course ids so they form one group per provider-year.
    affected_course = when(col("ref_year") >= col("adverse_since"), col("course_id"))
    return (
        lookup_join(valid_lines, broadcast_if_small(first_adverse), ["course_id"])
        .groupBy("provider_code", "ref_year", affected_course.alias("affected_course"))
        .agg(F.sum("eftsl").alias("eftsl"))
        .groupBy("provider_code", "ref_year")
        .agg(
            count("affected_course").alias("n_courses"),
            total("eftsl", where="affected_course IS NOT NULL").alias("affected_eftsl"),
            total("eftsl").alias("total_eftsl"),
        )
        .filter(col("n_courses") > 0)
        .withColumn("affected_share", try_divide("affected_eftsl", "total_eftsl"))
    )


def predict_adverse_risk(
    panel: DataFrame, extracts: Extracts, scored_year: int = FINAL_YEAR
) -> DataFrame:
    """Predict the probability of a negative decision, given that one is made, for each panel row in `scored_year`.

    The model is trained only on earlier years of the providers that still report in `scored_year`.
    """
    features = materialize(
        panel.select("code_year", "prv", "subsector", "ref_year", *RISK_FEATURES)
    )
    survivors = lookup_join(
        features, get_survivor_ids(extracts, scored_year), ["prv"], "semi"
    )
    yearly_outcomes = get_yearly_decision_outcomes(extracts["regulator_outcomes"])
    history = lookup_join(
        survivors.filter(col("ref_year") < scored_year),
        yearly_outcomes,
        ["prv", "ref_year"],
    )
    training_df = materialize(history.select("dec_negative", *RISK_FEATURES).dropna())
    risk = fit_logistic(training_df, "dec_negative", RISK_FEATURES)
    return features.filter(col("ref_year") == scored_year).select(
        "code_year", "prv", "subsector", risk.alias("risk")
    )
