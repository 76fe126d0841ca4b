"""Streaming jobs that process regulator outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from campanel.operators.joins import lookup_join
from campanel.plans.decisions import (
    COUNT_KEYS,
    DEFAULT_RULES,
    KeywordRules,
    flag_decisions,
    find_duplicate_listings,
    aggregate_decision_flags,
    weight_by_listings,
)
from campanel.plans.providers import deduplicate_by_regulator_id
from campanel.sources.scratch import materialize
from campanel.streaming.feed import StreamConfig

_ALERT_COLUMNS = (
    "outcome_id",
    "prv",
    "ref_year",
    "decision_type",
    "dec_rejected",
    "dec_condition",
)


def track_decision_counts(
    feed: StreamConfig, register: DataFrame, rules: KeywordRules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain decision counts. Each outcome counts toward the year in its title, regardless of arrival time."""
    duplicate_listings = materialize(find_duplicate_listings(register))
    counts_df = aggregate_decision_flags(feed.read("regulator_outcomes"), rules)
    return feed.keep_current(
        counts_df,
        COUNT_KEYS,
        lambda batch_df: weight_by_listings(batch_df, duplicate_listings),
    )


def raise_adverse_alerts(
    feed: StreamConfig, providers: DataFrame, rules: KeywordRules = DEFAULT_RULES
) -> StreamingQuery:
    """Store one alert per negative decision, with the provider's code, name and sub-sector where its id is known."""
    provider_lookup = materialize(
        deduplicate_by_regulator_id(providers, ["provider_name", "subsector"])
    )
    negative_df = (
        flag_decisions(feed.read("regulator_outcomes"), rules)
        .filter("dec_negative")
        .select(*_ALERT_COLUMNS)
    )
    return feed.append_once(
        negative_df,
        "outcome_id",
        lambda batch_df: lookup_join(batch_df, provider_lookup, ["prv"]),
    )
