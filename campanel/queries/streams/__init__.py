"""Queries that run each streaming job by replaying a full extract in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from campanel.sources.extracts import Data, Extracts
from campanel.streaming.decisions import raise_adverse_alerts, track_decision_counts
from campanel.streaming.load import (
    store_lines_once,
    track_daily_submissions,
    track_field_mix,
    track_load_features,
)
from campanel.streaming.replay import replay


def stream_load_dedup(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate redelivered student load records so that each is stored exactly once."""
    return replay(spark, data, "student_load", store_lines_once)


def stream_load_features(spark: SparkSession, data: Data) -> DataFrame:
    """Update each provider-year's total load, shares and student-to-staff ratio as records arrive."""
    staff_df = Extracts(spark, data)["academic_staff"]
    return replay(
        spark, data, "student_load", lambda feed: track_load_features(feed, staff_df)
    )


def stream_field_mix(spark: SparkSession, data: Data) -> DataFrame:
    """Update each provider-year's dominant field and field diversity as records arrive."""
    return replay(spark, data, "student_load", track_field_mix)


def stream_daily_submissions(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate student load by submission date and reference year, updating the totals as late records arrive."""
    return replay(spark, data, "student_load", track_daily_submissions)


def stream_decision_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Update the decision counts as outcomes arrive."""
    register_df = Extracts(spark, data)["provider_register"]
    return replay(
        spark,
        data,
        "regulator_outcomes",
        lambda feed: track_decision_counts(feed, register_df),
    )


def stream_adverse_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """Emit one alert, enriched with provider details, for each incoming negative decision."""
    providers_df = Extracts(spark, data)["providers"]
    return replay(
        spark,
        data,
        "regulator_outcomes",
        lambda feed: raise_adverse_alerts(feed, providers_df),
    )
