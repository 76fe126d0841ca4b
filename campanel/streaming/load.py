"""Streaming jobs that process student-load lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from campanel.functions.numeric import total
from campanel.plans.load import (
    FIELD_MIX_NAMES,
    has_listed_field,
    pivot_load_by_field,
    aggregate_load_by_provider_year,
    with_field_mix,
    with_student_shares,
)
from campanel.plans.staffing import select_staff_figures, with_staffing_ratios
from campanel.streaming.feed import StreamConfig


def store_lines_once(feed: StreamConfig) -> StreamingQuery:
    """Store each line exactly once, deduplicating by `line_id`."""
    return feed.append_once(feed.read("student_load"), "line_id")


def track_load_features(feed: StreamConfig, staff_returns: DataFrame) -> StreamingQuery:
    """Maintain total load, postgraduate and international shares, and student-to-staff ratio per provider-year."""
    staff_df = select_staff_figures(staff_returns)

    def compute_features(totals_df: DataFrame) -> DataFrame:
        features_df = with_staffing_ratios(
            with_student_shares(totals_df).join(staff_df, "code_year", "left")
        )
        return features_df.select(
            "code_year",
            "n_lines",
            "total_eftsl",
            "postgrad_prop",
            "int_prop",
            "ssr_all",
        )

    return feed.keep_current(
        aggregate_load_by_provider_year(feed.read("student_load"), by_field=False),
        ["code_year"],
        compute_features,
    )


def track_field_mix(feed: StreamConfig) -> StreamingQuery:
    """Maintain dominant fields and field diversity per provider-year, retracting fields that no longer dominate."""

    def compute_field_mix(totals_df: DataFrame) -> DataFrame:
        return with_field_mix(totals_df).select("code_year", *FIELD_MIX_NAMES.values())

    totals_df = pivot_load_by_field(
        feed.read("student_load").filter(has_listed_field())
    )
    return feed.keep_current(
        totals_df,
        ["code_year"],
        compute_field_mix,
        removed=col("primary_bfoe").isNull(),
    )


def track_daily_submissions(feed: StreamConfig) -> StreamingQuery:
    """Maintain line counts and load by submission date and `ref_year`. Late lines update their submission date's row."""
    eftsl = col("eftsl")
    daily_groups = feed.read("student_load").groupBy(
        col("submitted_at").cast("date").alias("submitted_on"), "ref_year"
    )
    totals_df = daily_groups.agg(
        count("*").alias("n_lines"),
        count_if(eftsl < 0).alias("n_reversals"),
        count_if(eftsl.isNull()).alias("n_without_load"),
        total("eftsl").alias("total_eftsl"),
    )
    return feed.keep_current(totals_df, ["submitted_on", "ref_year"])
