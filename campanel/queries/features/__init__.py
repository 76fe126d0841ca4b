"""Queries for the dimensions, facts and features used to build the panel."""

from pyspark.sql import DataFrame, SparkSession

from campanel.operators.joins import overwrite_columns
from campanel.plans import load, providers, rates, staffing
from campanel.sources.extracts import Data, Extracts


def provider_dimension(spark: SparkSession, data: Data) -> DataFrame:
    """Build the provider dimension, filling in the default affiliation and status for unaffiliated providers."""
    return providers.build_provider_dimension(Extracts(spark, data)["providers"])


def sector_benchmarks(spark: SparkSession, data: Data) -> DataFrame:
    """Return the published sub-sector averages, flagging whether their three values are consistent."""
    return providers.flag_benchmark_consistency(
        Extracts(spark, data)["sector_averages"]
    )


def load_facts(spark: SparkSession, data: Data) -> DataFrame:
    """Return the student load records used by all jobs: cast by column name, NaN as null, otherwise unchanged."""
    return Extracts(spark, data)["student_load"]


def performance_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Return the six success and attrition rates for each provider-year from 2013 onward."""
    return rates.performance_rates(Extracts(spark, data))


def rates_outer_alignment(spark: SparkSession, data: Data) -> DataFrame:
    """Full outer join the six rate series, keeping the years and keys that the panel excludes."""
    return rates.outer_join_rates(Extracts(spark, data))


def staffing_features(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the sessional and senior staff shares and the student-to-staff ratio per provider-year."""
    return staffing.staffing_features(
        *Extracts(spark, data).require("academic_staff", "student_load")
    )


def staff_names_overwrite(spark: SparkSession, data: Data) -> DataFrame:
    """Replace the submitted provider name in each staff return with the official name."""
    staff_df, providers_df = Extracts(spark, data).require(
        "academic_staff", "providers"
    )
    return overwrite_columns(
        staff_df, providers_df, ["provider_code"], ["provider_name"]
    )


def postgrad_share(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the postgraduate share of coursework load per provider-year."""
    return load.compute_student_share(
        Extracts(spark, data)["student_load"], "postgrad_prop"
    )


def international_share(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the international share of student load per provider-year."""
    return load.compute_student_share(Extracts(spark, data)["student_load"], "int_prop")


def field_mix_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each provider-year's dominant field of education and the entropy and Gini impurity of its field mix."""
    return load.compute_field_mix(Extracts(spark, data)["student_load"])


def load_by_field_wide(spark: SparkSession, data: Data) -> DataFrame:
    """Pivot each provider-year's student load into one column per field of education."""
    return load.pivot_load_by_field(Extracts(spark, data)["student_load"])


def field_share_grid(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the load and share of all 13 fields for each provider-year, including fields with no load."""
    return load.field_share_grid(Extracts(spark, data)["student_load"])
