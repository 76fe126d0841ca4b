"""Record linkage queries that match provider identifiers by name."""

from pyspark.sql import DataFrame, SparkSession

from campanel.plans.linkage import (
    build_identity_groups,
    match_register_names,
    propose_provider_codes,
)
from campanel.sources.extracts import Data, Extracts


def provider_code_repair(spark: SparkSession, data: Data) -> DataFrame:
    """Suggest a provider for each code in the staff returns that is missing from the provider list."""
    return propose_provider_codes(
        *Extracts(spark, data).require("academic_staff", "providers")
    )


def register_name_match(spark: SparkSession, data: Data) -> DataFrame:
    """Find candidate register entries by fuzzy name matching for providers whose ID is not in the register."""
    return match_register_names(
        *Extracts(spark, data).require("providers", "provider_register")
    )


def provider_identity_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group provider codes and regulator IDs that refer to the same entity across renumberings and takeovers."""
    return build_identity_groups(
        *Extracts(spark, data).require(
            "providers", "academic_staff", "provider_register"
        )
    )
