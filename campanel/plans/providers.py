"""The provider dimension and the sub-sector benchmark averages published by the regulator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide

# Defaults for null values in the provider list; NUHEP is a non-university higher-education provider.
PROVIDER_DEFAULTS = {"affiliation": "NUHEP", "affil_status": "current"}
BENCHMARK_KEYS = ["subsector", "ref_year"]

_BENCHMARK_TOLERANCE = 0.000001


def is_university() -> Column:
    """Check whether the sub-sector is exactly 'university'. A null sub-sector evaluates to false."""
    return col("subsector").eqNullSafe("university")


def salaried_ratio(ssr_all: Column, sessional_prop: Column) -> Column:
    """Derive students per salaried staff member from the overall student-to-staff ratio and the sessional share."""
    return try_divide(ssr_all, 1 - sessional_prop)


def build_provider_dimension(providers: DataFrame) -> DataFrame:
    """Fill null affiliation and status values with their defaults. No other cleaning is applied."""
    return providers.fillna(PROVIDER_DEFAULTS)


def get_named_providers(providers: DataFrame) -> DataFrame:
    """Return the providers eligible for the panel: those with a non-null name."""
    return build_provider_dimension(providers).filter(col("provider_name").isNotNull())


def deduplicate_by_regulator_id(providers: DataFrame, columns: list[str]) -> DataFrame:
    """Deduplicate providers by `prv`, keeping the lowest `provider_code` and that row's `columns`."""
    min_provider = F.min(struct("provider_code", *columns)).alias("provider")
    return providers.groupBy("prv").agg(min_provider).select("prv", "provider.*")


def flag_benchmark_consistency(averages: DataFrame) -> DataFrame:
    """Flag whether each published salaried ratio matches the value implied by the other two published averages."""
    implied = salaried_ratio(col("ssr_all_type_avg"), col("sessional_prop_type_avg"))
    is_consistent = (
        F.abs(implied - col("ssr_salaried_type_avg")) <= _BENCHMARK_TOLERANCE
    )
    return averages.withColumns(
        {"implied_ssr_salaried": implied, "is_consistent": is_consistent}
    )
