"""Build the provider-year panel from all extracts.

The panel has no unique key. Tied top fields and duplicate keys in a rate series yield multiple rows per provider-year,
which downstream steps do not deduplicate. Join keys must match exactly; the audits report what is lost as a result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from campanel.operators.alignment import multiway_join
from campanel.operators.joins import broadcast_if_small, lookup_join
from campanel.plans.decisions import (
    DEFAULT_RULES,
    KeywordRules,
    get_yearly_decision_outcomes,
)
from campanel.plans.load import (
    aggregate_load_by_provider_year,
    with_field_mix,
    with_student_shares,
)
from campanel.plans.providers import BENCHMARK_KEYS, get_named_providers
from campanel.plans.rates import FIRST_YEAR, RATE_SOURCES, get_rate_series
from campanel.plans.staffing import (
    FIGURES,
    nullify_implausible_values,
    select_staff_figures,
    with_staffing_ratios,
)
from campanel.sources.extracts import Extracts

PANEL_SOURCES = (
    "providers",
    "student_load",
    *RATE_SOURCES,
    "academic_staff",
    "sector_averages",
)
FINAL_YEAR = 2017

# Columns that identify and describe a provider-year, including its size.
DESCRIPTORS = [
    "code_year",
    "prv",
    "provider_name",
    "ref_year",
    "provider_type",
    "subsector",
    "ownership",
    "profit",
    "affiliation",
    "affil_status",
    "eftsl_sum",
    "primary_bfoe",
]

# The 17 measures in column order, with the lower and upper bounds for imputed values.
MEASURE_BOUNDS = {
    "primary_bfoe_prop": (0.01, 1.0),
    "bfoe_entropy": (0.0, 3.05),
    "bfoe_gini_impurity": (0.0, 1.0),
    "postgrad_prop": (0.0, 1.0),
    "int_prop": (0.0, 1.0),
    "sessional_prop_type_avg": (0.01, 1.0),
    "sessional_prop": (0.01, 1.0),
    "senior_prop": (0.0, 1.0),
    "ssr_all_type_avg": (0.0, 200.0),
    "ssr_salaried_type_avg": (0.0, 200.0),
    "ssr_all": (0.01, 200.0),
    "success_dom": (1.0, 100.0),
    "success_int": (1.0, 100.0),
    "success_all": (1.0, 100.0),
    "attrition_dom": (1.0, 100.0),
    "attrition_int": (1.0, 100.0),
    "attrition_all": (1.0, 100.0),
}
MEASURES = list(MEASURE_BOUNDS)
PANEL_COLUMNS = [*DESCRIPTORS, *FIGURES, "sessional_fte", *MEASURES]


def build_raw_panel(
    extracts: Extracts,
    extra_columns: Sequence[str] = (),
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Join each named provider's rates with its staffing, load features and sub-sector averages, where available.

    `extra_columns` keeps intermediate columns that are normally dropped, such as `total_eftsl`. If `years` is given,
    only those years are built, and the other extracts are filtered to the matching keys before any shuffle.
    """
    extracts.require(*PANEL_SOURCES)
    base_rows = _build_base_rows(extracts, get_named_providers(extracts["providers"]))
    if years is not None:
        base_rows = base_rows.filter(col("ref_year").isin(list(years)))
        keys = broadcast_if_small(base_rows.select("code_year").distinct())
        keyed_sources = (
            "student_load",
            "success_cohorts",
            "attrition_cohorts",
            "academic_staff",
        )
        filtered = {
            name: extracts[name].join(keys, "code_year", "semi")
            for name in keyed_sources
        }
        extracts = Extracts(
            extracts.spark,
            locations={name: extracts[name] for name in PANEL_SOURCES} | filtered,
        )
    return _join_panel_features(base_rows, extracts).selectExpr(
        *PANEL_COLUMNS, *extra_columns
    )


def get_panel_years(extracts: Extracts) -> list[int]:
    """Return the panel's distinct years in ascending order, without building the panel."""
    years = (
        _build_base_rows(extracts, get_named_providers(extracts["providers"]))
        .select("ref_year")
        .distinct()
    )
    return sorted(row.ref_year for row in years.collect())


def get_survivor_ids(extracts: Extracts, final_year: int = FINAL_YEAR) -> DataFrame:
    """Return the distinct `prv` values that have a panel row in `final_year`, without building the panel."""
    active_codes = (
        extracts["success_overall"]
        .filter(col("ref_year") == final_year)
        .select("provider_code")
        .distinct()
    )
    return (
        get_named_providers(extracts["providers"])
        .join(active_codes, "provider_code", "semi")
        .select("prv")
        .distinct()
    )


def build_survivor_panel(
    extracts: Extracts,
    final_year: int = FINAL_YEAR,
    rules: KeywordRules = DEFAULT_RULES,
    strict_years: bool = False,
) -> DataFrame:
    """Build the raw panel for providers still reporting in `final_year`, with yearly regulator decision outcomes.

    `dec_negative` is null for a year with no decision. A year with negative and non-negative decisions yields two rows.
    A decision with no parsable year is skipped, or raises `SourceError` if `strict_years` is set.
    """
    extracts.require(*PANEL_SOURCES, "regulator_outcomes")
    survivors = lookup_join(
        get_named_providers(extracts["providers"]),
        get_survivor_ids(extracts, final_year),
        ["prv"],
        "semi",
    )
    outcomes = get_yearly_decision_outcomes(
        extracts["regulator_outcomes"], rules, strict_years
    )
    base_rows = lookup_join(
        _build_base_rows(extracts, survivors), outcomes, ["prv", "ref_year"]
    )
    return _join_panel_features(base_rows, extracts).selectExpr(
        *PANEL_COLUMNS, "dec_negative"
    )


def unpivot_measures(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the measures to long format (`keys`, `measure`, `measure_value`), keeping null values."""
    return panel.unpivot(list(keys), MEASURES, "measure", "measure_value")


def _get_overall_success(extracts: Extracts) -> DataFrame:
    return get_rate_series(extracts)["success_all"].filter(
        col("ref_year") >= FIRST_YEAR
    )


def _build_base_rows(extracts: Extracts, providers: DataFrame) -> DataFrame:
    """Build the panel's narrow base rows: the given providers' overall success rates from `FIRST_YEAR` onward."""
    return lookup_join(
        _get_overall_success(extracts), providers, ["provider_code"], "inner"
    )


def _join_panel_features(base_rows: DataFrame, extracts: Extracts) -> DataFrame:
    """Join the remaining features. The `code_year` joins run last and together to avoid shuffling wide rows."""
    load_totals = aggregate_load_by_provider_year(extracts["student_load"])
    with_staff = load_totals.join(
        select_staff_figures(extracts["academic_staff"]), "code_year", "left"
    )
    features = with_field_mix(
        with_student_shares(
            nullify_implausible_values(with_staffing_ratios(with_staff))
        )
    )
    _, *cohort_rates = get_rate_series(extracts).values()
    with_benchmarks = lookup_join(
        base_rows, extracts["sector_averages"], BENCHMARK_KEYS
    )
    key_sources = [_get_overall_success(extracts), *cohort_rates]
    return multiway_join(
        [with_benchmarks, *cohort_rates, features],
        "code_year",
        "left",
        counted=key_sources,
    )
