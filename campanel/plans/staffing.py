"""Staffing features. Staff are counted in full-time equivalents (FTE); sessional means non-salaried."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide

from campanel.functions.numeric import null_if_out_of_range
from campanel.plans.load import aggregate_load_by_provider_year

# Maps each staff return figure from its extract column name to its panel column name.
FIGURE_NAMES = {
    "tab1_academic_fte": "all_fte",
    "tab2_academic_fte": "salaried_fte",
    "tab3_senior_fte": "senior_fte",
    "tab3_senior_headcount_mod": "senior_headcount",
}
FIGURES = list(FIGURE_NAMES.values())
STAFFING_COLUMNS = [
    *FIGURES,
    "sessional_fte",
    "sessional_prop",
    "senior_prop",
    "ssr_all",
]

# Values outside these bounds are treated as reporting errors.
PLAUSIBLE_SESSIONAL_PROP = (0.00001, 0.99999)
MIN_PLAUSIBLE_SSR = 0.00001


def select_staff_figures(
    staff_returns: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Select `code_year`, the four staff figures under their panel names, and any `extra_columns`."""
    return staff_returns.withColumnsRenamed(FIGURE_NAMES).select(
        "code_year", *FIGURES, *extra_columns
    )


def sessional_prop() -> Column:
    """Return the non-salaried share of total staff FTE, or null if the total is zero."""
    return try_divide(col("all_fte") - col("salaried_fte"), col("all_fte"))


def with_staffing_ratios(staffing: DataFrame) -> DataFrame:
    """Derive the staffing shares and the student-to-staff ratio (SSR) from the staff figures and `total_eftsl`."""
    return staffing.withColumns(
        {
            "sessional_fte": col("all_fte") - col("salaried_fte"),
            "sessional_prop": sessional_prop(),
            "senior_prop": try_divide("senior_fte", "all_fte"),
            "ssr_all": try_divide("total_eftsl", "all_fte"),
        }
    )


def nullify_implausible_values(staffing: DataFrame) -> DataFrame:
    """Replace implausible staffing values with null so that they are imputed downstream."""
    return staffing.withColumns(
        {
            "sessional_prop": null_if_out_of_range(
                col("sessional_prop"), *PLAUSIBLE_SESSIONAL_PROP
            ),
            "ssr_all": null_if_out_of_range(col("ssr_all"), MIN_PLAUSIBLE_SSR),
        }
    )


def staffing_features(staff_returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Build staffing features for each staff return whose provider-year has load lines, keeping implausible values."""
    with_load = select_staff_figures(staff_returns).join(
        aggregate_load_by_provider_year(lines, by_field=False), "code_year"
    )
    return with_staffing_ratios(with_load).select("code_year", *STAFFING_COLUMNS)
