"""Success and attrition rates, which arrive as six separate series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from campanel.operators.alignment import multiway_join
from campanel.sources.extracts import Extracts

RATE_SOURCES = ("success_overall", "success_cohorts", "attrition_cohorts")
FIRST_YEAR = 2013

# The series joined to overall success, each mapped to its (extract, cohort, rate column).
COHORT_SERIES = {
    "success_dom": ("success_cohorts", "domestic", "success_rate"),
    "success_int": ("success_cohorts", "international", "success_rate"),
    "attrition_all": ("attrition_cohorts", "overall", "attrition_rate"),
    "attrition_dom": ("attrition_cohorts", "domestic", "attrition_rate"),
    "attrition_int": ("attrition_cohorts", "international", "attrition_rate"),
}


def get_rate_series(extracts: Extracts) -> dict[str, DataFrame]:
    """Return the six series, each rate aliased to its series name. Only `success_all` has provider and year columns."""
    extracts.require(*RATE_SOURCES)
    series = {
        "success_all": extracts["success_overall"].selectExpr(
            "code_year", "provider_code", "ref_year", "success_rate AS success_all"
        )
    }
    for name, (source, cohort, rate) in COHORT_SERIES.items():
        series[name] = (
            extracts[source]
            .filter(col("cohort") == cohort)
            .selectExpr("code_year", f"{rate} AS {name}")
        )
    return series


def performance_rates(extracts: Extracts, first_year: int = FIRST_YEAR) -> DataFrame:
    """Left-join the other five rates to overall success from `first_year` onward. Duplicate keys cause fan-out."""
    overall, *cohort_rates = get_rate_series(extracts).values()
    return multiway_join(
        [overall.filter(col("ref_year") >= first_year), *cohort_rates],
        "code_year",
        "left",
    )


def outer_join_rates(extracts: Extracts) -> DataFrame:
    """Full outer join all six series, keeping every key and year. `n_series` counts the series present in each row."""
    series = get_rate_series(extracts)
    presence_flags = [f"_in_{name}" for name in series]
    flagged = [
        df.withColumn(flag, lit(1))
        for flag, df in zip(presence_flags, series.values(), strict=True)
    ]
    n_series = sum(coalesce(flag, lit(0)) for flag in presence_flags)
    return (
        multiway_join(flagged, "code_year")
        .withColumn("n_series", n_series)
        .drop(*presence_flags)
    )
