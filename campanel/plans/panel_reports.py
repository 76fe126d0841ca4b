"""Descriptive statistics for the raw panel. Duplicate rows count in every statistic, and nothing is imputed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    regexp_count,
    stddev_samp,
    struct,
    when,
)

from campanel.functions.numeric import weighted_mean
from campanel.operators.imputation.simple import missingness_pattern
from campanel.operators.ranks import with_percentile_ranks
from campanel.operators.regression import fit_least_squares, pairwise_correlations
from campanel.plans.panel import FINAL_YEAR, MEASURES, unpivot_measures
from campanel.plans.providers import BENCHMARK_KEYS, is_university
from campanel.sources.scratch import materialize

PEER_RANKS = {
    "success_all": "success_rank",
    "attrition_all": "attrition_rank",
    "eftsl_sum": "size_rank",
}
ATTRITION_PREDICTORS = (
    "sessional_prop",
    "senior_prop",
    "ssr_all",
    "postgrad_prop",
    "int_prop",
    "bfoe_entropy",
)
QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

_QUANTILE_ACCURACY = 1000


def profile_measures(panel: DataFrame) -> DataFrame:
    """Compute missing-value counts and summary statistics per sub-sector, year and measure."""
    value = col("measure_value")
    all_equal = (count(value) > 1) & (F.min(value) == F.max(value))
    groups = unpivot_measures(panel, BENCHMARK_KEYS).groupBy(*BENCHMARK_KEYS, "measure")
    return groups.agg(
        count("*").alias("n_rows"),
        (count("*") - count(value)).alias("n_missing"),
        avg(value).alias("mean_value"),
        when(all_equal, 0.0).otherwise(stddev_samp(value)).alias("stddev_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def compute_measure_quantiles(panel: DataFrame) -> DataFrame:
    """Approximate five quantiles per sub-sector, year and measure with a mergeable sketch (rank error up to 0.1%)."""
    # Sketching the measures in wide format keeps the group count low enough for Spark to aggregate without sorting.
    sketches = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("n_values"),
            expr(
                f"percentile_approx({measure}, array{tuple(QUANTILES.values())}, {_QUANTILE_ACCURACY}) AS found"
            ),
        )
        for measure in MEASURES
    ]
    return (
        panel.groupBy(*BENCHMARK_KEYS)
        .agg(array(*sketches).alias("sketches"))
        .select(*BENCHMARK_KEYS, inline("sketches"))
        .filter(col("n_values") > 0)
        .withColumns({name: col("found")[i] for i, name in enumerate(QUANTILES)})
        .drop("found")
    )


def count_missing_patterns(panel: DataFrame) -> DataFrame:
    """Count the rows, providers and university rows for each missingness pattern."""
    patterns = materialize(
        panel.groupBy(missingness_pattern(MEASURES).alias("gap_pattern")).agg(
            count("*").alias("n_rows"),
            count_distinct("prv").alias("n_providers"),
            count_if(is_university()).alias("n_university"),
        )
    )
    return patterns.select(
        "gap_pattern",
        regexp_count("gap_pattern", lit("1")).alias("n_gaps"),
        "n_rows",
        (col("n_rows") / patterns.select(F.sum("n_rows")).scalar()).alias("row_share"),
        "n_providers",
        "n_university",
    )


def measure_correlations(panel: DataFrame) -> DataFrame:
    """Compute pairwise correlations between measures, using the rows where both are observed."""
    renames = {"column_a": "measure_a", "column_b": "measure_b"}
    return pairwise_correlations(panel, MEASURES).withColumnsRenamed(renames)


def compare_to_benchmarks(panel: DataFrame, averages: DataFrame) -> DataFrame:
    """Compare mean reported staffing with the published averages, keeping groups present on only one side."""
    counts = {"n_rows": "*", "n_sessional": "sessional_prop", "n_ssr": "ssr_all"}
    observed = (
        panel.filter(col("subsector").isNotNull())
        .groupBy(*BENCHMARK_KEYS)
        .agg(
            *(count(column).alias(name) for name, column in counts.items()),
            avg("sessional_prop").alias("mean_sessional_prop"),
            avg("ssr_all").alias("mean_ssr_all"),
        )
    )
    differences = {
        "sessional_diff": col("sessional_prop_type_avg") - col("mean_sessional_prop"),
        "ssr_all_diff": col("ssr_all_type_avg") - col("mean_ssr_all"),
    }
    published = averages.select(
        *BENCHMARK_KEYS, "sessional_prop_type_avg", "ssr_all_type_avg"
    )
    return (
        observed.join(published, BENCHMARK_KEYS, "full")
        .fillna(0, list(counts))
        .withColumns(differences)
    )


def compute_peer_ranks(panel: DataFrame) -> DataFrame:
    """Compute exact percentile ranks for success, attrition and size within each sub-sector and year."""
    rows = materialize(panel.select("code_year", "prv", *BENCHMARK_KEYS, *PEER_RANKS))
    return with_percentile_ranks(rows, BENCHMARK_KEYS, PEER_RANKS).drop(*PEER_RANKS)


def compute_affiliation_rates(panel: DataFrame) -> DataFrame:
    """Compute unweighted and load-weighted mean success and attrition rates per affiliation and year."""
    metrics = ("success", "attrition")
    weight = col("eftsl_sum")
    return panel.groupBy("affiliation", "ref_year").agg(
        count("*").alias("n_rows"),
        *(avg(f"{metric}_all").alias(f"{metric}_mean") for metric in metrics),
        *(
            weighted_mean(col(f"{metric}_all"), weight).alias(f"{metric}_weighted")
            for metric in metrics
        ),
    )


def summarize_entries_and_exits(
    panel: DataFrame, final_year: int = FINAL_YEAR
) -> DataFrame:
    """Count the providers entering, leaving and surviving to `final_year`, per sub-sector and year.

    Also reports mean attrition for surviving and closed providers; the difference indicates survivorship bias.
    """
    provider_years = (
        panel.filter(col("prv").isNotNull())
        .groupBy("prv", *BENCHMARK_KEYS)
        .agg(
            avg("attrition_all").alias("attrition"),
            count("attrition_all").alias("n_rates"),
        )
    )
    provider_window = Window.partitionBy("prv")
    year_window = provider_window.orderBy(col("ref_year").cast("bigint"))
    flagged = provider_years.withColumns(
        {
            "entering": count("*").over(year_window.rangeBetween(-1, -1)) == 0,
            "leaving": count("*").over(year_window.rangeBetween(1, 1)) == 0,
            "surviving": bool_or(col("ref_year") == final_year).over(provider_window),
        }
    )
    attrition = col("attrition")
    n_rates = col("n_rates")
    is_survivor = col("surviving")
    return flagged.groupBy(*BENCHMARK_KEYS).agg(
        count("*").alias("n_providers"),
        *(
            count_if(flag).alias(f"n_{flag}")
            for flag in ("entering", "leaving", "surviving")
        ),
        weighted_mean(when(is_survivor, attrition), n_rates).alias(
            "attrition_surviving"
        ),
        weighted_mean(when(~is_survivor, attrition), n_rates).alias("attrition_closed"),
    )


def fit_attrition_regression(
    panel: DataFrame, predictors: Sequence[str] = ATTRITION_PREDICTORS
) -> DataFrame:
    """Fit a least-squares regression of overall attrition on staffing and student mix, using complete cases."""
    return fit_least_squares(panel, "attrition_all", predictors)
