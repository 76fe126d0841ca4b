"""Impute missing values in the panel and evaluate the results.

Staff returns cover most universities but few other providers, so most staffing values are estimates. Every
function here scans the panel several times, so materialize it first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    lit,
    posexplode,
    substring,
    when,
)

from campanel.functions.numeric import round_half_even
from campanel.operators.imputation.chained import fit_chained
from campanel.operators.imputation.model import ChainedImputer
from campanel.operators.imputation.multiple import pool_means, multiple_impute
from campanel.operators.imputation.simple import (
    Bounds,
    fill_by_regression,
    fill_with_means,
    missing_count,
    missingness_pattern,
    holdout_error,
)
from campanel.operators.joins import stack
from campanel.plans.panel import MEASURE_BOUNDS, MEASURES, unpivot_measures
from campanel.session import run_concurrently
from campanel.sources.scratch import create_small_df

# The survivor panel uses tighter bounds for student-to-staff ratios, with a lower bound of 0.
SURVIVOR_BOUNDS = MEASURE_BOUNDS | dict.fromkeys(
    ["ssr_all_type_avg", "ssr_salaried_type_avg", "ssr_all"], (0.0, 100.0)
)
STAFFING_MEASURES = ["sessional_prop", "senior_prop", "ssr_all"]
ROW_ID_COLUMNS = ["code_year", "prv", "ref_year"]

_IMPUTED_DECIMALS = 6


def impute_measures(panel: DataFrame, imputer: ChainedImputer) -> DataFrame:
    """Impute all missing measure values and round the measures. No rows are dropped."""
    rounded = {
        measure: round_half_even(measure, _IMPUTED_DECIMALS) for measure in MEASURES
    }
    return imputer.transform(panel).withColumns(rounded)


def build_imputed_panel(panel: DataFrame, imputer: ChainedImputer) -> DataFrame:
    """Impute the panel and keep only rows with a positive student-to-staff ratio."""
    return impute_measures(panel, imputer).filter(col("ssr_all") > 0)


def fit_and_impute_panel(
    panel: DataFrame, bounds: Bounds = MEASURE_BOUNDS
) -> tuple[DataFrame, ChainedImputer]:
    """Fit and apply the chained imputer. The returned imputer reports its round count and whether it converged."""
    imputer = fit_chained(panel, bounds)
    return build_imputed_panel(panel, imputer), imputer


def impute_new_rows(panel: DataFrame, imputer: ChainedImputer) -> DataFrame:
    """Impute rows that the imputer was not fitted on, counting each row's missing values in `n_filled`."""
    return impute_measures(_with_missing_count(panel), imputer)


def impute_with_mean(panel: DataFrame) -> DataFrame:
    """Impute each measure with its overall mean, as a baseline. `n_filled` counts the imputed values per row."""
    imputed = fill_with_means(_with_missing_count(panel), MEASURES)
    return imputed.withColumn("n_filled", col("n_filled") - missing_count(MEASURES))


def impute_with_regression(panel: DataFrame, target: str) -> DataFrame:
    """Impute `target` with a single regression on the other measures, flagging imputed rows in `was_missing`."""
    features = [measure for measure in MEASURES if measure != target]
    flagged = panel.withColumn("was_missing", col(target).isNull())
    imputed = fill_by_regression(flagged, target, features, MEASURE_BOUNDS[target])
    return imputed.select(*ROW_ID_COLUMNS, "was_missing", target)


def build_convergence_report(spark: SparkSession, imputer: ChainedImputer) -> DataFrame:
    """Return one row per fitting round, with the change in the estimates and whether they converged."""
    rounds = [
        (
            round_no,
            max_change,
            total_change,
            imputer.threshold,
            max_change < imputer.threshold,
        )
        for round_no, (max_change, total_change) in enumerate(
            imputer.changes.tolist(), start=1
        )
    ]
    schema = "round_no int, max_row_change double, total_change double, threshold double, converged boolean"
    return create_small_df(spark, rounds, schema)


def compare_imputed_to_observed(panel: DataFrame, imputer: ChainedImputer) -> DataFrame:
    """Compare imputed and observed values per sub-sector and measure, and count the imputed values at each bound."""
    imputed = build_imputed_panel(
        panel.select(
            "subsector", missingness_pattern(MEASURES).alias("gaps"), *MEASURES
        ),
        imputer,
    )
    cells = imputed.select(
        "subsector", "gaps", posexplode(array(*MEASURES)).alias("position", "value")
    )
    position = col("position")
    value = col("value")
    is_imputed = substring("gaps", position + 1, 1) == "1"
    return cells.groupBy("subsector", lit(MEASURES)[position].alias("measure")).agg(
        count_if(~is_imputed).alias("n_observed"),
        count_if(is_imputed).alias("n_imputed"),
        avg(when(~is_imputed, value)).alias("mean_observed"),
        avg(when(is_imputed, value)).alias("mean_imputed"),
        count_if(is_imputed & (value == lit(imputer.lower)[position])).alias(
            "n_at_floor"
        ),
        count_if(is_imputed & (value == lit(imputer.upper)[position])).alias(
            "n_at_ceiling"
        ),
    )


def compute_staffing_holdout_error(panel: DataFrame) -> DataFrame:
    """Compute the error of predicting reported staffing from non-staffing measures, holding out each sub-sector."""
    features = [measure for measure in MEASURES if measure not in STAFFING_MEASURES]

    def evaluate_target(target: str) -> DataFrame:
        errors = holdout_error(
            panel, "subsector", target, features, MEASURE_BOUNDS[target]
        )
        return errors.select(lit(target).alias("measure"), "*")

    return stack(
        run_concurrently(panel.sparkSession, evaluate_target, STAFFING_MEASURES)
    )


def pool_subsector_means(
    panel: DataFrame, n_imputations: int = 5, n_rounds: int = 20, seed: int = 0
) -> DataFrame:
    """Estimate each measure's mean per sub-sector, with a standard error that includes imputation uncertainty.

    Uses the same model as `fit_and_impute_panel`, where sub-sector enters only through its published averages. Standard
    errors cover missing data under that model but not model bias, which `compute_staffing_holdout_error` measures.
    """
    imputed = multiple_impute(
        panel.select("subsector", *MEASURES),
        MEASURE_BOUNDS,
        n_imputations,
        n_rounds,
        seed,
    )
    return pool_means(
        unpivot_measures(imputed, ["subsector", "imputation"]),
        ["subsector", "measure"],
        "measure_value",
    )


def _with_missing_count(panel: DataFrame) -> DataFrame:
    return panel.select(
        *ROW_ID_COLUMNS, *MEASURES, missing_count(MEASURES).alias("n_filled")
    )
