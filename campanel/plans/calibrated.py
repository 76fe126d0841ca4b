"""Calibrate staffing measures to the published sub-sector averages.

Imputed staffing of non-universities is largely an extrapolation from universities. Shifting each sub-sector and
year to the regulator's published average corrects its level while preserving the differences between providers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, explode, lit

from campanel.functions.numeric import round_half_even
from campanel.operators.calibration import calibrate
from campanel.operators.ranks import group_medians
from campanel.plans.panel import DESCRIPTORS
from campanel.plans.providers import BENCHMARK_KEYS, is_university, salaried_ratio
from campanel.sources.scratch import materialize

# Maps each calibrated measure to the column holding its published average.
BENCHMARK_COLUMNS = {
    "sessional_prop": "sessional_prop_type_avg",
    "ssr_all": "ssr_all_type_avg",
}

ANALYSIS_COLUMNS = [
    *DESCRIPTORS,
    *(
        "primary_bfoe_prop",
        "bfoe_entropy",
        "bfoe_gini_impurity",
        "postgrad_prop",
        "int_prop",
    ),
    *("sessional_prop", "senior_prop", "ssr_all", "ssr_salaried"),
    *(
        "success_dom",
        "success_int",
        "success_all",
        "attrition_dom",
        "attrition_int",
        "attrition_all",
    ),
]

_PUBLISHED_DECIMALS = 3


def build_analysis_table(
    imputed: DataFrame,
    sessional_multiplier: float = 1.0,
    ssr_multiplier: float = 1.0,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the analysis table: calibrate non-university staffing, derive `ssr_salaried` and round double columns.

    The multipliers scale the calibrated values for sensitivity analysis.
    """
    multipliers = {"sessional_prop": sessional_multiplier, "ssr_all": ssr_multiplier}
    analysis_df = (
        calibrate(
            materialize(imputed),
            BENCHMARK_KEYS,
            BENCHMARK_COLUMNS,
            is_university(),
            multipliers,
        )
        .withColumn(
            "ssr_salaried", salaried_ratio(col("ssr_all"), col("sessional_prop"))
        )
        .select(*ANALYSIS_COLUMNS, *extra_columns)
    )
    double_columns = [
        name for name, data_type in analysis_df.dtypes if data_type == "double"
    ]
    return analysis_df.withColumns(
        {name: round_half_even(name, _PUBLISHED_DECIMALS) for name in double_columns}
    )


def build_observed_staffing_table(panel: DataFrame) -> DataFrame:
    """Return reported staffing with calibrated values in the `_adj` columns. Missing values are not imputed."""
    staffing = _materialize_staffing_columns(panel, "code_year", "prv")
    calibrated = calibrate(
        staffing, BENCHMARK_KEYS, BENCHMARK_COLUMNS, is_university(), suffix="_adj"
    )
    adjusted_columns = [f"{measure}_adj" for measure in BENCHMARK_COLUMNS]
    return calibrated.select(
        "code_year",
        "prv",
        "ref_year",
        "subsector",
        *BENCHMARK_COLUMNS,
        *adjusted_columns,
    )


def compute_multiplier_sensitivity(
    imputed: DataFrame, multipliers: Sequence[float] = (0.5, 1.0, 2.0)
) -> DataFrame:
    """Summarise each calibrated group for every pair of multipliers, including counts of out-of-range values."""
    multiplier_array = lit([float(multiplier) for multiplier in multipliers])
    share = col("sessional_prop")
    ratio = col("ssr_all")
    keys = ["sessional_multiplier", *BENCHMARK_KEYS]

    staffing = _materialize_staffing_columns(
        imputed.filter(col("subsector").isNotNull() & ~is_university())
    )
    calibrated = calibrate(staffing, BENCHMARK_KEYS, BENCHMARK_COLUMNS, is_university())
    scenarios = calibrated.withColumn(
        "sessional_multiplier", explode(multiplier_array)
    ).withColumn("sessional_prop", share * col("sessional_multiplier"))
    # `ssr_multiplier` scales the salaried ratio and its median linearly, so one sort covers all of its values.
    medians = group_medians(
        scenarios.withColumn("ssr_salaried", salaried_ratio(ratio, share)),
        keys,
        "ssr_salaried",
    )

    summary = (
        scenarios.withColumn("ssr_multiplier", explode(multiplier_array))
        .withColumn("ssr_all", ratio * col("ssr_multiplier"))
        .groupBy(*keys, "ssr_multiplier")
        .agg(
            count("*").alias("n_rows"),
            avg(share).alias("mean_sessional_prop"),
            avg(ratio).alias("mean_ssr_all"),
            count_if(~share.between(0, 1)).alias("n_share_outside"),
            count_if(ratio < 0).alias("n_ratio_negative"),
        )
    )
    return summary.join(medians, keys, "left").select(
        "sessional_multiplier",
        "ssr_multiplier",
        *BENCHMARK_KEYS,
        "n_rows",
        "mean_sessional_prop",
        "mean_ssr_all",
        (col("median") * col("ssr_multiplier")).alias("median_ssr_salaried"),
        "n_share_outside",
        "n_ratio_negative",
    )


def _materialize_staffing_columns(panel: DataFrame, *id_columns: str) -> DataFrame:
    return materialize(
        panel.select(
            *id_columns,
            *BENCHMARK_KEYS,
            *BENCHMARK_COLUMNS,
            *BENCHMARK_COLUMNS.values(),
        )
    )
