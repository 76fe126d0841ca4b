"""End-to-end pipelines from the source extracts to published CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from campanel.operators.imputation.simple import Bounds
from campanel.operators.joins import stack
from campanel.plans.calibrated import build_analysis_table
from campanel.plans.decisions import (
    COUNT_KEYS,
    DEFAULT_RULES,
    KeywordRules,
    decision_counts,
)
from campanel.plans.imputed import SURVIVOR_BOUNDS, fit_and_impute_panel
from campanel.plans.panel import (
    MEASURE_BOUNDS,
    PANEL_SOURCES,
    build_raw_panel,
    build_survivor_panel,
)
from campanel.sources.extracts import Extracts
from campanel.sources.folders import Folder
from campanel.sources.outputs import publish_csv
from campanel.sources.scratch import materialize


def publish_analysis_table(
    extracts: Extracts,
    output: str,
    sessional_multiplier: float = 1.0,
    ssr_multiplier: float = 1.0,
    rules: KeywordRules = DEFAULT_RULES,
    strict_years: bool = False,
) -> DataFrame:
    """Publish the imputed and calibrated survivor panel, with regulator decisions, as `analysis_table`.

    Decisions without a parseable year are skipped, or fail the job if `strict_years` is set. Returns the published rows.
    """
    extracts.require(*PANEL_SOURCES, "regulator_outcomes")
    panel = materialize(
        build_survivor_panel(extracts, rules=rules, strict_years=strict_years)
    )
    analysis_df = build_analysis_table(
        _impute_panel(panel, SURVIVOR_BOUNDS),
        sessional_multiplier,
        ssr_multiplier,
        ["dec_negative"],
    )
    return publish_csv(Folder(extracts.spark, output), {"analysis_table": analysis_df})[
        "analysis_table"
    ]


def publish_three_tables(
    extracts: Extracts, output: str, rules: KeywordRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Publish the raw panel as `raw`, the analysis table as `imputed` and the decision counts as `decisions`.

    The `decisions` part files are in ascending key order when read in filename order. Returns the published rows.
    """
    extracts.require(*PANEL_SOURCES, "regulator_outcomes", "provider_register")
    panel = materialize(build_raw_panel(extracts))
    imputed_df = _impute_panel(panel, MEASURE_BOUNDS)
    counts = decision_counts(
        extracts["regulator_outcomes"], extracts["provider_register"], rules
    )
    tables = {
        "raw": panel,
        "imputed": build_analysis_table(imputed_df),
        "decisions": counts.orderBy(*COUNT_KEYS),
    }
    return publish_csv(Folder(extracts.spark, output), tables)


def describe_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and missing values (null or empty string) for each column of each output."""
    summaries = []
    for output_name, df in outputs.items():
        stat_exprs = []
        for column, data_type in df.dtypes:
            value_expr = (
                f"nullif(`{column}`, '')" if data_type == "string" else f"`{column}`"
            )
            stat_exprs.append(
                f"struct('{column}', count(*), count(*) - count({value_expr}))"
            )
        stats_df = df.selectExpr(f"array({', '.join(stat_exprs)}) AS columns")
        summaries.append(
            stats_df.select(
                lit(output_name).alias("output_name"),
                inline("columns").alias("column_name", "n_rows", "n_missing"),
            )
        )
    return stack(summaries)


def _impute_panel(panel: DataFrame, bounds: Bounds) -> DataFrame:
    """Impute missing values. An empty panel passes through to a header-only CSV; an all-null measure is an error."""
    return panel if panel.isEmpty() else fit_and_impute_panel(panel, bounds)[0]
