"""Tests that the imputed, calibrated and published panels match the dense, sequential reference implementation."""

from functools import cache
from itertools import product

import numpy as np
import pandas as pd
import pytest

from campanel.plans import imputed as imputed_plans
from campanel.queries import imputation, panels
from tests import dense
from tests.support import assert_same_rows, get_result_columns, run_sql

# A value at a rounding midpoint may round up or down, so results may differ by one unit in the last decimal place.
SIX_DECIMAL_TOLERANCE = 1.001e-6
THREE_DECIMAL_TOLERANCE = 1.001e-3

MEASURE_BOUNDS = {
    "primary_bfoe_prop": (0.01, 1),
    "bfoe_entropy": (0, 3.05),
    "bfoe_gini_impurity": (0, 1),
    "postgrad_prop": (0, 1),
    "int_prop": (0, 1),
    "sessional_prop_type_avg": (0.01, 1),
    "sessional_prop": (0.01, 1),
    "senior_prop": (0, 1),
    "ssr_all_type_avg": (0, 200),
    "ssr_salaried_type_avg": (0, 200),
    "ssr_all": (0.01, 200),
    **{
        f"{rate}_{cohort}": (1, 100)
        for rate in ("success", "attrition")
        for cohort in ("dom", "int", "all")
    },
}
SURVIVOR_BOUNDS = MEASURE_BOUNDS | {
    name: (0, 100) for name in MEASURE_BOUNDS if name.startswith("ssr_")
}
MEASURES = list(MEASURE_BOUNDS)
STAFFING_MEASURES = ["sessional_prop", "senior_prop", "ssr_all"]
ROW_ID_COLUMNS = ["code_year", "prv", "ref_year"]
ANALYSIS_COLUMNS = [name for name, _ in get_result_columns("staffing_adjusted")]


@cache
def raw(data_dir: str) -> pd.DataFrame:
    return run_sql("panel_raw", data_dir).to_pandas()


@cache
def imputed(data_dir: str) -> pd.DataFrame:
    return dense.build_imputed_panel(raw(data_dir), MEASURE_BOUNDS)


@cache
def imputed_survivors(data_dir: str) -> pd.DataFrame:
    return dense.build_imputed_panel(
        run_sql("panel_survivors", data_dir).to_pandas(), SURVIVOR_BOUNDS
    )


def test_bounds_match_expected_including_those_not_covered_by_sample_data():
    assert (imputed_plans.MEASURE_BOUNDS, imputed_plans.SURVIVOR_BOUNDS) == (
        MEASURE_BOUNDS,
        SURVIVOR_BOUNDS,
    )


def test_imputed_panel(spark, data_dir):
    imputed_df = panels.panel_imputed(spark, data_dir)
    assert imputed_df.dtypes == get_result_columns("panel_raw")
    assert_same_rows(imputed_df, imputed(data_dir), SIX_DECIMAL_TOLERANCE)


def test_survivor_panel_drops_rows_with_zero_imputed_ratio(spark, sample_dir):
    expected = imputed_survivors(sample_dir)
    assert len(expected) < run_sql("panel_survivors", sample_dir).num_rows
    assert_same_rows(
        panels.panel_survivors_imputed(spark, sample_dir),
        expected,
        SIX_DECIMAL_TOLERANCE,
    )


def test_analysis_table(spark, awkward_dir):
    expected = dense.calibrate_staffing(imputed(awkward_dir))[ANALYSIS_COLUMNS].round(3)
    adjusted_df = panels.staffing_adjusted(spark, awkward_dir)
    assert adjusted_df.dtypes == get_result_columns("staffing_adjusted")
    assert_same_rows(adjusted_df, expected, THREE_DECIMAL_TOLERANCE)


def test_published_analysis_table(spark, data_dir):
    expected = dense.calibrate_staffing(imputed_survivors(data_dir))[
        [*ANALYSIS_COLUMNS, "dec_negative"]
    ].round(3)
    assert_same_rows(
        panels.publish_analysis_table(spark, data_dir),
        expected,
        THREE_DECIMAL_TOLERANCE,
    )


def test_publish_three_tables_reports_row_and_missing_counts(spark, awkward_dir):
    outputs = {
        "raw": raw(awkward_dir),
        "imputed": dense.calibrate_staffing(imputed(awkward_dir))[ANALYSIS_COLUMNS],
        "decisions": run_sql("decision_counts", awkward_dir).to_pandas(),
    }
    expected = pd.DataFrame(
        [
            (name, column, len(pdf), (pdf[column].isna() | (pdf[column] == "")).sum())
            for name, pdf in outputs.items()
            for column in pdf
        ],
        columns=["output_name", "column_name", "n_rows", "n_missing"],
    )
    assert_same_rows(panels.publish_three_tables(spark, awkward_dir), expected)


def test_multiplier_sensitivity(spark, sample_dir):
    expected = []
    for multipliers in product([0.5, 1.0, 2.0], repeat=2):
        scenario = dense.calibrate_staffing(imputed(sample_dir), *multipliers).query(
            "subsector != 'university'"
        )
        for key, group in scenario.groupby(["subsector", "ref_year"]):
            sessional_prop = group.sessional_prop
            ssr_all = group.ssr_all
            stats = (sessional_prop.mean(), ssr_all.mean(), group.ssr_salaried.median())
            expected.append(
                (
                    *multipliers,
                    *key,
                    len(group),
                    *stats,
                    (~sessional_prop.between(0, 1)).sum(),
                    (ssr_all < 0).sum(),
                )
            )
    actual = panels.multiplier_sensitivity(spark, sample_dir)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), 1e-5)


def test_regression_imputation(spark, data_dir):
    panel = raw(data_dir)
    features = (
        panel[MEASURES]
        .fillna(panel[MEASURES].mean())
        .drop(columns="ssr_all")
        .to_numpy()
    )
    is_missing = panel.ssr_all.isna()
    predictions = dense.fit_bayesian_ridge(
        features[~is_missing], panel.ssr_all[~is_missing].to_numpy()
    )(features).clip(0.01, 200)
    expected = panel[ROW_ID_COLUMNS].assign(
        was_missing=is_missing, ssr_all=panel.ssr_all.mask(is_missing, predictions)
    )
    assert_same_rows(imputation.impute_regression(spark, data_dir), expected, 1e-8)


def test_convergence_report(spark, sample_dir):
    _, changes, threshold = dense.impute_chained(raw(sample_dir), MEASURE_BOUNDS)
    expected = [
        (i, *change, threshold, change[0] < threshold)
        for i, change in enumerate(changes, start=1)
    ]
    actual = imputation.imputation_convergence(spark, sample_dir)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), 1e-6)


def test_imputed_value_summary(spark, sample_dir):
    expected = []
    for subsector, group in imputed(sample_dir).groupby("subsector", dropna=False):
        for measure, (lower, upper) in MEASURE_BOUNDS.items():
            is_missing = raw(sample_dir).loc[group.index, measure].isna()
            observed = group[measure][~is_missing]
            filled = group[measure][is_missing]
            n_at_bounds = ((filled == lower).sum(), (filled == upper).sum())
            expected.append(
                (
                    subsector,
                    measure,
                    len(observed),
                    len(filled),
                    observed.mean(),
                    filled.mean(),
                    *n_at_bounds,
                )
            )
    actual = imputation.imputed_value_summary(spark, sample_dir)
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.columns), SIX_DECIMAL_TOLERANCE
    )


def test_holdout_error(spark, data_dir):
    panel = raw(data_dir)
    features = (
        panel[MEASURES]
        .fillna(panel[MEASURES].mean())
        .drop(columns=STAFFING_MEASURES)
        .to_numpy()
    )
    expected = []
    for measure, subsector in product(
        STAFFING_MEASURES, panel.subsector.dropna().unique()
    ):
        target = panel[measure].to_numpy()
        test, train = (
            ~np.isnan(target) & ((panel.subsector == subsector) == is_holdout)
            for is_holdout in (True, False)
        )
        predict = dense.fit_bayesian_ridge(features[train], target[train])
        errors = predict(features[test]).clip(*MEASURE_BOUNDS[measure]) - target[test]
        rmse, baseline_rmse = np.sqrt(
            np.mean(np.square([errors, target[train].mean() - target[test]]), axis=1)
        )
        expected.append(
            (
                measure,
                subsector,
                train.sum(),
                test.sum(),
                rmse,
                errors.mean(),
                baseline_rmse,
            )
        )
    actual = imputation.imputation_holdout_error(spark, data_dir)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns), 1e-8)


def test_saved_imputer_fills_missing_values_in_new_year(spark, data_dir):
    panel = raw(data_dir)
    is_training = panel.ref_year < 2017
    imputed_pdf = (
        dense.impute_chained(panel, MEASURE_BOUNDS, training=is_training)
        .completed[[*ROW_ID_COLUMNS, *MEASURES]]
        .round(6)
    )
    expected = imputed_pdf.assign(n_filled=panel[MEASURES].isna().sum(axis=1))[
        ~is_training
    ]
    assert_same_rows(
        imputation.imputer_fit_and_apply(spark, data_dir),
        expected,
        SIX_DECIMAL_TOLERANCE,
    )


def test_pooled_uncertainty_increases_with_missing_rate(spark, sample_dir):
    pooled = imputation.multiple_imputation_pooled(spark, sample_dir).toPandas()
    assert len(pooled) == len(MEASURES) * raw(sample_dir).subsector.nunique(
        dropna=False
    )
    assert pooled.groupby("measure").n_rows.sum().eq(len(raw(sample_dir))).all()
    assert (pooled.std_error**2).tolist() == pytest.approx(
        pooled.within_variance + 1.2 * pooled.between_variance
    )

    missing_rates = (
        raw(sample_dir)[MEASURES]
        .isna()
        .groupby(raw(sample_dir).subsector.fillna(""))
        .mean()
        .stack()
    )
    mostly_missing = [
        missing_rates[row.subsector or "", row.measure] > 0.5
        for row in pooled.itertuples()
    ]
    assert (
        pooled.missing_information[mostly_missing].mean()
        > 0.5
        > 0.2
        > pooled.missing_information.median()
    )
