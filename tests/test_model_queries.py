"""Test queries that have no SQL equivalent against brute-force references or error bounds."""

import numpy as np
import pandas as pd
import pytest

from campanel.plans.decision_reports import RISK_FEATURES
from campanel.plans.panel_reports import ATTRITION_PREDICTORS, QUANTILES
from campanel.queries import decisions, linkage, panels, reports
from campanel.queries.catalog import QUERIES
from tests import dense
from tests.support import assert_same_rows, collect_sorted, run_sql


def test_attrition_regression(spark, data_dir):
    complete_pdf = (
        run_sql("panel_raw", data_dir)
        .to_pandas()[[*ATTRITION_PREDICTORS, "attrition_all"]]
        .dropna()
    )
    design = np.column_stack(
        [np.ones(len(complete_pdf)), complete_pdf[list(ATTRITION_PREDICTORS)]]
    )
    coefficients, (rss,), _, _ = np.linalg.lstsq(design, complete_pdf.attrition_all)
    expected = pd.DataFrame(
        {
            "term": ["intercept", *ATTRITION_PREDICTORS],
            "coefficient": coefficients,
            "std_error": np.sqrt(
                np.linalg.inv(design.T @ design).diagonal() * rss / (len(design) - 7)
            ),
            "n_rows": len(design),
            "r_squared": 1
            - rss / (complete_pdf.attrition_all.var(ddof=0) * len(design)),
        }
    )
    assert_same_rows(reports.attrition_regression(spark, data_dir), expected)


def test_adverse_decision_model(spark, data_dir):
    features = list(RISK_FEATURES)
    train_pdf = (
        run_sql("panel_survivors", data_dir).to_pandas().query("ref_year < 2017")
    )
    train_pdf = train_pdf[[*features, "dec_negative"]].dropna().astype(float)

    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        standardised = (pdf[features] - train_pdf[features].mean()) / train_pdf[
            features
        ].std(ddof=0)
        return np.column_stack([np.ones(len(pdf)), standardised])

    x = build_design_matrix(train_pdf)
    penalty = np.diag([0.0, 1, 1, 1, 1])
    weights = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - train_pdf.dec_negative) + penalty @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, gradient)

    test_pdf = run_sql("panel_raw", data_dir).to_pandas().query("ref_year == 2017")
    expected = test_pdf[["code_year", "prv", "subsector"]].assign(
        risk=1 / (1 + np.exp(-build_design_matrix(test_pdf) @ weights))
    )
    assert_same_rows(decisions.adverse_decision_model(spark, data_dir), expected, 1e-7)


def test_approx_quantiles_are_group_values_within_rank_error(spark, data_dir):
    long_pdf = (
        panels.panel_long_form(spark, data_dir)
        .toPandas()
        .dropna(subset="measure_value")
        .fillna({"subsector": ""})
    )
    groups = long_pdf.groupby(["subsector", "ref_year", "measure"]).measure_value
    estimates = reports.approx_measure_quantiles(spark, data_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = np.sort(
            groups.get_group((row.subsector or "", row.ref_year, row.measure))
        )
        assert row.n_values == len(values)
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_register_name_match_equals_brute_force(spark, data_dir):
    names_pdf = run_sql("provider_names", data_dir).to_pandas()
    providers_pdf = names_pdf.query("source == 'providers'")
    register_pdf = names_pdf.query("source == 'register'").dropna(subset="stripped_id")
    min_distances = {}
    for provider in (
        providers_pdf[~providers_pdf.stripped_id.isin(register_pdf.stripped_id)]
        .dropna(subset="name_key")
        .itertuples()
    ):
        for entry in (
            register_pdf[~register_pdf.stripped_id.isin(providers_pdf.stripped_id)]
            .dropna(subset="name_key")
            .itertuples()
        ):
            pair = (provider.provider_code, entry.stripped_id)
            min_distances[pair] = min(
                min_distances.get(pair, 3),
                dense.edit_distance(provider.name_key, entry.name_key),
            )
    expected = sorted(
        (*pair, distance) for pair, distance in min_distances.items() if distance <= 2
    )
    assert (
        expected
        and collect_sorted(linkage.register_name_match(spark, data_dir)) == expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "adverse_decision_model",
        "approx_measure_quantiles",
        "imputation_holdout_error",
        "panel_release_diff",
        "register_name_match",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
