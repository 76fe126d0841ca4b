"""Tests for the imputation operators on small synthetic datasets with a known structure."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import stddev

from campanel.jobs.impute import fit_and_save_imputer, load_imputer
from campanel.operators.imputation import chained
from campanel.operators.imputation.chained import fit_chained
from campanel.operators.imputation.multiple import pool_means, multiple_impute
from campanel.operators.imputation.simple import (
    UnusableColumnError,
    fill_by_regression,
    fill_with_means,
    holdout_error,
)
from tests import dense
from tests.support import assert_same_rows, collect_sorted

WIDE_BOUNDS = dict.fromkeys("abcde", (-100.0, 100.0))


def make_correlated_data(n_rows: int, missing_rate: float) -> pd.DataFrame:
    rng = np.random.default_rng(1)
    values = (
        10
        + rng.normal(size=(n_rows, 1)) * [3, 2, -2, 1, 1]
        + rng.normal(size=(n_rows, 5))
    )
    values[rng.random(values.shape) < missing_rate] = np.nan
    return pd.DataFrame(values, columns=list(WIDE_BOUNDS)).assign(row=range(n_rows))


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf)).coalesce(3)


@pytest.mark.parametrize(
    "bounds",
    [WIDE_BOUNDS, dict.fromkeys(WIDE_BOUNDS, (9.5, 11.0))],
    ids=["unclamped", "mostly clamped"],
)
def test_chained_fit_matches_sequential_reference(spark, bounds):
    pdf = make_correlated_data(600, 0.25)
    imputer = fit_chained(to_spark_df(spark, pdf), bounds)
    expected = dense.impute_chained(pdf, bounds)
    assert imputer.converged
    np.testing.assert_allclose(imputer.changes, expected.changes, atol=1e-7)
    assert_same_rows(
        imputer.transform(to_spark_df(spark, pdf)), expected.completed, 1e-8
    )


def test_chained_fit_is_exact_when_forecast_omits_most_missingness_patterns(
    spark, monkeypatch
):
    monkeypatch.setattr(chained, "_PATTERNS", 2)
    pdf = make_correlated_data(300, 0.25)
    imputer = fit_chained(to_spark_df(spark, pdf), WIDE_BOUNDS, max_rounds=3)
    assert (imputer.n_rounds, imputer.converged) == (3, False)
    assert_same_rows(
        imputer.transform(to_spark_df(spark, pdf)),
        dense.impute_chained(pdf, WIDE_BOUNDS, max_rounds=3).completed,
        1e-8,
    )


def test_single_pass_verifies_all_rounds_without_clamping(spark, monkeypatch):
    verify_calls = []
    original_verify = chained._verify
    monkeypatch.setattr(
        chained,
        "_verify",
        lambda *args: verify_calls.append(args) or original_verify(*args),
    )
    assert (
        fit_chained(
            to_spark_df(spark, make_correlated_data(600, 0.15)), WIDE_BOUNDS
        ).n_rounds
        > 3
    )
    assert len(verify_calls) == 1


def test_clamps_imputed_values_but_not_observed_values(spark):
    linear_df = spark.createDataFrame(
        [(float(x), None if x in (5, 20) else 2.0 * x) for x in range(1, 21)],
        ["x", "y"],
    )
    chained_df = fit_chained(linear_df, {"x": (0, 30), "y": (0, 30)}).transform(
        linear_df
    )
    for imputed_df in (
        chained_df,
        fill_by_regression(linear_df, "y", ["x"], (0.0, 30.0)),
    ):
        y_by_x = dict(imputed_df.collect())
        assert (y_by_x[5], y_by_x[19], y_by_x[20]) == (
            pytest.approx(10, abs=1e-3),
            38.0,
            30.0,
        )


def test_converges_in_one_round_without_missing_values(spark):
    imputer = fit_chained(to_spark_df(spark, make_correlated_data(50, 0)), WIDE_BOUNDS)
    assert imputer.changes.tolist() == [[0, 0]] and imputer.converged


def test_handles_constant_and_duplicate_columns(spark):
    pdf = make_correlated_data(200, 0.2)
    pdf = pdf.assign(a=pdf.a * 0 + 0.1, c=pdf.b)
    imputed_df = fit_chained(
        to_spark_df(spark, pdf), WIDE_BOUNDS, max_rounds=5
    ).transform(to_spark_df(spark, pdf))
    assert_same_rows(
        imputed_df, dense.impute_chained(pdf, WIDE_BOUNDS, max_rounds=5).completed, 1e-5
    )


def test_all_null_column_fails_model_fit_and_is_skipped_by_mean_imputation(spark):
    df = spark.createDataFrame(
        [(1.0, None), (None, None), (3.0, None)], "seen double, unseen double"
    )
    with pytest.raises(UnusableColumnError, match="of: unseen$"):
        fit_chained(df, {"seen": (0, 9), "unseen": (0, 9)})
    with pytest.raises(UnusableColumnError, match="of: unseen$"):
        fill_by_regression(df, "seen", ["unseen"], (0, 9))
    assert collect_sorted(fill_with_means(df, df.columns)) == [
        (1.0, None),
        (2.0, None),
        (3.0, None),
    ]


def test_infinite_value_raises_error_with_column_name(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (None, float("inf"))], "tame double, wild double"
    )
    with pytest.raises(UnusableColumnError, match="not finite in: wild$"):
        fit_chained(df, {"tame": (0, 9), "wild": (0, 9)})


def test_holdout_requires_two_training_rows(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1.0), ("a", 2.0, 2.0), ("b", 3.0, 3.0), ("c", 4.0, None)],
        "part string, x double, y double",
    )
    scores_df = holdout_error(df, "part", "y", ["x"], (0.0, 9.0))
    assert collect_sorted(
        scores_df.select("part", "n_train", "n_test", "baseline_rmse")
    ) == [("b", 2, 1, 1.5)]
    assert holdout_error(
        df.where("y IS NULL"), "part", "y", ["x"], (0.0, 9.0)
    ).isEmpty()


def test_partial_fit_resumes_from_last_saved_round(spark, tmp_path):
    pdf = make_correlated_data(400, 0.25)
    bounds = dict.fromkeys(WIDE_BOUNDS, (5.0, 15.0))
    partial_imputer = fit_and_save_imputer(
        to_spark_df(spark, pdf), str(tmp_path), bounds, max_rounds=2
    )
    resumed_imputer = fit_and_save_imputer(
        to_spark_df(spark, pdf), str(tmp_path), bounds
    )

    expected = dense.impute_chained(pdf, bounds)
    assert not partial_imputer.converged and resumed_imputer.converged
    np.testing.assert_array_equal(
        resumed_imputer.models[: len(partial_imputer.models)], partial_imputer.models
    )
    np.testing.assert_allclose(resumed_imputer.changes, expected.changes, atol=1e-7)
    assert_same_rows(
        load_imputer(spark, str(tmp_path)).transform(to_spark_df(spark, pdf)),
        expected.completed,
        1e-8,
    )
    with pytest.raises(ValueError, match="cannot resume"):
        fit_and_save_imputer(to_spark_df(spark, pdf[1:]), str(tmp_path), bounds)


def test_multiple_imputation_recovers_mean_and_stddev_of_masked_column(spark):
    ground_truth = make_correlated_data(3000, 0)
    masked_pdf = ground_truth.assign(b=ground_truth.b.mask(ground_truth.a > 10))
    imputed_df = multiple_impute(
        to_spark_df(spark, masked_pdf), WIDE_BOUNDS, n_imputations=6, n_rounds=3, seed=1
    )

    pooled = pool_means(imputed_df, [], "b").first()
    assert abs(masked_pdf.b.mean() - ground_truth.b.mean()) > 1
    assert abs(pooled.pooled_mean - ground_truth.b.mean()) < 3 * pooled.std_error
    assert pooled.std_error > ground_truth.b.sem()
    assert imputed_df.select(stddev("b")).first()[0] == pytest.approx(
        ground_truth.b.std(), rel=0.04
    )
    assert pool_means(imputed_df, [], "a").first().between_variance == pytest.approx(
        0, abs=1e-20
    )


def test_multiple_imputation_ignores_row_order_and_draws_distinct_values_for_duplicates(
    spark,
):
    pdf = pd.concat([make_correlated_data(150, 0.2)] * 2, ignore_index=True)
    forward_result, reversed_result = (
        multiple_impute(
            to_spark_df(spark, input_pdf),
            WIDE_BOUNDS,
            n_imputations=2,
            n_rounds=2,
            seed=3,
        ).toPandas()
        for input_pdf in (pdf, pdf[::-1])
    )
    assert_same_rows(forward_result, reversed_result)
    assert forward_result[forward_result.row.isin(pdf.row[pdf.a.isna()])].a.is_unique


def test_multiple_imputation_is_independent_of_forecast_pattern_count(
    spark, monkeypatch
):
    df = to_spark_df(spark, make_correlated_data(300, 0.25))
    results = []
    for n_patterns in (2, 1000):
        monkeypatch.setattr(chained, "_PATTERNS", n_patterns)
        results.append(
            multiple_impute(
                df, WIDE_BOUNDS, n_imputations=1, n_rounds=3, seed=5
            ).toArrow()
        )
    assert_same_rows(*results, 1e-8)


def test_long_fit_continues_from_checkpointed_estimates_and_saves_each_round_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(chained, "_ROUNDS_BETWEEN_SAVES", 2)
    monkeypatch.setattr(chained, "_FIRST_HORIZON", 1)
    monkeypatch.setattr(chained, "_LONGEST_HORIZON", 1)
    pdf = make_correlated_data(300, 0.25)
    fit_and_save_imputer(
        to_spark_df(spark, pdf), str(tmp_path), WIDE_BOUNDS, max_rounds=5
    )
    imputed_df = load_imputer(spark, str(tmp_path)).transform(to_spark_df(spark, pdf))
    assert_same_rows(
        imputed_df, dense.impute_chained(pdf, WIDE_BOUNDS, max_rounds=5).completed, 1e-8
    )
    versions = [
        json.loads(file.read_text())
        for file in tmp_path.glob("imputer/versions/*.json")
    ]
    assert [len(version["imputer"]["changes"]) for version in versions] == [1] * 5
