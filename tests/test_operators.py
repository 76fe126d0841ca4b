"""Test the generic operators on small DataFrames against worked examples and brute-force references."""

import random
from itertools import product
from math import log2

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from campanel.operators import components, edit_join
from campanel.operators.calibration import calibrate
from campanel.operators.clustering import k_means
from campanel.operators.components import connected_components
from campanel.operators.composition import (
    compute_concentration,
    with_composition_metrics,
)
from campanel.operators.edit_join import edit_distance_join
from campanel.operators.ranks import group_medians, with_percentile_ranks
from campanel.operators.regression import (
    fit_logistic,
    fit_least_squares,
    pairwise_correlations,
)
from campanel.session import overriding
from tests import dense
from tests.support import assert_same_rows, make_df, collect_sorted


def test_composition_metrics_match_worked_examples(spark):
    amounts = [
        (30, 10, 0),
        (20, 20, 10),
        (7, 0, 0),
        (0, 0, 0),
        (5, -5, 0),
        (-1, -2, -3),
    ]
    df = make_df(
        spark,
        "id int, a double, b double, c double",
        *((i, *row) for i, row in enumerate(amounts)),
    )
    metrics_df = with_composition_metrics(df, "abc").select(
        "id", "leader", "total", "leader_share", "entropy", "gini_impurity"
    )
    expected = [
        (0, "a", 40, 0.75, 0.811278, 0.375),
        (1, "a", 50, 0.4, 1.521928, 0.64),
        (1, "b", 50, 0.4, 1.521928, 0.64),
        (2, "a", 7, 1, 0, 0),
        (3, None, None, None, None, None),
        (4, "a", 0, None, None, None),
        (5, None, None, None, None, None),
    ]
    assert collect_sorted(metrics_df) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_concentration_keeps_ties_and_is_exact_for_single_member_group(spark):
    members = [("m", 1, 20), ("m", 2, 20), ("m", 3, 10), (None, 4, 0.7)]
    leaders_df = compute_concentration(
        make_df(spark, "market string, id int, x double", *members), ["market"], "x"
    )
    *tied_rows, singleton_row = collect_sorted(
        leaders_df.select("id", "n_members", "leader_share", "entropy", "gini_impurity")
    )
    assert tied_rows == [
        pytest.approx((i, 3, 0.4, log2(5) - 0.8, 0.64)) for i in (1, 2)
    ]
    assert singleton_row == (4, 1, 1.0, 0.0, 0.0)


def test_calibration_shifts_then_scales_and_skips_exempt_rows(spark):
    values = [("a", 0.2), ("a", 0.4), ("a", None), ("exempt", 0.2), (None, 0.2)]
    df = make_df(
        spark,
        "id int, part string, x double",
        *((i, *row) for i, row in enumerate(values)),
    )
    result_df = calibrate(
        df.withColumn("goal", lit(0.5)),
        ["part"],
        {"x": "goal"},
        df.part == "exempt",
        {"x": 2},
    )
    assert [x for _, x in collect_sorted(result_df.select("id", "x"))] == pytest.approx(
        [0.8, 1.2, None, 0.2, None]
    )


def test_ranks_and_medians_are_exact_when_groups_span_many_partitions(spark):
    rng = random.Random(3)
    values = [
        rng.choice([None, 5.0, 5.0, rng.randint(-9, 9) / 2, rng.gauss(0, 9)])
        for _ in range(2000)
    ]
    group_keys = rng.choices(["hot", "warm", None], [6, 2, 1], k=2000)
    records = [
        *zip(group_keys, values, strict=True),
        ("one", 1.0),
        ("two", 1.0),
        ("two", 4.0),
        ("blank", None),
    ]
    df = make_df(spark, "part string, x double", *records)
    pdf = pd.DataFrame(records, columns=["part", "x"])

    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranks_df = with_percentile_ranks(df, ["part"], {"x": "rank"})
        medians_df = group_medians(df, ["part"], "x")
        assert_same_rows(
            ranks_df,
            pdf.assign(rank=pdf.groupby("part").x.rank(method="max", pct=True)),
        )
        assert_same_rows(
            medians_df,
            pdf.groupby("part", dropna=False)
            .x.median()
            .dropna()
            .reset_index(name="median"),
        )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((1000, leaf) for leaf in range(1001, 1400)),
    ]
    edges += [
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2001, 2000),
        (3000, 3000),
        (3001, None),
    ]
    groups = (
        connected_components(make_df(spark, "a int, b int", *edges))
        .toPandas()
        .groupby("component")
        .node
    )
    assert sorted(groups.agg(sorted)) == [
        list(range(300)),
        list(range(1000, 1400)),
        [2000, 2001, 2002],
    ]


def test_long_path_graph_needs_few_materializations_and_no_joins_in_final_plan(
    spark, monkeypatch, capsys
):
    materialized_dfs = []
    original_materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    labels_df = connected_components(
        spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    )
    labels_df.explain()
    assert "Join" not in capsys.readouterr().out and len(materialized_dfs) <= 4
    assert collect_sorted(labels_df.groupBy("component").count().select("count")) == [
        (20_001,)
    ]


def test_connected_components_are_merged_across_blocks(spark, monkeypatch, capsys):
    monkeypatch.setattr(components, "_EDGES_PER_BLOCK", 100)
    edges_df = spark.range(600).selectExpr(
        "concat('n', id) AS a", "concat('n', id + 3) AS b"
    )
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        labels_df = connected_components(edges_df)
    labels_df.explain()
    assert "Join" not in capsys.readouterr().out
    groups = labels_df.toPandas().groupby("component").node.agg(sorted)
    assert sorted(groups) == sorted(
        sorted(f"n{n}" for n in range(start, 603, 3)) for start in range(3)
    )
    assert all(component in nodes for component, nodes in groups.items())


@pytest.mark.parametrize(
    "crowd", [100, 1], ids=["one level", "searching crowded signatures again"]
)
def test_edit_distance_join_matches_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(edit_join, "_MOST_TEXTS_PER_SIGNATURE", crowd)
    rng = random.Random(11)

    def add_typos(word: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, len(word), rng.randint(0, len(word))])
            word = (
                word[:pos]
                + rng.choice(["", "a", "é", "🎓"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    short_words = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab", repeat=length)
    ]
    base_words = [
        "".join(rng.choices("abé🎓 ", k=length))
        for length in [3, 7, 15, 16, 17, 18, 33, 64]
    ]
    left, right = (
        [*short_words, *(add_typos(word) for word in base_words * 15)] for _ in range(2)
    )
    distances = {
        (a, b): dense.edit_distance(a, b)
        for a in set(left)
        for b in set(right)
        if abs(len(a) - len(b)) <= 2
    }
    matches_df = edit_distance_join(
        make_df(spark, "a string", *zip([*left, None])),
        make_df(spark, "b string", *zip(right)),
    )
    assert collect_sorted(matches_df) == sorted(
        (*pair, distance) for pair, distance in distances.items() if distance <= 2
    )


def test_common_suffix_does_not_make_every_pair_a_candidate(spark):
    df = spark.range(300).selectExpr(
        "id", "0 AS signature", "left(md5(string(id)), 8) || repeat(' of', 60) AS text"
    )
    assert edit_join._candidate_pairs(df.limit(30), df).distinct().count() < 2 * 30


@pytest.mark.parametrize(
    ("n_distinct", "n_clusters"), [(1, 1), (4, 4), (5, 4), (40, 4)]
)
def test_k_means_returns_as_many_non_empty_clusters_as_possible(
    spark, n_distinct, n_clusters
):
    points_df = make_df(
        spark,
        "x double, y double",
        *[(i % n_distinct, (i % n_distinct) ** 2) for i in range(80)],
    )
    result_pdf = k_means(
        points_df, ["x", "y"], 4, start=lit("all"), unsettled=0.0
    ).toPandas()
    assert sorted(result_pdf.cluster_id.unique()) == list(range(n_clusters))
    assert result_pdf.groupby("x").cluster_id.nunique().eq(1).all()
    offsets = result_pdf[["x", "y"]] - result_pdf.groupby("cluster_id")[
        ["x", "y"]
    ].transform("mean")
    np.testing.assert_allclose(
        result_pdf.sq_distance, (offsets**2).sum(axis=1), atol=1e-9
    )


def test_correlation_is_null_when_undefined(spark):
    records = [(1, -2, 0.1, 5), (2, -4, 0.1, None), (4, -8, None, None)]
    df = make_df(spark, "a double, b double, flat double, lone double", *records)
    correlations = {
        (a, b): (n, r) for a, b, n, r in pairwise_correlations(df, df.columns).collect()
    }
    assert (
        correlations["a", "b"] == (3, pytest.approx(-1))
        and correlations["a", "b"][1] >= -1
    )
    assert (
        correlations["a", "flat"],
        correlations["a", "lone"],
        len(correlations),
    ) == ((2, None), (1, None), 6)


@pytest.mark.parametrize(
    ("n_rows", "second", "target"),
    [
        (3, "id * id", "sin(id)"),
        (50, "3 - id / 7", "sin(id)"),
        (50, "0.1d", "sin(id)"),
        (50, "id * id", "0.1d"),
    ],
    ids=["too few rows", "dependent features", "constant feature", "constant target"],
)
def test_least_squares_returns_null_estimates_for_degenerate_input(
    spark, n_rows, second, target
):
    df = spark.range(n_rows).selectExpr(
        "double(id) AS a", f"double({second}) AS b", f"{target} AS y"
    )
    expected = [(term, None, None, n_rows, None) for term in ("a", "b", "intercept")]
    assert collect_sorted(fit_least_squares(df, "y", ["a", "b"])) == expected


def test_logistic_regression_with_constant_feature_or_single_class(spark):
    df = make_df(
        spark,
        "x double, y boolean",
        (0.1, True),
        (0.1, False),
        (0.1, False),
        (0.1, False),
        (None, True),
    )
    assert collect_sorted(df.select(fit_logistic(df, "y", ["x"])).distinct()) == [
        (pytest.approx(0.25),),
        (None,),
    ]
    assert collect_sorted(
        df.select(fit_logistic(df.where("y"), "y", ["x"])).distinct()
    ) == [(None,)]
