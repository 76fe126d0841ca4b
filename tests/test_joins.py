"""Tests for join results and for distributing skewed keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from campanel.operators import alignment, joins
from campanel.operators.alignment import multiway_join
from campanel.operators.joins import (
    broadcast_if_small,
    as_of_join,
    lookup_join,
    repeat_rows,
)
from campanel.queries import features
from campanel.session import overriding
from tests.awkward_extracts import write_extracts
from tests.support import make_df, largest_task_share, collect_sorted

# Disable automatic broadcast joins and lower the AQE thresholds so that kilobyte-sized partitions can count as skewed.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def cluster(spark):
    with overriding(spark, SKEW_JOIN_CONF):
        yield spark


def make_keyed_df(spark, value_col: str, hot_key: str | None = None):
    # Using `id` directly would let Spark aggregate without a shuffle, which it cannot do for a table read from files.
    key_expr = f"if(id % 3 = 0, {hot_key or 'abs(id)'}, id)"
    return spark.range(30_000, numPartitions=16).selectExpr(
        f"{key_expr} AS key", f"sha2(string(id), 512) AS {value_col}"
    )


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_lookup_join_splits_hot_key_unlike_plain_join(cluster, hot_key):
    facts_df = make_keyed_df(cluster, "fact", hot_key)
    counts_df = make_keyed_df(cluster, "other").groupBy("key").count()
    assert largest_task_share(facts_df.join(counts_df, "key", "left")) > 0.33
    assert largest_task_share(lookup_join(facts_df, counts_df, ["key"])) < 0.1


@pytest.mark.parametrize(
    ("hot_frame", "hot_key", "how"),
    [("a", "1", "left"), ("a", "NULL", "left"), ("b", "1", "left"), ("b", "1", "full")],
)
def test_multiway_join_splits_hot_key_in_any_input(cluster, hot_frame, hot_key, how):
    dfs = [
        make_keyed_df(cluster, name, hot_key if name == hot_frame else None)
        for name in "abc"
    ]
    assert largest_task_share(multiway_join(dfs, "key", how)) < 0.1


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    facts_df = make_df(spark, "key string", ("a",), ("",), (None,))
    labels_df = make_df(spark, "key string, label int", ("a", 1), (None, 2))
    assert collect_sorted(lookup_join(facts_df, labels_df, ["key"])) == [
        ("", None),
        ("a", 1),
        (None, None),
    ]
    assert collect_sorted(lookup_join(facts_df, labels_df, ["key"], "anti")) == [
        ("",),
        (None,),
    ]
    assert collect_sorted(
        lookup_join(facts_df, labels_df, ["key"], "inner", match_nulls=True)
    ) == [("a", 1), (None, 2)]


@pytest.mark.parametrize("how", ["left", "full"])
@pytest.mark.parametrize("per_cell", [2, 10_000])
def test_multiway_join_matches_chained_outer_joins(spark, monkeypatch, how, per_cell):
    monkeypatch.setattr(alignment, "_COMBINATIONS_WHEN_CROWDED", per_cell)
    monkeypatch.setattr(alignment, "_COMBINATIONS_PER_CELL", per_cell)
    keys = {
        "a": [1, 1, 2, 5, None, 6, 6, 6],
        "b": [1, 1, 3, None, None, 6, 6],
        "c": [2, 3, 3, 4, 6, 6, 6, 6, 6],
    }
    a, b, c = (
        make_df(spark, f"{name} int, key int", *enumerate(values))
        for name, values in keys.items()
    )
    assert collect_sorted(multiway_join([a, b, c], "key", how)) == collect_sorted(
        a.join(b, "key", how).join(c, "key", how)
    )


@pytest.mark.parametrize(
    "query", [features.performance_rates, features.rates_outer_alignment]
)
def test_key_duplicated_in_every_series_is_split_across_tasks_by_default(
    spark, tmp_path, query
):
    rates = [float(rate) for rate in range(14)]
    tables = {
        "success_overall": [("1-2015", 1, 2015, "A", rate) for rate in rates],
        "success_cohorts": [
            ("1-2015", cohort, rate)
            for cohort in ("domestic", "international")
            for rate in rates
        ],
    }
    tables["attrition_cohorts"] = [
        *tables["success_cohorts"],
        *(("1-2015", "overall", rate) for rate in rates),
    ]
    joined_df = query(spark, write_extracts(tmp_path, tables))
    rows_per_task = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 14**6 and max(rows_per_task) < 0.2 * 14**6


def test_broadcast_if_small_respects_size_threshold(cluster, monkeypatch, capsys):
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", 400)
    for n_rows, expect_broadcast in [(10, True), (11, False)]:
        joined_df = cluster.range(100).join(
            broadcast_if_small(cluster.range(n_rows)), "id"
        )
        joined_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast
        assert joined_df.count() == n_rows
    cluster.range(100).join(
        broadcast_if_small(cluster.range(1).selectExpr("id", "repeat('x', 999)")), "id"
    ).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_as_of_join_ignores_future_rows_and_does_not_skip_null_values(spark):
    events_df = make_df(
        spark,
        "id string, year int",
        ("a", 2012),
        ("a", 2013),
        ("a", 2014),
        ("a", 2030),
        (None, 2014),
    )
    history_df = make_df(
        spark,
        "id string, year int, rate int",
        ("a", 2013, 7),
        ("a", 2015, None),
        (None, 2013, 9),
    )
    assert collect_sorted(as_of_join(events_df, history_df, "id", "year", "as_of")) == [
        ("a", 2012, None, None),
        ("a", 2013, 2013, 7),
        ("a", 2014, 2013, 7),
        ("a", 2030, 2015, None),
        (None, 2014, None, None),
    ]


def test_repeat_rows_across_chunk_boundaries(spark):
    counts = [1, 2, 9_999, 10_000, 10_001, 45_678]
    repeated_df = repeat_rows(
        make_df(spark, "times bigint", *zip(counts)), col("times")
    )
    copy_stats_df = repeated_df.groupBy("times").agg(
        F.count("*"), count_distinct("copy_no"), F.max("copy_no") + 1
    )
    assert collect_sorted(copy_stats_df) == [(count,) * 4 for count in counts]


def test_repeat_rows_distributes_copies_of_one_row_across_all_cores(spark):
    repeated_df = repeat_rows(
        make_df(spark, "times bigint", (1_000_000,)), col("times")
    )
    assert (
        largest_task_share(repeated_df)
        < 1 / spark.sparkContext.defaultParallelism + 0.02
    )
