"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from campanel import Extracts
from campanel.plans.panel import build_raw_panel
from campanel.queries.catalog import QUERIES
from campanel.session import overriding


@pytest.fixture
def plan(spark, sample_dir, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""

    def explain(query_name: str) -> str:
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with overriding(spark, conf):
            QUERIES[query_name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan_text: str, source: str) -> list[str]:
    return [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and f"{source}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    ["postgrad_share", "field_mix_profile", "field_share_grid", "load_reconciliation"],
)
def test_load_features_use_one_scan_and_one_shuffle_with_partial_aggregation(
    plan, name
):
    plan_text = plan(name)
    assert (
        plan_text.count("FileScan"),
        plan_text.count("Exchange"),
        plan_text.count("HashAggregate"),
    ) == (1, 1, 2)


def test_panel_scans_student_load_once_with_column_pruning_and_pushes_down_filters(
    plan,
):
    plan_text = plan("panel_survivors")
    (load_scan,) = find_file_scans(plan_text, "student_load")
    columns = re.findall(r"(\w+):\w+", load_scan.partition("ReadSchema: ")[2])
    assert columns == [
        "code_year",
        "course_level",
        "citizenship",
        "primary_bfoe",
        "eftsl",
    ]
    assert (
        "GreaterThanOrEqual(ref_year,2013)"
        in find_file_scans(plan_text, "success_overall")[0]
    )
    assert all(
        "EqualTo(cohort," in scan
        for scan in find_file_scans(plan_text, "attrition_cohorts")
    )


@pytest.mark.parametrize(
    "name",
    [
        "panel_survivors",
        "decision_flags",
        "panel_row_funnel",
        "load_file_audit",
        "measure_correlations",
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_window_or_python_udf(
    plan, name
):
    assert not re.findall("Broadcast|Cartesian|Window|Python|collect_list", plan(name))


@pytest.mark.parametrize("name", ["panel_raw", "panel_survivors"])
def test_each_input_is_shuffled_once_on_code_year_with_no_downstream_shuffle(
    plan, name
):
    lines, top_exchanges, exchange_depth = (
        re.findall(r"(?m)^[ :]*[+:]- .*", plan(name)),
        [],
        float("inf"),
    )
    for line in lines:
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent <= exchange_depth:
            exchange_depth = indent if "Exchange" in line else float("inf")
            top_exchanges += [line] * ("Exchange" in line)
    assert (
        len(top_exchanges)
        == sum("Exchange" in line and "code_year" in line for line in lines)
        == 8
    )
    assert all("hashpartitioning(code_year" in line for line in top_exchanges)


def test_decision_flags_avoid_round_robin_shuffle_for_typical_input(plan):
    assert "RoundRobin" not in plan("decision_flags")


def test_single_year_panel_filters_inputs_with_broadcast_semi_join_before_shuffle(
    spark, sample_dir, capsys
):
    with overriding(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        build_raw_panel(Extracts(spark, sample_dir), years=[2015]).explain()
    plan_text = capsys.readouterr().out
    for source in ("student_load", "success_cohorts", "attrition_cohorts"):
        pre_shuffle_plan = plan_text.partition(f"{source}.parquet")[0].rpartition(
            "Exchange hashpartitioning"
        )[2]
        assert (
            "BroadcastHashJoin" in pre_shuffle_plan and "LeftSemi" in pre_shuffle_plan
        )
