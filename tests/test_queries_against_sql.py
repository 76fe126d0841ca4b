"""Test that every query with a SQL equivalent returns the same rows as its DuckDB statement."""

import pytest

from campanel.queries.catalog import QUERIES
from campanel.queries.statements import has_statement
from tests.awkward_extracts import write_extracts
from tests.support import assert_same_rows, get_result_columns, collect_sorted, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(QUERIES[name](spark, data_dir), run_sql(name, data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_schema_and_reference_sql_on_empty_input(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    assert result_df.dtypes == get_result_columns(name)
    assert_same_rows(result_df, run_sql(name, empty_dir))


def test_repeated_key_audit_counts_different_provider_names_as_distinct_versions(
    spark, tmp_path
):
    overall_rows = [
        ("1-2015", 1, 2015, name, rate)
        for name, rate in [("A", None), ("A", float("nan")), ("B", None)]
    ]
    extracts_dir = write_extracts(tmp_path, {"success_overall": overall_rows})
    assert collect_sorted(QUERIES["repeated_key_audit"](spark, extracts_dir)) == [
        ("success_all", "1-2015", 3, 2)
    ]
