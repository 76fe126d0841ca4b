"""Shared test helpers for building DataFrames and comparing results."""

import tomllib
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from campanel.queries.statements import build_statement
from campanel.sources.schemas import SCHEMAS
from campanel.sources.scratch import create_small_df

_RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text(encoding="utf-8")
)


def get_result_columns(query_name: str) -> list[tuple[str, str]]:
    """Return a query's expected output schema as (column name, type) pairs."""
    return [tuple(column.split()) for column in _RESULT_COLUMNS[query_name].split(",")]


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's DuckDB statement against the extracts in `data_dir`."""
    with duckdb.connect() as connection:
        for source in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{source}.parquet").create_view(source)
        return connection.sql(build_statement(query_name)).to_arrow_table()


def make_df(spark: SparkSession, ddl: str, *records: tuple) -> DataFrame:
    return create_small_df(spark, records, ddl)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition of the final stage."""
    partition_sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows that the session's tasks read from files while `action` runs."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order. Null and NaN are distinct."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names,
        _sort_for_comparison(actual),
        _sort_for_comparison(expected),
        strict=True,
    ):
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            expected_col = expected_col.cast(actual_col.type)
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _to_arrow(table) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_for_comparison(table: pa.Table) -> list[pa.ChunkedArray]:
    """Sort by the non-float columns, then by a weighted sum of the floats so rounding errors do not reorder rows."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    weights = np.random.default_rng(0).uniform(1, 2, len(float_columns))
    weighted_sum = np.zeros(table.num_rows)
    for weight, name in zip(weights, float_columns, strict=True):
        weighted_sum += weight * np.nan_to_num(table[name].to_numpy(), nan=-np.pi)
    sort_keys = table.append_column("_blend", pa.array(weighted_sum)).drop_columns(
        float_columns
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    ).columns
