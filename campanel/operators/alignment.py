"""Skew-aware outer join of multiple DataFrames on a key that may be duplicated in all of them.

Each key produces as many rows as the product of its per-input counts. Adaptive query execution (AQE) only sees a
join's input size, so it would let a single task expand a few dozen rows into millions. Rows are therefore counted per
key first to detect skew.
"""

from collections.abc import Sequence
from functools import reduce
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
)

from campanel.operators.joins import broadcast_if_small, lookup_join, repeat_rows, stack
from campanel.session import get_shuffle_partitions
from campanel.sources.scratch import materialize

_COMBINATIONS_WHEN_CROWDED = 10_000
_COMBINATIONS_PER_CELL = 1000


def multiway_join(
    dfs: Sequence[DataFrame],
    key: str,
    how: str = "full",
    counted: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Join `dfs` on `key`, returning one row per combination of matching rows. Null keys never match.

    'full' keeps all keys, 'left' those of the first input. Non-skewed keys use regular joins with shared partitioning.

    A left join accepts `counted`: cheap proxies for the leading inputs, with similar row counts per key. The remaining
    inputs are then assumed to have few rows per key. Proxies only affect how work is distributed, not the result.
    """
    counted = counted if counted and how == "left" else dfs
    preserved_dfs = {"full": dfs, "left": dfs[:1]}[how]
    has_key = col(key).isNotNull()
    counts = (
        stack([df.selectExpr(key, f"{i} AS frame") for i, df in enumerate(counted)])
        .groupBy(key)
        .agg(
            expr(
                f"array({', '.join(f'count_if(frame = {i})' for i in range(len(counted)))}) AS counts"
            )
        )
    )
    combinations = " * ".join(f"greatest(counts[{i}], 1d)" for i in range(len(counted)))
    is_skewed = expr(
        f"if({key} IS NULL, array_max(counts), {combinations}) >= {_COMBINATIONS_WHEN_CROWDED}"
    )

    non_skewed_dfs, skew_results = list(dfs), []
    if not counts.filter(is_skewed).isEmpty():
        skewed_keys = broadcast_if_small(counts.filter(is_skewed & has_key))
        non_skewed_dfs = [
            df.filter(has_key).join(skewed_keys, key, "anti") for df in dfs
        ]
        grid_keys = broadcast_if_small(
            skewed_keys.join(stack(preserved_dfs).select(key).distinct(), key, "semi")
        )
        skew_results = (
            [] if grid_keys.isEmpty() else [_grid_join_skewed_keys(dfs, key, grid_keys)]
        )
    elif how == "left":
        return _join_all(dfs, [key], "left")

    all_keys = (
        [counts.filter(has_key & ~is_skewed).select(key)] if how == "full" else []
    )
    joined = _join_all([*all_keys, *non_skewed_dfs], [key], "left")
    return stack(
        [joined, *skew_results, *(df.filter(~has_key) for df in preserved_dfs)]
    )


def _join_all(dfs: Sequence[DataFrame], keys: list[str], how: str) -> DataFrame:
    return reduce(lambda left, right: left.join(right, keys, how), dfs)


def _grid_join_skewed_keys(
    dfs: Sequence[DataFrame], key: str, skewed_keys: DataFrame
) -> DataFrame:
    """Join the rows of `skewed_keys` using a grid (hypercube) join (Afrati and Ullman, 2010).

    Each input's rows for a key are salted into slices. A grid cell combines one slice from each input, and each row
    is replicated to all cells containing its slice, so every combination is produced in exactly one cell.
    """
    n_duplicated_inputs = size(F.filter("counts", lambda count: count > 1))
    rows_per_slice = F.pow(
        lit(_COMBINATIONS_PER_CELL), 1 / greatest(n_duplicated_inputs, lit(1))
    )
    n_slices = [
        greatest(ceil(get("counts", i) / rows_per_slice), lit(1))
        for i in range(len(dfs))
    ]
    grid = skewed_keys.select(key, array(*n_slices).alias("_slices"))
    slices = [col("_slices")[i] for i in range(len(dfs))]

    def replicate_to_cells(i: int, df: DataFrame) -> DataFrame:
        rows = materialize(
            lookup_join(df, grid, [key], "inner").withColumn(
                "_serial", monotonically_increasing_id()
            )
        )
        placeholders = grid.join(rows.select(key).distinct(), key, "anti").withColumn(
            "_serial", lit(0)
        )
        stride = prod(slices[:i], start=lit(1))
        copy_no = col("copy_no")
        cell = (
            (copy_no - copy_no % stride) * slices[i]
            + col("_serial") % slices[i] * stride
            + copy_no % stride
        )
        replicated = repeat_rows(
            stack([rows, placeholders]), prod(slices[i + 1 :], start=stride)
        )
        # Set the partition count explicitly, or AQE would coalesce the cells, which are tiny before the join.
        n_partitions = get_shuffle_partitions(df.sparkSession)
        return replicated.select(*df.columns, cell.alias("_cell")).repartition(
            n_partitions, key, "_cell"
        )

    return _join_all(
        [replicate_to_cells(i, df) for i, df in enumerate(dfs)], [key, "_cell"], "inner"
    ).drop("_cell")
