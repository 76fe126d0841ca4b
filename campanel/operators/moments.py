"""Sums and cross-products of numeric columns: the sufficient statistics for fitting regressions.

Each task converts its Arrow batches to NumPy matrices and accumulates small arrays, which Spark then sums
element-wise. For more than a few columns, this is much faster than one SQL aggregate per cross-product.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    when,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BUFFERED_GROUPS = 10_000
_CELLS_PER_CHUNK = 2000


class Profile(NamedTuple):
    """Row count, plus each column's non-null count, mean and maximum absolute value (the last two NaN if all null)."""

    n_rows: int
    n_observed: np.ndarray
    means: np.ndarray
    magnitudes: np.ndarray


def profile_columns(df: DataFrame, columns: Sequence[str]) -> Profile:
    """Compute summary statistics for the columns in a single pass."""
    agg_templates = ("count(`{}`)", "avg(`{}`)", "max(abs(`{}`))")
    agg_exprs = [
        f"array({', '.join(template.format(column) for column in columns)})"
        for template in agg_templates
    ]
    n_rows, counts, means, magnitudes = df.selectExpr("count(*)", *agg_exprs).first()
    return Profile(
        n_rows,
        np.array(counts),
        np.array(means, dtype=float),
        np.array(magnitudes, dtype=float),
    )


def as_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns of a batch to a matrix of doubles, with nulls as NaN."""
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns]
    ).astype(float, copy=False)


def aggregate_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    reducers: Sequence[str],
) -> list[np.ndarray]:
    """Summarise each batch as fixed-size arrays, then reduce each array across batches by 'sum' or 'max'.

    Returns the flattened arrays, which are empty if `df` is empty.
    """
    ufuncs = [{"sum": np.add, "max": np.maximum}[name] for name in reducers]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = []
        for batch in filter(len, batches):
            arrays = summarise(batch)
            totals = (
                [
                    merge(a, b)
                    for merge, a, b in zip(ufuncs, totals, arrays, strict=True)
                ]
                if totals
                else arrays
            )
        for array_index, array in enumerate(totals):
            chunks = np.split(
                array.ravel().astype(float),
                range(_CELLS_PER_CHUNK, array.size, _CELLS_PER_CHUNK),
            )
            yield pa.record_batch(
                {
                    "part": [array_index] * len(chunks),
                    "piece": range(len(chunks)),
                    "cells": chunks,
                }
            )

    is_max = col("part").isin(
        [array_index for array_index, name in enumerate(reducers) if name == "max"]
    )
    partials_df = df.mapInArrow(
        aggregate_partition, "part bigint, piece bigint, cells array<double>"
    )
    totals_df = _aggregate_elementwise(
        partials_df,
        ["part", "piece"],
        when(is_max, F.max("value")).otherwise(F.sum("value")),
    )
    arrays = [[] for _ in reducers]
    for array_index, _, values in sorted(totals_df.collect()):
        arrays[array_index].extend(values)
    return [np.array(values) for values in arrays]


def group_moments(
    df: DataFrame,
    group_type: str,
    get_keys_and_design: Callable[[pa.RecordBatch], tuple[pa.Array, np.ndarray]],
) -> DataFrame:
    """Compute the moment matrix Z'Z for each `group`, flattened into the `moments` array column.

    `get_keys_and_design` returns a batch's group keys and its `centred_design` matrix Z. The last row of Z'Z
    therefore holds the column sums followed by the row count. Moments are additive across groups.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            keys, design = get_keys_and_design(batch)
            encoded_keys = keys.dictionary_encode(null_encoding="encode")
            codes = encoded_keys.indices.to_numpy()
            blocks = np.split(design[np.argsort(codes)], np.cumsum(np.bincount(codes)))
            for key, block in zip(
                encoded_keys.dictionary.to_pylist(), blocks, strict=False
            ):
                totals[key] += (block.T @ block).ravel()
            if len(totals) > _MAX_BUFFERED_GROUPS:
                yield _flush_totals(totals, keys.type)
        if totals:
            yield _flush_totals(totals, keys.type)

    partials_df = df.mapInArrow(
        aggregate_partition, f"`group` {group_type}, cells array<double>"
    )
    return _aggregate_elementwise(
        partials_df, ["group"], F.sum("value")
    ).withColumnRenamed("cells", "moments")


def table_moments(
    df: DataFrame, columns: Sequence[str], means: np.ndarray
) -> np.ndarray:
    """Compute the moment matrix described in `group_moments` over the whole table."""
    width = len(columns) + 1

    def compute_batch_moments(batch: pa.RecordBatch) -> list[np.ndarray]:
        design = centred_design(as_matrix(batch, columns), means)
        return [design.T @ design]

    (moments,) = aggregate_batches(df.select(*columns), compute_batch_moments, ["sum"])
    return moments.reshape(width, width) if moments.size else np.zeros((width, width))


def pair_extents(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Compute pairwise count, sum, maximum and negated minimum matrices.

    Entry [a, b] aggregates column b over the rows where both columns are non-null.
    """
    stats = []
    for rows in _non_null_rows_per_column(batch):
        extrema = (np.fmax.reduce(signed, initial=-np.inf) for signed in (rows, -rows))
        stats.append(
            [np.sum(~np.isnan(rows), axis=0), np.nansum(rows, axis=0), *extrema]
        )
    return list(np.stack(stats, axis=1))


def pair_scatter(batch: pa.RecordBatch, means: np.ndarray) -> list[np.ndarray]:
    """Compute pairwise sums of squares and cross-products, centred on the pairwise `means`.

    Entry [a, b] sums the squares of column b, or its products with column a, over the rows where both are non-null.
    """
    stats = []
    for a, rows in enumerate(_non_null_rows_per_column(batch)):
        centred = rows - means[a]
        stats.append(
            [
                np.nansum(centred * other, axis=0)
                for other in (centred, rows[:, [a]] - means[:, a])
            ]
        )
    return list(np.stack(stats, axis=1))


def _non_null_rows_per_column(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    values = as_matrix(batch, batch.schema.names)
    return (values[~np.isnan(column)] for column in values.T)


def centred_design(values: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Build a design matrix: subtract `means`, set missing values to 0 (the mean), and append an intercept column."""
    return np.column_stack(
        [np.where(np.isnan(values), 0.0, values - means), np.ones(len(values))]
    )


def _aggregate_elementwise(
    partials_df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Aggregate each key's fixed-length `cells` arrays element-wise.

    Each task contributes about one array per key, regardless of its row count.
    """
    return (
        partials_df.repartition(*keys)
        .select(*keys, posexplode("cells").alias("cell", "value"))
        .groupBy(*keys, "cell")
        .agg(agg_expr.alias("value"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("cell", "value")))["value"].alias("cells"))
    )


def _flush_totals(totals: dict, key_type: pa.DataType) -> pa.RecordBatch:
    batch = pa.record_batch(
        {"group": pa.array(list(totals), key_type), "cells": list(totals.values())}
    )
    totals.clear()
    return batch
