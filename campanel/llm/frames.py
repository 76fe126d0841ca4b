"""Column and DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    when,
)

from campanel.operators.joins import broadcast_if_small, lookup_join
from campanel.sources.scratch import materialize


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit("")).alias("text")


def doc_id_type(docs: DataFrame) -> str:
    return docs.select("doc_id").schema[0].dataType.simpleString()


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except `doc_id` and `text` to avoid collisions with internal columns. Restore with `toDF`."""
    names = [
        name if name.lower() in ("doc_id", "text") else f"_other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return docs.toDF(*names)


def large_literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal from one JSON string that the optimizer constant-folds, rather than element by element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""
    n_steps = log2(size(sorted_array) + 0.5).cast("int") + 1
    steps = F.slice(
        large_literal([2**power for power in range(30, -1, -1)], "array<int>"),
        32 - n_steps,
        n_steps,
    )

    def binary_search(target: Column) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda n, step: when(
                get(sorted_array, n + step - 1) < target, n + step
            ).otherwise(n),
        )

    return let(value, binary_search)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per key, ordered by `order_by`, spreading skewed keys across tasks.

    Rows are range-partitioned and numbered within each partition, then offset by the key's row count in
    preceding partitions.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    n_preceding = F.sum("n").over(Window.partitionBy(*keys).orderBy("_range")) - col(
        "n"
    )
    offsets_df = (
        sorted_df.groupBy(*keys, "_range")
        .agg(count("*").alias("n"), F.min("_serial").alias("first"))
        .select(*keys, "_range", (n_preceding - col("first")).alias("_shift"))
    )
    joined_df = lookup_join(
        sorted_df,
        broadcast_if_small(offsets_df),
        [*keys, "_range"],
        "inner",
        match_nulls=True,
    )
    return joined_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )
