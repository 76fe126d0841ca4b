"""Exact ranks and medians for groups too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, spark_partition_id

from campanel.operators.joins import broadcast_if_small, lookup_join
from campanel.sources.scratch import materialize


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute `n_equal`, `n_at_most` and the group total `n_values` for each distinct non-null value in each group.

    Rows are first aggregated by value so frequent values cannot cause skew. The distinct values are then evenly
    range-partitioned, and each partition's running total is offset by the totals of the preceding partitions.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n_equal"))
    )
    # Range boundaries are sampled, so materialize to ensure both uses below see the same partitions.
    ranged_df = materialize(
        counts_df.repartitionByRange(*keys, value_col).withColumn(
            "_slice", spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*keys)
    offsets_df = (
        ranged_df.groupBy(*keys, "_slice")
        .agg(F.sum("n_equal").alias("n"))
        .select(
            *keys,
            "_slice",
            (F.sum("n").over(group_window.orderBy("_slice")) - col("n")).alias(
                "_offset"
            ),
            F.sum("n").over(group_window).alias("n_values"),
        )
    )
    running_count = F.sum("n_equal").over(
        Window.partitionBy(*keys, "_slice").orderBy(value_col)
    )
    return lookup_join(
        ranged_df,
        broadcast_if_small(offsets_df),
        [*keys, "_slice"],
        "inner",
        match_nulls=True,
    ).select(
        *keys,
        value_col,
        "n_equal",
        (col("_offset") + running_count).alias("n_at_most"),
        "n_values",
    )


def with_percentile_ranks(
    df: DataFrame, keys: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Add percentile ranks: the fraction of the group's non-null values less than or equal to the row's value.

    `rank_cols` maps each input column to its output column. A null value or key gives a null rank. `df` is read twice.
    """
    unpivoted_df = df.unpivot(list(keys), list(rank_cols), "_column", "_value")
    ranks_df = materialize(
        cumulative_counts(unpivoted_df, [*keys, "_column"], "_value").select(
            *keys,
            "_column",
            "_value",
            (col("n_at_most") / col("n_values")).alias("_rank"),
        )
    )
    for value_col, rank_col in rank_cols.items():
        lookup_df = ranks_df.filter(col("_column") == value_col).drop("_column")
        df = lookup_join(
            df,
            lookup_df.withColumnsRenamed({"_value": value_col, "_rank": rank_col}),
            [*keys, value_col],
        )
    return df


def group_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of each group with a non-null value, averaging the middle two for an even count."""
    midpoint = col("n_values") / 2
    is_middle = midpoint.between(col("n_at_most") - col("n_equal"), col("n_at_most"))
    return (
        cumulative_counts(df, keys, value_col)
        .filter(is_middle)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )
