"""Composition metrics for amounts split across categories: top categories, their share, entropy and Gini impurity."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    log2,
    try_divide,
    when,
)

from campanel.functions.numeric import row_total, total
from campanel.operators.joins import broadcast_if_small, lookup_join


def top_column_names(columns: Sequence[str], max_column: str) -> Column:
    """Return the names of the columns equal to `max_column`, or an empty array if its value is not positive."""
    names = ", ".join(
        f"if(`{column}` = `{max_column}`, '{column}', '')" for column in columns
    )
    return expr(f"if(`{max_column}` > 0, array_remove(array({names}), ''), array())")


def with_composition_metrics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add composition metrics to wide-format data with one amount column per category.

    Adds `total`, `leader`, `leader_share`, `entropy` (in bits) and `gini_impurity`. Ties produce one row per
    leader. All five are null if no amount is positive, and the last three are null if the total is 0.
    """
    shares = {
        f"_share_{i}": expr(f"try_divide(`{column}`, total)")
        for i, column in enumerate(columns)
    }
    entropy = 0.0 - _sum_of(f"coalesce({share} * log2({share}), 0)" for share in shares)
    return (
        df.withColumn("_largest", greatest(*columns))
        .withColumn("total", when(col("_largest") > 0, row_total(columns)))
        .withColumns(shares)
        .withColumns(
            {
                "leader_share": try_divide("_largest", "total"),
                "entropy": when(col("total") != 0, entropy),
                "gini_impurity": _sum_of(
                    f"{share} * (1 - {share})" for share in shares
                ),
                "leader": explode_outer(top_column_names(columns, "_largest")),
            }
        )
        .drop("_largest", *shares)
    )


def compute_concentration(
    df: DataFrame, keys: Sequence[str], amount_column: str
) -> DataFrame:
    """Compute concentration metrics per group from long-format data with one positive amount per member.

    Returns each group's top rows by amount, including ties, with `n_members`, `total`, `leader_share`, `entropy` (in
    bits) and `gini_impurity`. All are derived from simple aggregates, so no group is collected into a single task.
    `df` is read twice.
    """
    value = col(amount_column)
    group_sum = F.sum(amount_column)
    n_members = count(amount_column)
    entropy = log2(group_sum) - F.sum(value * log2(value)) / group_sum
    group_metrics = df.groupBy(*keys).agg(
        F.max(amount_column).alias(amount_column),
        n_members.alias("n_members"),
        total(amount_column).alias("total"),
        (F.max(amount_column) / group_sum).alias("leader_share"),
        greatest(lit(0.0), least(entropy, log2(n_members))).alias("entropy"),
        (1 - F.sum(value * value) / (group_sum * group_sum)).alias("gini_impurity"),
    )
    return lookup_join(
        df,
        broadcast_if_small(group_metrics),
        [*keys, amount_column],
        "inner",
        match_nulls=True,
    )


def _sum_of(terms: Iterable[str]) -> Column:
    return expr(" + ".join(terms))
