"""Sort-based exact deduplication using only DataFrame operations.

Rows are range-partitioned by content, with sampled boundaries that give each range a similar row count. Spark's
external sort makes duplicates adjacent within a range, and comparing each row's full content with the previous row's
finds the start of each run of duplicates. Hashes are only used for partitioning, never to decide equality.

A boundary may fall between copies of the same text, so a heavily skewed group is spread over many ranges. Runs split
this way are merged afterwards, again by comparing their full content.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    exists,
    expr,
    first,
    greatest,
    lag,
    last,
    lit,
    lower,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    spark_partition_id,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from campanel.llm.frames import (
    count_below,
    large_literal,
    alias_passthrough_columns,
    text_or_empty,
)
from campanel.operators.joins import broadcast_if_small
from campanel.session import get_shuffle_partitions
from campanel.sources.scratch import materialize

Normaliser = Callable[[Column], Column]

_DEDUP_COLUMNS = ("keep_id", "group_size", "kept")
_KEEP_ORDERINGS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}
_KEY_PREFIX_BYTES = 16
# Ranges are hash-partitioned across tasks, so the load is only balanced if each task gets several.
_RANGES_PER_TASK = 8
_MAX_RANGES = 2**17
_SAMPLES_PER_RANGE = 8


def unchanged(text: Column) -> Column:
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse each run of Unicode whitespace to one space, and trim."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def mark_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: str = "smallest"
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row, replacing any existing columns with those names.

    Rows are duplicates if their normalised texts are byte-identical; null and empty texts form one group. Exactly
    one row per group is `kept`, even if entire rows repeat: the one with the 'smallest' or 'largest' `doc_id`.
    A row with a null id is kept only if its group has no non-null id.
    """
    docs = docs.drop(*_DEDUP_COLUMNS)
    return _with_dedup_columns(alias_passthrough_columns(docs), normalise, keep).toDF(
        *docs.columns, *_DEDUP_COLUMNS
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: str = "smallest"
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as `kept`, with their original columns unchanged."""
    return (
        _with_dedup_columns(alias_passthrough_columns(docs), normalise, keep)
        .filter("kept")
        .drop(*_DEDUP_COLUMNS)
        .toDF(*docs.columns)
    )


def _with_dedup_columns(docs: DataFrame, normalise: Normaliser, keep: str) -> DataFrame:
    if keep not in _KEEP_ORDERINGS:
        raise ValueError(f"keep must be one of {sorted(_KEEP_ORDERINGS)}, not {keep!r}")
    keep_order = _KEEP_ORDERINGS[keep]
    content = text_or_empty(normalise(text_or_empty())).cast("binary")
    partitioned_df = _assign_range_partitions(docs, content)

    interior_df = _mark_duplicate_runs(
        partitioned_df.filter("NOT on_splitter"), content, keep_order
    )
    boundary_df = materialize(
        _mark_duplicate_runs(partitioned_df.filter("on_splitter"), content, keep_order)
    )
    content_window = Window.partitionBy("content")
    ordered_window = content_window.orderBy(keep_order("keep_id"), "range")
    groups_df = boundary_df.filter("kept").select(
        "range",
        "run",
        first("keep_id").over(ordered_window).alias("keep_id"),
        F.sum("group_size").over(content_window).alias("group_size"),
        (row_number().over(ordered_window) == 1).alias("is_best_run"),
    )
    merged_df = (
        boundary_df.drop("keep_id", "group_size")
        .join(broadcast_if_small(groups_df), ["range", "run"])
        .withColumn("kept", col("kept") & col("is_best_run"))
    )
    return interior_df.select(*docs.columns, *_DEDUP_COLUMNS).union(
        merged_df.select(*docs.columns, *_DEDUP_COLUMNS)
    )


def _assign_range_partitions(df: DataFrame, content: Column) -> DataFrame:
    """Add each row's `range`, and an `on_splitter` flag that is true if other ranges may hold the same content.

    Partition keys stay short regardless of text length. They consist of a content prefix, a hash that separates
    texts with the same prefix, and a salt that spreads duplicates.
    """
    prefix = rpad(
        F.hex(substring(content, 1, _KEY_PREFIX_BYTES)), 2 * _KEY_PREFIX_BYTES, " "
    )
    content_key = concat(prefix, lpad(F.hex(xxhash64(content)), 16, "0"))
    salted_key = concat("content_key", F.hex(xxhash64("doc_id", spark_partition_id())))

    n_ranges = min(
        _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_RANGES
    )
    sample_df = df.sample(
        fraction=min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(df.count(), 1)), seed=0
    )
    sampled_keys = sorted(
        row[0]
        for row in sample_df.withColumn("content_key", content_key)
        .select(salted_key)
        .collect()
    )
    range_bounds = large_literal(
        sampled_keys[_SAMPLES_PER_RANGE - 1 :: _SAMPLES_PER_RANGE], "array<string>"
    )

    adjacent_bounds = F.slice(range_bounds, greatest("range", lit(1)), 2)
    return (
        df.withColumn("content_key", content_key)
        .withColumn("key", salted_key)
        .withColumn("range", count_below(range_bounds, col("key")))
        .withColumn(
            "on_splitter",
            exists(adjacent_bounds, lambda bound: bound.startswith(col("content_key"))),
        )
        .drop("content_key", "key")
    )


def _mark_duplicate_runs(
    partitioned_df: DataFrame, content: Column, keep_order: Callable[[str], Column]
) -> DataFrame:
    """Mark runs of duplicates within each range, in one shuffle and one sort. Only a run's first row has `content`."""
    range_window = Window.partitionBy("range")
    ordered_window = range_window.orderBy("content", keep_order("doc_id"))
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_run_start = ~col("content").eqNullSafe(lag("content").over(ordered_window))
    next_start = coalesce(
        expr("lead(head) IGNORE NULLS").over(ordered_window)["at"],
        count("*").over(range_window) + 1,
    )
    return (
        partitioned_df.repartition("range")
        .withColumn("content", content)
        .withColumn(
            "head",
            when(
                is_run_start,
                struct(row_number().over(ordered_window).alias("at"), "doc_id"),
            ),
        )
        .withColumns(
            {
                "first": last("head", ignorenulls=True).over(running_window),
                "next_start": next_start,
            }
        )
        .select(
            *partitioned_df.columns,
            col("first.at").alias("run"),
            when(col("head").isNotNull(), col("content")).alias("content"),
            col("first.doc_id").alias("keep_id"),
            (col("next_start") - col("first.at")).alias("group_size"),
            col("head").isNotNull().alias("kept"),
        )
    )
