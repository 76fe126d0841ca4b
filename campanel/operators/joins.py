"""Join operators that tolerate skewed keys.

Adaptive query execution (AQE) splits a skewed join key across tasks, but only if both inputs come directly from a
shuffle, and never on the null-padded side of an outer join. These operators are designed to meet both conditions.
None of them forces a broadcast without first checking or bounding the size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    last,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from campanel.session import get_shuffle_partitions
from campanel.sources.scratch import materialize

_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32
_COPIES_PER_CHUNK = 1000
_BITMAP_WORDS = 2**16


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup `table` with only a few rows per key.

    `how` is 'left', 'inner', 'semi' or 'anti'. Null keys never match unless `match_nulls` is set.
    """
    if not match_nulls:
        table = table.dropna(subset=list(keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    # Null-safe equality hashes the keys differently from groupBy. This forces a new shuffle even if the table was
    # just aggregated by the same keys, which lets AQE split skewed keys in `df`.
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a table whose size Spark cannot estimate, and add a broadcast hint if it is small.

    AQE would make the same choice, but only after shuffling the large side of the join. Larger tables fall back to
    a shuffle join. Size is estimated from the values, since compression makes file sizes unreliable.
    """
    stored = materialize(table)
    row_bytes = sum(
        map(_estimate_value_bytes, table.schema), lit(_ROW_OVERHEAD_BYTES).cast("long")
    )
    return (
        broadcast(stored)
        if (stored.agg(F.sum(row_bytes)).first()[0] or 0) <= _BROADCAST_BYTES
        else stored
    )


def _estimate_value_bytes(field: StructField) -> Column:
    value = col(f"`{field.name}`")
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(8)
    return 8 + coalesce(octet_length(value), lit(0))


def build_key_bitmap(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a bitmap of key hashes (a single-hash Bloom filter) whose size is bounded regardless of key count."""
    word_index, bit_mask = _bitmap_position(keys)
    return table.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))


def filter_by_bitmap(
    df: DataFrame, bitmap: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Keep rows whose keys may be in a `build_key_bitmap` bitmap, or the rest with `how='anti'`, without a shuffle.

    There are no false negatives, even for null keys, but false positives are possible, so an exact join must follow.
    """
    word_index, bit_mask = _bitmap_position(keys)
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0),
        how,
    )


def _bitmap_position(keys: Sequence[str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*keys)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    return pmod(key_hash, lit(_BITMAP_WORDS)), bit_mask


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def overwrite_columns(
    df: DataFrame, table: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace `columns` with the values from the `table` row matching on `keys`, or null if there is no match."""
    return lookup_join(df.drop(*columns), table.select(*keys, *columns), keys).select(
        *df.columns
    )


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    entity_col: str,
    period_col: str,
    as_of_col: str,
) -> DataFrame:
    """Join each row to its entity's latest `history_df` record at or before the row's period.

    Both inputs must already be reduced to a few rows per entity and period, because each entity is sorted in a
    single task. The matched period is returned in `as_of_col`.
    """
    value_cols = [
        column
        for column in history_df.columns
        if column not in (entity_col, period_col)
    ]
    history_structs_df = history_df.dropna(subset=[entity_col, period_col]).select(
        entity_col,
        period_col,
        struct(col(period_col).alias(as_of_col), *value_cols).alias("_known"),
    )
    as_of_window = Window.partitionBy(entity_col).orderBy(period_col)
    return (
        stack([df, history_structs_df])
        .withColumn("_latest", last("_known", ignorenulls=True).over(as_of_window))
        .filter(col("_known").isNull())
        .select(*df.columns, "_latest.*")
    )


def repeat_rows(
    df: DataFrame, n_copies: Column, at_most: int | None = None
) -> DataFrame:
    """Repeat each row `n_copies` times (at least once), numbering the copies from 0 in `copy_no`.

    Small counts are exploded without a shuffle. Large counts are split into chunks and repartitioned, which reads
    `df` a second time. That read is skipped if `at_most`, an upper bound on `n_copies`, rules out large counts.
    """
    max_index = greatest(n_copies - 1, lit(0))
    start = col("_chunk_start")
    copy_indices = explode(sequence(lit(0), max_index))
    if at_most is not None and at_most <= _COPIES_PER_CHUNK:
        return df.withColumn("copy_no", copy_indices)
    chunked_df = (
        df.filter(max_index >= _COPIES_PER_CHUNK)
        .withColumn(
            "_chunk_start", explode(sequence(lit(0), max_index, lit(_COPIES_PER_CHUNK)))
        )
        # Set the partition count explicitly, or AQE would coalesce the chunks, which are tiny until exploded.
        .repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn(
            "copy_no",
            explode(sequence(start, least(start + _COPIES_PER_CHUNK - 1, max_index))),
        )
        .drop("_chunk_start")
    )
    return (
        df.filter(max_index < _COPIES_PER_CHUNK)
        .withColumn("copy_no", copy_indices)
        .union(chunked_df)
    )
