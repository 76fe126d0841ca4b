"""Exact similarity join for strings within edit distance 2, without a cross join.

Split one string into blocks. Two edits affect at most two blocks, so the other string contains all remaining blocks
unchanged, shifted by at most one character per edit. Each string therefore gets one signature per pair of omitted
blocks, and only strings that share a signature are compared.

A signature covers nearly the whole string, so common words alone do not produce candidate pairs. If many strings still
share a signature, they differ only in the omitted blocks, and the search recurses on those blocks.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

from campanel.operators.joins import lookup_join
from campanel.sources.scratch import materialize

MAX_EDITS = 2

_MAX_BLOCKS = 16
_MOST_TEXTS_PER_SIGNATURE = 100
_VARIANTS_PER_TASK = 200_000


def edit_distance_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs of left and right strings with a Levenshtein distance of at most `MAX_EDITS`.

    The inputs each have one string column, named differently; the result has both, plus `distance`. Duplicates and
    nulls are ignored. Both are read several times. Pass the smaller as `left`, which is hashed nine times as often.
    """
    (left_name,), (right_name,) = left.columns, right.columns
    left, right = left.dropna().distinct(), right.dropna().distinct()
    search_inputs = (
        side.select(
            xxhash64(name).alias("id"),
            lit(0).alias("signature"),
            col(name).alias("text"),
        )
        for side, name in ((left, left_name), (right, right_name))
    )
    return (
        _candidate_pairs(*search_inputs)
        .distinct()
        .join(left, col("left_id") == xxhash64(left_name))
        .join(right, col("right_id") == xxhash64(right_name))
        .select(
            left_name,
            right_name,
            levenshtein(left_name, right_name, MAX_EDITS).alias("distance"),
        )
        .filter(col("distance") >= 0)
    )


def _candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return candidate id pairs, recursing on skewed signatures unless all their pairs are guaranteed to match."""
    left, right = _signatures(left, shifts=[-1, 0, 1]), _signatures(right, shifts=[0])
    signature_counts = (
        right.filter(F.length("text") > MAX_EDITS).groupBy("signature").count()
    )
    skewed = materialize(
        signature_counts.filter(col("count") > _MOST_TEXTS_PER_SIGNATURE)
    )

    non_skewed = lookup_join(right, skewed, ["signature"], "anti").selectExpr(
        "signature", "id AS right_id"
    )
    # Force a sort-merge join: Spark estimates an exploded table's size from its input and would broadcast it.
    pairs = left.join(non_skewed.hint("merge"), "signature").selectExpr(
        "id AS left_id", "right_id"
    )
    if skewed.isEmpty():
        return pairs
    skewed_inputs = (
        materialize(lookup_join(side, skewed, ["signature"], "semi"))
        for side in (left, right)
    )
    return pairs.union(_candidate_pairs(*skewed_inputs))


def _signatures(texts: DataFrame, shifts: list[int]) -> DataFrame:
    """For each block pair and length shift, keep the two blocks as `text` and hash the rest into `signature`."""
    text = col("text")
    length = col("length")
    n_blocks = col("blocks")
    first, second = col("first"), col("second")
    first_shift = col("first_shift")
    total_shift = col("first_shift") + col("second_shift")

    def block_start(block: Column) -> Column:
        return floor(block.cast("bigint") * length / n_blocks)

    boundaries = [
        lit(0),
        block_start(first),
        block_start(first + 1) + first_shift,
        block_start(second) + first_shift,
        block_start(second + 1) + total_shift,
        length + total_shift,
    ]
    head, first_block, middle, second_block, tail = (
        substr(text, a + 1, b - a) for a, b in pairwise(boundaries)
    )

    # Rows are small but expensive to process, so size partitions by row count instead of by bytes.
    n_variants = texts.count() * len(shifts) ** 2
    n_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        n_variants // _VARIANTS_PER_TASK,
    )
    return (
        texts.repartition(n_partitions, "id")
        .withColumn("first_shift", explode(lit(shifts)))
        .withColumn("second_shift", explode(lit(shifts)))
        .withColumn("length", F.length(text) - total_shift)
        .withColumn("blocks", greatest(lit(2), least(length, lit(_MAX_BLOCKS))))
        .withColumn("second", explode(sequence(lit(1), n_blocks - 1)))
        .withColumn("first", explode(sequence(lit(0), second - 1)))
        .select(
            "id",
            xxhash64("signature", length, first, second, head, middle, tail).alias(
                "signature"
            ),
            concat(first_block, second_block).alias("text"),
        )
    )
