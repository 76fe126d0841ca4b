"""Size-balanced sharding by longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must share a shard are assigned largest first to the least-loaded shard, tracked in a min-heap.
Groups of equal size are interchangeable, so scheduling needs only the group count per size. Sizes that sum to T have
fewer than sqrt(2T) distinct values, which a single task streams through. All per-row and per-group work is
distributed, and the shard loads exactly match those of the sequential algorithm.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from campanel.llm.frames import count_below, add_row_numbers, text_or_empty
from campanel.operators.joins import broadcast_if_small, lookup_join
from campanel.sources.scratch import materialize


def text_size_bytes(text: Column | str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 if null) plus one separator byte."""
    return octet_length(text_or_empty(text)).cast("long") + 1


def text_group_key(text: Column | str = "text") -> Column:
    """Return the text's SHA-256 digest as a compact key for grouping identical texts."""
    return unhex(sha2(text_or_empty(text), 256))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add or replace the zero-based columns `shard` and `slot` (the row's position within its shard).

    Rows with the same `group` key, including null, get consecutive slots in one shard, ordered by `doc_id`. A null
    or negative `size` is treated as 0. By default identical texts are grouped and the size is `text_size_bytes`.
    Duplicate rows get separate slots. Shard loads differ by at most the size of the largest group, and some shards
    may be empty if there are few groups.

    All columns are shuffled twice, so select only what is needed.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    items = materialize(
        docs.select(
            struct("*").alias("row"),
            "doc_id",
            monotonically_increasing_id().alias("row_id"),
            greatest(text_size_bytes() if size is None else size, lit(0))
            .cast("long")
            .alias("size"),
            (text_group_key() if group is None else group).alias("group"),
        )
    )
    shards = _assign_groups_to_shards(
        items.groupBy("group").agg(F.sum("size").alias("size")), n_shards
    )
    assigned = lookup_join(items, shards, ["group"], "inner", match_nulls=True)
    numbered = add_row_numbers(
        assigned, ["shard"], ["group", "doc_id", "row_id"], "slot"
    )
    passthrough_columns = [
        col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return numbered.select(*passthrough_columns, "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by `shard`."""
    sorted_rows = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def _assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Assign each `group` a `shard` by ranking groups of equal size and giving each shard its quota of those ranks."""

    def compute_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(n_shards)]
        for batch in batches:
            sizes, counts = batch["size"].to_pylist(), batch["count"].to_pylist()
            allocations = [
                _assign_to_least_loaded(heap, size, count)
                for size, count in zip(sizes, counts, strict=True)
            ]
            shards = pa.array(
                [list(allocation) for allocation in allocations], pa.list_(pa.int32())
            )
            ends = pa.array(
                [np.cumsum(list(allocation.values())) for allocation in allocations],
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                {"size": batch["size"], "shards": shards, "ends": ends}
            )

    ranked = add_row_numbers(groups, ["size"], ["group"], "rank")
    size_counts = (
        ranked.groupBy("size").count().repartition(1).sortWithinPartitions(desc("size"))
    )
    quotas = size_counts.mapInArrow(
        compute_quotas, "size long, shards array<int>, ends array<long>"
    )
    shard = get("shards", count_below(col("ends"), col("rank") + 1))
    return lookup_join(ranked, broadcast_if_small(quotas), ["size"], "inner").select(
        "group", shard.alias("shard")
    )


def _assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter:
    """Assign each of `count` equal-size groups to the least-loaded shard and return the group count per shard.

    Updates the heap of (load, shard) pairs in place.
    """
    if size == 0:
        return Counter({heap[0][1]: count})
    allocation = (
        _bulk_assign_groups(heap, size, count) if count > len(heap) else Counter()
    )
    for _ in range(count - allocation.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        allocation[shard] += 1
    return allocation


def _bulk_assign_groups(heap: list[tuple[int, int]], size: int, count: int) -> Counter:
    """Fill all shards to the highest minimum load that the groups can reach, leaving fewer unassigned groups than shards."""
    loads, shards = np.array(heap).T

    def count_groups_needed(target: int) -> np.ndarray:
        return np.maximum(-((loads - target) // size), 0)

    targets = range(heap[0][0], heap[0][0] + size * count + 1)
    counts = count_groups_needed(
        targets[
            bisect_right(
                targets, count, key=lambda target: count_groups_needed(target).sum()
            )
            - 1
        ]
    )
    heap[:] = sorted(
        zip((loads + counts * size).tolist(), shards.tolist(), strict=True)
    )
    return +Counter(dict(zip(shards.tolist(), counts.tolist(), strict=True)))
