"""Best-fit bin packing of token pieces into training sequences, with an optimality gap for the result.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed by best-fit decreasing. Dual feasible
functions (Fekete and Schepers, 2001) give a lower bound on the number of sequences a pool needs. A pool that meets
its bound is optimal and is not repacked. Partially filled sequences from the other pools are shuffled into new pools
and repacked while that reduces the sequence count. Packing uses only lengths; token ids are joined back at the end.
"""

from bisect import bisect_left, insort
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from campanel.llm.batches import lengths_to_offsets
from campanel.operators.joins import stack
from campanel.session import get_shuffle_partitions
from campanel.sources.scratch import materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "gap")
_PACKED_SCHEMA = "piece_id long, length long, sequence_id long, offset long, gap long, settled boolean"
_STAIRCASES = 20


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_size: int = 100_000, max_exchanges: int = 3
) -> DataFrame:
    """Pack rows by `length` into sequences of at most `capacity` tokens.

    Adds or replaces the columns `sequence_id`, `offset` (within the sequence) and `gap`. `gap` is the number of
    sequences the row's final pool used above its lower bound; 0 proves that pool optimal. Duplicate rows are packed
    separately. A null or negative length is treated as 0, and a length over `capacity` raises ValueError. Repacking
    runs for at most `max_exchanges` rounds and never increases the sequence count.
    """
    items = materialize(
        pieces.drop(*_PLACEMENT_COLUMNS).select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("piece_id"),
            greatest("length", lit(0)).cast("long").alias("length"),
        )
    )
    n_pending, max_length = items.agg(count("*"), F.max("length")).first()
    if capacity < max(max_length or 0, 1):
        raise ValueError(
            f"a capacity of {capacity} cannot hold pieces of up to {max_length} tokens"
        )

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity)

    placements, n_bins_before = [], n_pending
    pending = items.select("piece_id", "length", col("piece_id").alias("sequence_id"))
    for iteration in range(max_exchanges + 1):
        n_pools = max(1, ceil(n_pending / pool_size))
        packed = materialize(
            pending.withColumn(
                "pool", pmod(xxhash64("sequence_id", lit(iteration)), lit(n_pools))
            )
            .repartition(get_shuffle_partitions(pieces.sparkSession), "pool")
            .groupBy("pool")
            .applyInArrow(pack, _PACKED_SCHEMA)
        )
        is_first = col("piece_id") == col("sequence_id")
        is_pending = ~col("settled")
        n_bins_after, n_pending, n_open_bins = packed.agg(
            *map(count_if, (is_first, is_pending, is_first & is_pending))
        ).first()
        if (
            n_pools == 1
            or n_bins_after == n_bins_before
            or not n_pending
            or iteration == max_exchanges
        ):
            placements.append(packed)
            break
        placements.append(packed.filter("settled"))
        pending = packed.filter(is_pending)
        n_bins_before = n_open_bins
    return items.join(
        stack(placements).select("piece_id", *_PLACEMENT_COLUMNS), "piece_id"
    ).select("row.*", *_PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into one row per `sequence_id`.

    Each row has the concatenated token `ids`, and the `doc_ids` and `offsets` of its pieces.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the first item placed in that bin) and its offset in the bin."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins: list[tuple[int, int]] = []
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit = bisect_left(bins, (length,))
        free_space, bin_id = (
            bins.pop(best_fit) if best_fit < len(bins) else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        insort(bins, (free_space - length, bin_id))
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual feasible function maps lengths so that items that fit in one bin still fit, so the mapped total bounds the
    bin count. This tries the identity and the staircase functions with up to 20 steps. Each is applied after rounding
    at every threshold: items below the threshold are dropped, and items that leave less free space than the threshold
    count as a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    n_large = len(lengths) - lengths_to_offsets(counts)[capacity + 1 - thresholds]
    functions = [sizes]
    for k in range(1, _STAIRCASES + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        functions.append(np.where(remainder == 0, sizes * k, steps * capacity))

    def compute_bound(values: np.ndarray) -> int:
        prefix_sums = lengths_to_offsets(values * counts)
        return int(
            (
                n_large
                - (prefix_sums[thresholds] - prefix_sums[capacity + 1 - thresholds])
                // values[-1]
            ).max()
        )

    return max(min(len(lengths), 1), *map(compute_bound, functions))


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Repack a pool, keeping the previous packing if it uses fewer sequences.

    A sequence's id is the `piece_id` of its first piece.
    """
    pool = pool.sort_by("piece_id")
    piece_ids, lengths, prev_sequence_ids = (
        pool[name].to_numpy() for name in ("piece_id", "length", "sequence_id")
    )
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    if np.sum(prev_sequence_ids == piece_ids) < np.sum(piece_ids[bin_ids] == piece_ids):
        bin_ids = np.searchsorted(piece_ids, prev_sequence_ids)
        offsets = pool["offset"].to_numpy()
    gap = np.sum(piece_ids[bin_ids] == piece_ids) - bin_count_lower_bound(
        lengths, capacity
    )
    return pa.table(
        {
            "piece_id": piece_ids,
            "length": lengths,
            "sequence_id": piece_ids[bin_ids],
            "offset": offsets,
            "gap": np.full(len(pool), gap),
            "settled": (gap == 0)
            | (np.bincount(bin_ids, lengths)[bin_ids] == capacity),
        }
    )
