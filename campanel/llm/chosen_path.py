"""Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018) on MinHash sketches.

All sets start at the root of each of several independent trees. A node samples a few MinHash positions by hashing its
path, and routes each set to the child matching its value at each position. Similar sets tend to follow the same
paths. A small node becomes a leaf, and its sketches are compared pairwise. A node also stops branching when its sets
are so similar that branching would replicate rather than separate them; all of its sets then become candidates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from campanel.llm.batches import (
    as_bytes,
    hash_strings,
    lengths_to_offsets,
    parent_indices,
)
from campanel.operators.joins import lookup_join, stack
from campanel.sources.scratch import materialize

_NUM_PERMUTATIONS = 128
_TOKEN_BYTES = 2
_LEVELS_PER_SHUFFLE = 3
# Expected number of children shared by a pair at the threshold. Above 1, the probability that the pair
# still shares a node stays bounded away from zero at any depth.
_EXPECTED_SHARED_CHILDREN = 1.125
# A pair is still a candidate if its estimated similarity is up to this many standard deviations below the threshold.
_SKETCH_TOLERANCE = 4
# A large node stops branching if its mean similarity reaches this fraction of the threshold.
_DENSITY_THRESHOLD = 0.6


def minhash_sketches(elements: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Compute a MinHash sketch for each set of hashed elements, keeping 16 bits of the minimum per permutation."""
    multipliers = hash_strings([bytes([i]) for i in range(_NUM_PERMUTATIONS)]).astype(
        np.uint32
    ) | np.uint32(1)
    values = elements.astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    permuted = np.empty_like(values)
    sketches = np.zeros((len(offsets) - 1, _NUM_PERMUTATIONS), np.uint16)
    for i, multiplier in enumerate(multipliers):
        sketches[non_empty, i] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets[non_empty]
        )
    return [sketch.tobytes() for sketch in sketches]


def num_trees_for_recall(threshold: float, recall: float) -> int:
    """Return how many trees a pair at the threshold needs to share a node at any depth with probability `recall`."""
    min_children, extra_child_prob = divmod(_EXPECTED_SHARED_CHILDREN / threshold, 1)
    miss_prob = 0.0
    for _ in range(1000):
        child_miss_prob = 1 - threshold * (1 - miss_prob)
        miss_prob = child_miss_prob**min_children * (
            1 - extra_child_prob + extra_child_prob * child_miss_prob
        )
    return max(1, ceil(log(1 - recall) / log(miss_prob))) if miss_prob else 1


def find_candidate_edges(
    sets: DataFrame, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) that connect potentially similar sets (`set_id`, `sketch`), directly or transitively."""
    sketches_df = sets.select("set_id", "sketch")
    least_agreement = threshold - _SKETCH_TOLERANCE * sqrt(
        threshold * (1 - threshold) / _NUM_PERMUTATIONS
    )
    roots = sequence(lit(1).cast("long"), lit(num_trees_for_recall(threshold, recall)))
    frontier_df = sketches_df.withColumn("node", explode(roots))
    edge_dfs = []
    while True:
        paths_df = _descend_tree(frontier_df, _EXPECTED_SHARED_CHILDREN / threshold)
        sizes_df = paths_df.groupBy("node").count().filter("count > 1")
        members_df = lookup_join(
            lookup_join(paths_df, sizes_df, ["node"], "inner"),
            sketches_df,
            ["set_id"],
            "inner",
        )
        # Split large nodes into random leaf-sized buckets to estimate their mean similarity.
        bucket = pmod(xxhash64("node", "set_id"), F.ceil(col("count") / leaf_size))
        compared_df = materialize(
            members_df.groupBy(
                "node", bucket.alias("part"), (col("count") > leaf_size).alias("large")
            )
            .agg(sort_array(collect_list(struct("set_id", "sketch"))).alias("members"))
            .mapInArrow(
                partial(_compare_sketches, least_agreement),
                "node long, large boolean, a long, b long, alike double",
            )
        )
        edge_dfs.append(compared_df.filter("NOT large").select("a", "b"))
        large_nodes_df = compared_df.filter("large")
        if large_nodes_df.isEmpty():
            return stack(edge_dfs)

        is_dense = coalesce(avg("alike") >= _DENSITY_THRESHOLD * threshold, lit(False))
        node_stats_df = large_nodes_df.groupBy("node").agg(
            F.min("a").alias("b"), is_dense.alias("dense")
        )
        classified_df = materialize(
            lookup_join(
                large_nodes_df.select("node", "a"), node_stats_df, ["node"], "inner"
            )
        )
        edge_dfs.append(classified_df.filter("dense").select("a", "b"))
        branching_df = classified_df.filter("NOT dense").selectExpr(
            "node", "a AS set_id"
        )
        if branching_df.isEmpty():
            return stack(edge_dfs)
        frontier_df = lookup_join(branching_df, sketches_df, ["set_id"], "inner")


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each row of a symmetric adjacency matrix, return the smallest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _descend_tree(members_df: DataFrame, branching_factor: float) -> DataFrame:
    """Route each set `_LEVELS_PER_SHUFFLE` levels down from its `node`. A node's id is the hash of its path."""
    uniform_draw = pmod(xxhash64("node"), lit(2**20)) / 2**20
    choices = sequence(lit(1), floor(branching_factor + uniform_draw))
    sketch_index = pmod(xxhash64("node", "choice"), lit(_NUM_PERMUTATIONS)).cast("int")
    child_id = xxhash64(
        "node",
        "choice",
        substring("sketch", sketch_index * _TOKEN_BYTES + 1, _TOKEN_BYTES),
    )
    for _ in range(_LEVELS_PER_SHUFFLE):
        members_df = members_df.withColumn("choice", explode(choices)).select(
            "set_id", "sketch", child_id.alias("node")
        )
    return members_df.drop("sketch")


def _compare_sketches(
    least_agreement: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs of sketches within each row's `members`.

    Emit each member `a` with the root `b` of its connected component and its mean similarity to the other members.
    For small nodes, members that are their own root are omitted.
    """
    for batch in filter(len, batches):
        offsets = lengths_to_offsets(batch["members"].value_lengths())
        set_ids, packed_sketches = batch["members"].flatten().flatten()
        sketches = np.frombuffer(
            b"".join(as_bytes(packed_sketches)), np.uint16
        ).reshape(-1, _NUM_PERMUTATIONS)
        roots = np.arange(len(sketches))
        mean_similarity = np.full(len(sketches), np.nan)
        for start, stop in pairwise(offsets.tolist()):
            if stop - start > 1:
                similarity = (sketches[start:stop, None] == sketches[start:stop]).sum(
                    axis=2, dtype=np.uint8
                ) / _NUM_PERMUTATIONS
                roots[start:stop] = start + find_component_roots(
                    similarity >= least_agreement
                )
                mean_similarity[start:stop] = (similarity.sum(axis=1) - 1) / (
                    stop - start - 1
                )

        nodes = batch.select(["node", "large"]).take(parent_indices(offsets))
        columns = [
            *nodes.columns,
            set_ids,
            set_ids.take(roots),
            pa.array(mean_similarity, mask=np.isnan(mean_similarity)),
        ]
        result = pa.record_batch(columns, names=["node", "large", "a", "b", "alike"])
        yield result.filter(np.array(nodes["large"]) | (roots != np.arange(len(roots))))
