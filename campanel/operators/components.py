"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import sys
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from campanel.operators.joins import lookup_join
from campanel.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_PER_BLOCK = 100_000


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each `node` of the edge list (`a`, `b`) with its `component`, identified by a representative node.

    Nodes connected only to themselves or to null are omitted. Each iteration splits the edges into blocks and merges
    every node into the lowest-hash node reachable within a block. This removes at least a constant fraction of the
    nodes, so the iteration count is logarithmic even for a long chain. Fully contracted components drop out, and
    high-degree nodes are only ever aggregated. Each iteration is materialized to keep the query plan from growing.
    """
    mappings = []
    edges = materialize(_to_undirected_edges(raw_edges))
    while n_edges := edges.count():
        rank_a, rank_b = (
            xxhash64(lit(len(mappings)), column).alias(f"rank_{column}")
            for column in ("a", "b")
        )
        ranked = edges.coalesce(ceil(n_edges / _EDGES_PER_BLOCK)).select(
            "a", "b", rank_a, rank_b
        )
        star_edges = materialize(ranked.mapInArrow(_local_star_edges, edges.schema))
        if n_edges <= _EDGES_PER_BLOCK:
            mappings.append(star_edges.toDF("node", "component"))
            break
        representative = F.min(struct(rank_b, "b"))["b"].alias("component")
        mapping = materialize(
            star_edges.groupBy(col("a").alias("node")).agg(representative)
        )
        mappings.append(mapping)
        edges = materialize(
            _to_undirected_edges(
                _relabel(_relabel(star_edges, "a", mapping), "b", mapping)
            )
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "component", labels))
    return labels


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(df, labels.toDF(column, "_label"), [column])
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def _local_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each node `a` to the lowest-rank node `b` reachable within its block, which may be itself."""
    for block in _coalesce_batches(batches):
        endpoints = pa.concat_arrays(
            block["a"].chunks + block["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [block["rank_a"].to_numpy(), block["rank_b"].to_numpy()]
        )
        order = np.argsort(ranks)
        nodes, (a, b) = endpoints.dictionary.take(order), np.argsort(order)[
            codes
        ].reshape(2, -1)
        yield pa.record_batch(
            {"a": nodes, "b": nodes.take(_min_reachable_node(a, b, len(nodes)))}
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _EDGES_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _min_reachable_node(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node id connected to each node by the edges (`a`, `b`). Node ids start at 0."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return parent
