"""k-means with a warm start from existing cluster assignments.

MLlib's k-means can neither start from existing assignments nor stop based on the fraction of reassigned points, and
it may return empty clusters. A warm start guarantees a within-cluster sum of squares no worse than the initial one.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, desc, xxhash64

from campanel.operators.moments import as_matrix, aggregate_batches

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_ITERATIONS = 300


def k_means(
    points: DataFrame, columns: Sequence[str], k: int, start: Column, unsettled: float
) -> DataFrame:
    """Cluster `points`, adding `cluster_id` and `sq_distance`, the squared distance to the cluster mean.

    `start` assigns the points to at most `k` initial clusters. Lloyd's algorithm runs until the fraction of points
    closer to another cluster's mean is at most `unsettled`. Returns `k` non-empty clusters, or one per distinct point
    if there are fewer than `k`. Each iteration reads `points`, so materialize it first.
    """
    if (distinct := _collect_distinct_if_few(points, columns, k)) is not None:
        return _assign_clusters(points, columns, distinct, distinct)

    centroids = means = np.array(
        sorted(
            points.groupBy(start.alias("_start")).avg(*columns).drop("_start").collect()
        )
    )
    for iteration in range(_MAX_ITERATIONS):
        has_all_clusters = iteration > 0 and len(means) == k
        while len(means) < k:
            farthest = (
                _assign_clusters(points, columns, means, means)
                .orderBy(desc("sq_distance"), *columns)
                .first()
            )
            means = np.vstack([means, [farthest[column] for column in columns]])
        next_means, reassigned_fraction = _lloyd_step(points, columns, centroids, means)
        if has_all_clusters and reassigned_fraction <= unsettled:
            return _assign_clusters(points, columns, centroids, means)
        centroids, means = means, next_means
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} steps")


def _collect_distinct_if_few(
    points: DataFrame, columns: Sequence[str], k: int
) -> np.ndarray | None:
    """Collect the distinct points if at most `k` exist. An approximate count avoids the shuffle if far more do."""
    if points.select(approx_count_distinct(xxhash64(*columns))).first()[0] > 2 * k:
        return None
    distinct = points.select(*columns).distinct().take(k + 1)
    return np.array(sorted(distinct), dtype=float) if len(distinct) <= k else None


def _lloyd_step(
    points: DataFrame, columns: Sequence[str], old: np.ndarray, new: np.ndarray
) -> tuple[np.ndarray, float]:
    """Assign points to the `new` centroids. Return the non-empty clusters' means and the fraction reassigned."""

    def summarise(batch: pa.RecordBatch) -> list[np.ndarray]:
        features = as_matrix(batch, columns)
        nearest = _nearest_centroid(features, new)
        one_hot = np.eye(len(new))[nearest]
        return [
            one_hot.T @ features,
            one_hot.sum(axis=0),
            np.sum(nearest != _nearest_centroid(features, old), keepdims=True),
        ]

    sums, sizes, n_reassigned = aggregate_batches(
        points.select(*columns), summarise, ["sum"] * 3
    )
    non_empty = sizes > 0
    return (
        sums.reshape(len(new), -1)[non_empty] / sizes[non_empty, None],
        n_reassigned[0] / sizes.sum(),
    )


def _assign_clusters(
    points: DataFrame, columns: Sequence[str], centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Assign each point to its nearest centroid and compute its squared distance to that cluster's mean."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = as_matrix(batch, columns)
            nearest = _nearest_centroid(features, centroids)
            batch = batch.append_column("cluster_id", pa.array(nearest, pa.int32()))
            yield batch.append_column(
                "sq_distance", pa.array(((features - means[nearest]) ** 2).sum(axis=1))
            )

    return points.mapInArrow(
        assign, f"{points.schema.toDDL()}, cluster_id int, sq_distance double"
    )


def _nearest_centroid(features: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
    )
