"""Near-duplicate detection: connected components of documents linked by the Jaccard similarity of their shingles.

Documents with identical shingle sets are deduplicated first. A chosen-path join on MinHash sketches then finds
candidate clusters (see `chosen_path`), and edges within each cluster are verified against the full sets. No step
materializes all pairs: each comparison emits only a spanning forest of the edges it found.

Any fraction of a corpus may be near-duplicates, so document lists use shuffle joins. A bounded-size bitmap filters
out most unrelated texts before the shuffle.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from campanel.llm.batches import (
    as_bytes,
    block_slices,
    lengths_to_offsets,
    parent_indices,
    split_words,
    is_run_start,
    iter_text_blocks,
)
from campanel.llm.chosen_path import (
    find_candidate_edges,
    find_component_roots,
    minhash_sketches,
)
from campanel.llm.frames import doc_id_type, alias_passthrough_columns, text_or_empty
from campanel.operators.components import connected_components
from campanel.operators.joins import (
    broadcast_if_small,
    build_key_bitmap,
    lookup_join,
    filter_by_bitmap,
)
from campanel.session import get_shuffle_partitions
from campanel.sources.scratch import materialize

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_SHINGLES_PER_CHUNK = 500_000
_BRIDGES_PER_CHUNK = 1 / 16
_COLUMNS_PER_PRODUCT = 2048
# Bit flags for a member's `kind`. Pairs that share a flag are skipped: they are already connected or cannot match.
_IN_CROWD, _DISTANT, _N_KINDS = 1, 2, 4


class SimilarityConfig(NamedTuple):
    """Similarity threshold and search parameters for near-duplicate detection.

    `recall` is the probability of finding a pair exactly at the threshold, in a tree of any depth; it is much higher
    for more similar pairs and shallow trees. `leaf_size` and `chunk_size` limit the number of sketches and full sets,
    respectively, that are compared at once.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 256
    chunk_size: int = 1024

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's component, and is null only if all of the component's ids are null.
    `kept` is true if it equals the row's own id.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text shorter than one shingle counts as a single
    shingle; a null or blank text has no shingles and matches nothing. Shingles are identified by 64-bit hashes.
    """
    component = col("keeper.doc_id")
    return _assign_representatives(docs, similarity).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate component, preserving all its columns.

    Rows with the same id and text are treated as one document, and are kept or dropped together.
    """
    duplicates = (
        _assign_representatives(docs, similarity)
        .filter(~col("keeper").eqNullSafe(_dedup_sort_key()))
        .select(*_DOCUMENT_KEYS)
    )
    duplicates = materialize(duplicates.distinct())
    rows = alias_passthrough_columns(docs).select("*", _text_hash())
    bitmap = build_key_bitmap(duplicates, _DOCUMENT_KEYS)
    false_positives = lookup_join(
        filter_by_bitmap(rows, bitmap, _DOCUMENT_KEYS),
        duplicates.hint("merge"),
        _DOCUMENT_KEYS,
        "anti",
        match_nulls=True,
    )
    return (
        filter_by_bitmap(rows, bitmap, _DOCUMENT_KEYS, "anti")
        .union(false_positives)
        .drop("text_hash")
        .toDF(*docs.columns)
    )


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), *_DOCUMENT_KEYS)


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return every row with its component's representative in the `keeper` column."""
    if not (
        0 < similarity.threshold <= 1
        and 0 < similarity.recall < 1
        and similarity.shingle_words >= 1
    ):
        raise ValueError(f"out of range: {similarity}")
    texts = docs.select("doc_id", _text_hash(), text_or_empty())
    sketch_schema = f"doc_id {doc_id_type(docs)}, text_hash long, n_shingles long, digest binary, sketch binary"
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, similarity.shingle_words), sketch_schema
        ).withColumn("set_id", monotonically_increasing_id())
    )
    first_doc = F.min(
        struct(_dedup_sort_key().alias("first"), "set_id", "n_shingles", "sketch")
    ).alias("set")
    sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc)
        .select("digest", "set.*")
    )

    candidate_edges = find_candidate_edges(
        sets, similarity.threshold, similarity.recall, similarity.leaf_size
    )
    clusters = connected_components(candidate_edges).toDF("set_id", "cluster")
    candidate_sets = materialize(
        sets.join(clusters, "set_id").select("first", "set_id", "cluster")
    )
    members = materialize(
        filter_by_bitmap(
            texts,
            build_key_bitmap(candidate_sets.select("first.*"), _DOCUMENT_KEYS),
            _DOCUMENT_KEYS,
        )
        .select(_dedup_sort_key().alias("first"), "text")
        .dropDuplicates(["first"])
        .join(candidate_sets.hint("merge"), "first")
        .select("set_id", "cluster", "text")
        .mapInArrow(
            partial(_compute_full_shingle_sets, similarity.shingle_words),
            "set_id long, cluster long, size long, full binary",
        )
    )

    verified = materialize(
        sets.join(_verify_candidates(members, similarity), "set_id").select(
            "digest", "first", "component"
        )
    )
    representatives = verified.groupBy("component").agg(F.min("first").alias("keeper"))
    verified_lookup = lookup_join(verified, representatives, ["component"]).select(
        "digest", "keeper"
    )
    digest_lookup = sets.join(verified_lookup, "digest", "left").select(
        "digest", coalesce("keeper", "first").alias("keeper")
    )
    return lookup_join(sketches, digest_lookup, ["digest"]).withColumn(
        "keeper", coalesce("keeper", _dedup_sort_key())
    )


def _verify_candidates(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `component` of each `set_id` by exact Jaccard similarity. Sets with no matches may be omitted.

    Nearly every cluster fits in one chunk. Larger clusters are split, with a few bridge sets replicated to every
    chunk, which connects a large group of near-duplicates in linear time. Sets outside this dominant component are
    then compared with every set they could still match.
    """
    multi_chunk_clusters = broadcast_if_small(
        _chunk_counts(members, similarity, n_chunks=lit(True)).filter("n_chunks > 1")
    )
    members = lookup_join(members, multi_chunk_clusters, ["cluster"]).fillna(
        {"n_chunks": 1}
    )
    is_bridge = _chunk_id(col("n_chunks") / _BRIDGES_PER_CHUNK) == 0
    chunks = when(is_bridge, _index_sequence("n_chunks")).otherwise(
        array(_chunk_id(col("n_chunks")))
    )
    edges = materialize(
        _compare_tiles(members.withColumn("leads", is_bridge), chunks, similarity)
    )
    single_chunk_edges = edges.filter("n_chunks = 1").selectExpr("a", "b")
    multi_chunk_edges = edges.filter("n_chunks > 1")
    if multi_chunk_edges.isEmpty():
        return single_chunk_edges.toDF("set_id", "component")

    dominant_roots = (
        multi_chunk_edges.groupBy("cluster", "b")
        .count()
        .groupBy("cluster")
        .agg(F.max(struct("count", "b"))["b"].alias("b"))
    )
    dominant_members = (
        lookup_join(multi_chunk_edges, dominant_roots, ["cluster", "b"], "semi")
        .selectExpr("a AS set_id", "true AS leads")
        .distinct()
    )
    multi_chunk_members = materialize(
        lookup_join(
            members.filter("n_chunks > 1"), dominant_members, ["set_id"]
        ).fillna({"leads": False})
    )
    remaining_edges = _compare_disjoint_groups(
        _with_group_bitmasks(multi_chunk_members, similarity), similarity
    )
    return single_chunk_edges.union(
        connected_components(multi_chunk_edges.union(remaining_edges))
    ).toDF("set_id", "component")


def _with_group_bitmasks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each member's `kind` bitmask, and drop members with too few shared shingles to match any set.

    A shingle unique to one set contributes to no overlap. A set is distant if it has so many unique shingles that it
    would miss the threshold even against an equal-sized set containing all its shared ones; two distant sets never
    match. This separates texts generated from the same template without comparing them. Shingle counting is skipped
    when few sets are outside the dominant component, since comparing them directly is cheaper.
    """
    p, q = similarity.exact_threshold.as_integer_ratio()
    fragmented_clusters = _chunk_counts(
        members, similarity, n_outside=~col("leads")
    ).filter("n_outside > 1")
    unshared_counts = (
        lookup_join(
            members, broadcast_if_small(fragmented_clusters), ["cluster"], "semi"
        )
        .select("set_id", "size", "full")
        .mapInArrow(_explode_shingles, "set_id long, shingle long")
        .groupBy("shingle")
        .agg(count("*").alias("n_sets"), F.min("set_id").alias("set_id"))
        .filter("n_sets = 1")
        .groupBy("set_id")
        .agg(count("*").alias("n_unshared"))
    )
    size = col("size")
    n_shared = size - coalesce("n_unshared", lit(0))
    is_distant = n_shared * (p + q) < 2 * p * size
    return (
        members.join(materialize(unshared_counts).hint("merge"), "set_id", "left")
        .filter(n_shared * q >= p * size)
        .withColumn(
            "kind",
            _IN_CROWD * col("leads").cast("int") + _DISTANT * is_distant.cast("int"),
        )
    )


def _compare_disjoint_groups(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split each cluster's members into chunks by `kind`, and compare the chunks whose bitmasks are disjoint."""
    kind_filters = {
        f"n_of_kind_{kind}": col("kind") == kind for kind in range(_N_KINDS)
    }
    n_chunks = array(*kind_filters)

    # The low bits of a chunk id encode its `kind`.
    def should_compare(other_id: Column) -> Column:
        exists = other_id / _N_KINDS < get(n_chunks, (other_id % _N_KINDS).cast("int"))
        return exists & (other_id.bitwiseAND(col("kind")) == 0)

    chunk_id = _N_KINDS * _chunk_id(get(n_chunks, "kind")) + col("kind")
    other_ids = F.filter(
        _index_sequence(_N_KINDS * array_max(n_chunks)), should_compare
    )
    tiles = transform(
        other_ids,
        lambda other_id: xxhash64(
            least(chunk_id, other_id), greatest(chunk_id, other_id)
        ),
    )
    with_counts = lookup_join(
        members,
        broadcast_if_small(_chunk_counts(members, similarity, **kind_filters)),
        ["cluster"],
        "inner",
    )
    return _compare_tiles(with_counts, tiles, similarity)


def _chunk_counts(
    members: DataFrame, similarity: SimilarityConfig, **filters: Column
) -> DataFrame:
    """Return the number of chunks needed per cluster for the members matching each named filter."""
    chunk_fraction = greatest(
        col("size") / _SHINGLES_PER_CHUNK, lit(1 / similarity.chunk_size)
    )
    counts = [
        ceil(F.sum(when(condition, chunk_fraction).otherwise(0))).alias(name)
        for name, condition in filters.items()
    ]
    return members.groupBy("cluster").agg(*counts)


def _chunk_id(n_chunks: Column) -> Column:
    return pmod(xxhash64("set_id"), greatest(n_chunks.cast("long"), lit(1)))


def _index_sequence(n: Column | str) -> Column:
    return sequence(lit(0), greatest(n, lit(1)) - 1)


def _compare_tiles(
    members: DataFrame, tiles: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each member to its `tiles` and emit an edge to its component's root within each tile.

    The root is the component's first set, ordered by `leads` (true first) and then by `set_id`.
    """
    threshold = similarity.exact_threshold

    def build_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending"), ("set_id", "ascending")])
        sets = [np.frombuffer(buffer, np.uint64) for buffer in tile["full"].to_pylist()]
        roots = tile["set_id"].take(
            find_component_roots(_similarity_adjacency(sets, threshold))
        )
        return pa.table(
            {
                "cluster": tile["cluster"],
                "n_chunks": tile["n_chunks"],
                "a": tile["set_id"],
                "b": roots,
            }
        )

    return (
        members.select(
            "cluster",
            "n_chunks",
            "set_id",
            "leads",
            "full",
            explode(tiles).alias("tile"),
        )
        .repartition(get_shuffle_partitions(members.sparkSession), "cluster", "tile")
        .groupBy("cluster", "tile")
        .applyInArrow(build_edges, "cluster long, n_chunks long, a long, b long")
    )


def _similarity_adjacency(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return the adjacency matrix of sets that meet the threshold, using their incidence matrix times its transpose."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = parent_indices(lengths_to_offsets(sizes))[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    overlap = np.zeros((len(sets), len(sets)), np.int32)
    for start, stop in pairwise(
        [*np.flatnonzero(is_run_start(columns // _COLUMNS_PER_PRODUCT)), len(columns)]
    ):
        incidence = np.zeros(
            (len(sets), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        overlap += (incidence @ incidence.T).astype(np.int32)
    # overlap / (a + b - overlap) >= p / q, rearranged to avoid division.
    p, q = threshold.as_integer_ratio()
    return overlap * np.int64(p + q) - p * sizes >= p * sizes[:, None]


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of each text's distinct shingle hashes, in ascending order."""
    shingles, offsets = split_words(texts).shingles(shingle_words)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_distinct = is_run_start(shingles) | is_run_start(parent_indices(offsets))
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def _compute_sketches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingles, offsets = _shingle_sets(block["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[a:b].tobytes())
                    for a, b in pairwise(offsets)
                ],
                "sketch": minhash_sketches(shingles, offsets),
            }
        )


def _compute_full_shingle_sets(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingles, offsets = _shingle_sets(block["text"], shingle_words)
        yield pa.record_batch(
            {
                "set_id": block["set_id"],
                "cluster": block["cluster"],
                "size": np.diff(offsets),
                "full": [shingles[a:b].tobytes() for a, b in pairwise(offsets)],
            }
        )


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in (batch[rows] for rows in block_slices(batch["full"])):
            set_ids = np.repeat(block["set_id"].to_numpy(), block["size"].to_numpy())
            shingles = np.frombuffer(b"".join(as_bytes(block["full"])), np.int64)
            yield pa.record_batch({"set_id": set_ids, "shingle": shingles})
