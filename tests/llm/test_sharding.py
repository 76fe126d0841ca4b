"""Test that distributed shard assignment produces the same loads as sequential greedy scheduling."""

import heapq
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from campanel.llm import sharding
from campanel.llm.queries import balanced_shards
from campanel.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_RECORDS, documents, sort_records
from tests.support import make_df, collect_sorted


def reference_shard_loads(sizes, n_shards: int) -> list[int]:
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assert_contiguous_slots(assigned_pdf) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assigned_pdf.groupby("shard")["slot"]
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 500), st.integers(1, 60), max_size=8),
    st.integers(1, 6),
)
def test_batch_assignment_by_size_matches_per_group_assignment(size_counts, n_shards):
    heap, loads = [(0, shard) for shard in range(n_shards)], [0] * n_shards
    for size in sorted(size_counts, reverse=True):
        groups_per_shard = sharding._assign_to_least_loaded(
            heap, size, size_counts[size]
        )
        assert (
            groups_per_shard.total() == size_counts[size]
            and heap[0] == heapq.nsmallest(1, heap)[0]
        )
        loads = [
            load + size * groups_per_shard[shard] for shard, load in enumerate(loads)
        ]
    assert loads == reference_shard_loads(
        [size for size, count in size_counts.items() for _ in range(count)], n_shards
    )


def test_query_colocates_identical_texts_in_balanced_shards(
    spark, corpus_dir, sample_records
):
    assigned_df = balanced_shards(spark, corpus_dir)
    encoded_records = [
        (doc_id, (text or "").encode()) for doc_id, text in sample_records
    ]
    expected = sort_records(
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_records
    )
    assert collect_sorted(assigned_df.drop("shard", "slot")) == expected

    assigned_pdf = assigned_df.toPandas()
    groups = assigned_pdf.groupby("text_crc32")
    assert (groups["shard"].nunique() == 1).all()
    assert assigned_pdf.groupby("shard")[
        "size"
    ].sum().tolist() == reference_shard_loads(groups["size"].sum(), 8)
    assert_contiguous_slots(assigned_pdf)


def test_handles_skewed_null_key_and_tied_or_null_sizes(spark):
    rng = random.Random(5)
    records = [
        (n, n % 1500 if n % 3 else None, rng.choice([None, -2, 5, 5, 5, 9]))
        for n in range(3000)
    ]
    docs_df = make_df(spark, "doc_id long, site int, weight int", *records)
    assigned_pdf = assign_shards(docs_df, 5, col("weight"), col("site")).toPandas()
    assigned_pdf["weight"] = assigned_pdf["weight"].fillna(0).clip(lower=0)
    groups = assigned_pdf.groupby("site", dropna=False)
    assert (groups["shard"].nunique() == 1).all()
    assert (groups["slot"].max() - groups["slot"].min() + 1 == groups.size()).all()
    assert assigned_pdf.groupby("shard")[
        "weight"
    ].sum().tolist() == reference_shard_loads(groups["weight"].sum(), 5)
    assert_contiguous_slots(assigned_pdf)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_RECORDS)
    write_shards(assign_shards(docs_df, 3), f"{tmp_path}/shards")
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard", "slot")
    ) == collect_sorted(docs_df.drop("shard"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(docs_df, 0)
