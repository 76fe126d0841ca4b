"""Test exact deduplication, including duplicate groups that span range partition boundaries."""

from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from campanel.llm import exact_dedup
from campanel.llm.exact_dedup import (
    drop_exact_duplicates,
    fold_case_and_space,
    mark_exact_duplicates,
)
from campanel.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    documents,
    extra_columns_preserved,
    sort_records,
)
from tests.support import assert_same_rows, collect_sorted

# A third of the rows have the same text, and all texts share a prefix longer than a range boundary key.
SKEWED_RECORDS = [
    (n, f"a beginning that all texts share {n % 700 if n % 3 else 'hot'}")
    for n in range(3000)
]


def reference_exact_dedup(records, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in records:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (doc_id, keep_id, len(ids), i == ids.index(keep_id))
            for i, doc_id in enumerate(ids)
        )


def test_query_matches_duckdb_and_uses_no_python_udfs(spark, corpus_dir, capsys):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
    groups_df = exact_duplicate_groups(spark, corpus_dir)
    groups_df.explain()
    assert_same_rows(groups_df, expected)
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_merges_groups_across_range_partitions(spark, keep, choose):
    records = [
        *SKEWED_RECORDS,
        *EDGE_CASE_RECORDS,
        *[(7, "one row, many times")] * 1500,
    ]
    marked_df = mark_exact_duplicates(documents(spark, records), keep=keep)
    assert collect_sorted(
        marked_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == sort_records(reference_exact_dedup(records, choose))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: pmod(F.hash(*columns), lit(2)))
    marked_df = mark_exact_duplicates(documents(spark, SKEWED_RECORDS))
    assert collect_sorted(
        marked_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == sort_records(reference_exact_dedup(SKEWED_RECORDS, min))


def test_hot_key_is_split_across_range_partitions(spark):
    partitioned_df = exact_dedup._assign_range_partitions(
        documents(spark, SKEWED_RECORDS), col("text").cast("binary")
    )
    assert partitioned_df.groupBy("range").count().agg(F.max("count")).first()[0] < 200


def test_drop_duplicates_applies_normalizer_and_preserves_extra_columns(spark):
    records = [
        (3, "Some  Text"),
        (2, " some text\n"),
        (5, None),
        (4, " "),
        (1, "other"),
    ]
    deduped_df = drop_exact_duplicates(documents(spark, records), fold_case_and_space)
    assert collect_sorted(deduped_df.select("doc_id", "text")) == [
        (1, "other"),
        (2, " some text\n"),
        (4, " "),
    ]
    assert extra_columns_preserved(deduped_df)
