"""Test near-duplicate components against an all-pairs comparison of full shingle sets."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import explode

from campanel.llm import near_dedup
from campanel.llm.chosen_path import num_trees_for_recall
from campanel.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from campanel.llm.queries import near_duplicate_components
from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    sort_records,
    generate_words,
    tokenize_words,
)
from tests.support import collect_sorted


def brute_force_near_dedup(records) -> list[tuple]:
    texts = [tokenize_words(text) for _, text in records]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in texts
    ]
    components = [{i} for i in range(len(records))]
    for a, b in combinations(range(len(records)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    ids = [doc_id for doc_id, _ in records]
    min_ids = [
        min(
            (ids[member] for member in members if ids[member] is not None), default=None
        )
        for members in components
    ]
    return sort_records(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(ids, shingle_sets, min_ids, strict=True)
    )


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), n_edits)
    return [
        f"edit{rng.random()}" if i in positions else word
        for i, word in enumerate(words)
    ]


def test_query_matches_brute_force(spark, corpus_dir, sample_records):
    assert collect_sorted(
        near_duplicate_components(spark, corpus_dir)
    ) == brute_force_near_dedup(sample_records)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(leaf_size=6, chunk_size=25)],
    ids=["whole", "cut up"],
)
def test_clusters_chains_shared_passages_and_threshold_pairs_match_brute_force(
    spark, similarity
):
    rng = random.Random(8)
    base_words = generate_words(rng, 150)
    passage = generate_words(rng, 60)
    chain = [generate_words(rng, 120)]
    for _ in range(60):
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = [
        *chain,
        *(replace_random_words(rng, base_words, rng.randint(0, 9)) for _ in range(150)),
    ]
    texts += [passage + generate_words(rng, rng.randint(8, 70)) for _ in range(150)]
    for pair_id in range(60):
        words = [f"p{pair_id}w{i}" for i in range(44)]
        texts += [words, words[: 34 - pair_id % 2]]
    records = list(enumerate(map(" ".join, rng.sample(texts, len(texts)))))
    assert collect_sorted(
        find_near_duplicates(documents(spark, records), similarity)
    ) == brute_force_near_dedup(records)


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of full shingle sets in each compared tile."""
    sizes = []
    original_compare_tiles = near_dedup._compare_tiles

    def compare_tiles_spy(members, tiles, similarity):
        sizes.extend(
            row["count"]
            for row in members.select(explode(tiles)).groupBy("col").count().collect()
        )
        return original_compare_tiles(members, tiles, similarity)

    monkeypatch.setattr(near_dedup, "_compare_tiles", compare_tiles_spy)
    return sizes


def test_large_near_duplicate_cluster_has_linear_comparison_cost(spark, tile_sizes):
    rng = random.Random(9)
    base_words = generate_words(rng, 120)
    docs_df = documents(
        spark,
        [(n, " ".join(replace_random_words(rng, base_words, 1))) for n in range(3000)],
    )
    components_df = find_near_duplicates(docs_df, SimilarityConfig(chunk_size=100))
    assert collect_sorted(components_df.groupBy("component_id").count()) == [(0, 3000)]
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 4500


@pytest.mark.parametrize(
    "with_blank", [False, True], ids=["all apart", "linked through the blank form"]
)
def test_templated_documents_just_below_threshold_have_linear_comparison_cost(
    spark, tile_sizes, with_blank
):
    template = [f"w{i}" for i in range(104)]
    records = [
        (n, " ".join([*template, *(f"d{n}w{i}" for i in range(17))]))
        for n in range(600)
    ]
    records += [(600, " ".join(template))] * with_blank
    assert collect_sorted(
        find_near_duplicates(documents(spark, records), SimilarityConfig(chunk_size=20))
    ) == brute_force_near_dedup(records)
    assert sum(tile_sizes) < 3 * len(records)


def test_templated_documents_exactly_at_threshold_are_duplicates(spark):
    template = [f"w{i}" for i in range(124)]
    records = [
        (n, " ".join([*template, *(f"d{n}w{i}" for i in range(20 + (n > 1)))]))
        for n in range(300)
    ]
    components_df = find_near_duplicates(
        documents(spark, records), SimilarityConfig(chunk_size=10)
    )
    assert collect_sorted(
        components_df.filter("NOT kept").select("doc_id", "component_id")
    ) == [(1, 0)]


def test_drop_duplicates_keeps_smallest_id_and_all_blank_texts(spark):
    text = " ".join(generate_words(random.Random(10), 80))
    records = [
        (None, text),
        (4, text.upper()),
        (2, f"{text} more"),
        (4, "same id, other text"),
        (5, None),
        (6, ""),
    ]
    deduped_df = drop_near_duplicates(documents(spark, records))
    assert collect_sorted(deduped_df.select("doc_id", "text")) == sort_records(
        records[2:]
    )
    assert extra_columns_preserved(deduped_df)


def test_duplicate_rows_across_partitions_do_not_fan_out(spark):
    text = " ".join(generate_words(random.Random(10), 80))
    records = [(1, text), (2, f"{text} more")] * 4
    assert collect_sorted(
        find_near_duplicates(documents(spark, records).repartition(4))
    ) == brute_force_near_dedup(records)


def test_broadcast_size_does_not_grow_with_near_duplicate_count(spark, broadcast_sizes):
    records = [
        (n, " ".join(f"p{n // 2}w{i}" for i in range(40 + n % 2))) for n in range(400)
    ]
    records += [(n, f"alone {n}") for n in range(400, 500)]
    assert collect_sorted(
        find_near_duplicates(documents(spark, records))
    ) == brute_force_near_dedup(records)
    assert max(broadcast_sizes) <= 8


def test_higher_recall_requires_more_trees():
    assert (
        num_trees_for_recall(1.0, 0.999)
        == 1
        < num_trees_for_recall(0.75, 0.9)
        < num_trees_for_recall(0.75, 0.999)
        < num_trees_for_recall(0.75, 0.99999)
    )
