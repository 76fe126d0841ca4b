"""Test that Order MinHash signatures are sensitive to edits, word order and repetition."""

import random

import pytest
from pyspark.sql.functions import length

from campanel.llm.fingerprints import (
    signature_to_hex,
    signature_similarity,
    order_minhash,
)
from tests.llm.corpus import EDGE_CASE_RECORDS, documents
from tests.support import make_df, collect_sorted

WORDS = [f"w{i}" for i in range(3000)]


def compute_similarities(spark, pairs, **minhash_kwargs) -> list[float]:
    pairs_df = make_df(
        spark,
        "n int, a string, b string",
        *((n, *map(" ".join, pair)) for n, pair in enumerate(pairs)),
    )
    similarity = signature_similarity(
        *(
            order_minhash(column, **{"n_entries": 1024, **minhash_kwargs})
            for column in "ab"
        )
    )
    return [value for _, value in collect_sorted(pairs_df.select("n", similarity))]


def test_single_kmers_estimate_multiset_jaccard_similarity(spark):
    pairs = [
        (WORDS, WORDS[:1500]),
        (WORDS[:1000], WORDS[:1000] * 4),
        (["x"] * 3000, ["x"] * 1000),
    ]
    assert compute_similarities(spark, pairs, k=1, tuple_size=1) == pytest.approx(
        [1 / 2, 1 / 4, 1 / 3], abs=0.05
    )


def test_kmer_pairs_estimate_order_similarity(spark):
    swapped_halves = WORDS[1500:] + WORDS[:1500]
    pairs = [(WORDS, WORDS), (WORDS, swapped_halves), (WORDS, WORDS[::-1])]
    assert compute_similarities(spark, pairs, k=1) == pytest.approx(
        [1, 0.5, 0], abs=0.05
    )


def test_similarity_decreases_with_edit_rate(spark):
    rng = random.Random(3)
    variants = [
        [f"new{word}" if rng.random() < rate else word for word in WORDS]
        for rate in (0, 0.01, 0.05, 0.2, 1)
    ]
    similarities = compute_similarities(
        spark, [(WORDS, variant) for variant in variants]
    )
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_text_without_spaces_is_compared_by_character(spark):
    text = "".join(map(chr, range(0x4E00, 0x5200)))
    assert 0.8 < compute_similarities(spark, [([text], [text[20:]])])[0] < 1


def test_edge_case_signatures_are_full_length_and_collide_only_for_blank_or_identical_texts(
    spark,
):
    signatures_df = documents(spark, EDGE_CASE_RECORDS).select(
        "text", signature_to_hex(order_minhash("text")).alias("hex")
    )
    assert collect_sorted(signatures_df.select(length("hex")).distinct()) == [(512,)]
    assert sorted(
        count for _, count in collect_sorted(signatures_df.groupBy("hex").count())
    ) == [1] * 6 + [2, 4]
