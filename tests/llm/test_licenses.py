"""Test that the filtered license join matches a brute-force comparison of all blocks and templates."""

import random
import textwrap
from itertools import pairwise

import pytest
from pyspark.sql.functions import inline

from campanel.llm.license_notices import NOTICES
from campanel.llm.licenses import scan_licenses
from campanel.llm.queries import license_labels
from tests.llm.corpus import documents, sort_records, generate_words, tokenize_words
from tests.support import collect_sorted

WORD_REGEX = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def test_query_finds_all_phrase_occurrences(spark, corpus_dir, sample_records):
    expected = []
    for doc_id, text in sample_records:
        words = tokenize_words(text, WORD_REGEX)
        matches = [
            (pos, label)
            for phrase, label in PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(positions, default=None),
                max(positions, default=None),
                labels,
            )
        )
    labeled_df = license_labels(spark, corpus_dir)
    assert collect_sorted(labeled_df.drop("labels", "score")) == sort_records(expected)
    for base_labels, labels, score in collect_sorted(
        labeled_df.select("base_labels", "labels", "score")
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")} and (
            score > 0
        ) == bool(labels)


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_candidate_filters_preserve_all_matching_blocks(spark, percent):
    rng = random.Random(12)
    templates = [
        (label, tokenize_words(notice, WORD_REGEX)) for label, notice in NOTICES
    ]
    texts = []
    for _, words in templates * 4:
        noisy_words = [word if rng.random() > 0.08 else "other" for word in words]
        texts.append(
            [
                *generate_words(rng, rng.randint(0, 90)),
                *noisy_words,
                *generate_words(rng, rng.randint(0, 9)),
            ]
        )

    stride = max(len(words) for _, words in templates) - 1
    expected = set()
    for doc_id, words in enumerate(texts):
        bigrams = list(pairwise(words))
        for start in range(0, len(bigrams), stride):
            for label, template in templates:
                template_bigrams = set(pairwise(template))
                overlap = len(
                    template_bigrams.intersection(bigrams[start : start + 2 * stride])
                )
                if 100 * overlap >= percent * len(template_bigrams):
                    expected.add(
                        (doc_id, start, label, overlap / len(template_bigrams))
                    )
    scanned_df = scan_licenses(
        documents(spark, list(enumerate(map(" ".join, texts)))), threshold=percent / 100
    )
    assert collect_sorted(scanned_df.select("doc_id", inline("matches"))) == sorted(
        expected
    )


def test_notice_in_code_comment_matches_only_its_own_license(spark):
    comments = [
        textwrap.indent(textwrap.fill(notice.upper(), 30), " * ")
        for _, notice in NOTICES
    ]
    scanned_df = scan_licenses(documents(spark, list(enumerate(comments))), phrases=[])
    assert collect_sorted(scanned_df.select("doc_id", "labels", "score")) == [
        (n, [item[0]], 1.0) for n, item in enumerate(NOTICES)
    ]


def test_phrases_do_not_match_across_document_boundaries(spark):
    texts = ["cc by, CC-BY and the mit", None, "license écc by all rights", "reserved"]
    docs_df = documents(spark, list(enumerate(texts, start=1)))
    scanned_df = scan_licenses(docs_df.coalesce(1)).select(
        "doc_id", "mentions.word", "labels"
    )
    assert collect_sorted(scanned_df) == [
        (1, [0, 2], ["cc-by"]),
        (2, [], []),
        (3, [], []),
        (4, [], []),
    ]
