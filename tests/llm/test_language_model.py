"""Test the automaton's scores against a reference model that smooths raw n-gram counts."""

import random
import zlib
from collections import Counter
from math import log10

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from campanel.llm import language_model
from campanel.llm.language_model import score_documents
from campanel.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    documents,
    generate_words,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_sorted

BOUNDARY_TOKEN = ""


class ReferenceNgramModel:
    def __init__(self, texts, order: int):
        self.order = order
        self.counts = Counter(
            ngram[i:]
            for text in texts
            for ngram in self.grams(text)
            for i in range(len(ngram))
        )
        self.words = {
            ngram[0]: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.n_tokens = sum(self.words.values())

    def grams(self, text) -> list[tuple]:
        tokens = (BOUNDARY_TOKEN, *tokenize_words(text), BOUNDARY_TOKEN)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.n_tokens + 0.5 * (len(self.words) + 1)
            )
        prior_mass = 10 * (self.counts[ngram[:-1]] + 1) ** 0.7
        return (self.counts[ngram] + prior_mass * self.probability(ngram[1:])) / (
            self.counts[ngram[:-1]] + prior_mass
        )

    def figures(self, text) -> dict:
        ngrams = self.grams(text)
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(ngram[-1] in self.words for ngram in ngrams),
            "train_tokens": self.n_tokens,
            "base_score": sum(log10(self.probability(ngram[-1:])) for ngram in ngrams),
            "score": sum(log10(self.probability(ngram)) for ngram in ngrams),
        }


def test_smoothed_probabilities_sum_to_one_for_any_context():
    model = ReferenceNgramModel(["a b a c", "b a b", ""], 3)
    for context in [
        (BOUNDARY_TOKEN,),
        (BOUNDARY_TOKEN, "a"),
        ("b", "a"),
        ("c", "c"),
        ("new", "b"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "most_partners"), [(1, 1000), (2, 1000), (4, 1000), (3, 3)]
)
def test_distributed_scores_match_reference_model(
    spark, monkeypatch, order, most_partners
):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 3000)
    monkeypatch.setattr(language_model, "_MOST_PARTNERS", most_partners)
    rng = random.Random(7)
    records = [
        *enumerate(
            " ".join(generate_words(rng, rng.randint(0, 300), 1 + n % 2))
            for n in range(60)
        ),
        *EDGE_CASE_RECORDS,
    ]
    train_mask = [doc_id is not None and doc_id % 3 != 0 for doc_id, _ in records]
    model = ReferenceNgramModel(
        [
            text
            for (_, text), is_train in zip(records, train_mask, strict=True)
            if is_train
        ],
        order,
    )
    expected = [
        {"doc_id": doc_id, "trained": is_train, **model.figures(text)}
        for (doc_id, text), is_train in zip(records, train_mask, strict=True)
    ]
    scores_df = score_documents(
        documents(spark, records), col("doc_id") % 3 != 0, order
    )
    assert_same_rows(scores_df, pa.Table.from_pylist(expected))


def test_query_matches_reference_with_20_percent_holdout(
    spark, corpus_dir, sample_records
):
    docs_pdf = pd.DataFrame(sample_records, columns=["doc_id", "text"], dtype=object)
    docs_pdf["held_out"] = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in docs_pdf["doc_id"]
    ]
    model = ReferenceNgramModel(docs_pdf["text"][~docs_pdf["held_out"]], 2)
    expected = docs_pdf.drop(columns="text").join(
        pd.DataFrame(map(model.figures, docs_pdf["text"]))
    )
    assert_same_rows(language_model_scores(spark, corpus_dir), expected)


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    held_out_pdf = language_model_scores(spark, sample_dir).where("held_out").toPandas()
    assert (held_out_pdf["score"] > held_out_pdf["base_score"]).mean() > 0.8


def test_empty_training_set_yields_zero_scores(spark):
    scores_df = score_documents(documents(spark, [(1, "a b"), (2, None)]), lit(False))
    assert collect_sorted(scores_df) == [
        (1, False, 3, 0, 0, 0.0, 0.0),
        (2, False, 1, 0, 0, 0.0, 0.0),
    ]
