"""Test maximal segment search against brute force and the model against held-out labels. The insults are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from campanel.llm.queries import read_table, toxicity_scores
from campanel.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_RECORDS,
    documents,
    extra_columns_preserved,
    sort_records,
    generate_words,
)
from tests.support import make_df, collect_sorted

INSULTS = ["grubnik", "snarfle", "blorth", "wazzock"]


def reference_maximal_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    segments = [
        (sum(scores[lo:hi]), lo - hi, lo, hi)
        for lo in range(start, stop)
        for hi in range(lo + 1, stop + 1)
    ]
    total, _, lo, hi = max(segments, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, lo),
        (lo, hi - 1, total),
        *reference_maximal_segments(scores, hi, stop),
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_scan_finds_all_maximal_segments(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[i] for i in positions], -2
    ) == reference_maximal_segments(scores, 0, len(scores))


def test_query_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_pdf = (
        toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert (
        len(scores_pdf) == read_table(spark, data_dir).count()
        and scores_pdf["score"].between(0, 1).all()
    )
    positive_rate_by_label = (
        scores_pdf[scores_pdf["held_out"]].groupby("toxic")["predicted"].mean()
    )
    assert positive_rate_by_label[0] < 0.01 and positive_rate_by_label[1] > 0.9


def test_locates_toxic_span_in_long_text_without_bias_from_duplicate_examples(spark):
    rng = random.Random(13)

    def generate_text(n_insults: int) -> str:
        return " ".join(
            rng.sample(
                generate_words(rng, 80) + rng.choices(INSULTS, k=n_insults),
                80 + n_insults,
            )
        )

    benign_phrase = "quartz jigsaw fjord glyph"
    examples = [(generate_text(3 * (n % 5 == 0)), int(n % 5 == 0)) for n in range(400)]
    examples += [(f"{examples[0][0]} {benign_phrase} {n}", 1) for n in range(100)]
    examples += [(f"{generate_text(0)} {benign_phrase}", 0) for _ in range(8)]
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        *enumerate(label for _, label in examples),
        (None, 1),
        (1, None),
    )
    model = fit_toxicity(
        documents(
            spark, [*enumerate(text for text, _ in examples), *EDGE_CASE_RECORDS]
        ),
        labels_df,
    )

    toxic_text = " ".join(
        [
            *generate_words(rng, 5000),
            "Grubnik,",
            "you",
            "BLORTH",
            "“wazzock”!",
            *generate_words(rng, 5000),
        ]
    )
    clean_records = [(2, f"{generate_text(0)} {benign_phrase}"), *EDGE_CASE_RECORDS]
    docs_df = documents(spark, [(1, toxic_text), *clean_records])
    (flagged_row,) = score_toxicity(docs_df, model).where("score >= 0.5").collect()
    assert flagged_row.doc_id == 1 and [
        passage[:2] for passage in flagged_row.passages
    ] == [(5000, 5003)]
    assert collect_sorted(
        drop_toxic(docs_df, model).select("doc_id", "text")
    ) == sort_records(clean_records)
    assert extra_columns_preserved(drop_toxic(docs_df, model))


def test_single_class_training_set_yields_zero_scores(spark):
    docs_df = documents(spark, EDGE_CASE_RECORDS)
    model = fit_toxicity(
        docs_df, make_df(spark, "doc_id long, toxic int", (-1, 1), (-4, 1), (-4, 0))
    )
    assert collect_sorted(
        score_toxicity(docs_df, model).select("score", "passages").distinct()
    ) == [(0.0, [])]
