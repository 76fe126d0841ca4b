"""Test that rule-based PII spans match reference regexes and bootstrapping finds more. All PII here is synthetic."""

import random
import re
import time
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline, length

from campanel.llm import pii
from campanel.llm.pii import BootstrapConfig, detect_pii, redact_pii
from campanel.llm.pii_rules import find_candidate_spans, find_seed_spans
from campanel.llm.queries import personal_data_spans
from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    sort_records,
    generate_words,
)
from tests.support import collect_sorted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid_match(kind: str, value: str) -> bool:
        digits = re.sub(r"\D", "", value)
        luhn_sum = sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return {
            "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    active_patterns = {
        kind: pattern
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
    }
    matches = [
        (kind, match)
        for kind, pattern in active_patterns.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ),
        key=lambda span: span[1],
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+-_ (é",
                "a",
                "b.c",
                "@x.y",
                "1",
                "0",
                "255.",
                "256.",
                "007.",
                "4111 1111 ",
            ]
        )
    )
)
def test_seed_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert sorted(
        (kind, start, end) for start, end, kind in find_seed_spans(text)
    ) == sorted(reference_pii_spans(text))


def test_long_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "a@", "+1 ", "(", "1-", "a1-", "!"):
        text = fragment * 200_000 + "@"
        find_candidate_spans(text, find_seed_spans(text))
    assert time.process_time() - start_time < 30


def test_query_matches_reference_spans_without_false_positives(
    spark, corpus_dir, sample_records
):
    expected = []
    for doc_id, text in sample_records:
        spans = reference_pii_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted(personal_data_spans(spark, corpus_dir)) == sort_records(
        expected
    )


def test_bootstrap_expands_from_seeds_but_ignores_common_words_and_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(pii, "_PHRASES_PER_PASS", 5)
    national_numbers = [f"(0{n}0) 555-01{n}9" for n in range(1, 7)]
    lines = [f"Ring me on +44 20 5550 01{n:02}" for n in range(20)]
    lines += [
        f"{context} {number}"
        for number in national_numbers
        for context in ("ring me on", "private line:")
    ]
    lines += ["private line: EXT-99120"]
    lines += (
        [f"see the user{n}@example.org" for n in range(5)]
        + ["see the figure"] * 30
        + ["see the ISO-9001"]
    )
    lines += ["footer admin@example.org"] * 40 + ["footer 2020-2024", "footer v1.2.3"]
    rng = random.Random(11)
    texts = [
        " ".join([*generate_words(rng, 40, 5), line, *generate_words(rng, 40, 5)])
        for line in lines
    ]
    docs_df = documents(spark, list(enumerate(texts)))

    def detect_identifiers(config: BootstrapConfig) -> set[str]:
        spans_df = (
            detect_pii(docs_df, config)
            .select("doc_id", inline("spans"))
            .filter("kind = 'identifier'")
        )
        return {
            texts[doc_id][start:end] for doc_id, _, start, end in spans_df.collect()
        }

    assert detect_identifiers(BootstrapConfig(max_steps=1)) == set(national_numbers)
    assert detect_identifiers(BootstrapConfig()) == {*national_numbers, "EXT-99120"}


def test_redaction_counts_code_points_and_merges_overlaps(spark):
    cases = [
        (
            "🎓 é a@example.org, 10.0.0.1; 4111-1111-1111-1111.",
            "🎓 é <EMAIL>, <IP>; <CARD>.",
        ),
        ("root@10.0.0.1 or +1 (555) 010-9999", "<EMAIL> or <PHONE>"),
        (
            "version 1.2.3.400 costs 4111111111111112",
            "version 1.2.3.400 costs 4111111111111112",
        ),
        ("", ""),
        (None, None),
    ]
    docs_df = documents(spark, [(None, text) for text, _ in cases * 2])
    redacted_df = redact_pii(
        docs_df.withColumn("n_chars", length("text").cast("long")),
        length_column="n_chars",
    )
    expected = sort_records(
        (masked, None if masked is None else len(masked)) for _, masked in cases * 2
    )
    assert collect_sorted(redacted_df.select("text", "n_chars")) == expected
    assert extra_columns_preserved(redacted_df.drop("n_chars"))
