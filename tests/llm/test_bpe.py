"""Test that BPE encoding matches tiktoken and round-trips through decoding."""

import random
from hashlib import sha256
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from campanel.llm.bpe import BytePairCodec
from campanel.llm.bpe_words import SPLIT_PATTERN, pretokenize
from campanel.llm.queries import BYTE_RANKS_FILE, bpe_round_trip, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_RECORDS, documents, sort_records
from tests.support import make_df, collect_sorted

TOY_CODEC = BytePairCodec(
    [
        *(bytes([byte]) for byte in range(256)),
        b"aa",
        b"ab",
        b"aaa",
        b"aaaa",
        b"bb",
        b"abab",
        b" aa",
    ]
)
FRAGMENTS = [
    *" \n\t\x1c\xa0\u3000a'stmdlr1².é你🎓",
    "",
    "e",
    "re",
    "ve",
    "ll",
    "'s",
    "'re",
]


def make_tiktoken_encoder(codec: BytePairCodec):
    ranks = {token: rank for rank, token in enumerate(codec.pieces)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_query_matches_tiktoken_and_round_trips(spark, corpus_dir, sample_records):
    encode = make_tiktoken_encoder(
        BytePairCodec.from_rank_file(resolve_tokenizer_path(BYTE_RANKS_FILE))
    )
    expected = []
    for doc_id, text in sample_records:
        token_ids = encode(text or "")
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text or "")
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted(bpe_round_trip(spark, corpus_dir)) == sort_records(expected)


@pytest.mark.parametrize("n_shared_words", [0, 30, 100_000])
def test_overlapping_pairs_merge_left_to_right_for_any_shared_word_count(
    spark, n_shared_words
):
    rng = random.Random(1)
    records = [
        *enumerate("".join(rng.choices("aaab ", k=60)) for _ in range(100)),
        *EDGE_CASE_RECORDS[:-1],
    ]
    encode = make_tiktoken_encoder(TOY_CODEC)
    expected = sort_records((doc_id, encode(text or "")) for doc_id, text in records)
    assert (
        collect_sorted(TOY_CODEC.encode(documents(spark, records), n_shared_words))
        == expected
    )


def pretokenize_texts(texts: list[str], pattern: str) -> list[list[str]]:
    pretokenized = pretokenize(pa.array(texts), pattern)
    words = [
        word.decode()
        for word in pretokenized.vocabulary.take(pretokenized.codes).to_pylist()
    ]
    return [words[start:end] for start, end in pairwise(pretokenized.offsets)]


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{N}{1,3}|\P{N}+"])
@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_pretokenize_matches_regex_findall(pattern, texts):
    assert pretokenize_texts(texts, pattern) == [
        regex.findall(pattern, text) for text in texts
    ]


def test_pretokenize_respects_document_boundaries():
    texts = [
        text
        for parts in product(FRAGMENTS, repeat=3)
        for text in (parts[0] + parts[1], parts[2], "".join(parts))
    ]
    assert pretokenize_texts(texts, SPLIT_PATTERN) == list(
        map(regex.compile(SPLIT_PATTERN).findall, texts)
    )


def test_decode_preserves_partial_utf8_and_replaces_unknown_ids(spark):
    ids_df = make_df(
        spark,
        "n int, ids array<int>",
        (0, [0xC3, 257]),
        (1, [97, 999, -1, None]),
        (2, []),
        (3, None),
    )
    expected = [(0, b"\xc3ab"), (1, "a���".encode()), (2, b""), (3, None)]
    assert collect_sorted(ids_df.select("n", TOY_CODEC.decode("ids"))) == expected


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec([b"a", b"b"])
