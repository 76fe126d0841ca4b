"""Test that token chunks match the `tokenizers` library and that packing is valid and near its lower bound."""

import random
import zlib
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from campanel.llm import tokens
from campanel.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_pieces,
)
from campanel.llm.queries import (
    WORD_TOKENIZER_FILE,
    packed_pieces,
    resolve_tokenizer_path,
)
from campanel.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_RECORDS, documents, sort_records
from tests.support import make_df, collect_sorted


def reference_token_chunks(records, tokenizer_file: str, max_length: int):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    tokenizer.encode_special_tokens = True
    for doc_id, text in records:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_valid_sequences(packed_df, capacity: int) -> int:
    packed_pdf = (
        packed_df.select("sequence_id", "offset", "length")
        .toPandas()
        .fillna(0)
        .sort_values(["offset", "length"])
    )
    end_offsets = packed_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets == packed_pdf["offset"] + packed_pdf["length"]
    ).all() and end_offsets.max() <= capacity
    return packed_pdf["sequence_id"].nunique()


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    def count_next_fit_bins(ordered_lengths) -> int:
        n_bins, remaining = 0, -1
        for length in ordered_lengths:
            n_bins, remaining = (
                (n_bins, remaining - length)
                if length <= remaining
                else (n_bins + 1, capacity - length)
            )
        return n_bins

    return min(map(count_next_fit_bins, set(permutations(lengths))))


@settings(deadline=None)
@given(
    st.integers(1, 25).flatmap(
        lambda c: st.tuples(
            st.just(c), st.lists(st.integers(0, c), min_size=1, max_size=6)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case
    bin_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert (
        bin_count_lower_bound(np.array(lengths), capacity)
        <= optimal_bin_count(lengths, capacity)
        <= len(set(bin_ids))
    )


def test_lower_bound_accounts_for_unusable_capacity():
    assert bin_count_lower_bound(np.array([51] * 10), 100) == 10
    assert bin_count_lower_bound(np.array([34] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([70] * 4 + [35] * 6), 100) == 7


def test_query_matches_reference_tokens_and_packs_near_optimally(
    spark, corpus_dir, sample_records
):
    chunks = list(reference_token_chunks(sample_records, WORD_TOKENIZER_FILE, 4096))
    packed_df = packed_pieces(spark, corpus_dir)
    assert collect_sorted(packed_df.select(packed_df.columns[:5])) == sort_records(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    assert (
        count_valid_sequences(packed_df, 4096)
        <= sum(chunk[3] for chunk in chunks) / 4096 + 2
    )


def test_whitespace_preserving_tokenizer_skips_per_word_encoding(spark):
    chunks_df = tokenize_into_pieces(
        documents(spark, EDGE_CASE_RECORDS[:-2]),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        1,
        7,
    )
    assert collect_sorted(chunks_df) == sort_records(
        reference_token_chunks(EDGE_CASE_RECORDS[:-2], "byte_bpe_50k.json", 7)
    )


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch, sample_records):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encoder = tokens._Encoder(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE).read_text("utf-8")
    )
    for _, text in sample_records[:20]:
        assert encoder.encode(pa.array([text])).to_pylist() == [encoder._ids(text)]


@pytest.mark.parametrize("added_tokens", [[], ["j.s", "s J"]])
def test_encodings_reused_across_word_variants_match_reference_tokenizer(added_tokens):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER_FILE)))
    tokenizer.add_tokens(added_tokens)
    tokenizer.encode_special_tokens = True
    fragments = [
        *"jJsS'.=1 İΣ",
        "\N{COMBINING CARON}",
        "\N{COMBINING LONG SOLIDUS OVERLAY}",
        "<|endoftext|>",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=4)]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        tokens._Encoder(tokenizer.to_str()).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_exchanges_between_pools_reduce_sequence_count(spark):
    rng = random.Random(6)
    chunks_df = make_df(
        spark, "length int", *((rng.randint(15, 60),) for _ in range(2000))
    )
    baseline_df, exchanged_df = (
        pack_pieces(chunks_df, 100, pool_size=60, max_exchanges=limit)
        for limit in (0, 3)
    )
    assert collect_sorted(exchanged_df.select("length")) == collect_sorted(chunks_df)
    assert count_valid_sequences(exchanged_df, 100) < count_valid_sequences(
        baseline_df, 100
    )


def test_null_lengths_count_as_zero_and_oversized_lengths_raise(spark):
    packed_df = pack_pieces(
        make_df(
            spark, "length int, offset string, row int", (None, "x", 1), (4, "y", 2)
        ),
        4,
    )
    assert count_valid_sequences(packed_df, 4) == 1 and collect_sorted(
        packed_df.select("row", "gap")
    ) == [(1, 0), (2, 0)]
    with pytest.raises(ValueError, match="cannot hold"):
        pack_pieces(make_df(spark, "length int", (5,)), 4)


def test_assembled_sequences_contain_each_chunk_at_its_offset(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, EDGE_CASE_RECORDS[:-2]),
            resolve_tokenizer_path(WORD_TOKENIZER_FILE),
            1,
            9,
        ),
        9,
    )
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences_by_id[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
            == chunk.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id
