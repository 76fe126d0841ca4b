"""Tokenize text with a `tokenizers` vocabulary file and split the token ids into pieces that fit a training sequence."""

import string
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from campanel.llm.batches import (
    words_to_token_ids,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_on_whitespace,
    iter_text_blocks,
)
from campanel.llm.frames import doc_id_type, text_or_empty

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 2000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str | Path, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the result only if it exceeds `max_length`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only `end_id`.
    Special-token strings in the input are encoded as ordinary text.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        for block in iter_text_blocks(batches):
            if "encoder" not in worker_state:
                worker_state["encoder"] = _Encoder(worker_state["definition"])
            yield _split_into_pieces(
                block["doc_id"],
                worker_state["encoder"].encode(block["text"]),
                end_id,
                max_length,
            )

    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(
        tokenize,
        f"doc_id {doc_id_type(docs)}, piece int, start long, length long, ids binary",
    )


class _Encoder:
    """A tokenizer wrapper that caches token ids per distinct word if the tokenizer discards whitespace.

    If it is also case-insensitive and splits punctuation from letters, "Word," and "word" share a cache entry.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        space_probe = "a b\tc\nd\re\ff\vg  h"
        drops_whitespace = self._ids(space_probe) == [
            token for word in space_probe.split() for token in self._ids(word)
        ]
        # Added tokens are matched before pre-tokenization, so they can span word boundaries.
        self._by_word = drops_whitespace and all(
            t.special for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        punctuation_probe = " ".join(
            f"{string.ascii_letters}{mark} It{mark}s" for mark in string.punctuation
        )
        self._by_plain_word = self._ids(punctuation_probe) == self._ids(
            _normalise_words(pa.array([punctuation_probe]))[0].as_py()
        )
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], _TOKEN_IDS_TYPE
            )
        words = split_on_whitespace(texts.cast(pa.large_string()))
        parts = split_on_whitespace(
            _normalise_words(words.vocabulary)
            if self._by_plain_word
            else words.vocabulary
        )
        ids_by_word = words_to_token_ids(
            parts.codes, parts.offsets, self._recall(parts.vocabulary)
        )
        return words_to_token_ids(words.codes, words.offsets, ids_by_word)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _recall(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, tokenizing any cache misses.

        When the cache is full, the earliest words are retained because they tend to be frequent.
        """
        self._words, self._word_ids = (
            self._words[:_REMEMBERED_WORDS],
            self._word_ids[:_REMEMBERED_WORDS],
        )
        codes = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)

        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            self._ids_of_words(new_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._word_ids, *new_ids])
        return self._word_ids.take(cache_indices)

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and insert a space between a letter and any punctuation that follows it.

    Only ASCII is normalised, because a letter's case affects whether it composes with a following combining accent.
    """
    lowercased = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
    return pc.replace_substring_regex(lowercased, "([A-Za-z])([[:punct:]])", r"\1 \2")


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, end_id: int, max_length: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // max_length)
    doc_indices = parent_indices(lengths_to_offsets(n_pieces))
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * max_length, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": pa.array(
                [
                    tokens[a:b].tobytes()
                    for a, b in pairwise(lengths_to_offsets(lengths))
                ],
                pa.binary(),
            ),
        }
    )
