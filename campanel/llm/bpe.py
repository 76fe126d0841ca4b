"""Byte-level BPE tokenizer that applies ranked merges to distinct words with Spark higher-order functions.

Texts are never shuffled. Frequent words are encoded once and broadcast as a lookup table of bounded size.
Each block of texts then collects the distinct words missing from that table and encodes them with the same expression.
Python only pre-tokenizes the texts and reassembles the token ids in document order.
"""

import base64
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    crc32,
    get,
    left,
    length,
    lit,
    make_valid_utf8,
    replace,
    right,
    sequence,
    shiftright,
    substring,
    transform,
    try_element_at,
    when,
)

from campanel.llm.batches import EncodedWords, words_to_token_ids, iter_text_blocks
from campanel.llm.bpe_words import SPLIT_PATTERN, pretokenize
from campanel.llm.frames import doc_id_type, let, large_literal, text_or_empty
from campanel.sources.scratch import materialize

_MAX_SHARED_WORD_BYTES = 32
# Spark map lookups are linear scans, so the rank map is split into many small hash buckets.
_RANK_MAP_BUCKETS = 2**14


class BytePairCodec:
    """BPE encoder and decoder for a vocabulary of byte strings in merge order. A piece's rank is its token id."""

    def __init__(self, pieces: Sequence[bytes], split_pattern: str = SPLIT_PATTERN):
        self.pieces = list(pieces)
        self.split_pattern = split_pattern
        self._ranks = {piece: rank for rank, piece in enumerate(pieces)}
        self._digits = len(str(len(pieces)))
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a piece for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, split_pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a `.tiktoken` file, which has one base64-encoded piece and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        pieces = {int(rank): base64.b64decode(piece) for piece, rank in lines}
        return cls(
            [pieces.get(rank, b"") for rank in range(max(pieces) + 1)], split_pattern
        )

    def encode(self, docs: DataFrame, n_shared_words: int = 2**19) -> DataFrame:
        """Tokenize each document and return its `doc_id` and token `ids`. Null or empty text gives an empty array.

        There are no special tokens. `n_shared_words` caps the broadcast table size and only affects performance.
        """
        texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
        frequent_df = _frequent_words(texts, self.split_pattern, n_shared_words)
        lookup_table = frequent_df.select(
            "word", self.merge(col("word")).alias("ids")
        ).toArrow()
        lookup_bc = docs.sparkSession.sparkContext.broadcast(
            [column.combine_chunks() for column in lookup_table.columns]
        )
        pattern = self.split_pattern

        def pretokenize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                yield _build_block_row(
                    block["doc_id"],
                    pretokenize(block["text"], pattern),
                    lookup_bc.value[0],
                )

        def assemble_token_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    doc_ids, offsets, rare_ids = (
                        batch[name][row].values
                        for name in ("doc_ids", "offsets", "rare")
                    )
                    codes = np.frombuffer(batch["codes"][row].as_py(), "<i4")
                    ids_by_code = pa.concat_arrays(
                        [lookup_bc.value[1], rare_ids.cast(lookup_bc.value[1].type)]
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "ids": words_to_token_ids(codes, offsets, ids_by_code),
                        }
                    )

        id_type = doc_id_type(docs)
        return (
            texts.mapInArrow(
                pretokenize_batches,
                f"doc_ids array<{id_type}>, offsets array<long>, rare array<binary>, codes binary",
            )
            .withColumn("rare", transform("rare", lambda word: self.merge(word)))
            .mapInArrow(assemble_token_ids, f"doc_id {id_type}, ids array<int>")
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Unknown or null ids become U+FFFD, and a null array returns null."""
        pieces = large_literal(
            [base64.b64encode(piece).decode() for piece in self.pieces], "array<binary>"
        )
        # array_join only accepts strings, but casting to string and back preserves arbitrary bytes.
        parts = transform(ids, lambda token_id: get(pieces, token_id)).cast(
            "array<string>"
        )
        return array_join(parts, "", "\N{REPLACEMENT CHARACTER}").cast("binary")

    def merge(self, word: Column) -> Column:
        """Apply BPE merges to one word, given as bytes, and return its token ids.

        The accumulator holds the word as a byte array of fixed-width symbols, one per token. Each step looks up all
        adjacent pairs and merges every occurrence of the lowest-ranked one, left to right. A long word therefore takes
        one step per distinct merge rather than one per byte. A trailing "." sentinel marks a fully merged word.
        """
        width = self._digits + 1
        # Spark has no cheap byte-to-integer conversion, but the top 8 bits of the CRC32 are unique for all 256 bytes.
        bytes_by_crc = sorted((bytes([byte]) for byte in range(256)), key=zlib.crc32)
        byte_symbols = large_literal(
            [self._symbol(byte) for byte in bytes_by_crc], "array<string>"
        )
        rank_map = self._rank_map()

        def lookup_rule(pair: Column) -> Column:
            return try_element_at(
                get(rank_map, crc32(pair).bitwiseAND(_RANK_MAP_BUCKETS - 1)),
                _as_text(pair),
            )

        def merge_best_pair(symbols: Column) -> Column:
            def apply_rule(rule: Column) -> Column:
                merged = replace(
                    _as_text(symbols),
                    right(rule, lit(2 * width)),
                    left(rule, lit(width)),
                )
                return coalesce(merged.cast("binary"), concat(symbols, lit(b".")))

            return let(
                array_min(
                    transform(_byte_windows(symbols, 2 * width, width), lookup_rule)
                ),
                apply_rule,
            )

        def lookup_symbol(byte: Column) -> Column:
            return get(byte_symbols, shiftright(crc32(byte), 24).cast("int"))

        return aggregate(
            array_repeat(lit(0), length(word) - 1),
            array_join(transform(_byte_windows(word, 1, 1), lookup_symbol), "").cast(
                "binary"
            ),
            lambda symbols, _: when(
                length(symbols) % width == 0, merge_best_pair(symbols)
            ).otherwise(symbols),
            lambda symbols: _byte_windows(symbols, width, width)
            .cast("array<string>")
            .cast("array<int>"),
        )

    def _symbol(self, piece: bytes) -> str:
        """Format a piece's rank as a fixed-width symbol. The leading space prevents misaligned substring matches."""
        return f" {self._ranks[piece]:0{self._digits}}"

    def _rank_map(self) -> Column:
        """Map each symbol pair to its merge rule: the merged symbol followed by the pair, so rules sort by rank."""
        buckets = [{} for _ in range(_RANK_MAP_BUCKETS)]
        for piece in self.pieces:
            if len(parts := self._last_merge(piece)) == 2:
                pair = "".join(map(self._symbol, parts))
                buckets[zlib.crc32(pair.encode()) % _RANK_MAP_BUCKETS][pair] = (
                    self._symbol(piece) + pair
                )
        return large_literal(buckets, "array<map<string,string>>")

    def _last_merge(self, piece: bytes) -> list[bytes]:
        """Recover the pair that was merged into `piece` during training, which rank files do not store.

        No other pair that concatenates to the piece can ever be adjacent, so the rank map only needs this one.
        """
        parts = [bytes([byte]) for byte in piece]
        while len(parts) > 2:
            rank, index = min(
                (self._ranks.get(a + b, inf), index)
                for index, (a, b) in enumerate(pairwise(parts))
            )
            if rank == inf:
                break
            parts[index : index + 2] = [self.pieces[rank]]
        return parts


def _as_text(data: Column) -> Column:
    return data.cast("string")


def _byte_windows(data: Column, size: int, step: int) -> Column:
    """Return sliding windows of `size` bytes with a stride of `step`."""
    last_start = length(data) - size + 1
    starts = when(last_start > 0, sequence(lit(1), last_start, lit(step))).otherwise(
        array()
    )
    return transform(starts, lambda start: substring(data, start, size))


def _frequent_words(texts: DataFrame, pattern: str, max_words: int) -> DataFrame:
    """Return up to `max_words` of the most frequent short words that occur more than once."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = pretokenize(block["text"], pattern)
            yield pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.codes)}
            )

    counts_df = materialize(
        texts.select("text")
        .mapInArrow(count_words, "word binary, n long")
        .filter(length("word") <= _MAX_SHARED_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter("n > 1")
    )
    # The histogram is safe to collect: a corpus of N words has fewer than sqrt(2N) distinct frequencies.
    frequency_cutoff = 0
    for frequency, n_words in sorted(
        counts_df.groupBy("n").count().collect(), reverse=True
    ):
        max_words -= n_words
        if max_words < 0:
            frequency_cutoff = frequency
            break
    return counts_df.filter(col("n") > frequency_cutoff)


def _build_block_row(
    doc_ids: pa.Array, words: EncodedWords, shared_words: pa.Array
) -> pa.RecordBatch:
    """Pack a block into one row, encoding words as indices into `shared_words` followed by the block's `rare` words."""
    # This argument order builds the hash table on the block's vocabulary, which is the much smaller side.
    block_codes = pc.index_in(shared_words, words.vocabulary).fill_null(-1).to_numpy()
    code_mapping = np.full(len(words.vocabulary), -1, "<i4")
    code_mapping[block_codes[block_codes >= 0]] = np.flatnonzero(block_codes >= 0)
    is_rare = code_mapping < 0
    code_mapping[is_rare] = len(shared_words) + np.arange(is_rare.sum())
    list_values = {
        "doc_ids": doc_ids,
        "offsets": words.offsets,
        "rare": words.vocabulary.filter(is_rare),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_values.items()
    }
    # Spark only passes the codes through. Binary is copied in bulk, whereas an array is converted element by element.
    return pa.record_batch({**columns, "codes": [code_mapping[words.codes].tobytes()]})
