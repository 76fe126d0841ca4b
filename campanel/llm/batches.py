"""Arrow batch preprocessing: splitting into blocks, word tokenization and hashing.

Nested lists are stored as flat values and offsets: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_BLOCK_BYTES = 4 * 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Each code is an index into `vocabulary`."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def ngram_hashes(self, max_n: int) -> Iterator[np.ndarray]:
        """For n from 1 to `max_n`, yield hashes of the n-grams ending at each word, truncated at the text's start."""
        ngrams = word_hashes = self.hashes()
        text_starts = self.offsets[self.offsets < len(word_hashes)]
        yield ngrams
        for _ in range(max_n - 1):
            prefix_hashes = np.roll(ngrams, 1)
            prefix_hashes[text_starts] = 0
            ngrams = extend_hashes(prefix_hashes, word_hashes)
            yield ngrams

    def shingles(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and offsets of each text's shingles of size `n_words`. Shorter non-empty texts have one shingle."""
        for ngrams in self.ngram_hashes(n_words):
            shingle_hashes = ngrams
        lengths = np.diff(self.offsets)
        counts = np.maximum(lengths - n_words + 1, lengths > 0)
        return shingle_hashes[
            concat_ranges(self.offsets[1:] - counts, counts)
        ], lengths_to_offsets(counts)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = _BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about `n_bytes` of `text` to bound task memory usage."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], n_bytes):
            yield batch[row_slice]
            # Arrow's memory pool retains freed memory, making it unavailable to NumPy and the worker's next task.
            pa.default_memory_pool().release_unused()


def block_slices(texts: pa.Array, n_bytes: int = _BLOCK_BYTES) -> list[slice]:
    block_ids = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // n_bytes
    return [
        slice(*bounds)
        for bounds in pairwise([*np.flatnonzero(is_run_start(block_ids)), len(texts)])
    ]


def build_translation_table(separators: bytes) -> bytes:
    """Build a `bytes.translate` table that lowercases ASCII letters and maps `separators` to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(separators + upper, b" " * len(separators) + lower)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> EncodedWords:
    """Lowercase ASCII letters and split on whitespace and any additional `separators`."""
    translation_table = build_translation_table(separators)
    normalized = pa.array(
        [text.translate(translation_table) for text in as_bytes(texts)],
        pa.large_binary(),
    )
    return split_on_whitespace(normalized.view(pa.large_string()))


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    return EncodedWords(
        words.indices.to_numpy(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        words.dictionary,
    )


def as_bytes(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array | list[bytes]) -> np.ndarray:
    byte_strings = strings if isinstance(strings, list) else as_bytes(strings)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the next word. An empty prefix has hash 0."""
    return (
        prefix_hashes ^ (prefix_hashes >> np.uint64(29))
    ) * _HASH_MULTIPLIER + word_hashes


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def words_to_token_ids(
    codes, offsets: np.ndarray, ids_by_code: pa.ListArray
) -> pa.ListArray:
    """Map each word to its token IDs, returning one flattened list of IDs per text."""
    ids_per_word = ids_by_code.take(codes)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(offsets), ids_per_word.values
    )
