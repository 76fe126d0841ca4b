"""BPE pre-tokenization: split a block of texts into words. Merges never cross word boundaries."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from campanel.llm.batches import EncodedWords, as_bytes, lengths_to_offsets

# The GPT-2 pre-tokenization pattern, and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# A character's class is the index of the capture group it matches.
_CHAR_CLASS_PATTERN = regex.compile(r"( )|(\s)|(\p{L})|(\p{N})|(.)")
_NOT_ASCII, _SPACE, _BLANK = 0, 1, 2
_ASCII_BYTES = bytes(range(0x80))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def pretokenize(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> EncodedWords:
    """Return the matches of `pattern` in each text as dictionary-encoded bytes.

    `SPLIT_PATTERN` uses a vectorized fast path that derives word boundaries from the classes of adjacent characters.
    """
    if pattern == SPLIT_PATTERN:
        data = b"".join(as_bytes(texts))
        text_offsets = lengths_to_offsets(pc.binary_length(texts))
        is_boundary = np.frombuffer(data + b" ", np.uint8) >> 6 != 0b10
        is_boundary[is_boundary.copy()] = _find_word_boundaries(
            _classify_chars(data), lengths_to_offsets(pc.utf8_length(texts))
        )
        _split_contractions(is_boundary, np.frombuffer(data, np.uint8), text_offsets)
        boundaries = np.flatnonzero(is_boundary)
        matches = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        offsets = np.searchsorted(boundaries, text_offsets)
    else:
        matches_per_text = [
            [match[0] for match in regex.finditer(pattern, text)]
            for text in texts.to_pylist()
        ]
        matches = pa.array(matches_per_text, pa.list_(pa.binary())).values
        offsets = lengths_to_offsets(list(map(len, matches_per_text)))
    words = matches.dictionary_encode()
    return EncodedWords(
        words.indices.to_numpy(), offsets, words.dictionary.cast(pa.binary())
    )


def _classify_chars(data: bytes) -> np.ndarray:
    """Return the class of each character in UTF-8 encoded text."""
    class_by_byte = bytes(
        _CHAR_CLASS_PATTERN.match(chr(byte)).lastindex if byte < 0x80 else _NOT_ASCII
        for byte in range(256)
    )
    char_classes = np.frombuffer(
        bytearray(data).translate(class_by_byte, _CONTINUATION_BYTES), np.uint8
    )
    non_ascii = data.translate(None, _ASCII_BYTES).decode()
    class_by_codepoint = {
        ord(character): _CHAR_CLASS_PATTERN.match(character).lastindex
        for character in set(non_ascii)
    }
    char_classes[char_classes == _NOT_ASCII] = np.frombuffer(
        non_ascii.translate(class_by_codepoint).encode(), np.uint8
    )
    return char_classes


def _find_word_boundaries(
    char_classes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of word boundaries before each character and after the last, ignoring contractions.

    A word is a run of one character class. The last whitespace character before a word is split from its own run,
    and becomes part of that word if it is a space.
    """
    is_boundary = np.zeros(len(char_classes) + 1, bool)
    is_boundary[text_offsets] = True
    run_classes = np.maximum(char_classes, _BLANK)
    is_class_change = (run_classes[:-1] != run_classes[1:]) & ~is_boundary[1:-1]
    is_boundary[1:-1] |= is_class_change & (char_classes[:-1] != _SPACE)
    is_boundary[:-2] |= is_class_change & (run_classes[:-1] == _BLANK)
    return is_boundary


def _split_contractions(
    is_boundary: np.ndarray, data: np.ndarray, text_offsets: np.ndarray
) -> None:
    """Move the boundary after a word-initial apostrophe past any contraction suffix in the same text, in place."""
    after_apostrophe = np.flatnonzero((data == ord("'")) & is_boundary[:-1]) + 1
    remaining_bytes = (
        text_offsets[np.searchsorted(text_offsets, after_apostrophe)] - after_apostrophe
    )
    for suffix in _CONTRACTIONS:
        starts = after_apostrophe[remaining_bytes >= len(suffix)]
        for offset, byte in enumerate(suffix):
            starts = starts[data[starts + offset] == byte]
        is_boundary[starts], is_boundary[starts + len(suffix)] = False, True
