"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019) using only built-in expressions.

Standard MinHash treats a text as a set, so it cannot detect reordering or repetition. Here every word k-mer is
tagged with its occurrence index, and each signature entry hashes the few smallest k-mers under one permutation,
in the order they appear in the text. The fraction of matching entries decreases as edit distance grows.

The permutations are rotations of one hash ring: the smallest k-mers of a permutation are those that follow its anchor
on the ring. A single sort therefore covers all entries, and no entry is ever empty.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from campanel.llm.frames import count_below, let, large_literal, text_or_empty

# Thai, Lao, kana and Han are written without spaces, so each of their characters counts as a word.
_WORD_PATTERN = r"[^\s\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}]+|\S"
# Each k-mer is packed into a long for cheap sorting: its hash in the high 32 bits and its position in the low 32 bits.
_POSITION_MASK = 2**32 - 1


def order_minhash(
    text: Column | str, k: int = 2, tuple_size: int = 2, n_entries: int = 64
) -> Column:
    """Compute the Order MinHash signature of a text as an array of `n_entries` integers.

    Equal texts have equal signatures. A text of fewer than `k` words is one k-mer, so null, empty and blank texts
    share a signature. A larger `tuple_size` makes the signature more sensitive to word order.
    """
    if min(k, tuple_size, n_entries) < 1:
        raise ValueError("k, tuple_size and n_entries must be at least 1")
    words = regexp_extract_all(text_or_empty(text), lit(_WORD_PATTERN), 0)
    kmers = sort_array(let(words, lambda bound_words: _kmers(bound_words, k)))
    ring = sort_array(let(kmers, _rehash_with_occurrence_index))
    anchors = large_literal(
        [2**64 * entry // n_entries - 2**63 for entry in range(n_entries)],
        "array<bigint>",
    )
    return let(
        ring,
        lambda bound_ring: transform(
            anchors, lambda anchor: _signature_entry(bound_ring, anchor, tuple_size)
        ),
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching entries in two signatures, from 0 to 1, or null if either is null."""
    return let(
        zip_with(left, right, lambda a, b: a == b),
        lambda matches: _count_true(matches) / array_size(matches),
    )


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as a hex string with eight digits per entry."""
    digits = transform(
        signature,
        lambda entry: lpad(
            F.hex(entry.cast("long").bitwiseAND(_POSITION_MASK)), 8, "0"
        ),
    )
    return lower(array_join(digits, ""))


def _count_true(flags: Column) -> Column:
    return array_size(array_remove(flags, False))


def _kmers(words: Column, k: int) -> Column:
    positions = sequence(lit(0), greatest(size(words) - k, lit(0)))
    return transform(
        positions,
        lambda pos: _pack_kmer(xxhash64(*(get(words, pos + i) for i in range(k))), pos),
    )


def _rehash_with_occurrence_index(kmers: Column) -> Column:
    """Rehash each of the sorted k-mers together with the number of times it occurs earlier in the text."""

    def rehash(kmer: Column, index: Column) -> Column:
        is_repeat = _kmer_hash(get(kmers, index - 1)) == _kmer_hash(kmer)
        occurrence = when(
            is_repeat, index - count_below(kmers, _kmer_hash(kmer))
        ).otherwise(0)
        return _pack_kmer(xxhash64(_kmer_hash(kmer) + occurrence), _kmer_position(kmer))

    return transform(kmers, rehash)


def _signature_entry(ring: Column, anchor: Column, tuple_size: int) -> Column:
    def hash_in_text_order(start: Column) -> Column:
        min_kmers = array(
            *(get(ring, (start + i) % size(ring)) for i in range(tuple_size))
        )
        unpacked = transform(
            min_kmers,
            lambda kmer: struct(
                _kmer_position(kmer).alias("at"), _kmer_hash(kmer).alias("hash")
            ),
        )
        return F.hash(sort_array(unpacked)["hash"])

    return let(count_below(ring, anchor), hash_in_text_order)


def _pack_kmer(hash_value: Column, position: Column) -> Column:
    return _kmer_hash(hash_value).bitwiseOR(position)


def _kmer_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(~_POSITION_MASK)


def _kmer_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)
