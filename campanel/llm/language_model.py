"""Score texts with an n-gram model trained on the same corpus and represented as a weighted backoff automaton.

Every n-gram seen in training is an arc from the state of its history. Every state has a failure arc to the state of
its shorter history, weighted by the probability mass reserved by smoothing (Allauzen, Mohri and Roark, 2003). A text
is scored in a single left-to-right traversal that sums the arc weights.

The model is not pruned, so the automaton grows with the corpus and is never built on a single machine. Instead:

1. each block of texts counts its distinct n-grams and hash-partitions them into shards;
2. each shard sums the counts and returns to every block the totals for the n-grams it sent;
3. each block builds and traverses only the part of the automaton that is reachable from its texts.

Counts are pre-aggregated per block, so frequent words do not cause shard skew. With very many blocks, intermediate
relays partially aggregate the counts to avoid an all-to-all exchange.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from campanel.llm.batches import (
    as_bytes,
    extend_hashes,
    hash_strings,
    lengths_to_offsets,
    split_words,
    is_run_start,
    iter_text_blocks,
)
from campanel.llm.frames import doc_id_type, text_or_empty
from campanel.sources.scratch import materialize

_BLOCK_BYTES = 6 * 2**20
_MOST_PARTNERS = 2**14
_LANE_TOKENS = 128
# Token 0 marks end of text. State 0 is the empty history and state t + 1 is token t, so state 1 starts the next text.
_END, _ROOT, _START = 0, 0, 1
_REQUEST_SCHEMA = "shard long, sender long, hashes binary, counts binary"
_RESPONSE_SCHEMA = "shard long, sender long, counts binary, n_words long"


class Smoothing(NamedTuple):
    """Hierarchical Dirichlet smoothing: P(w | h) = (c(hw) + m * P(w | h without its first word)) / (c(h) + m).

    The prior mass m is `strength * (c(h) + 1) ** growth`, since frequent histories precede more distinct words.
    `pseudo_count` is added to every unigram count, including a single class for all out-of-vocabulary words.
    """

    strength: float = 10.0
    growth: float = 0.7
    pseudo_count: float = 0.5


def score_documents(
    docs: DataFrame, train: Column, order: int = 2, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Train on the rows where `train` is true, then score all rows.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token; a null or empty
    text has only that token. Duplicate rows are each counted. N-grams are identified by 63-bit hashes. Returns
    `doc_id`, `trained`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the text's log10
    probability under the unigram model (`base_score`) and the full model (`score`). Both are 0 without training data.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    id_type = doc_id_type(docs)
    block_schema = f"doc_ids array<{id_type}>, trained array<boolean>, words binary, tokens binary, n_trained long"
    blocks = materialize(
        docs.select(
            "doc_id", text_or_empty(), coalesce(train, lit(False)).alias("trained")
        )
        .mapInArrow(_encode_blocks, block_schema)
        .withColumn("block", monotonically_increasing_id())
    )
    n_blocks, n_trained = blocks.agg(
        count("*"), coalesce(F.sum("n_trained"), lit(0))
    ).first()
    # Use about as many shards as blocks, so that a shard holds no more n-grams than a block does.
    shard_bits = log2(max(n_blocks, 2))
    n_hops = ceil(shard_bits / log2(_MOST_PARTNERS))
    bits_per_hop = ceil(shard_bits / n_hops)
    requests = blocks.drop("doc_ids").mapInArrow(
        partial(_count_ngrams, order, bits_per_hop), _REQUEST_SCHEMA
    )
    totals = _exchange_counts(requests, bits_per_hop, n_hops)
    model = _Model(
        order, smoothing, n_trained, totals.agg(F.sum("n_words")).first()[0] or 0
    )
    score_fields = "trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    with_totals = blocks.groupBy("block").cogroup(totals.groupBy("sender"))
    return with_totals.applyInArrow(
        partial(_score_block, model), f"doc_id {id_type}, {score_fields}"
    )


class _Model(NamedTuple):
    order: int
    smoothing: Smoothing
    n_tokens: int
    n_words: int


class _NGrams(NamedTuple):
    """A block's distinct n-grams, sorted by length, history and last token. Index 0 is the empty n-gram."""

    history: np.ndarray
    token: np.ndarray
    suffix: np.ndarray
    hash: np.ndarray
    n_trained: np.ndarray
    offsets: np.ndarray


class _Block(NamedTuple):
    tokens: np.ndarray
    word_hashes: np.ndarray
    offsets: np.ndarray
    trained: np.ndarray

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table, row: int) -> "_Block":
        tokens = _decompress_ints(rows["tokens"][row].as_py()).astype(np.int32)
        words = zstandard.decompress(rows["words"][row].as_py()).split(b" ")
        offsets = np.concatenate([[0], np.flatnonzero(tokens == _END) + 1])
        return cls(
            tokens, hash_strings(words), offsets, np.array(rows["trained"][row].values)
        )

    def grams(self, order: int) -> _NGrams:
        n_words = len(self.word_hashes)
        train_mask = np.repeat(self.trained, np.diff(self.offsets))
        root = np.zeros(n_words, np.int32)
        counts = np.bincount(self.tokens[train_mask], minlength=n_words)
        levels = [
            (root, np.arange(n_words, dtype=np.int32), root, self.word_hashes, counts)
        ]
        level_start, ngram_ids = 1, self.tokens + 1
        for n in range(2, order + 1):
            histories = np.roll(ngram_ids, 1)
            histories[self.offsets[:-1]] = _START if n == 2 else _ROOT
            valid = histories != _ROOT
            arcs, codes = np.unique(
                histories[valid] * np.int64(n_words) + self.tokens[valid],
                return_inverse=True,
            )
            history, token = (
                part.astype(np.int32) for part in np.divmod(arcs, n_words)
            )
            suffix = np.empty_like(history)
            suffix[codes] = ngram_ids[valid]
            hashes = extend_hashes(
                levels[-1][3][history - level_start], self.word_hashes[token]
            )
            level_start += len(levels[-1][0])
            levels.append(
                (
                    history,
                    token,
                    suffix,
                    hashes,
                    np.bincount(codes[train_mask[valid]], minlength=len(arcs)),
                )
            )
            ngram_ids = np.zeros_like(ngram_ids)
            ngram_ids[valid] = level_start + codes

        columns = [
            np.concatenate([np.zeros(1, parts[0].dtype), *parts])
            for parts in zip(*levels, strict=True)
        ]
        ngrams = _NGrams(
            *columns, 1 + lengths_to_offsets([len(level[0]) for level in levels])
        )
        # Flag unigrams in the lowest hash bit so that the shards can compute the vocabulary size.
        ngrams.hash[:] &= ~np.uint64(1)
        ngrams.hash[1 : n_words + 1] |= np.uint64(1)
        return ngrams


class _Automaton(NamedTuple):
    """Arcs sorted by `state * n_labels + token`, and each state's failure arc. Weights are log10 probabilities."""

    n_labels: int
    arc_key: np.ndarray
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    @classmethod
    def build(cls, ngrams: _NGrams, counts: np.ndarray, model: _Model) -> "_Automaton":
        strength, growth, pseudo_count = model.smoothing
        prior_mass = strength * (counts + 1.0) ** growth
        probability = (counts + pseudo_count) / (
            model.n_tokens + pseudo_count * (model.n_words + 1)
        )
        for level in (slice(*bounds) for bounds in pairwise(ngrams.offsets[1:])):
            history = ngrams.history[level]
            prior = prior_mass[history] * probability[ngrams.suffix[level]]
            probability[level] = (counts[level] + prior) / (
                counts[history] + prior_mass[history]
            )

        # The root has an arc for every token, even those unseen in training, so backoff always terminates.
        n_labels = int(ngrams.offsets[1]) - 1
        is_arc = counts > 0
        is_arc[1 : n_labels + 1] = True
        arcs = np.flatnonzero(is_arc)
        targets = np.where(arcs < ngrams.offsets[-2], arcs, ngrams.suffix[arcs])
        targets[ngrams.token[arcs] == _END] = _START if model.order > 1 else _ROOT
        keys = ngrams.history[arcs] * np.int64(n_labels) + ngrams.token[arcs]
        failure_weights = np.log10(prior_mass / (counts + prior_mass))
        return cls(
            n_labels,
            keys,
            np.log10(probability[arcs]),
            targets,
            failure_weights,
            ngrams.suffix,
        )

    def traverse(self, tokens: np.ndarray, context_size: int) -> np.ndarray:
        """Consume the tokens from left to right and return the weight of each.

        The stream is split into lanes for vectorized traversal. A state depends only on the last `context_size`
        tokens, so each lane recovers its initial state by replaying that many tokens from the previous lane.
        """
        padded = np.pad(
            tokens, (context_size, -len(tokens) % _LANE_TOKENS), constant_values=_END
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, context_size + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.full(len(lanes), _ROOT)
        weights = np.column_stack([self._advance(states, column) for column in lanes.T])
        return weights[:, context_size:].ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by its token, backing off until an arc matches. Return the summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            lookup_keys = states[pending] * self.n_labels + tokens[pending]
            arcs = np.searchsorted(self.arc_key[:-1], lookup_keys)
            matched = self.arc_key[arcs] == lookup_keys
            weights[pending] += np.where(
                matched, self.arc_weight[arcs], self.failure_weight[states[pending]]
            )
            states[pending] = np.where(
                matched, self.arc_target[arcs], self.failure_target[states[pending]]
            )
            pending = pending[~matched]
        return weights


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block of texts as one row: its vocabulary, by descending frequency, and its token ids."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words = split_words(block["text"])
        by_frequency = np.argsort(-np.bincount(words.codes), kind="stable")
        tokens = np.insert(
            np.argsort(by_frequency)[words.codes] + 1, words.offsets[1:], _END
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "trained": pa.ListArray.from_arrays([0, len(block)], block["trained"]),
                "words": [
                    zstandard.compress(
                        b" ".join([b"", *as_bytes(words.vocabulary.take(by_frequency))])
                    )
                ],
                "tokens": [_compress_ints(tokens)],
                "n_trained": [
                    (np.diff(words.offsets) + 1)[np.array(block["trained"])].sum()
                ],
            }
        )


def _count_ngrams(
    order: int, shard_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            ngrams = _Block.read(batch, row).grams(order)
            by_hash = np.argsort(ngrams.hash)
            yield from _build_shard_requests(
                block_id, ngrams.hash[by_hash], ngrams.n_trained[by_hash], shard_bits
            ).to_batches()


def _exchange_counts(
    requests: DataFrame, bits_per_hop: int, n_hops: int, hop: int = 1
) -> DataFrame:
    """Return the corpus-wide n-gram counts for each request. The `n_words` column sums to the vocabulary size.

    On every hop but the last, relays merge the requests from groups of senders and forward them to finer shards.
    """

    def aggregate_counts(group: pa.Table) -> pa.Table:
        merged = _Merged.of(group)
        return merged.answers(
            merged.counts,
            np.count_nonzero(merged.hashes[merged.counts > 0] & np.uint64(1)),
        )

    def forward_requests(group: pa.Table) -> pa.Table:
        merged = _Merged.of(group)
        return _build_shard_requests(
            group["relay"][0].as_py(),
            merged.hashes,
            merged.counts,
            bits_per_hop * (hop + 1),
        )

    def route_responses(group: pa.Table, answers: pa.Table) -> pa.Table:
        return _Merged.of(group).answers(
            _decode_response_counts(answers), answers["n_words"].to_numpy().sum()
        )

    if hop == n_hops:
        return materialize(
            requests.groupBy("shard").applyInArrow(aggregate_counts, _RESPONSE_SCHEMA)
        )
    relay_id = pmod(xxhash64("sender"), lit(2 ** (bits_per_hop * (n_hops - hop))))
    relays = materialize(requests.withColumn("relay", relay_id)).groupBy(
        "shard", "relay"
    )
    responses = _exchange_counts(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        bits_per_hop,
        n_hops,
        hop + 1,
    )
    by_relay = responses.withColumn(
        "coarser", shiftright("shard", bits_per_hop)
    ).groupBy("coarser", "sender")
    return materialize(
        relays.cogroup(by_relay).applyInArrow(route_responses, _RESPONSE_SCHEMA)
    )


class _Merged(NamedTuple):
    """Merged requests: their distinct hashes, the summed counts, and each request's indices into those hashes."""

    asked: pa.Table
    hashes: np.ndarray
    counts: np.ndarray
    places: list[np.ndarray]

    @classmethod
    def of(cls, requests: pa.Table) -> "_Merged":
        parts = [
            np.cumsum(_decompress_ints(part)) for part in requests["hashes"].to_pylist()
        ]
        hashes, indices = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.bincount(
            indices,
            np.concatenate(
                [_decompress_ints(part) for part in requests["counts"].to_pylist()]
            ),
        )
        return cls(
            requests,
            hashes,
            counts,
            np.split(indices, np.cumsum([len(part) for part in parts[:-1]], dtype=int)),
        )

    def answers(self, totals: np.ndarray, n_words: int) -> pa.Table:
        counts = [_compress_ints(totals[indices]) for indices in self.places]
        is_first = np.arange(len(self.asked)) == 0
        columns = [
            self.asked["shard"],
            self.asked["sender"],
            counts,
            is_first * n_words,
        ]
        return pa.table(columns, names=["shard", "sender", "counts", "n_words"])


def _build_shard_requests(
    sender: int, hashes: np.ndarray, counts: np.ndarray, shard_bits: int
) -> pa.Table:
    """Partition sorted hashes into shards by their leading bits, delta-encoding them to reduce shuffle size."""
    shards = (hashes >> np.uint64(64 - shard_bits)).astype(np.int64)
    starts = np.flatnonzero(is_run_start(shards))
    return pa.table(
        {
            "shard": shards[starts],
            "sender": np.full(len(starts), sender),
            "hashes": [
                _compress_ints(np.diff(part, prepend=np.uint64(0)))
                for part in np.split(hashes, starts[1:])
            ],
            "counts": [_compress_ints(part) for part in np.split(counts, starts[1:])],
        }
    )


def _decode_response_counts(answers: pa.Table) -> np.ndarray:
    """Decode the total counts returned to one sender, in hash order."""
    return np.concatenate(
        [
            _decompress_ints(part)
            for part in answers.sort_by("shard")["counts"].to_pylist()
        ]
    )


def _score_block(model: _Model, rows: pa.Table, answers: pa.Table) -> pa.Table:
    block = _Block.read(rows, 0)
    ngrams = block.grams(model.order)
    counts = np.empty(len(ngrams.hash))
    counts[np.argsort(ngrams.hash)] = _decode_response_counts(answers)
    automaton = _Automaton.build(ngrams, counts, model)
    starts = block.offsets[:-1]
    return pa.table(
        {
            "doc_id": rows["doc_ids"][0].values,
            "trained": block.trained,
            "n_tokens": np.diff(block.offsets),
            "n_known": np.add.reduceat(
                counts[block.tokens + 1] > 0, starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(starts), model.n_tokens),
            "base_score": np.add.reduceat(automaton.arc_weight[block.tokens], starts),
            "score": np.add.reduceat(
                automaton.traverse(block.tokens, model.order - 1), starts
            ),
        }
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd after splitting them into byte planes (byte stream split)."""
    width = max(1, ceil(int(values.max()).bit_length() / 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()
