"""License scanning by an exact set-similarity join of text blocks with notice templates (Xiao et al., 2008).

Tokens are word bigrams, so matching tolerates line wrapping, comment markers and minor rewording. Blocks are sliding
windows twice the length of the longest template with 50% overlap, so every notice fits entirely within some block.
A block matches a template if it contains at least a given fraction of the template's tokens.

Tokens are ranked by the number of blocks in the corpus that contain them, rarest first. Only each template's prefix
is indexed, since any match must contain a prefix token. Length and positional filters prune more candidate pairs, and
the rest are verified. None of the filters introduces false negatives.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from campanel.llm.batches import (
    NON_ALPHANUMERIC,
    EncodedWords,
    split_words,
    is_run_start,
    iter_text_blocks,
)
from campanel.llm.frames import doc_id_type, large_literal, text_or_empty
from campanel.llm.license_notices import LICENSE_NAME_PHRASES, NOTICES
from campanel.operators.joins import broadcast_if_small
from campanel.sources.scratch import materialize, create_small_df

LabelledTexts = Sequence[tuple[str, str]]

_TOKEN_WORDS = 2
_PREFILTER_BUCKETS = 2**20


def scan_licenses(
    docs: DataFrame,
    notices: LabelledTexts = NOTICES,
    phrases: LabelledTexts = LICENSE_NAME_PHRASES,
    threshold: float = 0.85,
) -> DataFrame:
    """Match `phrases` exactly and `notices` by containment. Both are sequences of (label, text) pairs.

    Words are runs of ASCII alphanumerics and characters from other scripts, ASCII-lowercased. Returns, per row:

    - `doc_id` and `n_words`;
    - `mentions`: the `label` and starting `word` index (zero-based) of every phrase occurrence;
    - `matches`: the `label`, `containment` and starting `word` index of every block that matches a notice;
    - `labels`: the sorted, distinct labels of all mentions and matches;
    - `score`: 1 if there is a mention, otherwise the highest containment of any match, otherwise 0.

    A null or empty text yields zero words and empty lists.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and at most at 1")
    template_words = _split_labelled_texts(notices)
    phrase_words = _split_labelled_texts(phrases)
    if np.any(np.diff(template_words.offsets) < _TOKEN_WORDS) or not np.all(
        np.diff(phrase_words.offsets)
    ):
        raise ValueError("a notice needs two words at least, and a phrase one")
    hashes, offsets = template_words.shingles(_TOKEN_WORDS)
    tokens, codes = np.unique(hashes, return_inverse=True)
    templates = [
        (label, set(codes[a:b].tolist()))
        for (label, _), (a, b) in zip(notices, pairwise(offsets))
    ]

    scan = partial(
        _scan,
        tokens,
        int(np.diff(offsets).max(initial=1)),
        [label for label, _ in phrases],
        phrase_words,
    )
    scan_fields = "mentions array<struct<word:long,label:string>>, blocks array<struct<word:long,tokens:array<long>>>"
    scanned = materialize(
        docs.select("doc_id", text_or_empty())
        .mapInArrow(scan, f"doc_id {doc_id_type(docs)}, n_words long, {scan_fields}")
        .withColumn("row_id", monotonically_increasing_id())
    )
    matches = (
        _containment_join(
            scanned.select("row_id", inline("blocks")),
            templates,
            len(tokens),
            threshold,
        )
        .groupBy("row_id")
        .agg(
            sort_array(collect_set(struct("word", "label", "containment"))).alias(
                "matches"
            )
        )
    )
    score = coalesce(
        when(size("mentions") > 0, 1.0), array_max("matches.containment"), lit(0.0)
    )
    labels = sort_array(array_union("mentions.label", "matches.label"))
    return (
        scanned.join(matches, "row_id", "left")
        .withColumn("matches", coalesce("matches", array()))
        .select(
            "doc_id",
            "n_words",
            "mentions",
            "matches",
            labels.alias("labels"),
            score.alias("score"),
        )
    )


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[tuple[str, set[int]]],
    n_tokens: int,
    threshold: float,
) -> DataFrame:
    """Join blocks to their matching templates, adding `label` and `containment`. The result may contain duplicates.

    Blocks are restricted to the `n_tokens` tokens that occur in a template, since no others contribute to an overlap.
    """
    frequency = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    ranks = np.argsort(
        np.argsort(
            [frequency.get(token, 0) for token in range(n_tokens)], kind="stable"
        )
    ).tolist()
    prefixes = []
    for label, tokens in templates:
        sorted_ranks = sorted(ranks[token] for token in tokens)
        min_overlap = ceil(
            Fraction(threshold).limit_denominator(10_000) * len(sorted_ranks)
        )
        prefixes += [
            (rank, label, min_overlap, sorted_ranks)
            for rank in sorted_ranks[: len(sorted_ranks) - min_overlap + 1]
        ]
    index = create_small_df(
        blocks.sparkSession,
        prefixes,
        "rank int, label string, needed int, template array<int>",
    )

    rank_lookup = large_literal(ranks, "array<int>")
    block_ranks = sort_array(
        transform("tokens", lambda token: get(rank_lookup, token.cast("int")))
    )
    length_filter = size("tokens") >= min(
        (min_overlap for _, _, min_overlap, _ in prefixes), default=1
    )
    positional_filter = size("ranks") - col("position") >= col("needed")
    overlap = size(array_intersect("ranks", "template"))
    return (
        blocks.filter(length_filter)
        .withColumn("ranks", block_ranks)
        .select("*", posexplode("ranks").alias("position", "rank"))
        .join(broadcast_if_small(index), "rank")
        .filter(positional_filter & (overlap >= col("needed")))
        .select(
            *blocks.columns, "label", (overlap / size("template")).alias("containment")
        )
    )


def _split_labelled_texts(labelled_texts: LabelledTexts) -> EncodedWords:
    return split_words(
        pa.array([text for _, text in labelled_texts], pa.string()), NON_ALPHANUMERIC
    )


def _scan(
    tokens: np.ndarray,
    stride: int,
    labels: list[str],
    phrases: EncodedWords,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_blocks(batches):
        words = split_words(batch["text"], NON_ALPHANUMERIC)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "mentions": _find_phrase_mentions(words, labels, phrases),
                "blocks": _build_token_blocks(words, tokens, stride),
            }
        )


def _find_phrase_mentions(
    words: EncodedWords, labels: list[str], phrases: EncodedWords
) -> pa.ListArray:
    codes = (
        pc.index_in(phrases.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[phrases.codes]
    )
    mentions = [np.empty((0, 3), np.int64)]
    for phrase_id, (start, stop) in enumerate(pairwise(phrases.offsets)):
        hits = np.flatnonzero(words.codes == codes[start])
        hits = hits[
            hits + stop - start
            <= words.offsets[_text_index_at(words.offsets, hits) + 1]
        ]
        for i, code in enumerate(codes[start:stop]):
            hits = hits[words.codes[hits + i] == code]
        text_ids = _text_index_at(words.offsets, hits)
        mentions.append(
            np.column_stack(
                [
                    text_ids,
                    hits - words.offsets[text_ids],
                    np.full(len(hits), phrase_id),
                ]
            )
        )
    text_ids, positions, phrase_ids = np.unique(np.concatenate(mentions), axis=0).T
    return _group_by_text(
        words,
        text_ids,
        word=positions,
        label=pa.array(labels, pa.string()).take(phrase_ids),
    )


def _build_token_blocks(
    words: EncodedWords, tokens: np.ndarray, stride: int
) -> pa.ListArray:
    """For each text, return the blocks that contain any of `tokens`, with the indices of the tokens they contain."""
    hashes, offsets = words.shingles(_TOKEN_WORDS)
    prefilter = np.zeros(_PREFILTER_BUCKETS, bool)
    prefilter[tokens & np.uint64(_PREFILTER_BUCKETS - 1)] = True
    hits = np.flatnonzero(prefilter[hashes & np.uint64(_PREFILTER_BUCKETS - 1)])
    hits = hits[np.isin(hashes[hits], tokens)]

    text_ids = _text_index_at(offsets, hits)
    window_hits = np.column_stack(
        [
            text_ids,
            (hits - offsets[text_ids]) // stride,
            np.searchsorted(tokens, hashes[hits]),
        ]
    )
    prev_window_hits = np.maximum(window_hits - [0, 1, 0], 0)
    text_ids, window_ids, token_ids = np.unique(
        np.concatenate([window_hits, prev_window_hits]), axis=0
    ).T
    starts = np.flatnonzero(is_run_start(text_ids) | is_run_start(window_ids))
    block_tokens = pa.ListArray.from_arrays(
        np.append(starts, len(token_ids)), token_ids
    )
    return _group_by_text(
        words, text_ids[starts], word=window_ids[starts] * stride, tokens=block_tokens
    )


def _text_index_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1


def _group_by_text(words: EncodedWords, text_ids: np.ndarray, **fields) -> pa.ListArray:
    """Group `fields` into one list of structs per text. The input must be sorted by `text_ids`."""
    offsets = np.searchsorted(text_ids, np.arange(len(words.offsets)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
