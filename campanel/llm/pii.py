"""PII detection by bootstrapped contextual extraction (Brin, 1998; Agichtein and Gravano, 2000).

Entities matched by fixed rules are the seeds. The one or two words on either side of a seed, or of any candidate
identifier, form lexical patterns. Patterns and instances make a bipartite graph that is scored iteratively: a pattern
from the instances it matches, and an instance from its trusted patterns. Candidates that match a trusted pattern are
reported along with the seeds, such as a phone number in a national format after "call me on".

Pattern confidence is based on distinct instances and on all occurrences in the corpus, including those without an
identifier. This keeps common words and heavily duplicated documents from producing trusted patterns.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    product,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from campanel.llm.batches import (
    NON_ALPHANUMERIC,
    build_translation_table,
    hash_strings,
    lengths_to_offsets,
    split_words,
    iter_text_blocks,
)
from campanel.llm.frames import alias_passthrough_columns, text_or_empty
from campanel.llm.pii_rules import (
    SEED_KINDS,
    Span,
    find_candidate_spans,
    find_seed_spans,
)
from campanel.operators.joins import broadcast_if_small, lookup_join, stack
from campanel.sources.scratch import materialize

DISCOVERED_KIND = "identifier"

_PATTERN_KEYS = ["side", "phrase"]
_CONTEXT_WORDS = 2
_CONTEXT_CHARACTERS = 80
_PHRASES_PER_PASS = 8_000_000
_TRANSLATION_TABLE = build_translation_table(NON_ALPHANUMERIC)
_MENTION_SCHEMA = "digest binary, start long, end long, kind string, instance long, patterns array<struct<side:long,phrase:long>>"


class BootstrapConfig(NamedTuple):
    """Bootstrapping thresholds. A trusted pattern needs `min_support` distinct known instances and `min_confidence`.

    Each of up to `max_steps` iterations can learn new patterns from the instances found so far; more iterations risk
    semantic drift.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    max_steps: int = 4


def detect_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`: structs of `kind`, `start` and `end` (exclusive), in code points.

    Spans are ordered by start and then kind: email, ip, card, phone, and 'identifier' for discovered ones. Seeds of
    different kinds may overlap. A null or empty text has no spans, and identical texts have identical spans.
    """
    return _with_spans(docs.select("doc_id", "text"), config).drop("text")


def redact_pii(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `<EMAIL>`, keeping all rows and columns.

    Overlapping spans share one placeholder. If `length_column` is given, it is updated with the length of the
    redacted text. Rows without spans, including those with a null text, are unchanged.
    """
    aliased = alias_passthrough_columns(docs)
    masked = arrow_udf(_mask_spans, "string")(
        when(size("spans") > 0, make_valid_utf8("text")), "spans"
    )
    updates = {"text": coalesce("masked", "text")}
    if length_column:
        length_alias = aliased.columns[docs.columns.index(length_column)]
        updates[length_alias] = coalesce(
            length("masked").cast(aliased.schema[length_alias].dataType), length_alias
        )
    redacted = (
        _with_spans(aliased, config).withColumn("masked", masked).withColumns(updates)
    )
    return redacted.select(*aliased.columns).toDF(*docs.columns)


def _with_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    candidate_docs = docs.filter(text_or_empty().rlike("[0-9@]")).select(
        digest, make_valid_utf8("text").alias("text")
    )
    mentions = materialize(candidate_docs.mapInArrow(_find_mentions, _MENTION_SCHEMA))
    mention_patterns = mentions.select("*", inline("patterns"))
    trusted_patterns = _bootstrap_patterns(
        mention_patterns, docs.select(text_or_empty()), config
    )

    discovered = lookup_join(
        mention_patterns.filter("kind IS NULL"), trusted_patterns, _PATTERN_KEYS, "semi"
    )
    pii_mentions = stack(
        [
            mentions.filter("kind IS NOT NULL"),
            discovered.withColumn("kind", lit(DISCOVERED_KIND)),
        ]
    )
    kind_order = array_position(lit([*SEED_KINDS, DISCOVERED_KIND]), col("kind"))
    span = struct("kind", "start", "end").alias("span")
    sorted_spans = sort_array(collect_set(struct("start", kind_order, span)))
    spans = broadcast_if_small(
        pii_mentions.groupBy("digest").agg(sorted_spans["span"].alias("spans"))
    )
    joined = lookup_join(docs.select("*", digest), spans, ["digest"])
    return joined.drop("digest").withColumn("spans", coalesce("spans", array()))


def _bootstrap_patterns(
    mention_patterns: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return trusted patterns, alternately scoring patterns and instances until none is added or `max_steps` is hit."""
    edges = materialize(
        mention_patterns.groupBy(*_PATTERN_KEYS, "instance").agg(
            count("*").alias("n_mentions"),
            bool_or(col("kind").isNotNull()).alias("is_seed"),
        )
    )
    supported = materialize(
        edges.groupBy(*_PATTERN_KEYS)
        .agg(count("*").alias("n_instances"), F.sum("n_mentions").alias("n_mentions"))
        .filter(col("n_instances") >= config.min_support)
    )
    # Smooth with one extra trial so that a rarely seen pattern cannot reach full confidence.
    n_trials = (
        col("n_instances")
        + greatest(col("n_occurrences") - col("n_mentions"), lit(0))
        + 1
    )
    trials = lookup_join(
        supported, _count_phrases(texts, supported), ["phrase"]
    ).select(*_PATTERN_KEYS, n_trials.alias("trials"))
    graph = materialize(
        lookup_join(
            edges.select(*_PATTERN_KEYS, "instance"), trials, _PATTERN_KEYS, "inner"
        )
    )

    seeds = edges.filter("is_seed").select("instance", lit(0.0).alias("doubt"))
    evidence = seeds
    trusted_patterns = graph.limit(0)
    n_trusted = 0
    for _ in range(config.max_steps):
        instances = evidence.groupBy("instance").agg(
            (1 - product("doubt")).alias("belief")
        )
        trusted_patterns = materialize(
            lookup_join(graph, instances, ["instance"], "inner")
            .groupBy(*_PATTERN_KEYS)
            .agg(
                count("*").alias("support"),
                F.round(F.sum("belief") / F.max("trials"), 9).alias("confidence"),
            )
            .filter(
                (col("support") >= config.min_support)
                & (col("confidence") >= config.min_confidence)
            )
        )
        n_before = n_trusted
        n_trusted = trusted_patterns.count()
        if n_trusted == n_before:
            break
        matches = lookup_join(
            graph, trusted_patterns, _PATTERN_KEYS, "inner"
        ).selectExpr("instance", "1 - confidence AS doubt")
        evidence = seeds.union(matches)
    return trusted_patterns.select(*_PATTERN_KEYS)


def _count_phrases(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count each pattern's `phrase` in the corpus as `n_occurrences`, in passes that limit the broadcast size."""
    n_passes = ceil(patterns.count() / _PHRASES_PER_PASS)
    counts = [patterns.limit(0).selectExpr("phrase", "0L AS n")]
    for pass_index in range(n_passes):
        phrases = (
            patterns.filter(pmod("phrase", lit(n_passes)) == pass_index)
            .select("phrase")
            .toArrow()["phrase"]
        )
        broadcast_phrases = texts.sparkSession.sparkContext.broadcast(
            np.unique(phrases.to_numpy())
        )
        counts.append(
            texts.mapInArrow(
                partial(_count_phrases_in_partition, broadcast_phrases),
                "phrase long, n long",
            )
        )
    return stack(counts).groupBy("phrase").agg(F.sum("n").alias("n_occurrences"))


def _count_phrases_in_partition(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    phrases = shared.value
    counts = np.zeros(len(phrases), np.int64)
    for block in iter_text_blocks(batches):
        prev_ngrams = 0
        for ngrams in split_words(block["text"], NON_ALPHANUMERIC).ngram_hashes(
            _CONTEXT_WORDS
        ):
            # Skip n-grams truncated at the start of a text; they were already counted at a lower order.
            hashes = np.sort(ngrams[ngrams != prev_ngrams].view(np.int64))
            indices = np.searchsorted(phrases[:-1], hashes)
            np.add.at(counts, indices[phrases[indices] == hashes], 1)
            prev_ngrams = ngrams
    yield pa.record_batch({"phrase": phrases[counts > 0], "n": counts[counts > 0]})


def _find_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per seed or candidate span, with hashes of its text and its context phrases."""
    for block in iter_text_blocks(batches, 2**20):
        row_indices, spans, instances, contexts = [], [], [], []
        for row_index, text in enumerate(block["text"].to_pylist()):
            seeds = find_seed_spans(text)
            for span in seeds + find_candidate_spans(text, seeds):
                row_indices.append(row_index)
                spans.append(span)
                instances.append(text[span.start : span.end].lower().encode())
                contexts.append(_extract_context_phrases(text, span))
        if not row_indices:
            continue
        sides = pa.array(
            [side for context in contexts for side, _ in context], pa.int64()
        )
        phrases = pa.array(
            [phrase for context in contexts for _, phrase in context], pa.binary()
        )
        hashes = split_words(phrases).shingles(_CONTEXT_WORDS)[0].view(np.int64)
        patterns = pa.StructArray.from_arrays([sides, hashes], _PATTERN_KEYS)
        starts, ends, kinds = zip(*spans, strict=True)
        yield pa.record_batch(
            {
                "digest": block["digest"].take(row_indices),
                "start": starts,
                "end": ends,
                "kind": pa.array(kinds, pa.string()),
                "instance": hash_strings(instances).view(np.int64),
                "patterns": pa.ListArray.from_arrays(
                    lengths_to_offsets([len(context) for context in contexts]), patterns
                ),
            }
        )


def _extract_context_phrases(text: str, span: Span) -> list[tuple[int, bytes]]:
    """Return the phrases immediately before a span (side -1) and immediately after it (side 1)."""
    before = (
        text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
        .encode()
        .translate(_TRANSLATION_TABLE)
        .split()
    )
    after = (
        text[span.end : span.end + _CONTEXT_CHARACTERS]
        .encode()
        .translate(_TRANSLATION_TABLE)
        .split()
    )
    lengths = range(1, _CONTEXT_WORDS + 1)
    return [(-1, b" ".join(before[-n:])) for n in lengths[: len(before)]] + [
        (1, b" ".join(after[:n])) for n in lengths[: len(after)]
    ]


def _mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def mask_text(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            mask_text(text, text_spans) if text_spans else None
            for text, text_spans in pairs
        ],
        pa.string(),
    )
