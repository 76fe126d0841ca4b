"""Toxic passage detection using maximal-scoring segment search.

1. Score each word by its log-odds of appearing in a toxic rather than a clean document. A Dirichlet prior smooths
   each word towards its stem, and each stem towards the corpus (Monroe, Colaresi and Quinn, 2008).
2. Find all maximal-scoring segments of a text in one linear scan (Ruzzo and Tompa, 1999), so that a short toxic
   passage is not diluted by a long document around it.
3. Compute a length-adjusted p-value for each segment from the extreme-value distribution of segment scores in clean
   text (Karlin and Altschul, 1990). Significant segments are summed into a document-level evidence score, which a
   logistic regression converts to a probability.

Step 3 is fitted on leave-one-out scores, so that a training document's label does not leak into its own word scores.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    log,
    make_valid_utf8,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from campanel.llm.batches import (
    NON_ALPHANUMERIC,
    EncodedWords,
    block_slices,
    extend_hashes,
    hash_strings,
    parent_indices,
    split_words,
    is_run_start,
    iter_text_blocks,
)
from campanel.llm.frames import text_or_empty
from campanel.operators.joins import lookup_join
from campanel.sources.scratch import materialize

# Words and stems are hashed into this many buckets, which caps the broadcast lexicon at 100 MB.
_HASH_BUCKETS = 2**23
_STEM_CHARACTERS = 5
_PRIOR_DOCUMENTS = 4.0
# A word is a toxicity cue if the lower confidence bound on its log-odds, at this z-score, reaches the minimum.
_STANDARD_ERRORS = 2.0
_MIN_LOG_ODDS = 1.0
_NUM_MINHASHES = 4
_QUOTES_AND_DASHES = "‘’‚“”„«»–—…¡¿"
_PREDICTION_SCHEMA = "struct<score:double,passages:array<struct<first_word:long,last_word:long,log_odds:double,p_value:double>>>"


class Segment(NamedTuple):
    first_word: int
    last_word: int
    log_odds: float


class Lexicon(NamedTuple):
    """Clean and toxic document frequencies per hash bucket, and the score assigned to non-cue words."""

    slots: np.ndarray
    counts: np.ndarray
    toxic_share: float
    neutral_log_odds: float

    @classmethod
    def of(cls, buckets: np.ndarray, counts: np.ndarray) -> "Lexicon":
        totals = counts.sum(axis=0, dtype=float) + 1
        # Append a sentinel bucket so that the binary search always returns a valid index.
        buckets = np.append(buckets, _HASH_BUCKETS).astype(np.int32)
        counts = np.vstack([counts, [0, 0]]).astype(np.float32)
        lexicon = cls(buckets, counts, totals[1] / totals.sum(), 0.0)
        is_cue = lexicon.cue_log_odds(counts, np.zeros_like(counts)) > 0
        clean, toxic = 1 - counts[is_cue].sum(axis=0, dtype=float) / totals
        return lexicon._replace(
            neutral_log_odds=float(
                np.clip(np.log(toxic / clean), -_MIN_LOG_ODDS, -1e-3)
            )
        )

    def segments(
        self, words: EncodedWords, own_counts: np.ndarray | None = None
    ) -> Iterator[list[Segment]]:
        """Yield each text's maximal segments. Pass each text's contribution as `own_counts` for leave-one-out scores."""
        word_counts, stem_counts = map(self._counts_of, _hash_features(words))
        if own_counts is None:
            scores = self.cue_log_odds(word_counts, stem_counts)[words.codes]
        else:
            held_out = own_counts[parent_indices(words.offsets)]
            scores = self.cue_log_odds(
                *(
                    np.maximum(c[words.codes] - held_out, 0)
                    for c in (word_counts, stem_counts)
                )
            )
        for start, stop in pairwise(words.offsets.tolist()):
            cues = scores[start:stop].nonzero()[0]
            yield find_maximal_segments(
                cues.tolist(), scores[start + cues].tolist(), self.neutral_log_odds
            )

    def cue_log_odds(
        self, word_counts: np.ndarray, stem_counts: np.ndarray
    ) -> np.ndarray:
        """Estimate each word's log-odds from the Wilson lower bound on its toxic share. Non-cue words get 0."""
        share = self.toxic_share
        for counts in (stem_counts, word_counts):
            n = counts[:, 0].astype(float) + counts[:, 1] + _PRIOR_DOCUMENTS
            share = (counts[:, 1] + _PRIOR_DOCUMENTS * share) / n
        z = _STANDARD_ERRORS
        lower_bound = (
            n * share + z * z / 2 - z * np.sqrt(n * share * (1 - share) + z * z / 4)
        ) / (n + z * z)
        log_odds = _logit(np.clip(lower_bound, 1e-9, 1 - 1e-9)) - _logit(
            self.toxic_share
        )
        return np.where(log_odds >= _MIN_LOG_ODDS, log_odds, 0.0)

    def _counts_of(self, buckets: np.ndarray) -> np.ndarray:
        order = np.argsort(buckets)
        indices = np.empty_like(order)
        indices[order] = np.searchsorted(self.slots, buckets[order])
        return self.counts[indices] * (self.slots[indices] == buckets)[:, None]


class SegmentNullModel(NamedTuple):
    """Null model: clean text has `rate * exp(-decay * (s - _MIN_LOG_ODDS))` segments per word scoring at least s."""

    rate: float
    decay: float
    significance: float

    def p_values(self, log_odds: list[float], n_words: int) -> tuple[np.ndarray, float]:
        """Return segment p-values and the evidence from all significant segments, falling back to the best segment."""
        if not log_odds:
            return np.empty(0), 0.0
        log_expected = np.log(self.rate * n_words) - self.decay * (
            np.array(log_odds) - _MIN_LOG_ODDS
        )
        p_values = -np.expm1(-np.exp(log_expected))
        surprisal = np.maximum(-np.log(np.maximum(p_values, 1e-300)), -log_expected)
        return p_values, float(
            np.log1p(
                max(surprisal[p_values <= self.significance].sum(), surprisal.max())
            )
        )


class ToxicityModel(NamedTuple):
    lexicon: Broadcast
    chance: SegmentNullModel
    intercept: float
    slope: float

    def judge(self, text: Column | str = "text") -> Column:
        """Return a struct of the text's toxicity `score` (0 to 1) and its significant `passages`, as word offsets.

        A text with no cue words, including a null or empty one, gets no passages and the minimum score.
        """

        def predict(texts: pa.Array) -> pa.Array:
            predictions = [
                prediction
                for rows in block_slices(texts)
                for prediction in self._verdicts(texts[rows])
            ]
            return pa.array(predictions, arrow_type)

        prediction_type = DataType.fromDDL(_PREDICTION_SCHEMA)
        arrow_type = to_arrow_type(prediction_type)
        return arrow_udf(predict, prediction_type)(make_valid_utf8(text_or_empty(text)))

    def _verdicts(self, texts: pa.Array) -> Iterator[tuple[float, list[tuple]]]:
        words = split_words(texts, NON_ALPHANUMERIC)
        segments_per_text = Lexicon(*self.lexicon.value).segments(words)
        for segments, n_words in zip(
            segments_per_text, np.diff(words.offsets), strict=True
        ):
            p_values, evidence = self.chance.p_values(
                [segment.log_odds for segment in segments], n_words
            )
            passages = [
                (*segment, p)
                for segment, p in zip(segments, p_values)
                if p <= self.chance.significance
            ]
            yield _sigmoid(self.intercept + self.slope * evidence), passages


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    significance: float = 0.05,
) -> ToxicityModel:
    """Fit a toxicity model on the `docs` that have a row in `labels` (`doc_id`, `toxic` as 0 or 1).

    At most `max_examples` labelled ids are sampled by hash. Labels with a null id or value are ignored, and an id
    with conflicting labels counts as toxic. The total weight of a group of exact or near duplicates grows only
    logarithmically with its size. If either class has no examples, the model scores every text 0.
    """
    sampled_labels = materialize(
        labels.select(
            "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = _downweight_near_duplicates(
        labelled.withColumn("text", make_valid_utf8(text_or_empty()))
    )
    counts = (
        examples.mapInArrow(_count_features, "slot int, clean double, toxic double")
        .groupBy("slot")
        .agg(*(F.sum(label).cast("float").alias(label) for label in ("clean", "toxic")))
        .toArrow()
        .sort_by("slot")
    )
    lexicon = Lexicon.of(
        counts["slot"].to_numpy(), np.column_stack([counts["clean"], counts["toxic"]])
    )
    # Broadcast a plain tuple, because broadcast variables do not ship class definitions to executors.
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(tuple(lexicon))

    scored = materialize(
        examples.mapInArrow(
            partial(_score_examples, lexicon_bc),
            "toxic int, weight double, n_words long, s array<double>",
        )
    )
    null_model = _fit_null_model(scored.where("toxic = 0"), significance)

    def compute_evidence(scores: pa.Array, n_words: pa.Array) -> pa.Array:
        pairs = zip(scores.to_pylist(), n_words.to_pylist(), strict=True)
        return pa.array(
            [round(null_model.p_values(*pair)[1], 2) for pair in pairs], pa.float64()
        )

    evidence = scored.select(
        arrow_udf(compute_evidence, "double")("s", "n_words").alias("evidence"),
        "toxic",
        "weight",
    )
    histogram = np.array(
        sorted(evidence.groupBy("evidence", "toxic").sum("weight").collect())
    ).reshape(-1, 3)
    return ToxicityModel(lexicon_bc, null_model, *_fit_logistic(*histogram.T))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` with the `score` and `passages` from `ToxicityModel.judge`."""
    return docs.select("doc_id", model.judge().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, leaving their columns unchanged."""
    return docs.where(model.judge()["score"] < threshold)


def find_maximal_segments(
    positions: list[int], scores: list[float], neutral_score: float
) -> list[Segment]:
    """Find all maximal-scoring segments, given positive `scores` at `positions` and `neutral_score` elsewhere.

    Each candidate on the stack stores the cumulative score before and after it, and a pointer to the nearest earlier
    candidate with a lower starting score. Following those pointers keeps the scan linear.
    """
    stack: list[tuple[float, float, int, int, int]] = []
    cue_total = 0.0
    for n_cues, (position, score) in enumerate(zip(positions, scores, strict=True)):
        low = cue_total + neutral_score * (position - n_cues)
        high, first, prev_idx = low + score, position, len(stack) - 1
        cue_total += score
        while True:
            while prev_idx >= 0 and stack[prev_idx][0] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][1] >= high:
                break
            merge_idx = prev_idx
            low, _, first, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((low, high, first, position, prev_idx))
    return [Segment(first, last, high - low) for low, high, first, last, _ in stack]


def _hash_features(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each distinct word and of its stem."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _QUOTES_AND_DASHES)
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_CHARACTERS).dictionary_encode()
    stem_hashes = (hash_strings(stems.dictionary) >> np.uint64(32))[
        stems.indices.to_numpy()
    ]
    return tuple(
        (h & np.uint64(_HASH_BUCKETS - 1)).astype(np.int32)
        for h in (hash_strings(normalized), stem_hashes)
    )


def _downweight_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Add a `weight` that discounts same-label texts sharing a MinHash, as near duplicates almost always do.

    Without it, every harmless word in a heavily duplicated toxic text would become a cue.
    """
    examples = materialize(
        labelled.withColumn(
            "families", arrow_udf(_compute_minhashes, "array<long>")("text")
        )
    )
    memberships = examples.select(
        "doc_id", "toxic", explode("families").alias("family")
    )
    group_sizes = memberships.groupBy("toxic", "family").count()
    weight = (1 + log(F.max("count"))) / F.max("count")
    weights = (
        lookup_join(memberships, group_sizes, ["toxic", "family"])
        .groupBy("doc_id")
        .agg(weight.alias("weight"))
    )
    # Safe to broadcast: one row per sampled label, so at most `max_examples` rows.
    return examples.join(broadcast(materialize(weights)), "doc_id").select(
        "text", "toxic", "weight"
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    minhashes = np.tile(np.arange(_NUM_MINHASHES, dtype=np.uint64), (len(texts), 1))
    for rows in block_slices(texts):
        shingles, offsets = split_words(texts[rows], NON_ALPHANUMERIC).shingles(5)
        non_empty = np.flatnonzero(np.diff(offsets))
        for hash_idx in range(_NUM_MINHASHES):
            shingles = extend_hashes(shingles, np.uint64(1))
            minhashes[rows][non_empty, hash_idx] = np.minimum.reduceat(
                shingles, offsets[non_empty]
            )
    return pa.array(minhashes.view(np.int64).tolist(), pa.list_(pa.int64()))


def _per_example_counts(block: pa.RecordBatch) -> np.ndarray:
    """Return each example's weighted contribution to the clean and toxic counts of its hash buckets."""
    return (
        np.eye(2)[block["toxic"].to_numpy()] * block["weight"].to_numpy()[:, None]
    ).astype(np.float32)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(block["text"], NON_ALPHANUMERIC)
        pairs = np.sort(
            np.stack(_hash_features(words))[:, words.codes] * np.int64(len(block))
            + parent_indices(words.offsets),
            None,
        )
        buckets, text_indices = np.divmod(pairs[is_run_start(pairs)], len(block))
        starts = np.flatnonzero(is_run_start(buckets))
        clean, toxic = np.add.reduceat(
            _per_example_counts(block)[text_indices], starts, dtype=float
        ).T
        yield pa.record_batch(
            {"slot": buckets[starts].astype(np.int32), "clean": clean, "toxic": toxic}
        )


def _score_examples(
    lexicon: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(block["text"], NON_ALPHANUMERIC)
        segments_per_text = Lexicon(*lexicon.value).segments(
            words, _per_example_counts(block)
        )
        scores = pa.array(
            [[s.log_odds for s in segments] for segments in segments_per_text],
            pa.list_(pa.float64()),
        )
        columns = [block["toxic"], block["weight"], np.diff(words.offsets), scores]
        yield pa.record_batch(columns, names=["toxic", "weight", "n_words", "s"])


def _fit_null_model(clean: DataFrame, significance: float) -> SegmentNullModel:
    """Fit the exponential tail of segment scores by maximum likelihood, with a pseudocount of one as a prior."""
    excess = aggregate("s", lit(0.0), lambda acc, score: acc + score - _MIN_LOG_ODDS)
    sums = clean.agg(
        *(F.sum(col("weight") * value) for value in (size("s"), excess, col("n_words")))
    ).first()
    n_segments, total_excess, n_words = ((total or 0) + 1 for total in sums)
    return SegmentNullModel(
        n_segments / n_words, n_segments / total_excess, significance
    )


def _fit_logistic(
    evidence: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method. Platt's smoothed targets keep them finite for separable classes."""
    n_toxic = weights @ toxic
    n_clean = weights @ (1 - toxic)
    if not (n_toxic and n_clean):
        return -np.inf, 0.0
    targets = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([np.ones(len(evidence)), evidence])
    coefs = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(design @ coefs)
        hessian = design.T * (
            weights * predicted * (1 - predicted)
        ) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weights * (targets - predicted)))
        coefs += step / max(1.0, np.abs(step).max())
    if coefs[1] <= 0:
        return float(_logit(n_toxic / (n_toxic + n_clean))), 0.0
    return float(coefs[0]), float(coefs[1])


def _logit(p):
    return np.log(p / (1 - p))


def _sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2
