"""Queries that run each corpus operator on a full `documents` table and return columns for auditing and comparison.

Every query takes a SparkSession and the directory containing `documents.parquet`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from campanel.llm.bpe import BytePairCodec
from campanel.llm.exact_dedup import mark_exact_duplicates
from campanel.llm.frames import text_or_empty
from campanel.llm.language_model import score_documents
from campanel.llm.licenses import scan_licenses
from campanel.llm.near_dedup import find_near_duplicates
from campanel.llm.packing import pack_pieces
from campanel.llm.pii import detect_pii
from campanel.llm.pii_rules import SEED_KINDS
from campanel.llm.sharding import assign_shards, text_group_key, text_size_bytes
from campanel.llm.tokens import tokenize_into_pieces
from campanel.llm.toxicity import fit_toxicity, score_toxicity

N_SHARDS = 8
SEQUENCE_TOKENS = 4096
END_OF_TEXT_ID = 1
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER equals AS keep_id,
       count(*) OVER equals AS group_size,
       row_number() OVER (equals ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equals AS (PARTITION BY coalesce(text, ''))
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path under `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Return whether a row's `doc_id` hashes (CRC32) to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    codec = BytePairCodec.from_rank_file(
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return codec.encode(read_table(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return mark_exact_duplicates(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based PII counts and digest, and all its spans, including discovered ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detect_pii(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(filter_by_kind(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, with identical texts in adjacent slots.

    Assignment depends on the whole corpus, so `grown_shard` (a row's shard after adding one more) is always null.
    """
    docs = read_table(spark, data_dir).select(
        "doc_id",
        text_size_bytes().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        text_group_key().alias("group"),
    )
    return assign_shards(docs, N_SHARDS, col("size"), col("group")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of at most 4,096 tokens and add the checksum column `ids_crc32`."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        END_OF_TEXT_ID,
        SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_pieces(
        training_pieces(read_table(spark, data_dir), tokenizer_dir).drop("ids"),
        SEQUENCE_TOKENS,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 80% of the corpus."""
    scores = score_documents(read_table(spark, data_dir), train=~in_fold(1))
    return scores.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's license mentions and the licenses it names or quotes."""
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using a 0.75 similarity threshold on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from `labels.parquet` with one fifth of the documents held out."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(0)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )
