"""Small test corpora and helpers. All texts, addresses and numbers are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

Record = tuple[int | None, str | None]

# Nulls, empty and blank texts, duplicate rows and ids, mixed scripts, and very long texts with and without spaces.
EDGE_CASE_RECORDS: list[Record] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f"),
    (None, "a text without an id"),
    (None, None),
    (-4, "The same row twice."),
    (-4, "The same row twice."),
    (-5, "One id,"),
    (-5, "two texts."),
    (
        -6,
        "It's  İstanbul's ΟΔΟΣ, naïve café 你好世界 🎓🎓 \x00\x1c\x85 1234567 <|endoftext|> we'll \n\n x  ",
    ),
    (-7, "a" * 60_001),
    (-8, " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))),
]

# Column names that collide with those the operators create.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "range",
    "content",
    "key",
    "group",
    "size",
    "spans",
    "digest",
    "score",
    "kept",
    "shard",
    "block",
    "toxic",
    "weight",
    "text_hash",
    "set_id",
    "row_id",
    "masked",
    "ids",
    "a.b",
)


def documents(spark: SparkSession, records: list[Record]) -> DataFrame:
    """Build a documents DataFrame with the conflicting columns added, each set to its own name."""
    docs_df = make_df(spark, "doc_id long, text string", *records)
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def extra_columns_preserved(df: DataFrame) -> bool:
    return tuple(df.columns[2:]) == CONFLICTING_COLUMN_NAMES and all(
        row[2:] == CONFLICTING_COLUMN_NAMES for row in df.collect()
    )


def generate_words(
    rng: random.Random, n_words: int, max_syllables: int = 3
) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "ter",
        "an",
        "vo",
        "ri",
        "da",
        "ul",
        "pe",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, max_syllables)))
        for _ in range(n_words)
    ]


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


def sort_records(records) -> list[tuple]:
    """Return the records as tuples sorted with nulls last, matching `tests.support.collect_sorted`."""
    return sorted(
        map(tuple, records),
        key=lambda record: [(value is None, value) for value in record],
    )
