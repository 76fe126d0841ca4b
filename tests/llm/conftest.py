"""Fixtures that write Parquet corpora for query tests and track broadcast sizes."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from campanel.operators import joins
from tests.llm.corpus import EDGE_CASE_RECORDS


@pytest.fixture(scope="session")
def sample_records(data_root) -> list[tuple]:
    """Return the documents from the smallest sample, followed by the edge-case records."""
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    return [
        *zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True),
        *EDGE_CASE_RECORDS,
    ]


@pytest.fixture(scope="session")
def corpus_dir(data_root, sample_records, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    doc_ids, texts = zip(*sample_records, strict=True)
    n_chars = [None if text is None else len(text) for text in texts]
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts, "n_chars": n_chars}),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(data_root / "sf0.001" / "labels.parquet"),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("no_corpus")
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(data_root / "sf0.001" / name).slice(0, 0), output_dir / name
        )
    return str(output_dir)


@pytest.fixture
def broadcast_sizes(monkeypatch) -> list[int]:
    """Record the row count of each broadcast DataFrame. Also shrink the bitmap filters to force false positives."""
    row_counts, original_broadcast = [], broadcast
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 8, raising=False)
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: row_counts.append(df.count()) or original_broadcast(df),
    )
    return row_counts
