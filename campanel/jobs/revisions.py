"""Upsert revisions into stored tables.

Each stored row tracks its source submission and is replaced only by a revision that was submitted later.
Merges are therefore idempotent and independent of arrival order and batching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from campanel.functions.numeric import total
from campanel.operators.joins import lookup_join
from campanel.plans.deliveries import (
    get_accepted_records,
    parse_records,
    get_rejected_records,
)
from campanel.plans.panel import PANEL_COLUMNS, build_raw_panel
from campanel.plans.staffing import (
    FIGURES,
    nullify_implausible_values,
    select_staff_figures,
    with_staffing_ratios,
)
from campanel.sources.extracts import Extracts
from campanel.sources.scratch import materialize
from campanel.sources.stored_table import StoredTable

_MERGE_KEYS = ["code_year"]


def init_staff_table(table: StoredTable, staff_returns: DataFrame) -> None:
    """Initialize the staff table from the original staff returns."""
    table.replace(
        _with_null_revision_columns(staff_returns).withColumn("withdrawn", lit(False)),
        _MERGE_KEYS,
    )


def merge_staff_revisions(table: StoredTable, revisions: DataFrame) -> None:
    """Upsert corrected, new and withdrawn returns. Withdrawals are tombstoned so older revisions cannot undo them."""
    table.upsert(_filter_newer_revisions(revisions, table.read()))


def current_staff_returns(table: StoredTable) -> DataFrame:
    """Read the non-withdrawn staff returns with their source `revision_id`, which is null for original returns."""
    return table.read().filter(~col("withdrawn")).drop("withdrawn", "revised_at")


def init_panel_table(table: StoredTable, extracts: Extracts) -> None:
    """Initialize the raw panel table. Each row stores its total load so refreshes need not scan the load lines."""
    table.replace(
        _with_null_revision_columns(
            build_raw_panel(extracts, extra_columns=["total_eftsl"])
        ),
        _MERGE_KEYS,
    )


def refresh_panel(table: StoredTable, revisions: DataFrame) -> None:
    """Recompute the staffing columns for revised provider-years and upsert only those rows."""
    target_df = table.read()
    updates_df = select_staff_figures(
        _filter_newer_revisions(revisions, target_df),
        "revision_id",
        "revised_at",
        "withdrawn",
    )
    matched_df = lookup_join(
        target_df.drop(*FIGURES, "revision_id", "revised_at"),
        updates_df,
        _MERGE_KEYS,
        "inner",
    )
    is_eligible = ~col("withdrawn") & col("total_eftsl").isNotNull()
    masked_df = matched_df.withColumns(
        {column: when(is_eligible, col(column)) for column in FIGURES}
    )
    table.upsert(nullify_implausible_values(with_staffing_ratios(masked_df)))


def current_panel(table: StoredTable) -> DataFrame:
    """Read the raw panel, with `was_revised` flagging provider-years that have had a revision applied."""
    return table.read().select(
        *PANEL_COLUMNS, col("revision_id").isNotNull().alias("was_revised")
    )


def init_load_table(table: StoredTable, load_lines: DataFrame) -> None:
    """Initialize the load table from the original load lines."""
    table.replace(
        _with_null_revision_columns(load_lines, "source_file_id"), _MERGE_KEYS
    )


def merge_load_files(
    table: StoredTable, quarantine: StoredTable, chunks: DataFrame
) -> None:
    """Replace all rows of each provider-year with its records from the latest file that contains it.

    Records with a null `code_year` are ignored. Malformed records are upserted into `quarantine`, which retains
    them by file across merges.
    """
    records = materialize(parse_records(chunks))
    quarantine.declare(get_rejected_records(records).schema, ["file_id"])
    quarantine.upsert(get_rejected_records(records))

    accepted_df = get_accepted_records(records).withColumnsRenamed(
        {"file_id": "source_file_id", "submitted_at": "revised_at"}
    )
    submissions = accepted_df.select(*_MERGE_KEYS, "source_file_id", "revised_at")
    latest_df = _filter_newer_submissions(submissions, table.read(), "source_file_id")
    updates_df = lookup_join(
        accepted_df,
        latest_df.drop("revised_at"),
        [*_MERGE_KEYS, "source_file_id"],
        "semi",
    )
    table.upsert(updates_df)


def load_by_source(table: StoredTable) -> DataFrame:
    """Return the line count, total load and latest restatement file (if any) for each provider-year."""
    agg_exprs = (count("*").alias("n_lines"), total("eftsl").alias("total_eftsl"))
    return table.read().groupBy(*_MERGE_KEYS, "source_file_id").agg(*agg_exprs)


def _with_null_revision_columns(
    df: DataFrame, id_column: str = "revision_id"
) -> DataFrame:
    null_value = lit(None)
    return df.withColumns(
        {
            id_column: null_value.cast("bigint"),
            "revised_at": null_value.cast("timestamp_ntz"),
        }
    )


def _filter_newer_revisions(revisions: DataFrame, target_df: DataFrame) -> DataFrame:
    return _filter_newer_submissions(
        revisions.withColumnRenamed("submitted_at", "revised_at"),
        target_df,
        "revision_id",
    )


def _filter_newer_submissions(
    submissions: DataFrame, target_df: DataFrame, id_column: str
) -> DataFrame:
    """Return the latest submission per key, unless `target_df` already has the same or a newer version."""
    version = struct("revised_at", id_column)
    latest_df = submissions.groupBy(*_MERGE_KEYS).agg(
        max_by(struct(*submissions.columns), version).alias("row")
    )
    current_versions = (
        target_df.filter(col(id_column).isNotNull())
        .groupBy(*_MERGE_KEYS)
        .agg(F.max(version).alias("standing"))
    )
    return (
        latest_df.join(current_versions, _MERGE_KEYS, "left")
        .select("row.*", "standing")
        .filter(col("standing").isNull() | (version > col("standing")))
        .drop("standing")
    )
