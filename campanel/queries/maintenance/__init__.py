"""Batch maintenance of stored tables: upserts, incremental refreshes, backfills and release diffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from campanel.jobs import backfill, releases, revisions
from campanel.plans.deliveries import chunk_files_from_table
from campanel.plans.panel import get_panel_years
from campanel.sources.extracts import Data, Extracts
from campanel.sources.scratch import scratch_folder
from campanel.sources.stored_table import StoredTable


def staff_revisions_upsert(spark: SparkSession, data: Data) -> DataFrame:
    """Store the staff returns, upsert the revisions in two ordered batches, and return the current records."""
    staff_df, revisions_df = Extracts(spark, data).require(
        "academic_staff", "staff_revisions"
    )
    table = StoredTable(spark, scratch_folder(spark))
    revisions.init_staff_table(table, staff_df)
    in_first_batch = (
        col("revision_id") <= revisions_df.agg(avg("revision_id")).first()[0]
    )
    for batch_filter in (in_first_batch, ~in_first_batch):
        revisions.merge_staff_revisions(table, revisions_df.filter(batch_filter))
    return revisions.current_staff_returns(table)


def load_resubmission_merge(spark: SparkSession, data: Data) -> DataFrame:
    """Store the student load records, merge in the resubmitted files, and return totals per provider-year."""
    load_df, files_df = Extracts(spark, data).require("student_load", "load_files")
    table = StoredTable(spark, scratch_folder(spark))
    quarantine = StoredTable(spark, scratch_folder(spark))
    revisions.init_load_table(table, load_df)
    revisions.merge_load_files(table, quarantine, chunk_files_from_table(files_df))
    return revisions.load_by_source(table)


def panel_incremental_refresh(spark: SparkSession, data: Data) -> DataFrame:
    """Store the raw panel, refresh only the provider-years affected by staff revisions, and return the result."""
    extracts = Extracts(spark, data)
    table = StoredTable(spark, scratch_folder(spark))
    revisions.init_panel_table(table, extracts)
    revisions.refresh_panel(table, extracts["staff_revisions"])
    return revisions.current_panel(table)


def panel_yearly_backfill(spark: SparkSession, data: Data) -> DataFrame:
    """Backfill the raw panel by year, rerun only the latest year, and return control totals per year."""
    extracts = Extracts(spark, data)
    table_path = scratch_folder(spark)
    years = get_panel_years(extracts)
    backfill.backfill_panel(extracts, table_path, years)
    backfill.backfill_panel(extracts, table_path, years[-1:])
    return backfill.summarise_years(backfill.read_backfilled_panel(spark, table_path))


def panel_release_diff(spark: SparkSession, data: Data) -> DataFrame:
    """Write the panel before and after staff revisions and load resubmissions, and return every changed value."""
    extracts = Extracts(spark, data)
    output_dir = scratch_folder(spark)
    old_release = releases.write_release(extracts, output_dir, "original")
    new_release = releases.write_release(
        releases.apply_corrections(extracts), output_dir, "corrected"
    )
    return releases.compare_releases(spark, old_release, new_release, output_dir)
