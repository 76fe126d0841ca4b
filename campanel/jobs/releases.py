"""Write panel releases as Parquet tables and compare them."""

from pyspark.sql import DataFrame, SparkSession

from campanel.jobs import revisions
from campanel.plans.changes import diff_by_key
from campanel.plans.deliveries import chunk_files_from_table
from campanel.plans.panel import build_raw_panel
from campanel.sources.extracts import Extracts
from campanel.sources.folders import Folder
from campanel.sources.outputs import publish_parquet
from campanel.sources.scratch import scratch_folder
from campanel.sources.stored_table import StoredTable


def apply_corrections(extracts: Extracts) -> Extracts:
    """Return the extracts with all staff revisions and restated load files merged in."""
    spark = extracts.spark
    staff_returns, staff_revisions, load_lines, load_files = extracts.require(
        "academic_staff", "staff_revisions", "student_load", "load_files"
    )
    staff_table, load_table, quarantine = (
        StoredTable(spark, scratch_folder(spark)) for _ in range(3)
    )
    revisions.init_staff_table(staff_table, staff_returns)
    revisions.merge_staff_revisions(staff_table, staff_revisions)
    revisions.init_load_table(load_table, load_lines)
    revisions.merge_load_files(
        load_table, quarantine, chunk_files_from_table(load_files)
    )
    overrides = {
        "academic_staff": revisions.current_staff_returns(staff_table),
        "student_load": load_table.read(),
    }
    return Extracts(spark, extracts, overrides)


def write_release(extracts: Extracts, output: str, name: str) -> str:
    """Write the raw panel to the subfolder `name` and return its path."""
    folder = Folder(extracts.spark, output)
    publish_parquet(folder, {name: build_raw_panel(extracts)})
    return folder / name


def compare_releases(
    spark: SparkSession, old_path: str, new_path: str, output: str
) -> DataFrame:
    """Diff two releases by provider-year and write the changed values to the `changes` subfolder."""
    changes = diff_by_key(
        spark.read.parquet(old_path), spark.read.parquet(new_path), "code_year"
    )
    return publish_parquet(Folder(spark, output), {"changes": changes})["changes"]
