"""Backfill the raw panel into a plain Parquet table partitioned by year. Each partition can be rebuilt independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if

from campanel.functions.numeric import total
from campanel.operators.imputation.simple import missing_count
from campanel.plans.panel import MEASURES, PANEL_COLUMNS, build_raw_panel
from campanel.sources.extracts import Extracts
from campanel.sources.folders import Folder, VersionLog


def backfill_panel(
    extracts: Extracts,
    table_path: str,
    years: Sequence[int],
    years_per_pass: int | None = None,
) -> list[int]:
    """Overwrite the partitions for `years`, leaving all others unchanged. Return the years built.

    If the previous run requested the same years and was interrupted, only its pending years are built. A year's
    features can come from load lines with any `ref_year`, so each pass scans all lines but aggregates and joins only
    its own provider-years. By default all years run in one pass; a smaller `years_per_pass` loses less work on failure.
    """
    if years_per_pass is not None and years_per_pass < 1:
        raise ValueError("years_per_pass must be at least 1")
    folder = Folder(extracts.spark, table_path)
    progress_log = _progress_log(extracts.spark, table_path)
    dtypes = build_raw_panel(extracts).dtypes
    requested = sorted(set(years))

    def save_checkpoint(pending: list[int]) -> None:
        progress_log.add(
            {"requested": requested, "pending": pending, "columns": dtypes},
            after=progress_log.newest(),
        )

    checkpoint = progress_log.newest()
    years_to_build = (
        checkpoint["pending"]
        if checkpoint and checkpoint["pending"] and checkpoint["requested"] == requested
        else requested
    )
    pending = list(years_to_build)
    save_checkpoint(pending)
    while pending:
        batch_years = pending[:years_per_pass]
        staging_dir = folder.new_staging_name()
        build_raw_panel(extracts, years=batch_years).write.parquet(
            folder / staging_dir, partitionBy="ref_year"
        )
        for year in batch_years:
            folder.swap_in(f"{staging_dir}/ref_year={year}", f"ref_year={year}")
            pending.remove(year)
            save_checkpoint(pending)
    return years_to_build


def read_backfilled_panel(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all year partitions, with columns in `PANEL_COLUMNS` order."""
    if (checkpoint := _progress_log(spark, table_path).newest()) is None:
        raise FileNotFoundError(f"there is no stored panel in {table_path}")
    ddl = ", ".join(f"{name} {data_type}" for name, data_type in checkpoint["columns"])
    return spark.read.schema(ddl).parquet(table_path).select(*PANEL_COLUMNS)


def summarise_years(panel: DataFrame) -> DataFrame:
    """Compute control totals per year: rows, distinct providers, rows with no missing measures, and total load."""
    return panel.groupBy("ref_year").agg(
        count("*").alias("n_rows"),
        count_distinct("prv").alias("n_providers"),
        count_if(missing_count(MEASURES) == 0).alias("n_complete"),
        total("eftsl_sum").alias("total_eftsl"),
    )


def _progress_log(spark: SparkSession, table_path: str) -> VersionLog:
    return VersionLog(Folder(spark, f"{table_path}/_progress"))
