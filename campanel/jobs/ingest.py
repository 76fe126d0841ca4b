"""Ingest source data and quarantine invalid records. A rerun overwrites all outputs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from campanel.plans.audits import check_load_lines, control_totals
from campanel.plans.deliveries import (
    get_accepted_records,
    parse_records,
    get_rejected_records,
)
from campanel.plans.panel import PANEL_SOURCES
from campanel.plans.rates import COHORT_SERIES, RATE_SOURCES
from campanel.sources.csv_files import read_csv
from campanel.sources.extracts import Extracts
from campanel.sources.folders import Folder
from campanel.sources.outputs import publish_parquet, publish_partitioned
from campanel.sources.schemas import SCHEMAS
from campanel.sources.scratch import materialize

SOURCE_TABLES = (*PANEL_SOURCES, "regulator_outcomes", "provider_register")


class ValidationOutput(NamedTuple):
    """Valid and quarantined records, each stored as Parquet in a subfolder named after its field."""

    load: DataFrame
    quarantine: DataFrame


def ingest_load_files(chunks: DataFrame, output: str) -> ValidationOutput:
    """Parse load files into a typed table partitioned by year, and quarantine malformed records.

    `chunks` comes from `chunk_files_from_table` or `chunk_files_from_folder`.
    """
    records = materialize(parse_records(chunks))
    tables = {
        "load": get_accepted_records(records),
        "quarantine": get_rejected_records(records),
    }
    return ValidationOutput(
        **publish_parquet(
            Folder(chunks.sparkSession, output), tables, split_by={"load": "ref_year"}
        )
    )


def validate_load(
    load_lines: DataFrame, providers: DataFrame, output: str
) -> ValidationOutput:
    """Write valid load lines partitioned by year, and quarantine invalid ones with all their columns and `reasons`.

    Each line is validated and written once, so the files of valid lines also have an empty `reasons` column.
    """
    validated_df = check_load_lines(load_lines, providers)
    folder = Folder(load_lines.sparkSession, output)
    destination = when(col("reasons") == "", "load").otherwise("quarantine")
    valid_df, quarantined_df = publish_partitioned(
        folder, validated_df, destination, ValidationOutput._fields, split_by="ref_year"
    )
    return ValidationOutput(valid_df.drop("reasons"), quarantined_df)


def ingest_extracts(extracts: Extracts, output: str) -> DataFrame:
    """Write the panel and regulator extracts as typed Parquet tables that any job can use as input.

    Nothing is written unless every extract has its required columns. Returns the stored tables' `control_totals`.
    """
    uncached_extracts = Extracts(extracts.spark, extracts, keep_parsed=False)
    tables = dict(
        zip(SOURCE_TABLES, uncached_extracts.require(*SOURCE_TABLES), strict=True)
    )
    stored_tables = publish_parquet(Folder(extracts.spark, output), tables)
    sources = {
        name: df for name, df in stored_tables.items() if name not in RATE_SOURCES
    }
    sources["success_all"] = stored_tables["success_overall"]
    series = {
        name: (source, cohort) for name, (source, cohort, _) in COHORT_SERIES.items()
    }
    sources |= {source: stored_tables[source] for source, _ in series.values()}
    return control_totals(sources, series)


def read_outcomes_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Read a CSV snapshot of the outcomes, matching columns by name and preserving newlines in free-text fields."""
    return read_csv(spark, snapshot_path, SCHEMAS["regulator_outcomes"].requiring_all())
