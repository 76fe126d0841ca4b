"""Queries that ingest and audit delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from campanel.jobs import ingest
from campanel.plans.deliveries import (
    LOAD_COLUMNS,
    chunk_files_from_table,
    build_file_audit,
    infer_column_types,
    parse_records,
)
from campanel.sources.extracts import Data, Extracts
from campanel.sources.scratch import scratch_folder


def load_csv_ingest(spark: SparkSession, data: Data) -> DataFrame:
    """Ingest the providers' load files into a typed table and a quarantine table, and return the accepted records."""
    chunks_df = chunk_files_from_table(Extracts(spark, data)["load_files"])
    return ingest.ingest_load_files(chunks_df, scratch_folder(spark)).load.select(
        "file_id", *LOAD_COLUMNS
    )


def load_file_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Report the accepted record count and rejection reasons for each delivered file."""
    files_df = Extracts(spark, data)["load_files"]
    return build_file_audit(files_df, parse_records(chunk_files_from_table(files_df)))


def csv_type_inference(spark: SparkSession, data: Data) -> DataFrame:
    """Infer the column names and types of each delivered file to detect drift before declaring a schema."""
    return infer_column_types(
        chunk_files_from_table(Extracts(spark, data)["load_files"])
    )
