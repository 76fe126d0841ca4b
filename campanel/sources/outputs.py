"""Stage a job's output tables and publish them together."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from campanel.session import run_concurrently
from campanel.sources.csv_files import read_back_csv, write_csv
from campanel.sources.folders import Folder


def publish_csv(
    folder: Folder, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table to a subfolder of CSV part files with headers, and read the results back."""
    _overwrite_tables(folder, tables, lambda name, path: write_csv(tables[name], path))
    return {
        name: read_back_csv(folder.spark, folder / name, df.schema)
        for name, df in tables.items()
    }


def publish_parquet(
    folder: Folder,
    tables: Mapping[str, DataFrame],
    split_by: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Write each table to a Parquet subfolder, partitioned by its column in `split_by`, and read the results back."""

    def write_table(name: str, path: str) -> None:
        tables[name].write.parquet(path, partitionBy=(split_by or {}).get(name))

    _overwrite_tables(folder, tables, write_table)
    return {name: _read_back(folder, name, df) for name, df in tables.items()}


def publish_partitioned(
    folder: Folder,
    df: DataFrame,
    target_table: Column,
    table_names: Sequence[str],
    split_by: str,
) -> list[DataFrame]:
    """Like `publish_parquet`, but split `df` into tables in one pass, routing each row by `target_table`."""
    staging_name = folder.new_staging_name()
    df.withColumn("part", target_table).write.parquet(
        folder / staging_name, partitionBy=["part", split_by]
    )
    for name in table_names:
        if not folder.exists(f"{staging_name}/part={name}"):
            df.limit(0).write.parquet(folder / f"{staging_name}/part={name}")
    for name in table_names:
        folder.swap_in(f"{staging_name}/part={name}", name)
    return [_read_back(folder, name, df) for name in table_names]


def _read_back(folder: Folder, name: str, df: DataFrame) -> DataFrame:
    return (
        folder.spark.read.schema(df.schema).parquet(folder / name).select(*df.columns)
    )


def _overwrite_tables(
    folder: Folder,
    tables: Mapping[str, DataFrame],
    write_table: Callable[[str, str], None],
) -> None:
    """Stage all tables concurrently, replacing the previous output only after every write succeeds."""
    staging_names = {name: folder.new_staging_name() for name in tables}
    run_concurrently(
        folder.spark,
        lambda name: write_table(name, folder / staging_names[name]),
        list(tables),
    )
    for name in tables:
        folder.swap_in(staging_names[name], name)
