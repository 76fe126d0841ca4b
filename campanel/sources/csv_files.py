"""Read and write UTF-8 CSV files with headers. Quotes are escaped by doubling, and backslashes are literal."""

import csv
import re
from collections.abc import Mapping
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    flatten,
    from_csv,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from campanel.functions.csv_fields import BYTE_ORDER_MARK, null_if_missing_marker
from campanel.functions.text import strict_cast
from campanel.operators.joins import stack
from campanel.sources.csv_records import (
    read_data_records,
    summarize_blocks,
    is_blank,
    read_lines,
    spans_lines,
)
from campanel.sources.schemas import SourceError, SourceSchema

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Gzip is not splittable and each file is read by a single task, so keep the part files small.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 250_000}


def write_csv(df: DataFrame, path: str, gzipped: bool = False) -> None:
    """Write CSV with headers to a new folder, preserving strings. Null is an empty field; an empty string is `""`."""
    df.write.options(
        **_CSV_OPTIONS, **(_GZIP_OPTIONS if gzipped else {}), lineSep="\n"
    ).csv(path)


def read_back_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder created by `write_csv`, returning exactly the rows that were written."""
    # A non-default nullValue stops Spark from also reading quoted empty strings as null.
    options = {"multiLine": True, "lineSep": "\n", "nullValue": "\uffff\uffff"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: SourceSchema,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file or folder by column name, casting to the schema and converting missing-value markers to null.

    Files may differ in column order, extra columns, line endings and byte-order marks, and integers may be written
    as `12.0`. A missing required column raises `SourceError` immediately; a value that cannot be cast fails the job
    that reads it. Every uncompressed file is split across tasks according to its size.
    """
    files_df = _detect_file_layouts(spark, path, schema, aliases)
    layouts_df = files_df.groupBy("header_line", "spans_lines").agg(
        sort_array(collect_list("uri")).alias("uris"),
        flatten(collect_list("blocks")).alias("blocks"),
        F.sum("n_lines").alias("n_lines"),
    )
    layouts = sorted(layouts_df.collect(), key=lambda row: row.uris)
    if not layouts:
        raise SourceError(f"{path} holds no CSV file with a header")
    dfs = []
    total_lines = sum(layout.n_lines for layout in layouts)
    for layout in layouts:
        # Reusing the block offsets requires rereading all files together, worthwhile only if the layout has most lines.
        all_uris = files_df.inputFiles() if 2 * layout.n_lines > total_lines else None
        dfs.append(_read_files(spark, layout, all_uris, schema, aliases))
    return stack(dfs)


def _detect_file_layouts(
    spark: SparkSession,
    path: str,
    schema: SourceSchema,
    aliases: Mapping[str, str] | None,
) -> DataFrame:
    """Return each file's `uri`, `header_line` (null if it clearly lacks a required column) and `spans_lines` flag.

    Lines that do not name every required column are nulled, so data lines are aggregated before the shuffle.
    Free text is likely to be multiline, so the same scan runs `summarize_blocks` to populate `blocks` and `n_lines`.
    """
    line = col("value")
    header_map = schema.spellings(aliases)
    required = [name for name in schema.types if name not in schema.optional]
    headers = [
        [
            name,
            *(header for header, canonical in header_map.items() if canonical == name),
        ]
        for name in required
    ]
    header_checks = [
        line.rlike("(?iu)" + "|".join(map(re.escape, sorted(set(variants)))))
        for variants in headers
    ]
    if schema.has_free_text:
        blocks_df = summarize_blocks(
            read_lines(spark, path),
            when(reduce(and_, header_checks, col("start") == 0), line),
        )
        files_df = blocks_df.groupBy(col("file").alias("uri")).agg(
            F.max("header_line").alias("header_line"),
            bool_or("spans_lines").alias("spans_lines"),
            collect_list(struct("file", "start", "cases")).alias("blocks"),
            F.sum("n_lines").alias("n_lines"),
        )
        return files_df.filter("n_lines > 0")
    in_first_block = col("_metadata.file_block_start") == 0
    return (
        spark.read.text(path, lineSep="\n")
        .filter(~is_blank(line))
        .select(
            col("_metadata.file_path").alias("uri"),
            when(reduce(and_, header_checks, in_first_block), line).alias(
                "header_line"
            ),
            when(in_first_block, monotonically_increasing_id()).alias("position"),
            spans_lines(line).alias("spans_lines"),
        )
        .groupBy("uri", "header_line")
        .agg(
            F.min("position").alias("position"),
            bool_or("spans_lines").alias("spans_lines"),
        )
        .groupBy("uri")
        .agg(
            min_by("header_line", "position").alias("header_line"),
            bool_or("spans_lines").alias("spans_lines"),
        )
        .withColumns({"blocks": array(), "n_lines": lit(0)})
    )


def _read_files(
    spark: SparkSession,
    layout: Row,
    all_uris: list[str] | None,
    schema: SourceSchema,
    aliases: Mapping[str, str] | None,
) -> DataFrame:
    paths = _to_escaped_paths(layout.uris)
    header_line = layout.header_line
    if header_line is None:
        header_line = (
            spark.read.text(paths[0]).filter(~is_blank(col("value"))).first().value
        )
    header = next(csv.reader([header_line.removeprefix(BYTE_ORDER_MARK)]))
    positions = schema.positions(header, paths[0], aliases)
    names = {position: name for name, position in positions.items()}
    string_schema = StructType(
        [
            StructField(names.get(i, f"_ignored_{i}"), StringType())
            for i in range(len(header))
        ]
    )

    if layout.spans_lines:
        records_df = (
            read_data_records(spark, _to_escaped_paths(all_uris), layout.blocks)
            if all_uris
            else read_data_records(spark, paths)
        )
        raw_df = records_df.select(
            inline(array(from_csv("record", string_schema.toDDL(), _CSV_OPTIONS)))
        )
    else:
        raw_df = spark.read.schema(string_schema).options(**_CSV_OPTIONS).csv(paths)
    return raw_df.select(
        *(_cast_column(name, schema.types[name]).alias(name) for name in positions)
    )


def _to_escaped_paths(uris: list[str]) -> list[str]:
    # Spark treats paths as glob patterns, so escape the metacharacters.
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]


def _cast_column(name: str, data_type: str) -> Column:
    text = null_if_missing_marker(col(name))
    if data_type in ("int", "bigint"):
        text = when(
            text.contains("."), regexp_replace(text, r"(?<=[0-9])\.0*+\z", "")
        ).otherwise(text)
    return text if data_type == "string" else strict_cast(text, data_type, name)
