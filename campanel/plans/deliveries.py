"""Parse, cast and audit the CSV files in which providers resubmit their student load.

Headers vary between files, so each record is parsed against its own file's header. Files can come from a text
column in a table or from a folder; both are converted to the same DataFrame of *chunks*: `file_id`, `submitted_at`,
the `header` names, and a bounded array of `records`. Chunking distributes a very large file across many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from campanel.functions.csv_fields import (
    BYTE_ORDER_MARK,
    is_plain_decimal,
    null_if_missing_marker,
    parse_double,
    parse_integer,
    split_record,
    unquote,
)
from campanel.functions.numeric import total
from campanel.operators.joins import lookup_join
from campanel.sources.folders import Folder
from campanel.sources.schemas import SourceError
from campanel.sources.scratch import materialize

# Required columns of a delivered file. Header names must match exactly.
REQUIRED_HEADERS = (
    "code_year",
    "provider_code",
    "ref_year",
    "Course_level",
    "citizenship",
    "primary_BFOE",
    "EFTSL",
)
LOAD_COLUMNS = [name.lower() for name in REQUIRED_HEADERS]
REJECTION_REASONS = ("header", "shape", "number")

_RECORDS_PER_CHUNK = 1000


def chunk_files_from_table(files: DataFrame) -> DataFrame:
    """Split the files in `csv_text` into chunks. A file with a header but no records still produces a chunk."""
    text = col("csv_text")
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    lines = array_remove(split(replace(without_bom, lit("\r\n"), lit("\n")), "\n"), "")
    starts = sequence(lit(2), size("lines") + 1, lit(_RECORDS_PER_CHUNK))
    chunks = when(
        size("lines") > 0,
        transform(starts, lambda start: F.slice("lines", start, _RECORDS_PER_CHUNK)),
    )
    return (
        files.select("file_id", "submitted_at", lines.alias("lines"))
        .withColumn("header", _parse_header(get("lines", 0)))
        .select(
            "file_id",
            "submitted_at",
            "header",
            posexplode(chunks).alias("chunk_no", "records"),
        )
        .repartition("file_id", "chunk_no")
        .drop("chunk_no")
    )


def chunk_files_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's files into chunks, with the same `file_id` and `submitted_at` as `list_files`.

    Spark skips names that start with `_` or `.`, so such content raises `SourceError` to prevent silent data loss.
    """
    if hidden := Folder(spark, folder).hidden_content():
        raise SourceError(
            f"rename these or take them out of the folder, as they cannot be read: {', '.join(hidden)}"
        )
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("number")
    )
    lines = materialize(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        .select(
            *_file_metadata_columns(),
            position.alias("position"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
        .filter(col("line") != "")
    )
    headers = lines.groupBy("file_id").agg(
        F.min("position").alias("header_position"),
        _parse_header(min_by("line", "position")).alias("header"),
    )
    records = when(col("position") == col("header_position"), array()).otherwise(
        array("line")
    )
    return lookup_join(lines, headers, ["file_id"]).select(
        "file_id", "submitted_at", "header", records.alias("records")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the non-empty files under a folder: `file_id` (path hash), `file_name` and `submitted_at` (mtime)."""
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files.select(*_file_metadata_columns(), "_metadata.file_name")


def parse_records(chunks: DataFrame) -> DataFrame:
    """Parse chunks into one typed row per record. Rejected rows also have a `reason` and the raw `record`.

    The reason is the first failed check: 'header' (a required column is missing or duplicated), 'shape' (malformed
    quoting, or a field count that differs from the header's) or 'number' (a code, year or load is not a plain number).
    """
    header = col("header")
    counts = [
        size(header) - size(array_remove(header, name)) for name in REQUIRED_HEADERS
    ]
    header_metadata = {
        "header_fits": least(*(count == 1 for count in counts)),
        "n_fields": size(header),
        "places": array(
            *(array_position(header, name).cast("int") - 1 for name in REQUIRED_HEADERS)
        ),
    }
    string_columns = {
        name: unquote(get("fields", col("places")[i]))
        for i, name in enumerate(LOAD_COLUMNS)
    }
    numeric_columns = {
        "provider_code": parse_integer(col("provider_code"), "bigint"),
        "ref_year": parse_integer(col("ref_year"), "int"),
        "eftsl": parse_double(col("eftsl")),
    }
    parse_failures = [
        col(name).isNotNull() & parsed.isNull()
        for name, parsed in numeric_columns.items()
    ]
    reason = (
        when(~col("header_fits").eqNullSafe(True), "header")
        .when(~size("fields").eqNullSafe(col("n_fields")), "shape")
        .when(greatest(*parse_failures), "number")
    )
    return (
        chunks.withColumns(header_metadata)
        .withColumn("record", explode("records"))
        .withColumn("fields", split_record(col("record")))
        .withColumns(string_columns)
        .withColumns(
            {name: null_if_missing_marker(col(name)) for name in string_columns}
        )
        .withColumns({**numeric_columns, "reason": reason})
        .withColumn("record", when(col("reason").isNotNull(), col("record")))
        .select("file_id", "submitted_at", *LOAD_COLUMNS, "reason", "record")
    )


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the typed values of valid records, with their file ID and submission time."""
    return records.filter(col("reason").isNull()).select(
        "file_id", "submitted_at", *LOAD_COLUMNS
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw text of rejected records, with their file ID and rejection reason."""
    return records.filter(col("reason").isNotNull()).select(
        "file_id", "record", "reason"
    )


def build_file_audit(files: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize each file: accepted record count, rejected record counts by reason, and total accepted load."""
    reason = col("reason")
    counts = records.groupBy("file_id").agg(
        F.count("*").alias("n_records"),
        count_if(reason.isNull()).alias("n_accepted"),
        *(
            count_if(reason == name).alias(f"n_bad_{name}")
            for name in REJECTION_REASONS
        ),
        total("eftsl", where="reason IS NULL").alias("accepted_eftsl"),
    )
    return (
        files.select("file_id", "file_name").join(counts, "file_id", "left").fillna(0)
    )


def infer_column_types(chunks: DataFrame) -> DataFrame:
    """Infer the narrowest type ('empty', 'bigint', 'double' or 'string') for each column of each file.

    Malformed records and files with malformed quoting in the header are ignored.
    """
    fields, value = col("fields"), col("value")
    cells = (
        chunks.withColumn("record", explode_outer("records"))
        .withColumn("fields", split_record(col("record")))
        .withColumn("fields", when(size(fields) == size("header"), fields))
        .select("file_id", fields, posexplode("header").alias("place", "column_name"))
        .withColumn("text", unquote(get(fields, col("place"))))
        .withColumn("value", null_if_missing_marker(col("text")))
    )
    n_values = F.count(value)
    inferred_type = (
        when(n_values == 0, "empty")
        .when(F.count(parse_integer(value, "bigint")) == n_values, "bigint")
        .when(count_if(is_plain_decimal(value)) == n_values, "double")
        .otherwise("string")
    )
    return cells.groupBy(
        "file_id", (col("place") + 1).alias("column_position"), "column_name"
    ).agg(
        inferred_type.alias("inferred_type"),
        n_values.alias("n_values"),
        (F.count("text") - n_values).alias("n_missing"),
    )


def _parse_header(line: Column) -> Column:
    return transform(split_record(line), unquote)


def _file_metadata_columns() -> list[Column]:
    return [
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("submitted_at"),
    ]
