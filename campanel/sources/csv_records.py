"""Split multiline CSV files into records in parallel, using multiple tasks per file.

A quote opens a quoted field only at the start of a field; anywhere else it is literal. A record ends at LF or CRLF
outside quotes. A task cannot know whether its file block starts inside quotes, so the first pass computes the end state
for both possible start states, which determines the next block's start state. The second pass assembles lines into
records within each partition. Only the few records that cross a block or batch boundary are shuffled.
"""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from campanel.sources.schemas import SourceError
from campanel.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A record longer than this is assumed to contain an unclosed quote.
_LONGEST_RECORD_BYTES = 64 * 2**20
_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES_PATTERN = rf'\A\x{{FEFF}}?+(?:(?:{_OPEN_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_FIELD_PATTERN}\z'

# The file path and starting byte offset of a block.
BlockKey = tuple[str, int]


def is_blank(line: Column) -> Column:
    # Blank lines sort before "!", so the comparison skips the regex for most other lines.
    return (line < "!") & line.rlike(r"\A[\x00-\x20]*+\z")


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES_PATTERN)


def spans_lines(line: Column) -> Column:
    """Return whether the record starting on this line has a field that contains a line break."""
    return ends_inside_quotes(line) | (line.contains("\r") & line.rlike(r"(?s)\r."))


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each line as `value`, with its block key and its ending quote state for both possible start states."""
    line = col("value")
    return spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        ends_inside_quotes(line).alias("inside_from_outside"),
        (~line.contains('"') | ends_inside_quotes(concat(lit('"'), line))).alias(
            "inside_from_inside"
        ),
        is_blank(line).alias("blank"),
        line,
    )


def summarize_blocks(lines_df: DataFrame, header_line: Column) -> DataFrame:
    """Aggregate `read_lines` output to one row per block, with state transitions (`cases`) for `read_data_records`.

    Also returns the count of non-blank lines (`n_lines`), whether any of them `spans_lines`, and the first `header_line`.
    """
    annotated_df = lines_df.withColumns(
        {"header_line": header_line, "spans_lines": spans_lines(col("value"))}
    )
    ddl = "file string, start long, cases array<array<long>>, n_lines long, spans_lines boolean, header_line string"
    return annotated_df.drop("value").mapInArrow(_compute_block_end_states, ddl)


def read_data_records(
    spark: SparkSession, files: list[str], blocks: list[Row] | None = None
) -> DataFrame:
    """Read every `record` after each file's header, without its line ending. An unclosed quote raises `SourceError`.

    Pass `blocks` to skip the first pass. Its `file`, `start` and `cases` must come from a scan of exactly these `files`,
    because Spark may split a different set of files at different offsets. Files with no entry in `blocks` are skipped.
    """
    lines_df = read_lines(spark, files)
    blocks = (
        blocks
        or summarize_blocks(lines_df, lit(None).cast("string"))
        .select("file", "start", "cases")
        .collect()
    )
    start_states = spark.sparkContext.broadcast(_resolve_block_start_states(blocks))
    ddl = "file string, start long, part long, number long, is_whole boolean, record string"
    parts_df = materialize(
        lines_df.mapInArrow(
            lambda batches: _assemble_records(batches, dict(start_states.value)), ddl
        )
    )

    merged_record = array_join(
        sort_array(collect_list(struct("start", "part", "record")))["record"], "\n"
    )
    reassembled_df = (
        parts_df.filter("NOT is_whole")
        .groupBy("file", "number")
        .agg(merged_record.alias("record"))
    )
    records_df = (
        parts_df.filter("is_whole")
        .select("record")
        .union(reassembled_df.select("record"))
    )
    record = col("record")
    stripped_record = when(
        record.endswith("\r"), left(record, length(record) - 1)
    ).otherwise(record)
    return records_df.filter(~is_blank(record)).select(stripped_record.alias("record"))


def _compute_block_end_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each block's ending quote state and completed record count, starting both outside and inside quotes."""
    for (file, start), chunks in groupby(
        _split_by_block(batches), key=lambda chunk: chunk[0]
    ):
        end_states = [[0, 0], [1, 0]]
        n_lines = 0
        is_multiline = False
        for _, lines in chunks:
            for state in end_states:
                in_quotes = _compute_quote_states(lines, state[0])
                state[:] = int(in_quotes[-1]), state[1] + int(np.sum(~in_quotes))
            non_blank = ~np.array(lines["blank"])
            if not n_lines:
                header_line = lines["header_line"].take([np.argmax(non_blank)])
            n_lines += int(np.sum(non_blank))
            is_multiline |= bool(np.any(non_blank & np.array(lines["spans_lines"])))
        names = ["file", "start", "cases", "n_lines", "spans_lines", "header_line"]
        yield pa.record_batch(
            [[file], [start], [end_states], [n_lines], [is_multiline], header_line],
            names=names,
        )


def _resolve_block_start_states(ends: list[Row]) -> dict[BlockKey, tuple[int, int]]:
    """Map each block to its starting quote state and the number of records completed earlier in its file."""
    start_states = {}
    for file, blocks in groupby(sorted(ends), key=lambda block: block.file):
        in_quotes = 0
        n_records = 0
        open_record_offset = None
        for _, start, end_states in blocks:
            start_states[file, start] = in_quotes, n_records
            open_record_offset = (
                start if open_record_offset is None else open_record_offset
            )
            if in_quotes and start - open_record_offset > _LONGEST_RECORD_BYTES:
                break
            in_quotes, n_block_records = end_states[in_quotes]
            n_records = n_records + n_block_records
            open_record_offset = None if n_block_records else open_record_offset
        if in_quotes:
            raise SourceError(f"a quoted field is not closed in {file}")
    return start_states


def _assemble_records(
    batches: Iterator[pa.RecordBatch], states: dict[BlockKey, tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    """Yield records with their `number` in the file. Records that cross a block or batch boundary are yielded in parts."""
    selected_files = {file for file, _ in states}
    files_past_header = set()
    for part, ((file, start), lines) in enumerate(_split_by_block(batches)):
        if file not in selected_files:
            continue
        starts_in_quotes, n_records = states[file, start]
        in_quotes = _compute_quote_states(lines, starts_in_quotes)
        states[file, start] = int(in_quotes[-1]), n_records + int(np.sum(~in_quotes))

        offsets = np.concatenate(
            [[0], np.flatnonzero(~in_quotes[:-1]) + 1, [len(lines)]]
        )
        records = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines["value"]), "\n"
        )
        is_whole = np.ones(len(records), bool)
        is_whole[0] = not starts_in_quotes
        is_whole[-1] &= ~in_quotes[-1]
        first_data_line = 0
        if (
            start == 0
            and file not in files_past_header
            and (header_idx := pc.index(lines["blank"], False).as_py()) >= 0
        ):
            files_past_header.add(file)
            first_data_line = header_idx + 1

        key_columns = lines.select(["file", "start"]).take(offsets[:-1]).columns
        columns = [
            *key_columns,
            np.full(len(records), part),
            n_records + np.arange(len(records)),
            is_whole,
            records,
        ]
        output_batch = pa.record_batch(
            columns, names=["file", "start", "part", "number", "is_whole", "record"]
        )
        yield output_batch.filter(offsets[:-1] >= first_data_line)


def _split_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[BlockKey, pa.RecordBatch]]:
    for batch in filter(len, batches):
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        block_starts = batch["start"].to_numpy()
        boundaries = np.flatnonzero(np.diff(file_ids) | np.diff(block_starts)) + 1
        for start_idx, end_idx in pairwise([0, *boundaries, len(batch)]):
            yield (
                batch["file"][start_idx].as_py(),
                int(block_starts[start_idx]),
            ), batch[start_idx:end_idx]


def _compute_quote_states(lines: pa.RecordBatch, starts_in_quotes: int) -> np.ndarray:
    """Return whether each line ends inside quotes. A line preserves the state, flips it or resets it to a fixed value."""
    from_outside = np.array(lines["inside_from_outside"])
    from_inside = np.array(lines["inside_from_inside"])
    n_flips = np.cumsum(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        n_flips
        + np.where(
            last_reset < 0, starts_in_quotes, (from_outside - n_flips)[last_reset]
        )
    ) % 2 == 1
