"""Strict parsing and validation of individual CSV records.

Spark's CSV reader silently repairs stray quotes and pads short records. Malformed input must be
rejected instead, so records are validated with regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Strings that represent null in the extracts.
NULL_MARKERS = ("", "NA", "N/A", "#N/A", "NULL", "NaN")
BYTE_ORDER_MARK = "\ufeff"

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if it has a stray or unclosed quote."""
    is_well_formed = record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(~record.contains('"'), split(record, ",")).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and unescape doubled quotes in a field from `split_record`."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def null_if_missing_marker(text: Column) -> Column:
    """Replace values in `NULL_MARKERS` with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional minus sign as `data_type`. Return null on invalid input or overflow."""
    return when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast(data_type))


def is_plain_decimal(text: Column) -> Column:
    """Check whether the text consists of ASCII digits with an optional minus sign and fractional part."""
    return text.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z")


def parse_double(text: Column) -> Column:
    """Parse a plain decimal as a double. Return null on invalid input or overflow."""
    return when(
        is_plain_decimal(text) & (F.abs(text.try_cast("double")) < float("inf")),
        text.try_cast("double"),
    )
