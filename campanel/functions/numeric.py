"""Rounding, aggregation and range checks.

Functions applied to dozens of columns in wide tables take a SQL string, usually just a column name. Parsing an
expression takes one JVM call, whereas building the same expression with the Column API takes about fifty.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

_TOTAL_PLACES = 6


def round_half_even(expr: str, decimals: int) -> Column:
    """Scale by a power of ten, round half to even and scale back. Never returns negative zero."""
    return F.expr(f"rint(({expr}) * 1e{decimals}) / 1e{decimals} + 0d")


def total(expr: str, where: str = "true") -> Column:
    """Sum `expr` over the rows matching `where`, returning 0 if there are no non-null values.

    Each value is split into integer multiples of 1e-4 and 1e-12. Integer addition in doubles is exact, here for totals
    up to 9e11; larger totals lose precision instead of overflowing. Totals can therefore be compared for equality, and
    offsetting amounts cancel, regardless of row order. The result is rounded to 6 decimal places.
    """
    high_part = f"rint(({expr}) * 1e4)"
    low_part = f"nanvl(rint((({expr}) * 1e4 - {high_part}) * 1e8), 0d)"
    scaled_sum = f"sum({high_part}) FILTER (WHERE {where}) * 1e2 + sum({low_part}) FILTER (WHERE {where}) / 1e6"
    return F.expr(f"coalesce(rint({scaled_sum}) / 1e6 + 0d, 0d)")


def row_total(columns: Sequence[str]) -> Column:
    """Sum the columns row-wise, rounding to the same precision as `total`."""
    return round_half_even(
        " + ".join(f"`{column}`" for column in columns), _TOTAL_PLACES
    )


def share_of_sum(part: Column, other: Column) -> Column:
    """Return `part / (part + other)`, or 0 if the denominator is zero or null."""
    return coalesce(try_divide(part, part + other), lit(0.0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean over rows with a non-null value and a positive weight."""
    valid_weight = when(value.isNotNull() & (weight > 0), weight)
    return try_divide(F.sum(value * valid_weight), F.sum(valid_weight))


def null_if_out_of_range(
    value: Column, lower: float, upper: float = float("inf")
) -> Column:
    """Replace values outside the inclusive range with null."""
    return when(value.between(lower, upper), value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp values to the inclusive range, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)
