"""Calibration of group means to published benchmarks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when

from campanel.operators.joins import broadcast_if_small, lookup_join


def calibrate(
    df: DataFrame,
    keys: Sequence[str],
    benchmarks: Mapping[str, str],
    exempt: Column,
    multipliers: Mapping[str, float] | None = None,
    suffix: str = "",
) -> DataFrame:
    """Shift each column by its group's benchmark mean minus its own group mean, then scale it. `df` is read twice.

    `benchmarks` maps each column to its benchmark column. Results overwrite the original columns, or are added as
    new columns if `suffix` is given. `exempt` rows keep their values; other rows become null if they have a null
    key. Values are not clamped, so within-group differences are preserved.
    """
    offsets = {column: f"_offset_{column}" for column in benchmarks}
    aggs = [
        (avg(benchmark) - avg(column)).alias(offsets[column])
        for column, benchmark in benchmarks.items()
    ]
    with_offsets = lookup_join(
        df, broadcast_if_small(df.groupBy(*keys).agg(*aggs)), keys
    )

    calibrated = {}
    for column, offset in offsets.items():
        shifted = (col(column) + col(offset)) * (multipliers or {}).get(column, 1.0)
        calibrated[column + suffix] = when(exempt, col(column)).otherwise(shifted)
    return with_offsets.withColumns(calibrated).drop(*offsets.values())
