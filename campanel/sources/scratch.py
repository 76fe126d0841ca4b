"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterable, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from campanel.sources.folders import Folder

# Small row groups keep read parallelism high even when only a few tasks wrote the files.
_ROW_GROUP_BYTES = 8 * 2**20
_ROWS_PER_TASK = (25_000, 2_000_000)


def scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return Folder(spark, _get_checkpoint_root(spark)).new_temporary()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back, so that it is computed only once.

    Unlike caching, this truncates the lineage and gives the optimizer accurate size statistics.
    """
    path = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rebalance_if_skewed(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and rewrite a materialized DataFrame of about `n_rows` rows if its partitions are skewed.

    Spark splits files by size, so highly compressible rows, such as duplicates, end up in few partitions. This
    matters when per-row processing is expensive and repeated.
    """
    min_rows, max_rows = _ROWS_PER_TASK
    target = min(
        max(n_rows / df.sparkSession.sparkContext.defaultParallelism, min_rows),
        max_rows,
    )
    if (
        n_rows <= 2 * target
        or df.groupBy(spark_partition_id())
        .count()
        .where(col("count") > 2 * target)
        .isEmpty()
    ):
        return df
    return materialize(df.repartition(ceil(n_rows / target)))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients, via Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="campanel-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
