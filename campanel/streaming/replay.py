"""Replay a complete extract through a streaming job to rebuild or validate its output table."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from campanel.session import get_shuffle_partitions
from campanel.sources.extracts import Data, Extracts
from campanel.sources.folders import Folder
from campanel.sources.scratch import scratch_folder
from campanel.streaming.feed import StreamConfig

# Every state partition writes a checkpoint per micro-batch, and AQE does not coalesce them for small inputs.
_MIN_BYTES_PER_STATE_PARTITION = 8 * 2**20


def replay(
    spark: SparkSession,
    data: Data,
    source: str,
    job: Callable[[StreamConfig], StreamingQuery],
    n_batches: int = 3,
) -> DataFrame:
    """Stream all of `source` through `job` in about `n_batches` micro-batches, and return the output table.

    A flat folder with at least `n_batches` Parquet files is streamed in place; other inputs are first staged in that
    layout. The same validation and casts apply in both cases.
    """
    extracts = Extracts(spark, data)
    work_dir = scratch_folder(spark)
    source_df = extracts[source]
    input_path = extracts.location(source)
    files = source_df.inputFiles()
    aliases = extracts.aliases(source)
    is_path = isinstance(input_path, str) and not input_path.startswith(
        ("csv:", "table:")
    )
    if len(files) < n_batches or not (
        is_path and Folder(spark, input_path).has_match("*.parquet")
    ):
        input_path, aliases = f"{work_dir}/inbox", None
        source_df.write.option(
            "maxRecordsPerFile", ceil(source_df.count() / n_batches)
        ).parquet(input_path)
        files = spark.read.schema(source_df.schema).parquet(input_path).inputFiles()

    max_state_partitions = (
        1 + Folder(spark, input_path).size_in_bytes() // _MIN_BYTES_PER_STATE_PARTITION
    )
    feed = StreamConfig(
        spark,
        input_path,
        table=f"{work_dir}/table",
        checkpoint=f"{work_dir}/checkpoint",
        files_per_batch=ceil(len(files) / n_batches),
        state_partitions=min(get_shuffle_partitions(spark), max_state_partitions),
        aliases=aliases,
    )
    job(feed).awaitTermination()
    return feed.stored().read()
