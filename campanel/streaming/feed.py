"""A file stream source for extracts, with upsert and append sinks for stored tables.

No job sets a watermark, because lines and outcomes can arrive years late and must still be counted. Both sinks are
idempotent, so a job can be stopped at any point and restarted from its checkpoint.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, raise_error, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType

from campanel.operators.joins import broadcast_if_small
from campanel.session import overriding, configure_session
from campanel.sources.folders import Folder
from campanel.sources.schemas import SCHEMAS, SourceSchema
from campanel.sources.scratch import create_small_df
from campanel.sources.stored_table import StoredTable

BatchTransform = Callable[[DataFrame], DataFrame]

# State holds one row per key, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Parquet reads support type widening, which lets one stream read files written with either the narrow or wide type.
_WIDENED_TYPES = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
}
# Default value for a required column that is missing from a file, to distinguish it from an ordinary null.
_NULL_SENTINEL = "-9007199254740991"


@dataclass(frozen=True)
class StreamConfig:
    """Source, sink and trigger settings for a streaming job.

    Parquet files arrive in `inbox`. Without an `interval` such as '1 minute', the job stops once it has caught up.
    `state_partitions` defaults to the session's shuffle partitions and is fixed by the first run. `aliases` maps
    source column names to declared ones.
    """

    spark: SparkSession
    inbox: str
    table: str
    checkpoint: str
    files_per_batch: int = 100
    interval: str | None = None
    state_partitions: int | None = None
    aliases: Mapping[str, str] | None = None

    def stored(self) -> StoredTable:
        return StoredTable(self.spark, self.table)

    def read(self, source: str) -> DataFrame:
        """Read `inbox` as a stream, cast to the declared schema of the extract `source`.

        Source column names and types are inferred from the existing files. The job fails if any file, including one
        that arrives later, is missing a required column that the job uses.
        """
        schema = SCHEMAS[source]
        read_schema = StructType()
        checks = {}
        for name, (column, data_type) in self._delivered_columns(schema).items():
            data_type = _WIDENED_TYPES.get(data_type, data_type)
            metadata = {}
            if name not in schema.optional and data_type in (
                "string",
                "bigint",
                "double",
            ):
                sentinel = f"CAST('{_NULL_SENTINEL}' AS {data_type})"
                error = raise_error(
                    f"a file in {self.inbox} lacks the required column {name}"
                )
                checks[column] = when(
                    col(f"`{column}`") == expr(sentinel), error
                ).otherwise(col(f"`{column}`"))
                metadata = {"EXISTS_DEFAULT": sentinel}
            read_schema.add(column, DataType.fromDDL(data_type), metadata=metadata)
        reader = self.spark.readStream.schema(read_schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default Spark skips subfolders, and files that are over a week older than the newest one it has seen.
        raw_df = reader.option("maxFileAge", "36500d").parquet(
            self.inbox, recursiveFileLookup=self._is_unpartitioned()
        )
        return schema.conform(raw_df.withColumns(checks), self.inbox, self.aliases)

    def _is_unpartitioned(self) -> bool:
        """Subfolders such as `ref_year=2015` supply a column, which a recursive search for files would lose."""
        return not Folder(self.spark, self.inbox).has_match("*=*")

    def _delivered_columns(self, schema: SourceSchema) -> dict[str, tuple[str, str]]:
        """Map each declared column to its name and type in the source files, falling back to the declared schema."""
        declared_columns = {
            name: (name, data_type) for name, data_type in schema.types.items()
        }
        try:
            existing_df = self.spark.read.parquet(
                self.inbox, recursiveFileLookup=self._is_unpartitioned()
            )
        except AnalysisException:
            source_names = {
                name: header for header, name in (self.aliases or {}).items()
            }
            return {
                name: (source_names.get(name, name), data_type)
                for name, data_type in schema.types.items()
            }
        positions = schema.positions(
            existing_df.columns, f"a file in {self.inbox}", self.aliases
        )
        return declared_columns | {
            name: existing_df.dtypes[position] for name, position in positions.items()
        }

    def keep_current(
        self,
        agg_df: DataFrame,
        keys: Sequence[str],
        transform: BatchTransform = lambda df: df,
        removed: Column | None = None,
    ) -> StreamingQuery:
        """Upsert the rows of the streaming aggregation `agg_df` that changed in each micro-batch.

        `transform` converts the updated aggregates to output rows; `removed` marks tombstones that delete their key.
        """
        table = self._declare(agg_df, keys, transform)
        return self._start(
            agg_df,
            "update",
            lambda batch_df: table.upsert(transform(batch_df), removed),
        )

    def append_once(
        self, df: DataFrame, id_col: str, transform: BatchTransform = lambda df: df
    ) -> StreamingQuery:
        """Append rows deduplicated by the integer column `id_col`, however late a duplicate arrives.

        Ids are checked against the target table, which avoids unbounded streaming state.
        A null id fails the job, because the row cannot be deduplicated.
        """
        df = df.withColumn(
            id_col, coalesce(id_col, raise_error(f"a delivered row has no {id_col}"))
        )
        table = self._declare(df, [id_col], transform)
        return self._start(
            df,
            "append",
            lambda batch_df: table.append(
                transform(_get_new_records(batch_df, table, id_col))
            ),
        )

    def _declare(
        self, stream_df: DataFrame, keys: Sequence[str], transform: BatchTransform
    ) -> StoredTable:
        table = self.stored()
        table.declare(
            transform(create_small_df(self.spark, [], stream_df.schema.toDDL())).schema,
            keys,
        )
        return table

    def _start(
        self, stream_df: DataFrame, mode: str, write_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        configure_session(self.spark)
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONF.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
        )
        with overriding(self.spark, settings):
            return writer.foreachBatch(
                lambda batch_df, _: write_batch(batch_df)
            ).start()


def _get_new_records(batch_df: DataFrame, table: StoredTable, id_col: str) -> DataFrame:
    """Return one row per id not yet in `table`. Ids mostly increase, so few are low enough to need a lookup."""
    deduplicated_df = batch_df.dropDuplicates([id_col])
    row_id = col(id_col)
    if (max_stored_id := table.highest_appended_key()) is None:
        return deduplicated_df
    candidate_ids = broadcast_if_small(
        batch_df.select(row_id).filter(row_id <= max_stored_id).distinct()
    )
    return deduplicated_df.join(table.appended_among(candidate_ids), id_col, "anti")
