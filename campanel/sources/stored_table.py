"""A keyed Parquet table that supports atomic, incremental writes without a table-format plug-in."""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit, when
from pyspark.sql.types import StructType

from campanel.operators.joins import lookup_join, stack
from campanel.sources.folders import Folder, VersionLog, generate_unique_name
from campanel.sources.scratch import create_small_df

# Compact appended folders once this many are in the same size tier, which limits write amplification.
_FOLDERS_PER_COMPACTION = 6
# Compact changes into the base once they reach this fraction of its size.
_REWRITE_CHANGE_RATIO = 0.25


class StoredTable:
    """A merge-on-read table of Parquet base and change folders, with a version log that tracks the live ones.

    Each write creates a new folder and then commits one log entry. Readers always see a consistent snapshot,
    interrupted writes are never visible, and an upsert writes only the rows of the affected keys. Once there are
    more than `max_changes` change folders, they are compacted into one, or into a new base if they are large.
    Unreferenced folders are left for the owner to expire; `live_folders` lists those to keep.
    """

    def __init__(self, spark: SparkSession, path: str, max_changes: int = 20):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._log = VersionLog(self._folder)
        self._max_changes = max_changes

    def exists(self) -> bool:
        return self._log.newest() is not None

    def highest_appended_key(self) -> int | None:
        return max(
            (stats["highest"] for stats in self._current()["extents"].values()),
            default=None,
        )

    def live_folders(self) -> list[str]:
        state = self._current()
        return [self._folder / name for name in (*state["base"], *state["changes"])]

    def declare(self, schema: StructType, keys: Sequence[str]) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._log.add(_new_state(schema, keys, []), None)

    def replace(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Create or overwrite the table with `df`. Keys do not have to be unique."""
        previous_state = self._log.newest()
        self._log.add(_new_state(df.schema, keys, [self._write(df)]), previous_state)

    def append(self, df: DataFrame) -> None:
        """Append rows to a declared table with a single integer key. The keys must never have been stored before."""
        state = self._current()
        folder_stats = dict(state["extents"])
        new_folder, stats = self._write_with_extent(df, state)
        while stats["n_rows"]:
            folder_stats[new_folder] = stats
            same_tier = [
                name
                for name, other in folder_stats.items()
                if _size_tier(other) == _size_tier(stats)
            ]
            if len(same_tier) < _FOLDERS_PER_COMPACTION:
                break
            folder_stats = {
                name: other
                for name, other in folder_stats.items()
                if name not in same_tier
            }
            compacted_df = self._scan(same_tier, _schema(state)).repartitionByRange(
                *state["keys"]
            )
            new_folder, stats = self._write_with_extent(
                compacted_df.sortWithinPartitions(*state["keys"]), state
            )
        folders_without_stats = [
            name for name in state["base"] if name not in state["extents"]
        ]
        self._log.add(
            {
                **state,
                "base": [*folders_without_stats, *folder_stats],
                "extents": folder_stats,
            },
            state,
        )

    def appended_among(self, keys: DataFrame) -> DataFrame:
        """Return the subset of `keys` already appended, pruning folders by key range. Evaluates `keys` twice."""
        state = self._current()
        (key_name,) = state["keys"]
        key = F.col(key_name)
        in_range = [
            when(key.between(stats["lowest"], stats["highest"]), key)
            for stats in state["extents"].values()
        ]
        ranges = (
            keys.agg(
                array(*(array(F.min(col), F.max(col)) for col in in_range))
            ).first()[0]
            if in_range
            else []
        )
        scans = [
            self._scan([folder], _schema(state))
            .select(key)
            .filter(key.between(*key_range))
            for folder, key_range in zip(state["extents"], ranges, strict=True)
            if key_range[0] is not None
        ]
        return stack(scans).join(keys, key_name, "semi") if scans else keys.limit(0)

    def upsert(self, df: DataFrame, removed: Column | None = None) -> None:
        """Replace all stored rows for the keys in `df`. This operation is idempotent.

        Rows where `removed` is true are tombstones: they delete their key's stored rows and are excluded from reads.
        Columns missing from `df` are stored as null, and columns not in the table schema are dropped.
        """
        state = self._current()
        metadata = {
            "_version": lit(state["version"] + 1),
            "_removed": lit(False) if removed is None else removed,
        }
        change_folder = self._write(df.withColumns(metadata).to(_change_schema(state)))
        self._log.add({**state, "changes": [*state["changes"], change_folder]}, state)
        if len(state["changes"]) >= self._max_changes:
            self._fold_changes()

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._rows(self._current())

    def _fold_changes(self) -> None:
        state = self._current()
        base_bytes, change_bytes = (
            sum(map(self._folder.size_in_bytes, state[kind]))
            for kind in ("base", "changes")
        )
        if change_bytes >= _REWRITE_CHANGE_RATIO * base_bytes:
            self._log.add(
                _new_state(
                    _schema(state), state["keys"], [self._write(self._rows(state))]
                ),
                state,
            )
        else:
            self._log.add(
                {**state, "changes": [self._write(self._latest_changes(state))]}, state
            )

    def _rows(self, state: dict) -> DataFrame:
        keys = state["keys"]
        base_df = self._scan(state["base"], _schema(state))
        if not state["changes"]:
            return base_df
        changed_keys = (
            self._scan(state["changes"], _change_schema(state)).select(*keys).distinct()
        )
        unchanged_df = lookup_join(
            base_df, changed_keys, keys, "anti", match_nulls=True
        )
        return unchanged_df.unionByName(
            self._latest_changes(state)
            .filter(~F.col("_removed"))
            .select(*base_df.columns)
        )

    def _latest_changes(self, state: dict) -> DataFrame:
        changes_df = self._scan(state["changes"], _change_schema(state))
        if len(state["changes"]) == 1:
            return changes_df
        latest_versions = changes_df.groupBy(*state["keys"]).agg(
            F.max("_version").alias("_version")
        )
        return lookup_join(
            changes_df,
            latest_versions,
            [*state["keys"], "_version"],
            "semi",
            match_nulls=True,
        )

    def _write_with_extent(self, df: DataFrame, state: dict) -> tuple[str, dict]:
        observation, (key,) = Observation(), state["keys"]
        metrics = (
            F.min(key).alias("lowest"),
            F.max(key).alias("highest"),
            count("*").alias("n_rows"),
        )
        name = self._write(df.observe(observation, *metrics))
        return name, observation.get

    def _scan(self, names: list[str], schema: StructType) -> DataFrame:
        if not names:
            return create_small_df(self._spark, [], schema.toDDL())
        return self._spark.read.schema(schema).parquet(
            *(self._folder / name for name in names)
        )

    def _write(self, df: DataFrame) -> str:
        name = f"data/{generate_unique_name()}"
        df.write.parquet(self._folder / name)
        return name

    def _current(self) -> dict:
        if (state := self._log.newest()) is None:
            raise FileNotFoundError(f"there is no stored table in {self._folder.path}")
        return state


def _new_state(
    schema: StructType, keys: Sequence[str], base_folders: list[str]
) -> dict:
    metadata = {"schema": schema.toNullable().jsonValue(), "keys": list(keys)}
    return {**metadata, "base": base_folders, "changes": [], "extents": {}}


def _size_tier(stats: dict) -> int:
    return int(log(stats["n_rows"], _FOLDERS_PER_COMPACTION))


def _schema(state: dict) -> StructType:
    return StructType.fromJson(state["schema"])


def _change_schema(state: dict) -> StructType:
    return _schema(state).add("_version", "integer").add("_removed", "boolean")
