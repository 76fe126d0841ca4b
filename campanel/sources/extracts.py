"""A single interface for loading source extracts, regardless of location or format."""

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from campanel.session import run_concurrently, configure_session
from campanel.sources.csv_files import read_csv
from campanel.sources.folders import Folder
from campanel.sources.schemas import SCHEMAS, SourceError, SourceSchema
from campanel.sources.scratch import materialize

Location = str | DataFrame


class Extracts:
    """Lazily load source extracts by name, casting to the declared types and converting NaN to null.

    An extract is looked up in `folder` as `<name>.parquet`, `<name>.csv` or `<name>`, unless `locations` maps
    it to one of the following:

    - a path to Parquet files or CSV files with headers (prefix it with `csv:` if the files do not end in `.csv`);
    - `table:<name>` for a catalog table, or a DataFrame;
    - for the two cohort extracts, a mapping from cohort to any of the above, if each cohort has its own file.

    Columns are matched by their declared names or the names their publishers use. `aliases` maps any other source
    column names to declared ones. An entry keyed by an extract name, or `<extract>.<cohort>`, holds a mapping that
    applies only to that source. `folder` may also be another `Extracts`, which supplies defaults for anything not set.

    Most jobs read an extract several times, so CSV is parsed once and materialized as Parquet. Jobs that read each
    extract only once can skip materialization with `keep_parsed=False`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: "Data | None" = None,
        locations: Mapping[str, Location | Mapping[str, Location]] | None = None,
        aliases: Mapping[str, str | Mapping[str, str]] | None = None,
        keep_parsed: bool = True,
    ):
        aliased_names = [
            key.partition(".")[0]
            for key, value in (aliases or {}).items()
            if isinstance(value, Mapping)
        ]
        if unknown_names := sorted({*(locations or ()), *aliased_names} - set(SCHEMAS)):
            raise SourceError(f"unknown extracts: {', '.join(unknown_names)}")
        configure_session(spark)
        self.spark = spark
        if isinstance(folder, Extracts):
            self._folder = folder._folder
            self._locations = folder._locations
            self._aliases = folder._aliases
        else:
            self._folder = Folder(spark, folder) if folder else None
            self._locations = {}
            self._aliases = {}
        self._locations = {**self._locations, **(locations or {})}
        self._aliases = {**self._aliases, **(aliases or {})}
        self._keep_parsed = keep_parsed
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def require(self, *names: str) -> list[DataFrame]:
        """Load the named extracts concurrently, failing fast if a source or column is missing."""
        run_concurrently(
            self.spark,
            self.__getitem__,
            [name for name in names if name not in self._opened],
        )
        return [self[name] for name in names]

    def aliases(self, name: str, cohort: str | None = None) -> dict[str, str]:
        """Return the column aliases for one source. More specific aliases take precedence."""
        global_aliases = {
            key: value for key, value in self._aliases.items() if isinstance(value, str)
        }
        source_aliases = {
            key: value
            for key, value in self._aliases.items()
            if key not in global_aliases
        }
        return {
            **global_aliases,
            **source_aliases.get(name, {}),
            **source_aliases.get(f"{name}.{cohort}", {}),
        }

    def location(self, name: str) -> Location | Mapping[str, Location]:
        """Resolve the location of an extract."""
        if name in self._locations:
            return self._locations[name]
        if self._folder is None:
            raise SourceError(f"no location was given for {name}")
        for candidate in (f"{name}.parquet", f"{name}.csv", name):
            if self._folder.exists(candidate):
                return self._folder / candidate
        raise SourceError(f"{self._folder.path} has no {name}")

    def _open(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        location = self.location(name)
        if not isinstance(location, Mapping):
            return self._read(name, location, schema, self.aliases(name))
        cohort_schema = schema.requiring_all(but=["cohort"])
        cohort_dfs = [
            self._read(
                name, source, cohort_schema, self.aliases(name, cohort)
            ).withColumn("cohort", lit(cohort))
            for cohort, source in location.items()
        ]
        return reduce(DataFrame.unionByName, cohort_dfs).select(*schema.types)

    def _read(
        self,
        name: str,
        location: Location,
        schema: SourceSchema,
        aliases: Mapping[str, str],
    ) -> DataFrame:
        if isinstance(location, DataFrame):
            return schema.conform(location, name, aliases)
        path = str(location)
        try:
            if path.startswith("table:"):
                return schema.conform(
                    self.spark.table(path.removeprefix("table:")), path, aliases
                )
            if self._is_csv(path):
                parsed_df = schema.conform(
                    read_csv(self.spark, path.removeprefix("csv:"), schema, aliases),
                    path,
                )
                return materialize(parsed_df) if self._keep_parsed else parsed_df
            return schema.conform(self.spark.read.parquet(path), path, aliases)
        except AnalysisException as error:
            raise SourceError(f"cannot open {name}: {error}") from error

    def _is_csv(self, path: str) -> bool:
        if path.startswith("csv:") or path.endswith((".csv", ".csv.gz")):
            return True
        return not path.endswith(".parquet") and Folder(self.spark, path).has_match(
            "*.{csv,csv.gz}"
        )


# The path to a folder of extracts stored by name, or an `Extracts` instance for any other storage layout.
Data = str | Extracts
