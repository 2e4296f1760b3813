"""Access the source tables of an extract as DataFrames."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.sources.schemas import TABLE_SCHEMAS

# Defaults for the predefined queries: the extract timestamp, the first date with attendance rolls, and the
# cutoff that splits an incremental job's history into a first and a second run.
EXTRACT_TIME = datetime(2022, 9, 7, 14, 40)
FIRST_ROLL_DATE = date(2022, 6, 20)
SECOND_RUN_FROM = datetime(2022, 8, 1)

PROBED_FILES = 32


class School:
    """Provides the input tables for every job, for example `school.timetable`.

    A table is read from `<folder>/<name>.parquet` with its declared schema, unless a DataFrame is passed under its
    name. Use these overrides for catalog tables, JDBC reads or corrected versions of a table. A table's files are
    listed once, so all jobs that share a School see the same data.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        unknown_tables = sorted(set(tables) - set(TABLE_SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self._tables = tables
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                self._path(name)
            )
        return self._opened[name]

    def probe(
        self, name: str, num_files: int = PROBED_FILES
    ) -> tuple[DataFrame, float]:
        """Sample about `num_files` of a table's files to avoid a full scan. Return the sample and sampling fraction."""
        df = self.table(name)
        if name in self._tables:
            return df, 1.0
        total_files = max(len(df.inputFiles()), num_files)
        return (
            df.where(
                F.pmod(F.xxhash64("_metadata.file_path"), F.lit(total_files))
                < num_files
            ),
            num_files / total_files,
        )

    def replacing(self, **tables: DataFrame) -> "School":
        """Return a copy of this School with the given tables overridden."""
        new_school = School(self.spark, self.folder, **{**self._tables, **tables})
        new_school._opened = self._opened
        return new_school

    def refreshed(self) -> "School":
        """Return a copy of this School without the cached file listings, so that new files are picked up."""
        return School(self.spark, self.folder, **self._tables)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's incoming Parquet files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that the path can be either a single file or a folder.
        return reader.parquet(self._path("{" + name + "}"))

    def register_tables(self, *names: str) -> None:
        """Register the given source tables as temporary views under their own names."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)

    def schema_problems(self, name: str) -> list[str]:
        """Return a message for each declared column that is missing from the stored table or has a different type."""
        stored_df = (
            self._tables[name]
            if name in self._tables
            else self.spark.read.parquet(self._path(name))
        )
        actual_types = dict(stored_df.dtypes)
        return [
            f"{name}.{field.name}: expected {field.dataType.simpleString()}, found {actual_types.get(field.name, 'nothing')}"
            for field in StructType.fromDDL(TABLE_SCHEMAS[name])
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise ValueError(
                f"no DataFrame was given for {name}, and there is no folder to read it from"
            )
        return f"{self.folder}/{name}.parquet"


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the temporary view `name` and return it unchanged."""
    df.createOrReplaceTempView(name)
    return df
