"""Versioned Parquet tables with atomic commits, used for logs, registers and exports.

Spark cannot overwrite a Parquet folder that it is reading, and an interrupted write leaves a partial table. Every
change is therefore written to a new `version=N` folder and only becomes visible once a small commit file lists the
folders in the new snapshot. A failed job leaves the previous snapshot readable, and superseded data is retained until
the table is vacuumed. Concurrent writers are not supported.
"""

import itertools
import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.filesystem import Folder
from cohortflow.functions.logic import is_true
from cohortflow.operators import changes
from cohortflow.workspace import materialize

Partition = tuple[str, ...]

SUPERSEDED = "_superseded"

_COMMITS_DIR = "_commits"
_VERSION_PREFIX = "version="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_by_columns(*names: str) -> dict[str, Column]:
    """Partition a table by the given columns."""
    return {name: F.col(name) for name in names}


def partition_by_month(date_column: str) -> dict[str, Column]:
    """Partition a table by the month of a date column, without changing its schema."""
    return {f"{date_column}_month": F.trunc(date_column, "month")}


def partition_by_week(date_column: str) -> dict[str, Column]:
    """Weekly variant of `partition_by_month`, for tables whose recent partitions are read frequently."""
    return {f"{date_column}_week": F.trunc(date_column, "week")}


def partition_by_day(date_column: str) -> dict[str, Column]:
    """Daily variant of `partition_by_month`, for tables that are read or overwritten one day at a time."""
    return {f"{date_column}_day": F.col(date_column).cast("date")}


def day_partitions(days: Iterable[date]) -> set[Partition]:
    """Return the partitions for the given days in a table that uses `partition_by_day`."""
    return {(day.isoformat(),) for day in days}


def partition_by_bucket(key: str, num_buckets: int) -> dict[str, Column]:
    """Hash-partition a table by an id column, so that a batch only touches the buckets of its own keys.

    The bucket count is part of the partition column name, so a write with a different count is rejected.
    """
    return {
        f"{key}_bucket_of_{num_buckets}": F.pmod(
            F.xxhash64(F.col(key).cast("bigint")), F.lit(num_buckets)
        )
    }


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    version: int = 0
    batch_id: int | None = None
    note: str | None = None


class StoredTable:
    """A versioned table at `path`. Changes to a partitioned table read and write only the affected partitions.

    `partition_by` is required for writing a partitioned table, but not for reading it. Disable `rebalance` to avoid a
    full shuffle when the table is so large that every task already writes a full-sized file per partition.
    """

    max_layers = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Mapping[str, Column] | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = dict(partition_by or {})
        self._rebalance = rebalance and bool(self._partition_by)
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        return self._last_commit().schema is not None

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to `partitions`. Later commits don't affect the result."""
        commit = self._last_commit()
        if commit.schema is None:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        folders = [
            name
            for name in commit.folders
            if partitions is None or _parse_partition(name) in partitions
        ]
        return self._scan(folders, StructType.fromJson(commit.schema))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        batch_id: int | None = None,
        note: str | None = None,
    ) -> DataFrame:
        """Overwrite the given partitions, or the whole table, with `df` and return the written rows.

        `note` is stored in the same commit. A write that changes nothing creates no commit.
        """
        last = self._last_commit()
        if last.schema is not None and last.partition_by != list(self._partition_by):
            raise ValueError(
                f"the table at {self.path} is partitioned by {last.partition_by}"
            )
        version = next(
            n
            for n in itertools.count(last.version + 1)
            if self._folder.claim(f"{_VERSION_PREFIX}{n}")
        )
        written = self._write(df, f"{_VERSION_PREFIX}{version}")
        retained = (
            []
            if partitions is None
            else [
                name
                for name in last.folders
                if _parse_partition(name) not in partitions
            ]
        )
        commit = _Commit(
            number=last.number + 1,
            schema=df.schema.jsonValue(),
            partition_by=list(self._partition_by),
            folders=retained + written,
            version=version,
            batch_id=last.batch_id if batch_id is None else batch_id,
            note=note or last.note,
        )
        if last.schema is None or (commit.folders, commit.note) != (
            last.folders,
            last.note,
        ):
            self._folder.publish_text(
                _commit_file(commit.number), json.dumps(asdict(commit))
            )
        return self._scan(written, df.schema)

    def note(self) -> str | None:
        """Return the most recently committed note."""
        return self._last_commit().note

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace the rows matching `condition` with `df` in a single commit."""
        if not self.exists():
            self.replace(df)
            return
        df = self._before_reading_twice(df)
        affected_partitions = self.partitions_of(
            self.read().where(condition).unionByName(df)
        )
        self.replace(
            self.read(affected_partitions).where(~is_true(condition)).unionByName(df),
            affected_partitions,
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append `df` as a new layer (version folder) of each affected partition and return the written rows."""
        written_df = self.replace(df, partitions=(), batch_id=batch_id)
        self.compact(self.max_layers)
        return written_df

    def unseen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Return one row per key that is not yet in the table. Rows with equal keys must map to the same partition.

        Pass `partitions` if they are already known or cheap to compute, to avoid an extra pass over `df`.
        """
        if not self.exists():
            return df.dropDuplicates(list(keys))
        if partitions is None:
            df = materialize(df)
            partitions = self.partitions_of(df)
        return changes.find_new_rows(df, self.read(partitions), keys)

    def insert_unseen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Append and return the rows with new keys (see `unseen`). This operation is idempotent."""
        return self.append(self.unseen(df, keys, partitions))

    def upsert(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        update: Sequence[str] | None = None,
        initial: DataFrame | None = None,
        age: str | None = None,
    ) -> DataFrame:
        """Insert or update one row per key. A new table starts empty, or is seeded from `initial` if given.

        Returns the resulting rows of the affected partitions with an `action` column. See `changes.upsert`.
        """
        batch_df = materialize(batch_df)
        if self.exists():
            affected_partitions = self.partitions_of(batch_df)
            target_df = self.read(affected_partitions)
        else:
            affected_partitions = None
            target_df = batch_df.limit(0) if initial is None else initial
        target_df = target_df.unionByName(batch_df.limit(0), allowMissingColumns=True)
        merged_df = materialize(changes.upsert(target_df, batch_df, keys, update, age))
        self.replace(merged_df.drop("action"), affected_partitions)
        return merged_df

    def delete(self, condition: Column) -> DataFrame:
        """Delete and return the rows matching `condition`."""
        deleted_df = self.read().where(condition)
        affected_partitions = self.partitions_of(deleted_df)
        if affected_partitions:
            self.replace(
                self.read(affected_partitions).where(~is_true(condition)),
                affected_partitions,
            )
        return deleted_df

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions, each as a tuple of string values."""
        return {_parse_partition(name) for name in self._last_commit().folders}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that the rows of `df` map to."""
        if not self._partition_by:
            return {()}
        values_df = df.select(
            *(
                value.cast("string").alias(name)
                for name, value in self._partition_by.items()
            )
        )
        return {
            tuple(value or _NULL_PARTITION for value in row)
            for row in values_df.distinct().collect()
        }

    def compact(self, max_layers: int = 1) -> None:
        """Compact each partition that has more than `max_layers` layers into a single layer."""
        if fragmented_partitions := _partitions_exceeding_layers(
            max_layers, self._last_commit().folders
        ):
            self.replace(self.read(fragmented_partitions), fragmented_partitions)

    def current_folders(self) -> list[str]:
        """Return the data folders of the current snapshot, for non-Spark readers."""
        return [f"{self.path}/{name}" for name in self._last_commit().folders]

    def superseded_folders(self) -> list[str]:
        """Return the folders containing superseded data or uncommitted writes."""
        return [f"{self.path}/{name}" for name in self._superseded()]

    def vacuum(self) -> None:
        """Remove superseded data so a direct Parquet read sees only current rows. Invalidates earlier snapshots.

        Only data written by this application is deleted. It does not own data written by earlier applications, so
        that is archived under `_superseded`, which readers ignore, until an operator expires it.
        """
        archive_dir = f"{SUPERSEDED}/{uuid.uuid4().hex}"
        for name in self._superseded():
            if not self._folder.remove_if_own(name):
                self._folder.move(name, f"{archive_dir}/{name}")

    def _superseded(self) -> list[str]:
        commit = self._last_commit()
        active, superseded = set(commit.folders), []
        for version_dir in (
            name for name in self._folder.children() if name.startswith(_VERSION_PREFIX)
        ):
            leaf_dirs = set(self._leaves(version_dir, commit.partition_by))
            superseded += (
                sorted(leaf_dirs - active) if leaf_dirs & active else [version_dir]
            )
        return superseded

    def _before_reading_twice(self, batch_df: DataFrame) -> DataFrame:
        """Materialize the batch if the table is partitioned, since finding its partitions takes an extra pass."""
        return materialize(batch_df) if self._partition_by else batch_df

    def _last_commit(self) -> _Commit:
        """Find the latest commit by binary search. Commit numbers are contiguous, so no listing is needed."""

        def is_missing(number: int) -> bool:
            return not self._folder.exists(_commit_file(number))

        upper_bound = next(
            filter(is_missing, (2**power for power in itertools.count()))
        )
        count = bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )
        return (
            _Commit(**json.loads(self._folder.read_text(_commit_file(count))))
            if count
            else _Commit()
        )

    def _leaves(self, version_dir: str, partition_by: Collection[str]) -> list[str]:
        folders = [version_dir]
        for column in partition_by:
            folders = [
                f"{parent}/{child}"
                for parent in folders
                for child in self._folder.children(parent)
                if child.startswith(f"{column}=")
            ]
        return folders

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition for evenly sized files. Unlike `repartition`, this splits skewed partitions."""
        return df.hint("rebalance", *self._partition_by) if self._rebalance else df

    def _write(self, df: DataFrame, version_dir: str) -> list[str]:
        if _VERSION_PREFIX.rstrip("=") in map(str.lower, df.columns):
            raise ValueError(
                "a column named version would be read back as the number of its folder"
            )
        writer = self._arrange(df.withColumns(self._partition_by)).write.partitionBy(
            list(self._partition_by)
        )
        writer.parquet(f"{self.path}/{version_dir}")
        written = self._leaves(version_dir, self._partition_by)
        if written and (
            self._partition_by or not self._scan(written, df.schema).isEmpty()
        ):
            return written
        self._folder.remove_if_own(version_dir)
        return []

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in folders)).select(
            *schema.names
        )


class AggregateTable(StoredTable):
    """A streaming sink for partial aggregates, such as sums or latest values, that `aggregate_fn` can re-aggregate.

    Each batch is aggregated and appended, so the cost is independent of table size. The resulting layers are merged
    on read, and therefore also during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Mapping[str, Column],
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, partition_by)
        self._fold = aggregate_fn

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate and append a batch. The batch id is committed with the rows, so replayed batches are skipped."""
        last_batch_id = self._last_commit().batch_id
        if last_batch_id is None or batch_id > last_batch_id:
            self.append(self._fold(batch_df), batch_id)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        partials_df = super()._scan(folders, schema)
        return (
            self._fold(partials_df)
            if _partitions_exceeding_layers(1, folders)
            else partials_df
        )


def _commit_file(number: int) -> str:
    return f"{_COMMITS_DIR}/{number:010d}.json"


def _parse_partition(folder: str) -> Partition:
    return tuple(unquote(part.split("=", 1)[1]) for part in folder.split("/")[1:])


def _partitions_exceeding_layers(max_layers: int, folders: list[str]) -> set[Partition]:
    return {
        partition
        for partition, count in Counter(map(_parse_partition, folders)).items()
        if count > max_layers
    }
