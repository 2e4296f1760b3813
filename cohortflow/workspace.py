"""Shared working storage that is accessible to all executors and survives executor loss."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from threading import Lock
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cohortflow.filesystem import Folder
from cohortflow.session import switched_on

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)
_shipped_to: set[str] = set()
_shipping, _choosing_folder = Lock(), Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, or in the warehouse where that is not set."""
    sc = spark.sparkContext
    with _choosing_folder:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or new_work_folder(spark, "checkpoints"))
        return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a working directory in the warehouse for a job without one. It is deleted when the application exits.

    Spark's default warehouse is on local disk, so a cluster using that default falls back to `spark.checkpoint.dir`.
    """
    parent_dir = spark.conf.get(WAREHOUSE_SETTING)
    if (
        parent_dir == f"file:{Path.cwd() / 'spark-warehouse'}"
        and not spark.sparkContext.master.startswith("local")
    ):
        parent_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if parent_dir is None:
            raise ValueError(
                f"set {CHECKPOINT_SETTING} or {WAREHOUSE_SETTING} to a folder that all executors share"
            )
    return Folder(spark, parent_dir).subfolder_until_exit(purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it can be reused without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Prefer this to `materialize` for results used in further joins.

    A checkpoint inherits its plan's size estimate, which after a join is the product of both input estimates. This
    prevents small results from being broadcast, and in a loop it grows until computing it takes longer than the joins.
    The table is deleted when the enclosing `temporary_tables` block exits, or otherwise at application exit.
    """
    spark = df.sparkSession
    scratch_dir = _scratch.get()
    parent_dir = scratch_dir or Folder(
        spark, shared_folder(spark)
    ).subfolder_until_exit("table")
    path = f"{parent_dir}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Run `materialize_as_table` with eager cleanup of the step's shuffle files."""
    with switched_on(df.sparkSession, SHUFFLE_CLEANUP_SETTING):
        return materialize_as_table(df)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Write tables materialized within the block to a temporary directory and delete it on exit."""
    with Folder(spark, shared_folder(spark)).temporary_subfolder() as name:
        token = _scratch.set(f"{shared_folder(spark)}/{name}")
        try:
            yield
        finally:
            _scratch.reset(token)


def concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple:
    """Run independent job steps in parallel threads so that small stages don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return tuple(future.result() for future in futures)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so tasks can import it without installation. Runs once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        shared_dir = shared_folder(spark)
        archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        Folder(spark, shared_dir).publish_bytes(archive_name, buffer.getvalue())
        sc.addPyFile(f"{shared_dir}/{archive_name}")
        _shipped_to.add(sc.applicationId)
