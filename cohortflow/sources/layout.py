"""Bucket the largest tables to avoid the most expensive shuffles in the academic jobs.

Marks are joined to enrolments, averaged per term and collected into series, all per student. Once the tables are
bucketed by student, later runs do this without a shuffle. The trade-off is that a single task processes all of a
student's rows, which suits real enrolments but not an extract that is heavily skewed towards one id.
"""

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrameWriter

from cohortflow.filesystem import Folder
from cohortflow.session import STRICT_CO_PARTITIONING, ensure_setting
from cohortflow.sources.schemas import TABLE_SCHEMAS
from cohortflow.sources.school import School

BUCKETED_TABLES = ("student_results", "student_classes", "student_years")

_MANIFEST = "_layout.json"


def write_bucketed(school: School, database: str, buckets: int) -> None:
    """Copy the per-student tables into an existing catalog database, partitioned by year and bucketed by student.

    Choose `buckets` so that one bucket of marks fits in one task. Fails if the tables already exist.
    """
    for name in BUCKETED_TABLES:
        _bucketed_writer(school, name, buckets).saveAsTable(f"{database}.{name}")


def read_bucketed(school: School, database: str) -> School:
    """Return a School backed by the bucketed tables, and configure the session for bucketed joins."""
    return _with_bucketed_tables(school, f"{database}.")


def publish_bucketed(school: School, path: str, buckets: int) -> None:
    """Like `write_bucketed`, but write to a new folder, for catalogs that don't persist across applications.

    The manifest is written last, so a partially written copy can't be opened.
    """
    folder = Folder(school.spark, path)
    prefix = f"bucketed_{uuid.uuid4().hex}_"
    if folder.children():
        raise FileExistsError(f"{path} is not empty")
    for name in BUCKETED_TABLES:
        _bucketed_writer(school, name, buckets).saveAsTable(
            prefix + name, path=_table_location(folder, name)
        )
    folder.publish_text(_MANIFEST, json.dumps({"prefix": prefix, "buckets": buckets}))


def open_bucketed(school: School, path: str) -> School:
    """Like `read_bucketed`, but for a folder from `publish_bucketed`. Registers its tables in the catalog if needed."""
    spark = school.spark
    folder = Folder(school.spark, path)
    if not folder.exists(_MANIFEST):
        raise FileNotFoundError(f"no complete bucketed copy lies at {path}")
    manifest = json.loads(folder.read_text(_MANIFEST))
    for name in BUCKETED_TABLES:
        table = manifest["prefix"] + name
        location = _table_location(folder, name).replace("'", r"\'")
        layout_ddl = f"PARTITIONED BY (file_year) CLUSTERED BY (student_id) INTO {manifest['buckets']:d} BUCKETS"
        table_ddl = (
            f"({TABLE_SCHEMAS[name]}) USING parquet {layout_ddl} LOCATION '{location}'"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {table_ddl}", {"name": table}
        )
        spark.catalog.recoverPartitions(table)
    return _with_bucketed_tables(school, manifest["prefix"])


def _bucketed_writer(school: School, name: str, buckets: int) -> DataFrameWriter:
    df = school.table(name).repartition(buckets, "student_id")
    return df.write.partitionBy("file_year").bucketBy(buckets, "student_id")


def _table_location(folder: Folder, name: str) -> str:
    """Return the absolute location, because the catalog resolves relative paths against the warehouse directory."""
    return f"{unquote(folder.uri)}/{name}"


def _with_bucketed_tables(school: School, prefix: str) -> School:
    ensure_setting(school.spark, STRICT_CO_PARTITIONING, insist=True)
    return school.replacing(
        **{name: school.spark.table(prefix + name) for name in BUCKETED_TABLES}
    )
