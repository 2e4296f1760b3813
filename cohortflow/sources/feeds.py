"""Ingest feed files from upstream systems, one row per file, and do the initial parsing and validation."""

import re
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from cohortflow.functions.logic import ColumnOrName, is_true, present
from cohortflow.functions.text import full_match
from cohortflow.operators.columns import evaluate_once
from cohortflow.operators.joins import broadcast_if_small
from cohortflow.sources.store import StoredTable, partition_by_month
from cohortflow.workspace import materialize_as_table, ship_library

FILE_COLUMNS = ["file_id", "campus", "file_name", "received_at"]
LINE_KEY = ["file_id", "line_number"]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_CSV_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'


def read_feed_folder(
    spark: SparkSession,
    folder: str,
    feed: str,
    campus: str | Column = "",
    streaming: bool = False,
) -> DataFrame:
    """Read a folder or glob into the `feed_files` table's schema, so that every loader accepts either source.

    `file_id` hashes the path and modification time, so a file resent under the same name is a new delivery.
    `campus` is a literal name or an expression over `_metadata.file_path`. Spark doesn't list zero-byte files.
    """
    files = (spark.readStream if streaming else spark.read).text(folder, wholetext=True)
    return files.select(
        *_file_metadata_columns(feed, campus), F.col("value").alias("content")
    )


def list_feed_folder(
    spark: SparkSession,
    folder: str,
    feed: str,
    campus: str | Column = "",
    streaming: bool = False,
) -> DataFrame:
    """Like `read_feed_folder`, but return `path` instead of `content`, for files too large to fit in a single value.

    Content is read only when a loader needs it. Delimited files are then split across tasks, and XML files streamed.
    """
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA) if streaming else spark.read
    return (
        reader.format("binaryFile")
        .load(folder)
        .select(*_file_metadata_columns(feed, campus), "path")
    )


def get_file_paths(files: DataFrame) -> list[str]:
    """Collect the paths from a `list_feed_folder` result. Safe because the driver already holds the file listing."""
    return sorted(path for (path,) in files.select("path").distinct().collect())


def read_file_contents(files: DataFrame) -> DataFrame:
    """Return the `path` and full `content` of each listed file."""
    binary_files = files.sparkSession.read.format("binaryFile").load(
        _glob_escaped_paths(files)
    )
    return binary_files.select("path", F.col("content").cast("string"))


def _glob_escaped_paths(files: DataFrame) -> list[str]:
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in get_file_paths(files)]


def _file_id() -> Column:
    return F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
        "file_id"
    )


def _file_metadata_columns(feed: str, campus: str | Column) -> list[Column]:
    return [
        _file_id(),
        F.lit(feed).alias("feed"),
        F.lit(campus).alias("campus"),
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
    ]


def read_data_lines(files: DataFrame, feed: str) -> DataFrame:
    """Read a feed's files as `line` and `line_number`, skipping headers and empty lines."""
    files = files.where(F.col("feed") == feed)
    if "path" in files.columns:
        lines = _read_lines_by_byte_range(files)
    else:
        # Splitting on a single literal character is twice as fast as splitting on a regex.
        line_array = F.split(F.replace("content", F.lit("\r\n"), F.lit("\n")), "\n")
        lines = files.select(
            *FILE_COLUMNS, F.posexplode(line_array).alias("offset", "line")
        )
    return lines.where((F.col("offset") > 0) & (F.col("line") != "")).select(
        *FILE_COLUMNS, (F.col("offset").cast("bigint") + 1).alias("line_number"), "line"
    )


def _read_lines_by_byte_range(files: DataFrame) -> DataFrame:
    """Read each `line` of the listed files with its zero-based `offset`, in parallel across input splits.

    A task can number only its own lines, so prefix sums of the per-split line counts give each split's start offset.
    """
    text_df = files.sparkSession.read.text(_glob_escaped_paths(files), lineSep="\n")
    position_cols = F.col("_metadata.file_block_start").alias(
        "range"
    ), F.monotonically_increasing_id().alias("serial")
    lines = materialize_as_table(
        text_df.select(_file_id(), "_metadata.file_size", *position_cols, "value")
    )

    file_window = Window.partitionBy("file_id")
    split_stats = lines.groupBy("file_id", "file_size", "range").agg(
        F.min("serial").alias("first"),
        F.count("*").alias("lines"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
    )
    preceding_line_count = F.sum("lines").over(file_window.orderBy("range")) - F.col(
        "lines"
    )
    # A file without a final line feed is one byte shorter than counted, or two longer if it has a byte order mark.
    lacks_final_newline = (F.sum("bytes").over(file_window) - F.col("file_size")).isin(
        1, -2
    )
    split_offsets = split_stats.select(
        "file_id",
        "range",
        (preceding_line_count - F.col("first")).alias("shift"),
        (F.sum("lines").over(file_window) - lacks_final_newline.cast("int")).alias(
            "line_feeds"
        ),
    )
    offset = F.col("serial") + F.col("shift")
    has_crlf = F.col("value").endswith("\r") & (offset < F.col("line_feeds"))
    line = F.when(has_crlf, F.left("value", F.length("value") - 1)).otherwise(
        F.col("value")
    )
    lines_with_offsets = lines.join(
        broadcast_if_small(split_offsets.join(files.select(*FILE_COLUMNS), "file_id")),
        ["file_id", "range"],
    )
    return lines_with_offsets.select(
        *FILE_COLUMNS, offset.alias("offset"), line.alias("line")
    )


def parse_csv_fields(line: ColumnOrName, *field_names: str) -> Column:
    """Parse a CSV line into a struct, with empty fields as null. Return null for bad quoting or a wrong field count."""
    is_well_formed = full_match(line, ",".join([_CSV_FIELD_PATTERN] * len(field_names)))
    schema = ", ".join(f"{name} string" for name in field_names)
    return F.when(is_well_formed, F.from_csv(line, schema, {"escape": '"'}))


def validate_lines(
    lines: DataFrame, fields: dict[str, Column], is_valid: Column
) -> DataFrame:
    """Add typed `fields` and an `accepted` flag. Invalid lines get null fields and keep their text in `raw_line`."""
    typed_lines = evaluate_once(lines, **fields).withColumn(
        "accepted", is_true(is_valid)
    )
    accepted = F.col("accepted")
    return typed_lines.select(
        *FILE_COLUMNS,
        "line_number",
        "accepted",
        *(F.when(accepted, F.col(name)).alias(name) for name in fields),
        F.when(~accepted, F.col("line")).alias("raw_line"),
    )


def build_xml_schema(path: str, *fields: str, nested: str | None = None) -> str:
    """Build the DDL schema for elements at a path like "Dates/Date", with text `fields` and optional `nested` records.

    Every element is declared as an array because any XML element may repeat.
    """
    schema = ", ".join(
        [f"{name}: array<string>" for name in fields] + ([nested] if nested else [])
    )
    for element in reversed(path.split("/")):
        schema = f"{element}: array<struct<{schema}>>"
    return schema


def parse_xml_documents(files: DataFrame, feed: str, *record_schemas: str) -> DataFrame:
    """Parse each file of a feed into `document`. Empty or malformed files yield null, with the reason in `problem`.

    Spark's built-in XML reader ignores content after the root element and unbound namespace prefixes, so this runs a
    conforming parser over Arrow batches instead. Elements are matched by local name.
    """
    ship_library(files.sparkSession)
    schema = StructType.fromDDL(f"struct<{', '.join(record_schemas)}>")
    shape = _schema_to_shape(schema)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def parse_xml(contents: pa.Array) -> pa.Array:
        return pa.array(
            (
                _parse_document(content.as_py(), shape)
                for content in contents.cast(pa.binary())
            ),
            arrow_type,
        )

    parsed = evaluate_once(
        files.where(F.col("feed") == feed), document=parse_xml("content")
    )
    parse_error = F.when(~is_true(F.col("content") != ""), "empty").when(
        F.isnull("document"), "ill_formed"
    )
    return parsed.select(
        *FILE_COLUMNS, "content", parse_error.alias("problem"), "document"
    )


def _schema_to_shape(data_type: DataType) -> dict | None:
    """Convert a schema to a nested dict of the child elements to extract, or None for an element read as text."""
    if not isinstance(data_type, StructType):
        return None
    return {
        field.name: _schema_to_shape(field.dataType.elementType) for field in data_type
    }


def _parse_document(content: bytes | None, shape: dict) -> dict | None:
    try:
        return _extract_element(
            ElementTree.fromstring((content or b"").decode()), shape
        )
    except (ElementTree.ParseError, UnicodeDecodeError):
        return None


def _extract_element(element: ElementTree.Element, shape: dict | None) -> dict | str:
    if shape is None:
        return "".join(element.itertext())
    children_by_name = {name: [] for name in shape}
    for child in element:
        if (name := child.tag.rpartition("}")[2]) in shape:
            children_by_name[name].append(_extract_element(child, shape[name]))
    return children_by_name


def drop_sound_content(documents: DataFrame) -> DataFrame:
    """Set `content` to null for valid files. The quarantine only needs the raw text of files with a `problem`."""
    return documents.withColumn("content", F.when(present("problem"), F.col("content")))


def xml_elements(parent: Column, path: str) -> Column:
    """Return an array of all records at a path declared with `build_xml_schema`; empty if there are none."""
    wrapper, element = path.split("/")
    return F.coalesce(F.flatten(F.array_compact(parent[wrapper][element])), F.array())


def xml_text(record: Column, name: str) -> Column:
    """Return all decoded, untrimmed text in the record's first `name` child, or an empty string if there is none."""
    return F.coalesce(F.get(record[name], 0), F.lit(""))


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write rejected lines and their file metadata to the quarantine table. Return the newly inserted rows."""
    rejected = lines.where(~F.col("accepted")).select(
        *FILE_COLUMNS, "line_number", "raw_line"
    )
    return StoredTable(
        lines.sparkSession, path, partition_by_month("received_at")
    ).insert_unseen(rejected, LINE_KEY)


def quarantine_files(documents: DataFrame, path: str) -> DataFrame:
    """Write files with a `problem`, including content, to the quarantine table. Return the newly inserted rows."""
    rejected = documents.where(F.col("problem").isNotNull()).select(
        *FILE_COLUMNS, "problem", "content"
    )
    return StoredTable(
        documents.sparkSession, path, partition_by_month("received_at")
    ).insert_unseen(rejected, ["file_id"])
