"""Stream records from XML files of any size without building an element tree.

Each file is parsed in chunks, in two passes. The first runs at native parser speed and only checks well-formedness,
so that a truncated file yields no records. The second extracts the requested records and yields them incrementally.
Sections excluded by the date filter are skipped by tracking only their nesting depth.
"""

import gzip
import json
import operator
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from itertools import accumulate, chain, groupby, islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from xml.parsers import expat

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql import functions as F

from cohortflow.session import PYTHON_PUSHDOWN, ensure_setting
from cohortflow.sources.feeds import FILE_COLUMNS, read_file_contents, get_file_paths
from cohortflow.workspace import materialize_as_table, ship_library

_CHUNK_BYTES = 1 << 16
_ROWS_PER_BATCH = 4096
_BYTES_PER_TASK = 8 << 20

# Try UTF-8 first: exporters often declare the wrong encoding, and other encodings are rarely valid UTF-8 by chance.
_DEFAULT_ENCODINGS = ("utf-8", None)
# Errors that indicate a corrupt file. Any other read error fails the task so that Spark retries it.
_CORRUPT_ARCHIVE_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.In: lambda day, days: day in days,
}


class RecordSpec(NamedTuple):
    """A record type: `path` locates its elements below the root, and `fields` maps columns to child elements."""

    name: str
    path: str
    fields: Mapping[str, str]


@dataclass(frozen=True)
class XmlLayout:
    """The record types in a feed's XML files. Elements are matched by local name.

    Records within a `section` inherit the date that `read_date` parses from its first `date_element`, and are skipped
    if there is none. A field's value is the full text of the first matching child, or an empty string if it is missing.
    """

    name: str
    kinds: Sequence[RecordSpec]
    section: str
    date_element: str
    read_date: Callable[[str], date | None]

    @cached_property
    def fields(self) -> list[str]:
        return [column for spec in self.kinds for column in spec.fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                "problem string, kind string, record_date date",
                *(f"{name} string" for name in self.fields),
            ]
        )


def read_records(
    open_file: Callable[[], AbstractContextManager[BinaryIO]],
    layout: XmlLayout,
    date_filter: Callable[[date | None], bool],
    encodings: Sequence[str | None] = ("utf-8",),
) -> Iterator[tuple]:
    """Yield records matching `date_filter` in the layout's schema, or one `problem` row if the file is invalid.

    Undated rows are included if `date_filter(None)` is true. Only the current chunk's records, and those preceding
    their section's date, are held in memory. The file is read with the first of `encodings` in which it is
    well-formed; None means the encoding declared in the file.
    """

    def read_chunks() -> Iterator[bytes]:
        with open_file() as stream:
            yield from iter(partial(stream.read, _CHUNK_BYTES), b"")

    for encoding in encodings:
        if (error := _find_parse_error(read_chunks(), encoding)) is None:
            extractor = _RecordExtractor(layout, date_filter, encoding)
            for chunk in chain(read_chunks(), [b""]):
                yield from extractor.feed(chunk)
            return
    if date_filter(None):
        yield error, None, None, *[None] * len(layout.fields)


def _find_parse_error(chunks: Iterator[bytes], encoding: str | None) -> str | None:
    parser = _create_parser(encoding)
    try:
        for index, chunk in enumerate(chain(chunks, [b""])):
            try:
                parser.Parse(chunk, not chunk)
            # LookupError and ValueError indicate an unknown or unsupported encoding.
            except (expat.ExpatError, LookupError, ValueError):
                return "ill_formed" if index or chunk else "empty"
    except _CORRUPT_ARCHIVE_ERRORS:
        return "ill_formed"
    return None


def _create_parser(encoding: str | None) -> expat.XMLParserType:
    def reject_entity(*_) -> None:
        raise expat.ExpatError("an entity is not defined within the file")

    parser = expat.ParserCreate(encoding, "}")
    parser.SkippedEntityHandler = parser.ExternalEntityRefHandler = reject_entity
    return parser


class _RecordExtractor:
    """Extracts records at the layout's paths. Inside fields and unrelated elements, it tracks only nesting depth."""

    def __init__(
        self,
        layout: XmlLayout,
        date_filter: Callable[[date | None], bool],
        encoding: str | None,
    ):
        self._layout = layout
        self._is_wanted = date_filter
        self._section = f"/{layout.section}"
        dated_kinds = {
            spec.name
            for spec in layout.kinds
            if spec.path.startswith(f"{layout.section}/")
        }
        self._kinds = {
            f"/{spec.path}": spec
            for spec in layout.kinds
            if spec.name in dated_kinds or date_filter(None)
        }
        self._leading = {
            prefix
            for path in self._kinds
            for prefix in accumulate(path.split("/"), "{}/{}".format)
        }
        self._open: list[str] = []
        self._ignored_depth = 0
        self._record: dict[str, list[str]] | None = None
        self._date_text: list[str] | None = None
        self._day: date | None = None
        self._undated: list[tuple] | None = None
        self._ready: list[tuple] = []
        self._parser = _create_parser(encoding)
        self._parser.StartElementHandler, self._parser.EndElementHandler = (
            self._start,
            self._end,
        )

    def feed(self, chunk: bytes) -> list[tuple]:
        """Parse a chunk and return the rows it completes. An empty chunk signals end of file."""
        self._parser.Parse(chunk, not chunk)
        completed_rows, self._ready = self._ready, []
        return completed_rows

    def _start(self, tag: str, attributes: dict) -> None:
        if self._ignored_depth:
            self._ignored_depth += 1
            return
        name = tag.rpartition("}")[2]
        if self._record is not None:
            self._ignored_depth = 1
            if (
                name not in self._record
                and name in self._kinds[self._open[-1]].fields.values()
            ):
                self._parser.CharacterDataHandler = self._record.setdefault(
                    name, []
                ).append
        elif self._undated is not None and (self._open[-1], name) == (
            self._section,
            self._layout.date_element,
        ):
            self._ignored_depth, self._date_text = 1, []
            self._parser.CharacterDataHandler = self._date_text.append
        elif (
            path := f"{self._open[-1]}/{name}" if self._open else ""
        ) in self._leading:
            self._open.append(path)
            if path == self._section:
                self._undated = []
            elif path in self._kinds:
                self._record = {}
        else:
            self._ignored_depth = 1

    def _end(self, tag: str) -> None:
        if self._ignored_depth > 1:
            self._ignored_depth -= 1
        elif self._ignored_depth:
            self._ignored_depth, self._parser.CharacterDataHandler = 0, None
            if self._date_text is not None:
                self._date_section(self._layout.read_date("".join(self._date_text)))
        elif (path := self._open.pop()) == self._section:
            self._day = self._undated = None
        elif path in self._kinds:
            self._finish_record(self._kinds[path])

    def _date_section(self, section_date: date | None) -> None:
        buffered_rows, self._undated, self._date_text = self._undated, None, None
        if section_date is not None and self._is_wanted(section_date):
            self._day = section_date
            self._ready += [
                (None, kind, section_date, *fields)
                for _, kind, _, *fields in buffered_rows
            ]
        else:
            self._open.pop()
            self._ignored_depth = 1

    def _finish_record(self, spec: RecordSpec) -> None:
        field_values = {
            column: "".join(self._record.get(child, ()))
            for column, child in spec.fields.items()
        }
        rows = self._ready if self._undated is None else self._undated
        rows.append(
            (None, spec.name, self._day, *map(field_values.get, self._layout.fields))
        )
        self._record = None


def scan_xml(
    files_df: DataFrame, layout: XmlLayout, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Parse feed files into records, optionally limited to an inclusive `date_range`. Undated records are always kept.

    An invalid file produces a single row with its `problem` and `content`. Files listed by `path` are streamed
    directly from storage.
    """
    if "path" not in files_df.columns:
        return _scan_contents(files_df, layout, date_range)
    load = partial(read_xml, files_df.sparkSession, layout, get_file_paths(files_df))
    day = F.col("record_date")
    records_df = (
        load().where(day.isNull()).union(load().where(day.between(*date_range)))
        if date_range
        else load()
    )
    records_df = materialize_as_table(records_df)
    invalid_df = read_file_contents(records_df.where(F.isnotnull("problem")))
    return (
        records_df.join(files_df.select("path", *FILE_COLUMNS), "path")
        .join(invalid_df, "path", "left")
        .drop("path")
    )


def _scan_contents(
    files_df: DataFrame, layout: XmlLayout, date_range: tuple[date, date] | None
) -> DataFrame:
    def matches_date_range(day: date | None) -> bool:
        return (
            day is None or date_range is None or date_range[0] <= day <= date_range[1]
        )

    def parse_xml(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (file_index, *row)
                for file_index, content in enumerate(batch["content"].fill_null(""))
                for row in read_records(
                    partial(pa.BufferReader, content.as_buffer()),
                    layout,
                    matches_date_range,
                )
            )
            for file_indices, *records in _to_arrow_batches(rows):
                invalid_indices = pa.array(
                    file_indices.to_numpy(),
                    mask=records[0].is_null().to_numpy(zero_copy_only=False),
                )
                columns = [
                    *batch.select(FILE_COLUMNS).take(file_indices).columns,
                    batch["content"].take(invalid_indices),
                    *records,
                ]
                yield pa.record_batch(
                    columns,
                    [
                        *batch.schema.names,
                        "problem",
                        "kind",
                        "record_date",
                        *layout.fields,
                    ],
                )

    ship_library(files_df.sparkSession)
    contents_df = files_df.select(*FILE_COLUMNS, "content")
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in contents_df.dtypes
    )
    return contents_df.mapInArrow(parse_xml, f"{passthrough_schema}, {layout.schema}")


def _to_arrow_batches(rows: Iterator[tuple]) -> Iterator[list[pa.Array]]:
    """Convert rows to batches of Arrow column arrays. The first value in each row identifies its source file."""
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        file_ids, errors, kinds, record_dates, *fields = zip(*batch)
        string_arrays = [
            pa.array(column, pa.string()) for column in (errors, kinds, *fields)
        ]
        yield [
            pa.array(file_ids),
            *string_arrays[:2],
            pa.array(record_dates, pa.date32()),
            *string_arrays[2:],
        ]


def read_xml(spark: SparkSession, layout: XmlLayout, paths: Sequence[str]) -> DataFrame:
    """Read records and their source `path` from XML files or folders, with filter pushdown on `record_date`.

    The files must be on a file system that pyarrow supports. This enables Spark's filter pushdown for Python data
    sources, which keeps one set of filters per read, so read again for each filter or materialize the result first.
    Files may be gzipped, and encoded in UTF-8, UTF-16 or a declared single-byte encoding.
    """

    class XmlDataSource(datasource.DataSource):
        @classmethod
        def name(cls) -> str:
            return layout.name

        def schema(self) -> str:
            return f"path string, {layout.schema}"

        def reader(self, schema) -> XmlReader:
            return XmlReader(layout, json.loads(self.options["locations"]))

    ship_library(spark)
    ensure_setting(spark, PYTHON_PUSHDOWN, insist=True)
    spark.dataSource.register(XmlDataSource)
    return (
        spark.read.format(layout.name)
        .option("locations", json.dumps(list(paths)))
        .load()
    )


class XmlReader(datasource.DataSourceReader):
    """Groups files into input partitions by size and skips sections excluded by pushed-down date filters."""

    def __init__(self, layout: XmlLayout, locations: Sequence[str]):
        self._layout, self._locations = layout, locations
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for condition in filters:
            is_supported = isinstance(
                condition, (datasource.IsNull, datasource.IsNotNull, *_COMPARISONS)
            )
            if is_supported and condition.attribute == ("record_date",):
                self._filters.append(condition)
            else:
                yield condition

    def partitions(self) -> list[datasource.InputPartition]:
        file_sizes = dict(
            sorted(
                file for location in self._locations for file in _list_files(location)
            )
        )
        offsets = dict(zip(file_sizes, accumulate(file_sizes.values(), initial=0)))
        file_groups = groupby(file_sizes, lambda path: offsets[path] // _BYTES_PER_TASK)
        return [datasource.InputPartition(list(paths)) for _, paths in file_groups] or [
            datasource.InputPartition([])
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows = (
            (path, *row)
            for path in partition.value
            for row in read_records(
                partial(_open, path), self._layout, self._is_wanted, _DEFAULT_ENCODINGS
            )
        )
        names = ["path", "problem", "kind", "record_date", *self._layout.fields]
        return (pa.record_batch(columns, names) for columns in _to_arrow_batches(rows))

    def _is_wanted(self, day: date | None) -> bool:
        def matches_filter(condition: datasource.Filter) -> bool:
            if compare := _COMPARISONS.get(type(condition)):
                return day is not None and compare(day, condition.value)
            return (day is None) == isinstance(condition, datasource.IsNull)

        return all(map(matches_filter, self._filters))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


@contextmanager
def _open(path: str) -> Iterator[BinaryIO]:
    """Open a file, using `gzip` for `.gz` because pyarrow doesn't distinguish corrupt archives from I/O failures."""
    (filesystem, fs_path), is_gzipped = _resolve_filesystem(path), path.endswith(".gz")
    with filesystem.open_input_stream(
        fs_path, compression=None if is_gzipped else "detect"
    ) as stream:
        yield gzip.GzipFile(fileobj=stream, mode="rb") if is_gzipped else stream


def _list_files(location: str) -> list[tuple[str, int]]:
    """Return the path and size of a single file, or of each non-hidden file in a folder."""
    filesystem, fs_path = _resolve_filesystem(location)
    if (file_info := filesystem.get_file_info(fs_path)).is_file:
        return [(location, file_info.size)]
    visible = (
        file
        for file in filesystem.get_file_info(fs.FileSelector(fs_path))
        if file.base_name[0] not in "._"
    )
    return [
        (f"{location}/{file.base_name}", file.size) for file in visible if file.is_file
    ]
