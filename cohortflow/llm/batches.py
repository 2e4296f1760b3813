"""Helpers for vectorized processing of Arrow batches inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow.llm.columns import sanitize_text
from cohortflow.session import ARROW_BATCH_BYTES, REQUIRED_SETTINGS, ensure_setting
from cohortflow.workspace import ship_library

BATCH_BYTES = int(REQUIRED_SETTINGS[ARROW_BATCH_BYTES])
_ROWS_PER_BATCH = 512

Batches = Iterator[pa.RecordBatch]
Arrays = Iterable[pa.Array | np.ndarray | list]


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Arrays]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `work` with `mapInArrow`. It must yield sequences of arrays in the schema's column order.

    Spark's default batch size limit uses too much worker memory for long texts, so it is lowered to `BATCH_BYTES`
    unless the session already sets one.
    """
    spark = rows.sparkSession
    ship_library(spark)
    ensure_setting(spark, ARROW_BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    column_names = rows.columns
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for arrays in work(
            batch.rename_columns(column_names) for batch in batches if batch.num_rows
        ):
            yield pa.record_batch(list(arrays), schema=arrow_schema)
            # Workers are reused across tasks, and the memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    # Use positional column names, because Spark parses the names and fails on dots or backticks.
    return rows.toDF(
        *(f"_{position}" for position in range(len(column_names)))
    ).mapInArrow(process_partition, schema)


def map_texts(
    documents_df: DataFrame,
    work: Callable[[pa.Array], Arrays],
    added_ddl: str,
    slice_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace `text` with the columns in `added_ddl`, which `work` computes from an array of texts.

    Null text is treated as empty. Other columns pass through, unless an added column has the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    input_df = documents_df.withColumn("text", sanitize_text()).drop(
        *added_schema.names
    )

    def process_partition(batches: Batches) -> Iterator[Arrays]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield *batch.drop_columns("text").columns, *work(batch["text"])

    return map_batches(
        input_df,
        process_partition,
        StructType(input_df.drop("text").schema.fields + added_schema.fields),
    )


def slice_text_batches(batches: Batches, slice_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches into slices with at most `slice_bytes` of `text`, excluding each slice's last row."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), slice_bytes
        ):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Regroup batches sorted by an integer key so that all rows for a key are in the same batch."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        keys = buffered[key].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])):
            yield buffered[:last_key_start]
            buffered = buffered[last_key_start:]
    if buffered is not None:
        yield buffered


def batches_to_rows(batches: Batches) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def rows_to_columns(rows: Iterator[tuple]) -> Iterator[Arrays]:
    """Transpose rows into column lists in small chunks. Inverse of `batches_to_rows`."""
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield map(list, zip(*chunk))


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding each slice's last item, is at most `limit`."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes. Inverse of `get_string_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()
