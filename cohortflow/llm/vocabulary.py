"""Locate and broadcast tokenizer files, and cache the token ids of text pieces."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 << 20


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's bytes to the executors, so that the file only has to exist on the driver."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class PieceCache:
    """An LRU cache of token ids by piece, stored in two Arrow arrays totalling about `max_bytes`.

    It holds several times as many pieces as a dict of the same size, and lookups are batched.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int):
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._idle = np.zeros(0, np.int32)

    def ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of `pieces`, which must be distinct. Only cache misses are encoded."""
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_idle_half()
        pieces = pieces.cast(pa.binary())
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(pieces), -1)
        slots[input_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        if len(misses):
            slots[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = pieces.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode(new_pieces)])
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._idle = np.pad(self._idle + 1, (0, len(misses)))
        self._idle[hits] = 0
        return self._ids.take(slots)

    def _forget_idle_half(self) -> None:
        recent = np.argsort(self._idle, kind="stable")[: len(self._idle) // 2]
        self._pieces, self._ids, self._idle = (
            self._pieces.take(recent),
            self._ids.take(recent),
            self._idle[recent],
        )
