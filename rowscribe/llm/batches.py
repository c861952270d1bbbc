"""Running numpy code over Arrow batches of a DataFrame."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

#: Text that is held at once, in bytes; a longer text makes a slice of its own.
SLICE = 14 << 20


_held: list = [None, None]


def held(key: object, make: Callable[[], object]) -> object:
    """What ``make`` returns, kept by this process until something else is held.

    Spark uses a Python process for one job after the other, so large objects of
    jobs that are over would stay in memory.
    """
    if _held[0] != key:
        _held[:] = [None, None]
        gc.collect()
        _held[:] = [key, make()]
    return _held[1]


def give_back() -> None:
    """Returns memory that was freed to the system, where the C library would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str | int, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``size`` bytes at most."""
    for batch in batches:
        rows = max(1, len(batch) * size // max(batch.column(column).nbytes, 1))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def add_columns(
    df: DataFrame, source: str, columns: dict[str, str], make: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``df`` with columns that ``make`` computes from the column ``source``.

    ``columns`` names their types.  Columns of ``df`` with the same names are
    replaced.
    """
    names = {c.lower() for c in columns}
    kept = [c for c in df.columns if c.lower() not in names]
    schema = StructType([df.schema[c] for c in kept])
    for name, kind in columns.items():
        schema = schema.add(name, DataType.fromDDL(kind))
    # a source that is replaced comes last; one that stays is sent once
    at = kept.index(source) if source in kept else len(kept)
    rows = df.select(*(df[c] for c in kept), *([df[source].alias("__source")] if at == len(kept) else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *make(batch.column(at))], [*kept, *columns])
        give_back()

    return rows.mapInArrow(run, schema)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts in it, the end last; null texts are empty."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    held = np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]]
    return held, starts - starts[0]
