"""Utilities for splitting a task's Arrow batches into chunks for low-memory NumPy processing."""

import ctypes
import functools
import platform
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20

# Small enough that the arrays built from one chunk of text fit in the CPU cache.
_CHUNK_BYTES = 1 << 17


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``. Results are unaffected.

    Spark's default suits narrow rows. Document batches are large and are copied several times, both
    off-heap and in Python. The setting is not restored, because results are evaluated lazily.
    """
    if spark._jconf.arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def releases_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a task's generator to release freed memory to the OS when it finishes.

    Spark keeps idle Python workers alive, and memory they retain is unavailable to later stages.
    """

    @functools.wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)

    return wrapper


def runs(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``, or with one oversized item."""
    end_offsets = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - weights[start] + limit
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def iter_text_chunks(utf8: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, decoded texts) chunks of a non-null binary column. No text is split."""
    for rows in runs(pc.binary_length(utf8).to_numpy() + 1, _CHUNK_BYTES):
        yield rows, [text.decode("utf-8", "replace") for text in utf8[rows].to_pylist()]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = find_run_offsets(keys)[-2]
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
