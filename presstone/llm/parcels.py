"""Batch many small records into compressed columnar payloads, one per shuffle destination.

Shuffled as individual rows, n-grams would take several times the space of their source text.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from presstone.llm.batches import find_run_offsets

SCHEMA = "address int, kind int, payload binary"


def serialize_by_address(
    addresses: np.ndarray, kind: int, *columns: np.ndarray
) -> pa.RecordBatch:
    """Serialize 64-bit integer records into one payload per address, preserving order within each."""
    unique_addresses, payloads = [], []
    for address, row_indices in group_indices_by_address(addresses):
        unique_addresses.append(address)
        payloads.append(serialize_columns(column[row_indices] for column in columns))
    return build_record_batch(unique_addresses, kind, payloads)


def group_indices_by_address(addresses: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct address with its row indices, in ascending order."""
    downcast_addresses = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(downcast_addresses, kind="stable")
    offsets = find_run_offsets(downcast_addresses[order])
    for start, stop in zip(offsets, offsets[1:]):
        yield int(downcast_addresses[order[start]]), order[start:stop]


def build_record_batch(
    addresses: list[int], kind: int, payloads: list[bytes]
) -> pa.RecordBatch:
    """Build a record batch matching ``SCHEMA`` from payloads of a single ``kind``."""
    return pa.record_batch(
        {
            "address": pa.array(addresses, pa.int32()),
            "kind": pa.array([kind] * len(addresses), pa.int32()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def serialize_columns(columns: Iterable[np.ndarray]) -> bytes:
    """Compress columns of arbitrary lengths. The first is delta-encoded, so sort it for best results."""
    first, *rest = (column.astype("<i8", copy=False) for column in columns)
    columns = [np.diff(first, prepend=0), *rest]
    header = np.array([len(columns), *map(len, columns)], "<i8").tobytes()
    # Group bytes by significance: the high-order bytes are mostly zero and compress well.
    byte_planes = (
        column.view(np.uint8).reshape(-1, 8).T.tobytes() for column in columns
    )
    return zstandard.compress(b"".join([header, *byte_planes]), 1)


def deserialize_columns(payload: bytes) -> list[np.ndarray]:
    """Decode a payload produced by ``serialize_columns`` back into its columns."""
    data = np.frombuffer(zstandard.decompress(payload), np.uint8)
    header = data.view("<i8")[: 1 + data.view("<i8")[0]]
    buffers = np.split(data[header.nbytes :], 8 * np.cumsum(header[1:-1]))
    deltas, *rest = (buffer.reshape(8, -1).T.ravel().view("<i8") for buffer in buffers)
    return [np.cumsum(deltas), *rest]
