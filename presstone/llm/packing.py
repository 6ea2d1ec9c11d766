"""Pack token ids into fixed-length sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, and no tokens are dropped. Each task packs its own
documents in pools of a few million tokens. That is enough to eliminate almost all padding, so
neither text nor token ids need to be shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from presstone.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    limit_batch_bytes,
    releases_memory,
    runs,
)
from presstone.llm.corpus import text_bytes
from presstone.llm.tokens import Encoder, Vocabulary, select_uint_dtype

_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "length": pa.int32(),
        "n_tokens": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_offsets": pa.list_(pa.int64()),
    }
)
_TOKENS_PER_BATCH = 1 << 20


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2_048,
    pool_tokens: int = 8_000_000,
) -> DataFrame:
    """Tokenize each ``text``, append the EOS token, and pack into sequences of ``length`` tokens.

    Returns one row per sequence, with a unique ``sequence_id``. ``input_ids`` and ``position_ids``
    each hold one matrix row, encoded as little-endian unsigned integers. Positions restart at every
    segment. After ``n_tokens``, the sequence is padded with the EOS token and position 0. Segment i
    spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and contains the tokens of ``doc_ids[i]``
    starting at ``doc_offsets[i]``.

    Null or empty text produces only the EOS token. Rows with null or duplicate ids are also packed.
    Segments of equal size are placed in input order. A run of over 16,384 characters without a
    space is tokenized in chunks, which decode to the same text.
    """
    limit_batch_bytes(documents.sparkSession)
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    pad_token_id = vocabulary.end_id

    @releases_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in _iter_segment_pools(
            batches, Encoder(Vocabulary(broadcast_ranks.value)), length, pool_tokens
        ):
            bins = best_fit_decreasing([len(segment.ids) for segment in pool], length)
            for bin_slice in runs(np.full(len(bins), length), _TOKENS_PER_BATCH):
                rows = [
                    _build_sequence(
                        next_id + bin_idx,
                        [pool[i] for i in segment_indices],
                        length,
                        pad_token_id,
                    )
                    for bin_idx, segment_indices in enumerate(
                        bins[bin_slice], bin_slice.start
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
            next_id += len(bins)

    texts_df = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts_df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def write_matrices(
    sequences: DataFrame, path: str, rows_per_file: int = 65_536
) -> None:
    """Write packed sequences to a new directory as Parquet files, each readable by ``load_matrices``."""
    sequences.write.options(
        maxRecordsPerFile=rows_per_file, compression="zstd"
    ).parquet(path)


def load_matrices(file: str) -> dict[str, np.ndarray]:
    """Load one Parquet file as NumPy arrays for training, without Spark.

    ``input_ids`` and ``position_ids`` have one row per sequence. ``cu_seqlens`` holds the segment
    offsets in the flattened matrix, where each row's padding also counts as a segment.
    """
    table = pq.read_table(file)
    length = table["length"][0].as_py() if len(table) else 0

    def decode_matrix(column: str) -> np.ndarray:
        data = b"".join(table[column].to_pylist())
        itemsize = len(data) // (len(table) * length) if data else 2
        return np.frombuffer(data, f"<u{itemsize}").reshape(len(table), length)

    row_indices = pc.list_parent_indices(table["cu_seqlens"]).to_numpy()
    flat_offsets = (
        pc.list_flatten(table["cu_seqlens"]).to_numpy() + row_indices * length
    )
    cu_seqlens = np.union1d(flat_offsets, [len(table) * length])
    return {name: decode_matrix(name) for name in ("input_ids", "position_ids")} | {
        "cu_seqlens": cu_seqlens
    }


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the item indices per bin, placing items largest first in the fullest bin that fits."""
    bins: list[list[int]] = []
    capacity_tree = _CapacityTree(capacity)
    for item_idx in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        remaining, bin_idx = capacity_tree.take_tightest(sizes[item_idx]) or (
            capacity,
            len(bins),
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(item_idx)
        capacity_tree.put(remaining - sizes[item_idx], bin_idx)
    return bins


class _CapacityTree:
    """A max segment tree that indexes open bins by remaining capacity.

    Leaves represent capacity values rather than bins, so lookup cost is independent of bin count.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, remaining: int, bin_idx: int) -> None:
        self._bins[remaining].append(bin_idx)
        self._set(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        if len(self._bins[remaining]) == 1:
            self._set(remaining, 0)
        return remaining, self._bins[remaining].pop()

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node = node // 2


@dataclass(frozen=True)
class _Segment:
    doc_id: int | None
    offset: int
    ids: np.ndarray


def _iter_segment_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, length: int, pool_tokens: int
) -> Iterator[list[_Segment]]:
    pool, token_count = [], 0
    for batch in batches:
        for row_slice in runs(pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES):
            encoded = encoder.encode(batch["text"][row_slice].to_pylist())
            for doc_id, token_ids in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded
            ):
                if token_count >= pool_tokens:
                    yield pool
                    pool, token_count = [], 0
                offsets = range(0, len(token_ids), length)
                pool.extend(
                    _Segment(doc_id, offset, token_ids[offset : offset + length])
                    for offset in offsets
                )
                token_count += len(token_ids)
    yield pool


def _build_sequence(
    sequence_id: int, segments: list[_Segment], length: int, pad_token_id: int
) -> dict:
    cu_seqlens = lengths_to_offsets([len(segment.ids) for segment in segments]).tolist()
    input_ids = np.full(length, pad_token_id, segments[0].ids.dtype)
    position_ids = np.zeros(length, select_uint_dtype(length - 1))
    for segment, start, stop in zip(segments, cu_seqlens, cu_seqlens[1:]):
        input_ids[start:stop], position_ids[start:stop] = segment.ids, np.arange(
            stop - start
        )
    return {
        "sequence_id": sequence_id,
        "length": length,
        "n_tokens": cu_seqlens[-1],
        "input_ids": input_ids.tobytes(),
        "position_ids": position_ids.tobytes(),
        "cu_seqlens": cu_seqlens,
        "doc_ids": [segment.doc_id for segment in segments],
        "doc_offsets": [segment.offset for segment in segments],
    }
