"""Partition an ordered corpus into shards, minimizing the size of the largest shard.

Groups of identical texts are never split. The groups are concatenated into one byte range, and each
shard is a contiguous subrange. Binary search finds the smallest capacity a greedy pass can satisfy.

A pass needs only the groups near its boundaries, so it first assumes the range can be split at any
offset, fetches the groups around the guessed boundaries, and repeats. This relaxation can only
lower the capacity, so the first pass that needs no guesses is optimal for the actual groups.
"""

import bisect
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, lit, octet_length

from presstone.llm.corpus import text_bytes, text_digest
from presstone.operators.joins import salted_join
from presstone.operators.ordered import with_running_total
from presstone.sources.scratch import stage

# Size of the length prefix that precedes the text in each stored record.
HEADER_BYTES = 8


def assign_shards(
    documents: DataFrame, shards: int, groups_per_guess: int = 128
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Also returns ``doc_id``, the record's ``size`` and a ``text_crc32`` checksum. Groups are ordered
    by their lowest id, and rows within a group by id, with nulls first. Null text is treated as
    empty, and duplicate rows each get a slot. Shards are empty only if there are too few groups.

    ``groups_per_guess`` limits the groups collected per guessed boundary, regardless of corpus size.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    records_df = stage(
        documents.select(
            "doc_id",
            (octet_length(text_bytes()).cast("long") + HEADER_BYTES).alias("size"),
            crc32(text_bytes()).alias("text_crc32"),
            text_digest().alias("digest"),
        )
    )
    groups_df = _compute_byte_extents(records_df)
    boundaries = _find_minimax_boundaries(
        groups_df.select("start", "end"), shards, groups_per_guess
    )
    assignments_df = groups_df.select(
        "digest",
        "start",
        _count_boundaries_up_to(boundaries, col("start")).alias("shard"),
    )
    sharded_df = stage(salted_join(records_df, assignments_df, "digest").drop("digest"))
    numbered_df = with_running_total(sharded_df, ["shard"], ["start", "doc_id"], lit(1))
    slot = (col("running_total") - 1).alias("slot")
    return numbered_df.select("doc_id", "size", "text_crc32", "shard", slot)


class ByteRangePartitioner:
    """Partitions a byte range, allowing boundaries anywhere except inside known group extents."""

    def __init__(self, length: int, extents: Iterable[tuple[int, int]]) -> None:
        self.length = length
        self.guesses: set[int] = set()
        self._extents = sorted({(0, 0), (length, length), *extents})

    def smallest_capacity(self, shards: int) -> int:
        """Return the smallest shard capacity at which a greedy pass covers the whole range."""

        def is_feasible(capacity: int) -> bool:
            return self._greedy_end(capacity, shards) == self.length

        capacity = bisect.bisect_left(range(self.length), True, key=is_feasible)
        # Only the boundaries guessed at the final capacity need to be verified.
        self.guesses.clear()
        self._greedy_end(capacity, shards)
        return capacity

    def even_cuts(self, capacity: int, shards: int) -> list[int]:
        """Return boundaries that respect a feasible capacity and spread the slack across shards.

        Greedy boundaries would push all slack to the last shards, which could leave them empty.
        """
        min_boundaries = [self.length]
        for _ in range(shards - 1):
            min_boundaries.append(self._edges_around(min_boundaries[-1] - capacity)[1])
        oversized = [
            (lo, hi) for lo, hi in self._extents if (hi - lo) * shards > self.length
        ]
        boundaries = [0]
        for remaining_shards in range(shards, 1, -1):
            start = boundaries[-1]
            oversized_bytes = [hi - lo for lo, hi in oversized if lo >= start]
            target = start + (self.length - start - sum(oversized_bytes)) // max(
                1, remaining_shards - len(oversized_bytes)
            )
            upper_bound = self._edges_around(start + capacity)[0]
            lower_bound = max(
                min_boundaries[remaining_shards - 1], self._edges_around(start + 1)[1]
            )
            candidates = self._edges_around(min(max(target, lower_bound), upper_bound))
            boundaries.append(
                min(candidates, key=lambda candidate: abs(candidate - target))
            )
        return boundaries[1:]

    def _greedy_end(self, capacity: int, shards: int) -> int:
        end = 0
        for _ in range(shards):
            end = self._edges_around(end + capacity)[0]
        return end

    def _edges_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest allowed boundaries at or before ``offset`` and at or after it."""
        offset = min(max(offset, 0), self.length)
        start, end = self._extents[
            bisect.bisect(self._extents, (offset, self.length)) - 1
        ]
        if offset > end:
            self.guesses.add(offset)
        return (start, end) if start < offset < end else (offset, offset)


def _compute_byte_extents(records_df: DataFrame) -> DataFrame:
    groups_df = records_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.sum("size").alias("size")
    )
    keyed_df = stage(groups_df).withColumn("line", lit(0))
    cumulative_df = with_running_total(
        keyed_df, ["line"], ["first", "digest"], col("size")
    )
    end = col("running_total")
    return stage(
        cumulative_df.select(
            "digest", (end - col("size")).alias("start"), end.alias("end")
        )
    )


def _find_minimax_boundaries(
    extents_df: DataFrame, shards: int, groups_per_guess: int
) -> list[int]:
    def collect_top_extents(count: int, sort_key: Column) -> set[tuple[int, int]]:
        return {
            tuple(row)
            for row in extents_df.orderBy(sort_key, "start").limit(count).collect()
        }

    total_bytes = extents_df.agg(F.max("end")).first()[0] or 0
    known_extents = collect_top_extents(shards, col("start") - col("end"))
    while True:
        partitioner = ByteRangePartitioner(total_bytes, known_extents)
        boundaries = partitioner.even_cuts(
            partitioner.smallest_capacity(shards), shards
        )
        if not partitioner.guesses:
            return boundaries
        # Groups containing a guessed boundary sort first, so every iteration collects new extents.
        distances_df = extents_df.withColumn(
            "distance", _distance_to_nearest_offset(sorted(partitioner.guesses))
        )
        nearest_df = distances_df.orderBy("distance", "start").limit(
            groups_per_guess * len(partitioner.guesses)
        )
        known_extents |= {(row.start, row.end) for row in nearest_df.collect()}


def _distance_to_nearest_offset(offsets: list[int]) -> Column:
    """Return the distance from a group's extent to the nearest of ``offsets`` (sorted ascending)."""

    @arrow_udf("long")
    def compute_distance(starts: pa.Array, ends: pa.Array) -> pa.Array:
        points = np.array(offsets)
        start = starts.to_numpy()
        end = ends.to_numpy()
        next_idx = np.searchsorted(points, start, "right")
        neighbors = points.take([next_idx - 1, next_idx], mode="clip")
        return pa.array(np.maximum(start - neighbors, neighbors - end).min(axis=0))

    return compute_distance("start", "end")


def _count_boundaries_up_to(boundaries: list[int], offset: Column) -> Column:
    @arrow_udf("int")
    def count_boundaries(offsets: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, offsets.to_numpy(), "right"), pa.int32()
        )

    return count_boundaries(offset)
