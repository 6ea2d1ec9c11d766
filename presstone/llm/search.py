"""Exact top-k search by integer inner product over an impact-ordered index.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and a task
searches one shard for one block. It accumulates posting segments in descending impact order, and
terminates a query early once score bounds leave only a few top-k candidates. Those are rescored
exactly, and Spark merges the per-shard results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from presstone.llm.batches import find_run_offsets
from presstone.sources.scratch import stage

_MAX_IMPACT = 63
# Attempt pruning after accumulating all segments at or above each of these impacts.
_PRUNING_IMPACT_THRESHOLDS = (16, 4, 3, 2, 1)
# A query terminates early once it has at most this many candidates per requested result.
_CANDIDATES_PER_RESULT = 8
_QUERIES_PER_BATCH = 256
_RESCORE_BATCH_SIZE = 8_192


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows are dropped if the id or embedding is null, if any component is null or non-finite, or if
    the norm is large enough that an inner product could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes this sum null, and Spark orders NaN above every number.
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return valid_df.select(
        "vec_id", transform(scaled, lambda x: floor(x)).alias("vector")
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 8_192,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format returned by ``quantize``. Self-matches are excluded, and ties
    are broken by the smaller id. If there are fewer than k candidates, all are returned. Shorter
    vectors are zero-padded. Inputs are deduplicated by id, keeping the vector that sorts first.
    """
    queries, vectors = (
        stage(df.groupBy("vec_id").agg(F.min("vector").alias("vector")))
        for df in (queries, vectors)
    )
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    block_id, shard_id = (
        pmod(xxhash64("vec_id"), lit(count)) for count in (num_blocks, num_shards)
    )
    block_cells = sequence(
        block_id * num_shards, block_id * num_shards + num_shards - 1
    )
    shard_cells = sequence(
        shard_id, shard_id + (num_blocks - 1) * num_shards, lit(num_shards)
    )
    query_cells_df = queries.withColumns(
        {"is_query": lit(True), "cell": explode(block_cells)}
    )
    vector_cells_df = vectors.withColumns(
        {"is_query": lit(False), "cell": explode(shard_cells)}
    )
    # Cells (block/shard pairs) are small but compute-heavy, so partition by count instead of size.
    num_tasks = min(
        num_blocks * num_shards,
        16 * vectors.sparkSession.sparkContext.defaultParallelism,
    )
    candidates_df = (
        query_cells_df.unionByName(vector_cells_df)
        .withColumn("task", (col("cell") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "cell")
        .applyInArrow(
            lambda cell: _search_cell(cell, k), "query_id long, vec_id long, score long"
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return candidates_df.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


class ImpactIndex:
    """An inverted index for one shard, with postings segmented by dimension and quantized value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        step = max(1, math.ceil(np.abs(vectors).max(initial=0) / _MAX_IMPACT))
        impacts = np.abs(vectors) // step
        quantized = np.sign(vectors) * impacts * step
        rows, dimensions = np.nonzero(impacts)
        posting_values = quantized[rows, dimensions]
        order = np.lexsort((dimensions, posting_values, -np.abs(posting_values)))
        rows, dimensions, posting_values = (
            rows[order],
            dimensions[order],
            posting_values[order],
        )
        offsets = find_run_offsets(posting_values * vectors.shape[1] + dimensions)
        segments = [
            (int(dimensions[start]), int(posting_values[start]), rows[start:stop])
            for start, stop in zip(offsets[:-1], offsets[1:])
        ]
        # Store each tier with every vector's residual norm after that tier is processed.
        self._tiers = []
        for upper, lower in zip(
            (_MAX_IMPACT + 1, *_PRUNING_IMPACT_THRESHOLDS), _PRUNING_IMPACT_THRESHOLDS
        ):
            tier = [
                segment
                for segment in segments
                if lower <= abs(segment[1]) // step < upper
            ]
            residuals = vectors - np.where(impacts >= lower, quantized, 0)
            self._tiers.append((tier, np.linalg.norm(residuals, axis=1)))
        self.postings_read = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[pa.Table]:
        """Yield the top k vectors for each query, excluding the one with the query's own id."""
        for vector_rows, query_rows in self._possible_members(queries, k + 1):
            non_self_mask = self._ids[vector_rows] != ids[query_rows]
            vector_rows = vector_rows[non_self_mask]
            query_rows = query_rows[non_self_mask]
            scores = self._exact_scores(vector_rows, queries, query_rows)
            order = np.lexsort((self._ids[vector_rows], -scores, query_rows))
            offsets = find_run_offsets(query_rows[order])
            top_indices = order[
                np.arange(len(order)) - np.repeat(offsets[:-1], np.diff(offsets)) < k
            ]
            yield _build_results_table(
                ids[query_rows[top_indices]],
                self._ids[vector_rows[top_indices]],
                scores[top_indices],
            )

    def _possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (vector row, query row) pairs guaranteed to include each query's top k."""
        k = min(k, len(self._ids))
        # The margin keeps the bounds valid under floating-point rounding.
        query_norms = np.linalg.norm(queries, axis=1) * (1 + 1e-9)
        score_bound = query_norms.max() * np.linalg.norm(self._vectors, axis=1).max()
        fits_int32 = (
            max(score_bound, query_norms.max(), np.abs(self._vectors).max(initial=0))
            < 2**31
        )
        partial_scores = np.zeros(
            (len(self._ids), len(queries)), np.int32 if fits_int32 else np.int64
        )
        active_queries = np.arange(len(queries))
        for tier_number, (segments, residual_norms) in enumerate(self._tiers, 1):
            weights = np.ascontiguousarray(
                queries[active_queries].T, partial_scores.dtype
            )
            for dimension, value, vector_rows in segments:
                partial_scores[vector_rows] += value * weights[dimension]
                self.postings_read += len(vector_rows) * len(active_queries)
            # Any k exact scores give a lower bound on the k-th best. By Cauchy-Schwarz, a vector's
            # unread postings add at most its residual norm times the query norm.
            scores_by_query = np.ascontiguousarray(partial_scores.T)
            top_rows = np.argpartition(scores_by_query, -k, axis=1)[:, -k:]
            exact_scores = self._exact_scores(
                top_rows.ravel(), queries, np.repeat(active_queries, k)
            )
            lower_bounds = exact_scores.reshape(-1, k).min(axis=1) - score_bound * 1e-12
            is_candidate = (
                scores_by_query + np.outer(query_norms[active_queries], residual_norms)
                >= lower_bounds[:, None]
            )
            done = is_candidate.sum(axis=1) <= _CANDIDATES_PER_RESULT * k
            done |= tier_number == len(self._tiers)
            query_rows, vector_rows = np.nonzero(is_candidate[done])
            yield vector_rows, active_queries[done][query_rows]
            if done.all():
                return
            active_queries = active_queries[~done]
            partial_scores = np.ascontiguousarray(partial_scores[:, ~done])

    def _exact_scores(
        self, vector_rows: np.ndarray, queries: np.ndarray, query_rows: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(vector_rows), np.int64)
        for start in range(0, len(vector_rows), _RESCORE_BATCH_SIZE):
            batch = slice(start, start + _RESCORE_BATCH_SIZE)
            scores[batch] = np.einsum(
                "ij,ij->i",
                self._vectors[vector_rows[batch]],
                queries[query_rows[batch]],
            )
        return scores


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    ids = cell["vec_id"].to_numpy().astype(np.int64)
    is_query = cell["is_query"].to_numpy()
    results = [_build_results_table(ids[:0], ids[:0], ids[:0])]
    if is_query.any() and not is_query.all():
        lengths = pc.list_value_length(cell["vector"]).to_numpy()
        matrix = np.zeros((len(ids), lengths.max()), np.int64)
        has_value = np.arange(lengths.max()) < lengths[:, None]
        matrix[has_value] = pc.list_flatten(cell["vector"]).to_numpy()
        index = ImpactIndex(ids[~is_query], matrix[~is_query])
        query_rows = np.flatnonzero(is_query)
        for batch_rows in np.array_split(
            query_rows, math.ceil(len(query_rows) / _QUERIES_PER_BATCH)
        ):
            results.extend(index.search(ids[batch_rows], matrix[batch_rows], k))
    return pa.concat_tables(results)


def _build_results_table(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})
