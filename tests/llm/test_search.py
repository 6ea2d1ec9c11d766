"""Test top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from presstone.llm.search import ImpactIndex, quantize, top_k
from tests.helpers import assert_rows_equal
from tests.llm.corpora import table, with_conflicting_columns


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("spread", [0.4, 8, 3_000, 10**8])
def test_single_shard_search_is_exact_for_tied_small_and_large_values(spread):
    vectors = np.floor(np.random.default_rng(0).normal(0, spread, (600, 12))).astype(
        np.int64
    )
    ids = np.arange(600)[::-1].copy()
    actual = pa.concat_tables(
        ImpactIndex(ids, vectors).search(ids[:30], vectors[:30], 5)
    )
    by_id = dict(zip(ids.tolist(), vectors.tolist()))
    expected = brute_force_top_k({n: by_id[n] for n in ids[:30].tolist()}, by_id, 5)
    assert sorted(zip(*actual.to_pydict().values())) == sorted(
        (q, v, s) for q, _, v, s in expected
    )


def test_early_termination_skips_low_impact_postings():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-2, 3, (2_000, 32)) + 50 * (rng.random((2_000, 32)) < 0.15)
    index = ImpactIndex(np.arange(2_000), vectors)
    list(index.search(np.arange(50), vectors[:50], 10))
    assert index.postings_read < 0.5 * 50 * np.count_nonzero(vectors)


def test_top_k_is_exact_across_shards_and_blocks_with_edge_case_rows(spark):
    valid = dict(
        enumerate(
            np.random.default_rng(1).normal(0, 0.2, (300, 8)).astype("f").tolist()
        )
    )
    valid |= {n: valid[0] for n in range(300, 450)}
    valid |= {-20: [0.0] * 8, 460: [], 461: [1.0], 480: [0.25] * 11}
    invalid = [
        (500, None),
        (520, [None]),
        (540, [math.nan]),
        (560, [-math.inf]),
        (580, [1e30]),
    ]
    rows = [*valid.items(), *invalid, (None, [9.0]), (461, [1.0]), (461, [2.0])]
    vectors_df = quantize(with_conflicting_columns(table(spark, "embeddings", rows)))
    result_df = top_k(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        20,
        shard_rows=100,
        block_rows=10,
    )
    quantized = {n: [math.floor(64 * x) for x in vector] for n, vector in valid.items()}
    assert_rows_equal(
        result_df,
        brute_force_top_k(
            {n: v for n, v in quantized.items() if n % 20 == 0}, quantized, 20
        ),
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_than_k_candidates(spark, count):
    vectors_df = quantize(
        table(spark, "embeddings", [(n, [1.0]) for n in range(count)])
    )
    assert top_k(vectors_df, vectors_df, 20).count() == count * (count - 1)
