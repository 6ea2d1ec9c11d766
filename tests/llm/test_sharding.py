"""Test shard boundaries against the optimum computed by dynamic programming."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from presstone.llm.sharding import ByteRangePartitioner, assign_shards
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def min_max_shard_size(sizes, num_shards):
    offsets = [0, *itertools.accumulate(sizes)]
    best = offsets
    for _ in range(num_shards - 1):
        best = [
            min(max(best[a], end - offsets[a]) for a in range(b + 1))
            for b, end in enumerate(offsets)
        ]
    return best[-1]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([1, 2, 3, 9, 40, 500]), max_size=40), st.integers(1, 8))
def test_fetching_only_groups_at_candidate_boundaries_converges_to_optimum(
    sizes, num_shards
):
    offsets = [0, *itertools.accumulate(sizes)]
    known_ranges = set()
    while True:
        partitioner = ByteRangePartitioner(offsets[-1], known_ranges)
        boundaries = partitioner.even_cuts(
            partitioner.smallest_capacity(num_shards), num_shards
        )
        if not partitioner.guesses:
            break
        known_ranges |= {
            (a, b)
            for a, b in zip(offsets, offsets[1:])
            for pos in partitioner.guesses
            if a <= pos <= b
        }
    shard_sizes = [b - a for a, b in itertools.pairwise([0, *boundaries, offsets[-1]])]
    assert (
        set(boundaries) <= set(offsets)
        and len(shard_sizes) == num_shards
        and min(shard_sizes) >= 0
    )
    assert max(shard_sizes) == min_max_shard_size(sizes, num_shards)


@pytest.mark.parametrize("copies", [0, 150])
def test_shards_are_optimal_contiguous_and_non_empty(spark, copies):
    rng = random.Random(copies)
    texts = [generate_text(n % 250, 1 + n % 250 * 7 % 90) for n in range(300)] + [
        "hot " * 50
    ] * copies
    rows = rng.sample(list(enumerate(texts)), len(texts))
    assignments = assign_shards(documents(spark, rows), 7, groups_per_guess=2).collect()

    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sorted(assignments):
        group_sizes[texts[row.doc_id]] += row.size
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(assignments) == len(texts) and sorted(shard_sizes) == list(range(7))
    assert max(shard_sizes.values()) == min_max_shard_size(group_sizes.values(), 7)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_ids = [shard for [shard] in shards_by_text.values()]
    assert shard_ids == sorted(shard_ids)


def test_edge_case_rows_get_unique_slots_with_more_shards_than_groups(spark):
    result_df = assign_shards(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), 24
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]
    assert_rows_equal(result_df.select("doc_id", "size", "text_crc32"), expected)
    assert result_df.select("shard", "slot").distinct().count() == len(EDGE_CASE_ROWS)


def test_no_documents(spark):
    assert assign_shards(documents(spark, []), 24).isEmpty()
