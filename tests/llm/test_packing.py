"""Test that sequence packing preserves each document's tokens exactly."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from presstone.llm import packing
from presstone.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*" \n\t\xa0\u2028\x1c'aÉ7!", "  ", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5_000)
    ]
    encoder = Encoder(vocabulary)
    reference = vocabulary.encoding()
    for batch in (texts, [""], ["", "a", ""]):
        encoded = [
            ids.tolist() for ids in encoder.encode([text.encode() for text in batch])
        ]
        assert encoded == [
            reference.encode_ordinary(text) + [vocabulary.end_id] for text in batch
        ]
    long_word = "é" * 50_000
    assert (
        reference.decode(encoder.encode([long_word.encode()])[0][:-1].tolist())
        == long_word
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=80), st.sampled_from([16, 21]))
def test_best_fit_decreasing_matches_brute_force(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidates := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidates))] += size
        else:
            loads.append(size)
    bins = packing.best_fit_decreasing(sizes, capacity)
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))


def test_packed_segments_reconstruct_every_document(spark, vocabulary):
    rows = [(n, generate_text(n, n % 90)) for n in range(300)] + EDGE_CASE_ROWS
    input_df = with_conflicting_columns(documents(spark, rows))
    packed = packing.pack_documents(
        input_df, vocabulary, length=64, pool_tokens=5_000
    ).collect()

    encoding = vocabulary.encoding()
    expected = Counter()
    actual = Counter()
    for doc_id, text, *_ in rows:
        ids = (*encoding.encode_ordinary(text or ""), vocabulary.end_id)
        expected.update(
            (doc_id, offset, ids[offset : offset + 64])
            for offset in range(0, len(ids), 64)
        )
    for row in packed:
        ids, positions = (
            np.frombuffer(row[name], "<u2") for name in ("input_ids", "position_ids")
        )
        assert len(ids) == len(positions) == 64 and row.cu_seqlens[-1] == row.n_tokens
        assert (ids[row.n_tokens :] == vocabulary.end_id).all()
        for doc_id, offset, start, stop in zip(
            row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]
        ):
            actual[doc_id, offset, tuple(ids[start:stop].tolist())] += 1
            assert positions[start:stop].tolist() == list(range(stop - start))
    assert actual == expected
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert sum(row.n_tokens for row in packed) > 0.99 * 64 * len(packed)


def test_written_matrices_decode_to_original_texts(spark, vocabulary, tmp_path):
    texts = [generate_text(n, 10) for n in range(40)]
    packed_df = packing.pack_documents(
        documents(spark, list(enumerate(texts))), vocabulary, 128
    )
    packing.write_matrices(packed_df, str(tmp_path / "packed"), rows_per_file=2)
    segment_counts = defaultdict(int)
    for file in (tmp_path / "packed").glob("*.parquet"):
        matrices = packing.load_matrices(str(file))
        assert matrices["input_ids"].shape[1] == 128 and len(matrices["input_ids"]) <= 2
        assert not matrices["position_ids"].ravel()[matrices["cu_seqlens"][:-1]].any()
        for ids in np.split(
            matrices["input_ids"].ravel(), matrices["cu_seqlens"][1:-1]
        ):
            segment_counts[tuple(ids[ids != vocabulary.end_id].tolist())] += 1
    encoding = vocabulary.encoding()
    assert {
        encoding.decode(ids): n for ids, n in segment_counts.items() if ids
    } == Counter(texts)


def test_empty_input(spark, vocabulary):
    assert packing.pack_documents(documents(spark, []), vocabulary).isEmpty()
