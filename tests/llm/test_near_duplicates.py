"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pytest

from presstone.llm import minhash
from presstone.llm.components import find_component_roots
from presstone.llm.minhash import MinHashConfig
from presstone.llm.near_duplicates import drop_near_duplicates, jaccard_join
from presstone.sources.literals import create_literal_df
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"[:14].replace(".", "")
    return " ".join(words)


def make_near_duplicate_rows():
    base_text = generate_text(1, 150)
    passage = generate_text(2, 70)
    numbered_words = [f"n{n}" for n in range(200)]
    texts = [generate_text(n, 60) for n in range(10, 50)]
    texts += [apply_random_edits(base_text, n % 4, n) for n in range(90)] + [
        base_text.upper().replace(" ", ", ")
    ]
    texts += [f"{passage} {generate_text(n, 30)}" for n in range(50, 80)]
    texts += [" ".join(numbered_words[8 * n : 8 * n + 100]) for n in range(12)]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g",
        "x y",
        "X, Y!",
        "x y z",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + EDGE_CASE_ROWS


def brute_force_clusters(rows):
    """Return each row's cluster (a set of row indices) and its degree in the similarity graph."""

    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    texts = [row[1] or "" for row in rows]
    shingles = [*map(get_shingles, texts)]
    clusters = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            texts[a] == texts[b]
            or 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap) > 0
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    return clusters, degrees


@pytest.mark.parametrize("tile_texts", [1_000, 12])
def test_clusters_and_degrees_match_brute_force(spark, tile_texts):
    rows = make_near_duplicate_rows()
    clusters, degrees = brute_force_clusters(rows)
    cluster_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in clusters
    ]
    result_df = jaccard_join(
        with_conflicting_columns(documents(spark, rows)), tile_texts=tile_texts
    )
    assert_rows_equal(result_df, zip((row[0] for row in rows), cluster_ids, degrees))


def test_keeps_one_unmodified_row_per_cluster(spark):
    rows = make_near_duplicate_rows()
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert (
        deduplicated_df.columns == input_df.columns
        and deduplicated_df.exceptAll(input_df).isEmpty()
    )
    first_indices = {min(members) for members in brute_force_clusters(rows)[0]}
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[n][:2] for n in first_indices]
    )


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("shared", "survivors"), [(80, 500), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    union_hashes = np.random.default_rng(0).integers(0, 2**64, (500, 100), np.uint64)
    num_exclusive = (100 - shared) // 2
    config = MinHashConfig()
    signatures = minhash.compute_signatures(
        [*union_hashes[:, num_exclusive:], *union_hashes[:, :-num_exclusive]],
        config.values,
    )
    assert (signatures[:500] == signatures[500:]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )
    pairs = minhash.filter_candidate_pairs(
        signatures, np.arange(1_000).reshape(2, -1), config
    )
    assert pairs.shape[1] == survivors


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((150, n) for n in range(100, 200) if n != 150)]
    edges_df = create_literal_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = [(n, 0) for n in range(1, 40)] + [(n, 100) for n in range(101, 200)]
    assert_rows_equal(find_component_roots(edges_df), expected)
