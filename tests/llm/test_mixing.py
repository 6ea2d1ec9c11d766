"""Test source mixing against hand-computed targets, and sampling for balance and bias."""

from collections import Counter

import numpy as np

from presstone.llm import cube
from presstone.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from presstone.sources.literals import create_literal_df
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


def create_weights_df(spark, rows):
    return create_literal_df(spark, rows, "source string, weight double")


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    inclusion_probs = rng.random(30)
    balancing_vars = np.column_stack(
        [rng.choice([0, 5, 5, 70, 900], 30), np.ones(30, int)]
    )
    flight_results = np.array(
        [cube.fly(inclusion_probs, balancing_vars, rng) for _ in range(2_000)]
    )
    assert np.allclose(
        flight_results @ balancing_vars, inclusion_probs @ balancing_vars
    )
    assert ((flight_results > 0) & (flight_results < 1)).sum(axis=1).max() <= 2
    assert np.abs(flight_results.mean(axis=0) - inclusion_probs).max() < 0.045


def test_sampling_is_balanced_and_unbiased_with_large_outlier():
    rng = np.random.default_rng(0)
    balancing_vars = np.column_stack(
        [[4_000, *rng.integers(50, 900, 59)], np.ones(60, int)]
    )
    inclusion_probs = np.full(60, 0.4)
    samples = np.array(
        [cube.draw(inclusion_probs, balancing_vars, rng) for _ in range(300)]
    )
    assert set(samples.ravel()) == {0, 1} and abs(samples[:, 0].mean() - 0.4) < 0.08
    assert (
        np.abs((samples - inclusion_probs) @ balancing_vars)
        <= [0.02 * inclusion_probs @ balancing_vars[:, 0], 2.01]
    ).all()


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "\uffff", "\U0001f600", None]
    input_df = documents(
        spark, [(n, "x", "en", source) for n, source in enumerate(sources * 2)]
    )
    assert_rows_equal(
        assign_cyclic_weights(input_df, (5, 2, 1)), zip(sources, [5.0, 2.0, 1.0] * 2)
    )


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {"a": 10, "b": 100, "c": 890, "empty": 0}
    input_df = documents(
        spark, [(n, "x " * n, "en", source) for source, n in sizes.items()]
    )
    weights_df = create_weights_df(
        spark, [("a", 5), ("b", 1), ("b", 1), ("c", 1), ("empty", 1), ("z", 9)]
    )
    plan_df = plan_mix(input_df, weights_df).select("source_size", "target", "taken")
    assert_rows_equal(
        plan_df, [(10, 30.0, 30), (100, 300.0, 300), (890, 670.0, 890), (0, 0.0, 0)]
    )


def test_skewed_multi_block_source_is_balanced_and_deterministic(spark):
    rows = [
        (n, "x\t" * (1 + n * n % 97), "en", "hot" if n % 3 else "cold")
        for n in range(3_000)
    ]
    weights_df = create_weights_df(spark, [("hot", 1), ("cold", 3)])
    config = MixConfig(block_units=40)
    plan_pdf = plan_mix(documents(spark, rows), weights_df, config).toPandas()
    for (size, target), group in plan_pdf.groupby(["source_size", "target"]):
        assert abs(group["taken"].sum() - target) <= group["size"].max() / 2
        assert abs(group["copies"].sum() - len(group) * target / size) <= 2
        assert set(group["copies"]) == {int(target // size), int(target // size) + 1}
    rerun_df = plan_mix(documents(spark, rows[::-1], partitions=5), weights_df, config)
    assert_rows_equal(rerun_df, plan_pdf.itertuples(index=False))


def test_replicates_edge_case_rows_unchanged_according_to_plan(spark):
    input_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + [(1, "left out", "en", "other")])
    )
    weights_df = create_weights_df(
        spark, [("a", 1), (None, 1), ("b", 2), ("", None), ("other", -1)]
    )
    plan_rows = plan_mix(input_df, weights_df).collect()
    mixed_df = mix_sources(input_df, weights_df)
    assert sorted(row.size for row in plan_rows) == [
        0,
        0,
        0,
        2,
        2,
        5,
        5,
        5,
        6,
        8,
        60_000,
    ]
    planned_counts = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    assert planned_counts[9005] == 9 and 1 not in planned_counts
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts
    assert (
        mixed_df.columns == input_df.columns and mixed_df.subtract(input_df).isEmpty()
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    weights_df = assign_cyclic_weights(empty_df, (5, 2, 1))
    assert (
        plan_mix(empty_df, weights_df).isEmpty()
        and mix_sources(empty_df, weights_df).isEmpty()
    )
