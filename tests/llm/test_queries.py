"""Test the built-in corpus queries on the sample tables."""

import hashlib

import pandas as pd
import pytest

from presstone.llm import queries, queries_sql
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.test_decontamination import brute_force_contamination


@pytest.fixture(scope="module")
def truth(sample_dir):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    return pd.read_parquet(f"{sample_dir}/documents.parquet").merge(labels, how="left")


def with_ground_truth(result_df, truth):
    merged = result_df.toPandas().merge(truth, validate="1:1")
    assert len(merged) == len(truth)
    return merged


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.similarity_classes])
def test_query_matches_reference_sql(spark, sample_dir, query):
    sql = getattr(queries_sql, query.__name__.upper())
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


def test_benchmark_contamination(spark, sample_dir, truth):
    items = list(
        pd.read_parquet(f"{sample_dir}/benchmark.parquet").itertuples(index=False)
    )
    expected = []
    for doc_id, text in zip(truth["doc_id"], truth["text"]):
        word_count, hit_count, item_ids, verdict = brute_force_contamination(
            text, items
        )
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((doc_id, word_count, hit_count, len(item_ids), digest, verdict))
    assert_rows_equal(
        queries.benchmark_contamination(spark, sample_dir).drop("n_near_items"),
        expected,
    )


def test_toxicity_scores(spark, sample_dir, truth):
    held_out = (
        with_ground_truth(queries.toxicity_scores(spark, sample_dir), truth)
        .query("held_out")
        .dropna()
    )
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.93


def test_document_languages(spark, sample_dir, truth):
    held_out = with_ground_truth(
        queries.document_languages(spark, sample_dir), truth
    ).query("held_out")
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97 and held_out[
        "accepted"
    ].mean() > 0.95


def test_source_mix(spark, sample_dir, truth):
    by_source = with_ground_truth(queries.source_mix(spark, sample_dir), truth).groupby(
        "source"
    )
    targets = by_source["target"].first()
    assert targets.sum() == pytest.approx(
        sum(len(text.encode().split()) for text in truth["text"])
    )
    assert (
        (by_source["taken"].sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
    assert ((by_source["taken"].sum() / targets - 1).abs() < 0.02).all()


def test_document_shards(spark, sample_dir, truth):
    result = with_ground_truth(queries.document_shards(spark, sample_dir), truth)
    shard_sizes = result.groupby("shard")["size"].sum()
    by_text = result.groupby("text")
    assert (
        list(shard_sizes.index) == list(range(24))
        and (by_text["shard"].nunique() == 1).all()
    )
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= by_text["size"].sum().max()
