"""End-to-end pipeline tests on a synthetic corpus with injected cases for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import generate_sample_text

BENCHMARK_ITEM = generate_text("item", 30)


def write_corpus(spark, corpus_dir, rows, labels, items):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, "labels", labels).write.parquet(f"{corpus_dir}/labels.parquet")
    table(spark, "benchmark", items).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_expected_rows(spark, tmp_path):
    rows = [
        (n, generate_sample_text(n), "en", "ab"[n % 2]) for n in range(400)
    ] + EDGE_CASE_ROWS
    rows += [
        (500, generate_sample_text(1)),
        (501, generate_sample_text(199) + " w1"),
        (502, f"{generate_text(502, 50)} {BENCHMARK_ITEM}"),
    ]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(300)]
    corpus_dir = write_corpus(
        spark, tmp_path, rows, labels, [(1, BENCHMARK_ITEM), (None, None)]
    )

    results = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, run_stage in corpus_pipeline.STAGES:
        assert results[-1].columns == results[0].columns
        run_stage(spark, results[-1], corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        results.append(spark.read.parquet(f"{corpus_dir}/{name}"))
    *rows_by_stage, packed = (result.collect() for result in results)
    original, non_toxic, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in stage_rows) for stage_rows in rows_by_stage
    )
    assert original - non_toxic == Counter(range(0, 400, 5))
    assert non_toxic - deduplicated == Counter([500, 501, 9002, 9005])
    assert deduplicated - decontaminated == Counter([502])
    assert mixed.keys() <= decontaminated.keys() and mixed != decontaminated
    assert all(mixed[doc_id] <= 3 * decontaminated[doc_id] for doc_id in mixed)
    packed_doc_ids = (
        n
        for row in packed
        for n, offset in zip(row.doc_ids, row.doc_offsets)
        if offset == 0
    )
    assert Counter(packed_doc_ids) == mixed


@pytest.mark.parametrize("rows", [[], [(1, "one text")]], ids=["empty", "single"])
def test_pipeline_runs_without_labels_or_benchmark_items(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [], []))
    assert [row.doc_ids for row in packed_df.collect()] == [
        [doc_id] for doc_id, _ in rows
    ]
