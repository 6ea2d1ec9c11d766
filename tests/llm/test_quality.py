"""Test the sharded language model against a reference implementation, and quality thresholds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from presstone.llm import kneser_ney, parcels
from presstone.llm.quality import score_quality, filter_trusted_documents
from presstone.llm.words import WordSplitter, as_written
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

TRUSTED_DOCUMENTS = [(n, generate_text(n, 200, vocabulary=3_000)) for n in range(60)]


def extract_trigrams(text):
    hashes = WordSplitter(as_written).words([text or ""]).hashes.tolist()
    words = [
        "<s>",
        "<s>",
        *(word * kneser_ney.NUM_WORD_BUCKETS >> 64 for word in hashes),
        "</s>",
    ]
    return list(zip(words, words[1:], words[2:]))


class ReferenceTrigramModel:
    def __init__(self, texts):
        counts = Counter(
            trigram for text in texts for trigram in extract_trigrams(text)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(count, 3)]
                    for count in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def probability(self, ngram):
        if not ngram:
            return 1 / kneser_ney.NUM_WORD_BUCKETS
        backoff_prob = self.probability(ngram[1:])
        if ngram[:-1] not in self.sums:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * backoff_prob
        ) / total

    def perplexity(self, text):
        return math.exp(
            -np.mean([math.log(self.probability(t)) for t in extract_trigrams(text)])
        )


@pytest.fixture(scope="module")
def model(spark):
    return kneser_ney.train(documents(spark, TRUSTED_DOCUMENTS))


def test_perplexities_match_reference_and_junk_exceeds_language_threshold(spark, model):
    clean = [
        (n, generate_text(n, 80, 3_000), "en" if n % 2 else "fr")
        for n in range(100, 136)
    ]
    junk = [
        (n, generate_text(n, 80).upper().replace(" ", "!! "), lang)
        for n, _, lang in clean[:4]
    ]
    edge_cases = [
        (doc_id, text, None)
        for doc_id, text, *_ in EDGE_CASE_ROWS + TRUSTED_DOCUMENTS[:2]
    ]
    rows = clean + [(-n, *rest) for n, *rest in junk] + edge_cases
    scored = score_quality(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()

    reference = ReferenceTrigramModel(text for _, text in TRUSTED_DOCUMENTS)
    expected = sorted(
        (str(doc_id), reference.perplexity(text)) for doc_id, text, _ in rows
    )
    actual = sorted((str(row.doc_id), row.perplexity) for row in scored)
    assert len(actual) == len(expected)
    for (doc_id, actual_perplexity), (_, expected_perplexity) in zip(actual, expected):
        assert actual_perplexity == pytest.approx(expected_perplexity, rel=1e-5), doc_id
    assert {row.doc_id for row in scored if row.lang and not row.keep} == {
        -n for n, *_ in junk
    }
    for lang in ("en", "fr", None):
        lang_rows = [row for row in scored if row.lang == lang]
        quantile = np.quantile(
            [row.perplexity for row in lang_rows], 0.9, method="inverted_cdf"
        )
        assert all(quantile <= row.threshold <= quantile * 1.0011 for row in lang_rows)


def test_replicating_hot_key_shard_preserves_perplexities(spark, model):
    skewed_df = documents(
        spark, [(n, "w1 w2 " * 300 + generate_text(n, 20)) for n in range(30)]
    )
    expected_df = kneser_ney.compute_log_perplexities(skewed_df, model, passes=1)
    actual_df = kneser_ney.compute_log_perplexities(
        skewed_df.repartition(2), model, passes=2, task_trigrams=1_000
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_model_is_uniform_without_trusted_text(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "c"), (None, "d")])
    labels_df = table(spark, "labels", [(1, 0, 0), (2, None, 0), (None, 1, 0)])
    uniform_model = kneser_ney.train(filter_trusted_documents(docs_df, labels_df))
    actual = [
        row.log_perplexity
        for row in kneser_ney.compute_log_perplexities(
            docs_df, uniform_model, 1
        ).collect()
    ]
    assert actual == pytest.approx(
        [math.log(kneser_ney.NUM_WORD_BUCKETS)] * 3, rel=1e-5
    )


def test_no_documents(spark, model):
    assert score_quality(documents(spark, []), model).isEmpty()


def test_column_serialization_round_trips_int64_values():
    columns = [
        np.array([2**63 - 1, -(2**63), 0]),
        np.array([], np.int64),
        np.arange(-5, 5),
    ]
    deserialized = parcels.deserialize_columns(parcels.serialize_columns(columns))
    assert [column.tolist() for column in deserialized] == [
        column.tolist() for column in columns
    ]
