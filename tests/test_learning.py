"""Evaluate trained models on held-out data or against the closed-form solution."""

import itertools
import json
import random
import string
from collections import Counter
from dataclasses import asdict, astuple

import numpy as np
import pytest

from presstone import schemas
from presstone.learning import tone_model, tone_words, topics
from presstone.plans.score import score_incremental
from presstone.queries import estimates as queries
from presstone.queries.layers_sql import LAYERS
from presstone.queries.scenario import CUTOFF, read_history
from presstone.sources.literals import create_literal_df
from tests.helpers import (
    assert_rows_equal,
    at,
    create_df,
    run_sql,
    score,
    make_sighting,
    list_staged_dirs,
)

LABELLED_ARTICLES_SQL = f"""
WITH {LAYERS}
SELECT source, link, sentiment_score,
       coalesce(sentiment_score IS NOT NULL AND published_at < '{CUTOFF}', false)
FROM silver LEFT JOIN valid_scores USING (link) WHERE link IS NOT NULL"""

HEADLINE_TERMS_SQL = rf"""
WITH {LAYERS}
SELECT list_distinct([lower(w) FOR w IN regexp_extract_all(headline, '\pL+')]), sentiment_score
FROM silver JOIN valid_scores USING (link) WHERE headline IS NOT NULL"""


def test_tone_model_beats_mean_baseline_on_holdout(spark, sample_dir, tmp_path):
    history = read_history(spark, sample_dir)
    predictions_df, evaluation = tone_model.train_tone_scorer(
        *history, CUTOFF, str(tmp_path)
    )

    train_labels = [
        label
        for *_, label, is_train in run_sql(sample_dir, LABELLED_ARTICLES_SQL)[1]
        if is_train
    ]
    actual, predicted = np.array(
        [row[2:] for row in predictions_df.dropna().collect()]
    ).T
    rmse = np.sqrt(np.mean((actual - predicted) ** 2))
    baseline_rmse = np.sqrt(np.mean((actual - np.mean(train_labels)) ** 2))
    assert rmse < 0.6 * baseline_rmse
    assert astuple(evaluation) == pytest.approx(
        (len(train_labels), len(actual), rmse, baseline_rmse)
    )
    assert json.loads((tmp_path / "evaluation.json").read_text()) == asdict(evaluation)


def test_predicts_every_article_outside_training_set(spark, awkward_dir):
    predictions_df = queries.learn_tone_scorer(spark, awkward_dir)
    expected = [
        row
        for *row, is_train in run_sql(awkward_dir, LABELLED_ARTICLES_SQL)[1]
        if not is_train
    ]
    assert_rows_equal(predictions_df.drop("predicted_score"), expected)
    assert all(-1 <= row.predicted_score <= 1 for row in predictions_df.collect())


def test_tone_model_can_be_used_as_scorer(spark, warehouse):
    examples = [("a fine day", 1.0), ("a grim day", -1.0)] * 50
    train_df = create_literal_df(spark, examples, "prompt STRING, stored_score DOUBLE")
    model = tone_model.ToneModel.fit(tone_model.with_features(train_df, size=1024))
    articles = [make_sighting(word, at(1), headline=word) for word in ("Fine", "Grim")]
    run = score_incremental(
        warehouse, create_df(spark, schemas.ARTICLES, articles), model, at(2)
    )
    scores = dict(run.scores.drop("scored_at").collect())
    assert scores["Fine"] > 0.5 and scores["Grim"] < -0.5


def assert_near_optimal_loss(weights_df, data_dir):
    examples = run_sql(data_dir, HEADLINE_TERMS_SQL)[1]
    doc_freqs = Counter(term for terms, _ in examples for term in terms)
    assert_rows_equal(
        weights_df.drop("weight"), [item for item in doc_freqs.items() if item[1] >= 5]
    )

    weights = {row.term: row.weight for row in weights_df.collect()}
    features = np.array(
        [[term in terms for term in weights] for terms, _ in examples], dtype=float
    )
    labels = np.array([label for _, label in examples])
    labels -= labels.mean()

    def ridge_loss(coefficients):
        return np.sum((labels - features @ coefficients) ** 2) + 10 * np.sum(
            coefficients**2
        )

    optimal_weights = np.linalg.solve(
        features.T @ features + 10 * np.eye(len(weights)), features.T @ labels
    )
    assert ridge_loss(np.array([*weights.values()])) <= 1.002 * ridge_loss(
        optimal_weights
    )


def test_term_weights_reach_near_optimal_loss(spark, data_dir):
    dirs_before = list_staged_dirs(spark)
    assert_near_optimal_loss(queries.learn_tone_words(spark, data_dir), data_dir)
    assert len(list_staged_dirs(spark) - dirs_before) <= 3


def test_fit_term_weights_raises_if_not_converged(spark, sample_dir):
    with pytest.raises(tone_words.ConvergenceError):
        tone_words.fit_term_weights(*read_history(spark, sample_dir), max_iterations=1)


def test_recovers_topics_despite_more_frequent_noise_terms(spark):
    # Synthetic data: each topic term appears in about 130 articles, each noise term in about 165.
    rng = random.Random(0)
    noise_terms = [
        "q" + "".join(suffix)
        for suffix in itertools.product(string.ascii_lowercase, repeat=3)
    ]
    sightings = []
    for n, topic in enumerate("abcdefgh" * 200):
        topic_terms = [topic + rng.choice("uvwxyz") for _ in range(6)]
        body = " ".join(topic_terms + rng.sample(noise_terms[:5000], 520))
        sightings.append(make_sighting(f"{topic}{n}", at(1), body=body))
    rows = topics.assign_topics(
        create_df(spark, schemas.SIGHTINGS, sightings), topics=8
    ).collect()
    assert sum(row.link[0] == row.top_terms[0] for row in rows) >= 0.98 * 1600


def test_recovers_synthetic_topics_and_tone_gaps(spark):
    # Synthetic data: eight topics with six terms each, mixed with noise terms common to all topics.
    rng, topic_labels = random.Random(0), "abcdefgh"
    sightings = [make_sighting("wordless", at(1), headline=None, body="123")]
    scores = []
    for n in range(1600):
        topic, source = topic_labels[n % 8], ("bbc", "npr")[n // 8 % 2]
        topic_terms = [topic + rng.choice("uvwxyz") for _ in range(6)]
        noise_terms = [
            "the",
            *("q" + "".join(rng.choices("mnopqrst", k=2)) for _ in range(4)),
        ]
        link = f"{topic}{n}"
        sightings.append(
            make_sighting(
                link, at(1), source=source, body=" ".join(topic_terms + noise_terms)
            )
        )
        scores.append(score(link, 0.5 if (topic, source) == ("a", "bbc") else 0.0))

    assignments_df = topics.assign_topics(
        create_df(spark, schemas.SIGHTINGS, sightings), topics=8
    )
    rows = assignments_df.collect()
    assert [row.link for row in rows if row.topic is None] == ["wordless"]
    assert (
        sum(row.link[0] == row.top_terms[0] for row in rows if row.topic) >= 0.98 * 1600
    )
    gaps = topics.aggregate_tone_by_topic(
        assignments_df, create_df(spark, schemas.SCORES, scores)
    ).collect()
    assert {(r.top_terms[0], r.source) for r in gaps if r.tone_gap > 0.2} == {
        ("a", "bbc")
    }


def test_topic_tone_accounts_for_every_score(spark, data_dir):
    source_counts_df = (
        queries.topic_tone(spark, data_dir).groupBy("source").sum("articles")
    )
    sql = f"WITH {LAYERS} SELECT source, count(sentiment_score) FROM gold_articles GROUP BY ALL"
    assert_rows_equal(source_counts_df, run_sql(data_dir, sql)[1])
