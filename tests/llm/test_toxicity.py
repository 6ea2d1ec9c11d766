"""Test the toxicity classifier's held-out accuracy using synthetic insults."""

import random

import numpy as np
import pytest

from presstone.llm import text_cnn
from presstone.llm.fitting import SampleLimits, calibrate_thresholds, fit
from presstone.llm.toxicity import fit_toxicity
from presstone.llm.words import WordSplitter, lower_alphanumeric
from presstone.sources.literals import create_literal_df
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

INSULTS = ["grobnik", "snarfle", "blargh", "zotface"]


def generate_sample_text(doc_id):
    words = generate_text(doc_id, 30 + doc_id % 200).split()
    rng = random.Random(doc_id)
    for _ in range(3 * (doc_id % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def predict_scores(weights, texts):
    return text_cnn.predict(
        weights,
        *text_cnn.compute_embedding_indices(WordSplitter(lower_alphanumeric), texts),
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, 1, int(n % 5 == 0)) for n in range(500)]
    labels += [(0, 1, 0), (None, 1, 1), (1, 1, None), (9001, 0, 0)]
    docs_df = documents(
        spark, [(n, generate_sample_text(n)) for n in range(500)] + EDGE_CASE_ROWS
    )
    return fit_toxicity(
        with_conflicting_columns(docs_df), table(spark, "labels", labels)
    )


def test_classifies_held_out_texts_and_keeps_edge_case_rows(spark, model):
    rows = [
        (n, generate_sample_text(n), random.choice(["en", "fr", None]))
        for n in range(1_000, 1_300)
    ]
    input_df = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    scored = model.judge(input_df).collect()
    assert len(scored) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.rejected} == set(range(1_000, 1_300, 5))
    clean_df = input_df.filter("doc_id IS NULL OR doc_id > 9000 OR doc_id % 5 > 0")
    assert_rows_equal(model.drop_toxic(input_df), clean_df.collect())


def test_detects_insult_anywhere_in_long_text_without_affecting_rest_of_batch(model):
    filler = generate_text(0, 100) + " "
    texts = [
        "",
        filler * 700 + "GROBNIK!",
        filler * 700,
        "blargh " + filler * 700,
        "w1",
    ]
    batch_scores = predict_scores(model.weights.value, texts)
    assert (batch_scores >= 0.5).tolist() == [False, True, False, True, False]
    individual_scores = [
        predict_scores(model.weights.value, [text])[0] for text in texts
    ]
    assert batch_scores == pytest.approx(individual_scores, abs=1e-5)


def test_rejects_nothing_without_labels(spark):
    input_df = documents(spark, EDGE_CASE_ROWS)
    model = fit_toxicity(documents(spark, []), table(spark, "labels", []))
    assert model.drop_toxic(input_df).count() == len(EDGE_CASE_ROWS)
    assert model.judge(documents(spark, [])).isEmpty()


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    scores = {"shy": (0.105, 0.305), "bold": (0.705, 0.905), None: (0.0, 1.0)}
    rows = [
        (lang, pair[toxic], bool(toxic))
        for lang, pair in scores.items()
        for toxic in (0, 1)
    ]
    rows = rows * 9 + [("rare", 0.1, True)]
    input_df = create_literal_df(
        spark, rows, "lang string, score double, positive boolean"
    )
    expected = [("shy", 0.3), ("bold", 0.71), (None, 0.5), ("rare", 0.5)]
    assert_rows_equal(calibrate_thresholds(input_df, "lang"), expected)


@pytest.mark.parametrize(
    ("bound", "taken"), [(SampleLimits(7, 999), 7), (SampleLimits(99, 40), 10)]
)
def test_training_sample_respects_limits(spark, bound, taken):
    rows = [(f"{n % 50:04d}", 0) for n in range(500)]
    examples_df = create_literal_df(spark, rows, "text string, label int")
    sampled = fit(
        examples_df, lambda texts, labels: {"texts": np.array(texts)}, bound
    ).value["texts"]
    assert len(set(sampled)) == len(sampled) == taken
