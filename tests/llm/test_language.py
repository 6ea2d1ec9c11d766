"""Test held-out language identification accuracy on synthetic languages."""

import random

from pyspark.sql.functions import col, when

from presstone.llm.language import detect_languages
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns

# The first two languages share an alphabet and differ only in character order.
SYLLABLES = {
    "ka": ["ka", "ti", "mo"],
    "ak": ["ak", "it", "om"],
    "ру": ["да", "ну"],
    "漢": "漢字文語",
}


def generate_language_text(lang, seed, num_words=40):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def corpus():
    langs = [*SYLLABLES, "ka", "ka", "ka"]
    return [
        (n, generate_language_text(langs[n % 7], n, 3 + n % 50), langs[n % 7])
        for n in range(600)
    ]


def test_detects_language_of_held_out_documents_from_full_text(spark):
    mixed_language_row = (
        601,
        generate_language_text("ka", 0, 2_000)
        + " "
        + generate_language_text("ak", 0, 30_000),
        "ak",
    )
    rows = [*corpus(), mixed_language_row]
    input_df = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    train_label = when((col("doc_id") % 2 == 0) & (col("doc_id") < 9_005), col("lang"))
    predictions = detect_languages(input_df, train_label).collect()
    assert len(predictions) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    by_id = {row.doc_id: row for row in predictions}
    assert all(by_id[n].lang_pred == lang and by_id[n].accepted for n, _, lang in rows)
    for tokenless_id in (9001, 9002, 9003, 9004):
        assert by_id[tokenless_id][1:] == ("und", 0.0, False)
    assert by_id[9006].lang_pred in SYLLABLES


def test_rejects_indistinguishable_languages(spark):
    rows = [
        (n, generate_language_text("ka", n), "twin" + str(n % 2)) for n in range(400)
    ]
    rows += [(n, generate_language_text("ру", n), "ру") for n in range(400, 600)]
    accepted_df = detect_languages(documents(spark, rows), col("lang")).filter(
        "accepted"
    )
    assert_rows_equal(accepted_df.groupBy("lang_pred").count(), [("ру", 200)])


def test_returns_undetermined_without_training_labels(spark):
    result_df = detect_languages(documents(spark, [(1, "kati", None)]), col("lang"))
    assert_rows_equal(result_df, [(1, "und", 0.0, False)])
    assert detect_languages(documents(spark, []), col("lang")).isEmpty()
