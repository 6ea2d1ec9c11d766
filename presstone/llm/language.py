"""Document-level language identification that flags low-confidence predictions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when

from presstone.llm import subwords
from presstone.llm.batches import releases_memory, iter_text_chunks
from presstone.llm.corpus import text_bytes
from presstone.llm.fitting import (
    SampleLimits,
    sample_balanced,
    calibrate_thresholds,
    fit,
)
from presstone.llm.words import WordSplitter, lower_letter
from presstone.sources.scratch import stage

UNDETERMINED = "und"


def detect_languages(
    documents: DataFrame,
    label_col: Column,
    limits: SampleLimits = SampleLimits(),
    false_positive_cost: float = 4.0,
) -> DataFrame:
    """Train on the rows where ``label_col`` is not null, then predict the language of every row.

    Returns ``doc_id``, ``lang_pred``, its probability as ``score``, and ``accepted``. Each
    language's acceptance threshold minimizes the cost over all labeled rows, where accepting a
    wrong prediction costs ``false_positive_cost`` times as much as rejecting a correct one.

    A prediction depends only on the text, and ties go to the language that sorts first. Null texts
    and texts without letters get ``und`` with score 0, as do all texts if no row is labeled.
    """
    rows = documents.select("doc_id", "text", label_col.alias("label"))
    prediction = predict_language(fit_languages(rows, limits)).alias("guess")
    predicted = stage(
        rows.select("doc_id", "label", prediction).select("doc_id", "label", "guess.*")
    )
    evaluated = predicted.filter(col("label").isNotNull()).withColumn(
        "positive", col("lang_pred") == col("label")
    )
    is_accepted = col("score") >= coalesce("threshold", lit(0.5))
    return predicted.join(
        calibrate_thresholds(evaluated, "lang_pred", false_positive_cost),
        "lang_pred",
        "left",
    ).select("doc_id", "lang_pred", "score", is_accepted.alias("accepted"))


def fit_languages(
    examples: DataFrame, limits: SampleLimits = SampleLimits()
) -> Broadcast:
    """Fit on a sample, capped by ``limits``, of rows that have a ``label`` and contain a letter."""
    sample = sample_balanced(examples.filter(col("label").isNotNull()), limits)
    return fit(sample.filter(_has_letter()), subwords.train, limits)


def predict_language(weights: Broadcast) -> Column:
    """Return a struct column with the ``lang_pred`` and ``score`` of each row's ``text``."""

    @arrow_udf("lang_pred string, score double")
    @releases_memory
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = WordSplitter(lower_letter)
        labels = weights.value["labels"].tolist()
        languages = pa.array([*labels, UNDETERMINED])
        for column in columns:
            label_ids = np.full(len(column), len(labels))
            scores = np.zeros(len(column))
            valid_indices = np.flatnonzero(
                column.is_valid().to_numpy(zero_copy_only=False)
            )
            for rows, texts in iter_text_chunks(column.drop_null()) if labels else ():
                probs = subwords.predict(
                    weights.value, *subwords.compute_embedding_indices(splitter, texts)
                )
                label_ids[valid_indices[rows]], scores[valid_indices[rows]] = (
                    probs.argmax(1),
                    probs.max(1),
                )
            yield pa.StructArray.from_arrays(
                [languages.take(label_ids), scores], ["lang_pred", "score"]
            )

    return predict(when(_has_letter(), text_bytes()))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
