"""Document-level toxicity scoring and filtering with per-language thresholds."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from presstone.llm import text_cnn
from presstone.llm.batches import releases_memory, iter_text_chunks
from presstone.llm.corpus import stage_for_join, text_bytes
from presstone.llm.fitting import (
    SampleLimits,
    sample_balanced,
    calibrate_thresholds,
    fit,
)
from presstone.llm.words import WordSplitter, lower_alphanumeric


@dataclass(frozen=True)
class ToxicityModel:
    """CNN classifier weights and a decision ``threshold`` for each ``lang``."""

    weights: Broadcast
    thresholds: DataFrame

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``threshold`` and ``rejected`` for each document.

        The score depends only on the text, and null text is scored as an empty string. Languages
        without labelled rows default to a threshold of 0.5; null is treated as its own language.
        """
        return self._judged(documents).select(
            "row.doc_id", "score", "threshold", "rejected"
        )

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Filter out rejected documents, preserving all input columns."""
        return self._judged(documents).filter(~col("rejected")).select("row.*")

    def _judged(self, documents: DataFrame) -> DataFrame:
        scored = documents.select(
            struct("*").alias("row"), _predict_toxicity(self.weights).alias("score")
        )
        return (
            scored.join(
                self.thresholds, col("row.lang").eqNullSafe(col("lang")), "left"
            )
            .fillna(0.5, "threshold")
            .withColumn("rejected", col("score") >= col("threshold"))
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train a toxicity model on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The classifier is trained on a sample capped by ``limits``. Thresholds are calibrated to minimise
    errors on all labelled documents. Labels with a null ID or value are ignored, and an ID with
    conflicting labels is treated as toxic. If there are no toxic examples, nothing is rejected.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    texts = documents.select("doc_id", "text", "lang")
    weights = fit(
        texts.join(stage_for_join(sample_balanced(doc_labels, limits)), "doc_id"),
        text_cnn.train,
        limits,
    )
    scored = texts.join(stage_for_join(doc_labels), "doc_id").select(
        "lang",
        _predict_toxicity(weights).alias("score"),
        (col("label") == 1).alias("positive"),
    )
    return ToxicityModel(weights, calibrate_thresholds(scored, "lang"))


def _predict_toxicity(weights: Broadcast) -> Column:
    @arrow_udf("double")
    @releases_memory
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = WordSplitter(lower_alphanumeric)
        for batch in batches:
            scores = np.empty(len(batch))
            for row_indices, texts in iter_text_chunks(batch):
                features = text_cnn.compute_embedding_indices(splitter, texts)
                scores[row_indices] = text_cnn.predict(weights.value, *features)
            yield pa.array(scores)

    # The optimiser may copy a deterministic UDF into a filter, which would score each text twice.
    return score.asNondeterministic()(text_bytes())
