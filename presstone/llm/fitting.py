"""Shared classifier utilities: fit on a bounded sample and calibrate on all labelled rows."""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from presstone.llm.batches import limit_batch_bytes, releases_memory, iter_text_chunks
from presstone.llm.corpus import stage_for_join, text_bytes
from presstone.sources.scratch import stage

Weights = dict[str, np.ndarray]

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample. Examples are selected by hash and never truncated."""

    rows: int = 10_000
    characters: int = 32_000_000


def sample_balanced(labelled: DataFrame, limits: SampleLimits) -> DataFrame:
    """Downsample by a hash of ``doc_id``, giving each ``label`` an equal share of the row limit."""
    counts = stage_for_join(
        labelled.groupBy("label").agg(count("*").alias("label_rows"))
    )
    rows_per_label = limits.rows / max(counts.count(), 1)
    uniform_hash = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    is_sampled = uniform_hash * col("label_rows") < rows_per_label
    return labelled.join(counts, "label").filter(is_sampled).drop("label_rows")


def fit(
    examples: DataFrame,
    train: Callable[[list[str], list], Weights],
    limits: SampleLimits,
) -> Broadcast:
    """Run ``train(texts, labels)`` in a single task and broadcast the fixed-size weights.

    Examples are deduplicated and sorted by a content hash, so task retries and job reruns produce
    the same weights.
    """

    @releases_memory
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        labels = []
        remaining_chars = limits.characters
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                for text, label in zip(chunk, batch["label"][rows].to_pylist()):
                    if len(texts) < limits.rows and len(text) <= remaining_chars:
                        texts.append(text)
                        labels.append(label)
                        remaining_chars -= len(text)
        weights = train(texts, labels)
        buffer = io.BytesIO()
        texts.clear()
        np.savez(buffer, **weights)
        yield pa.record_batch({"weights": [buffer.getvalue()]})

    limit_batch_bytes(examples.sparkSession)
    deduplicated = examples.select(text_bytes().alias("text"), "label").distinct()
    sorted_examples = deduplicated.repartition(1).sortWithinPartitions(
        xxhash64("text", "label")
    )
    fitted = sorted_examples.mapInArrow(train_partition, "weights binary").collect()
    # Spark launches no task when it can determine that the input is empty.
    weights = dict(np.load(io.BytesIO(fitted[0].weights))) if fitted else train([], [])
    return examples.sparkSession.sparkContext.broadcast(weights)


def calibrate_thresholds(
    scored: DataFrame, key: str, false_positive_cost: float = 1.0
) -> DataFrame:
    """Find the lowest-cost ``threshold`` on ``score`` for predicting ``positive``, per ``key``.

    A false negative costs 1. Thresholds range from 0.01 to 0.99, with a penalty of up to two false
    negatives for deviating from 0.5, so a key with few rows stays near 0.5. Costs are computed from
    a histogram of all rows.
    """
    steps = explode(sequence(lit(0), lit(_THRESHOLD_STEPS))).alias("step")
    histogram = stage(
        scored.groupBy(key, floor(col("score") * _THRESHOLD_STEPS).alias("step")).agg(
            count_if("positive").alias("yes"), count_if(~col("positive")).alias("no")
        )
    )
    step_grid = histogram.select(key).distinct().select(key, steps)
    step_window = Window.partitionBy(key).orderBy("step")
    false_negatives = F.sum("yes").over(
        step_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    false_positives = F.sum("no").over(
        step_window.rangeBetween(0, Window.unboundedFollowing)
    )
    threshold = col("step") / _THRESHOLD_STEPS
    error_cost = (
        zeroifnull(false_negatives) + zeroifnull(false_positives) * false_positive_cost
    )
    costs = histogram.unionByName(step_grid, allowMissingColumns=True).select(
        key,
        (error_cost + 4 * F.abs(threshold - 0.5)).alias("cost"),
        threshold.alias("threshold"),
    )
    best_threshold = F.min(struct("cost", "threshold"))["threshold"].alias("threshold")
    return stage_for_join(
        costs.filter(~col("threshold").isin(0.0, 1.0)).groupBy(key).agg(best_threshold)
    )
