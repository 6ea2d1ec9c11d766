"""Topic modelling for articles, and comparison of outlet tone within each topic.

Topics are found by correspondence analysis. Terms of the same topic co-occur more often than
expected by chance, so the leading eigenvectors of the residual matrix embed them close together.
Terms that are not topic-specific end up near the origin, so no stop word list is needed.

The full vocabulary is used. Terms are hashed into a fixed number of buckets, and the residual
matrix is never materialized: each pass over the articles multiplies it by a few axes, without
shuffling terms. Noisy buckets are soft-thresholded between passes, so the few terms of a topic are
found even among thousands of more frequent ones.
"""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    create_map,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from presstone.functions.markup import strip_html
from presstone.functions.text import terms
from presstone.operators.reports import mean_score, roll_up_tone, aggregate_tone
from presstone.operators.versions import ARTICLE_KEY, current_articles
from presstone.sources.scratch import stage

# Collected and broadcast matrices are bounded by buckets x components, regardless of corpus size.
_NUM_HASH_BUCKETS = 1 << 18
_MIN_COMPONENTS = 64

_POWER_ITERATIONS = 8
# A bucket is suppressed unless its distance from the origin exceeds this multiple of the median.
_NOISE_THRESHOLD_FACTOR = 1.1
# Additive smoothing: weight each term as if it occurred in this extra share and number of articles.
# Otherwise the rare terms in a few duplicates of one article would form the strongest topic.
_RARE_SHARE, _RARE_ARTICLES = 0.01, 10
_WORDS_PER_TOPIC = 5
# Topic directions are seeded from the most informative buckets, then refined using all buckets.
_SEEDS_PER_TOPIC = 15
_REFINEMENT_ITERATIONS = 5


def assign_topics(sightings: DataFrame, topics: int = 12) -> DataFrame:
    """Return the ``topic`` number and its ``top_terms`` for each article that has a link.

    Uses the headline and the full body. The topic is null if none of the article's terms ever
    co-occurs with another term.
    """
    text = strip_html(concat_ws(" ", "headline", "body"))
    linked = current_articles(sightings.filter(isnotnull("link")))
    buckets = transform(
        "terms", lambda term: pmod(xxhash64(term), lit(_NUM_HASH_BUCKETS)).cast("int")
    )
    tokenized = linked.select(*ARTICLE_KEY, terms(text).alias("terms"))
    articles = stage(tokenized.withColumn("slots", array_distinct(buckets)))

    row_sums = _multiply_co_occurrence(
        articles, np.arange(_NUM_HASH_BUCKETS), np.ones((_NUM_HASH_BUCKETS, 1))
    )
    used = np.flatnonzero(row_sums)
    multiply = functools.partial(_multiply_co_occurrence, articles, used)
    weights = _fit_topic_weights(multiply, row_sums[used], articles.count(), topics)
    assignments = stage(
        articles.select(*ARTICLE_KEY, "terms", _predict_topic(articles, used, weights))
    )
    labels = create_map(
        *(lit(value) for row in _get_top_terms(assignments).collect() for value in row)
    )
    top_terms = labels.cast("map<int, string>")[col("topic")].alias("top_terms")
    return assignments.select(*ARTICLE_KEY, "topic", top_terms)


def aggregate_tone_by_topic(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each outlet's mean score per topic and its difference from the topic mean.

    ``articles`` is the output of ``assign_topics``.
    """
    link_tone = aggregate_tone(scores.filter(isnotnull("sentiment_score")), "link")
    topic_window = Window.partitionBy("topic")
    topic_articles = F.sum("score_count").over(topic_window)
    topic_avg = F.sum("score_sum").over(topic_window) / topic_articles
    return roll_up_tone(
        articles.join(link_tone, "link"), "topic", "top_terms", "source"
    ).select(
        "topic",
        "top_terms",
        "source",
        col("score_count").alias("articles"),
        mean_score().alias("outlet_avg"),
        topic_articles.alias("topic_articles"),
        topic_avg.alias("topic_avg"),
        (mean_score() - topic_avg).alias("tone_gap"),
    )


def _fit_topic_weights(
    multiply_co_occurrence: Callable[[np.ndarray], np.ndarray],
    row_sums: np.ndarray,
    articles: int,
    topics: int,
) -> np.ndarray:
    """Fit bucket-by-topic weights, given the co-occurrence ``row_sums`` as a column vector."""
    if not len(row_sums):
        return np.zeros((0, 1))
    scale = np.sqrt(row_sums + _RARE_SHARE * articles + _RARE_ARTICLES)
    rng = np.random.default_rng(0)
    axes = rng.standard_normal(
        (len(row_sums), max(_MIN_COMPONENTS, 2 * topics)), np.float32
    )
    for iterations_left in reversed(range(_POWER_ITERATIONS)):
        axes = axes / scale
        coords = (
            multiply_co_occurrence(axes)
            - row_sums * (row_sums.T @ axes) / row_sums.sum()
        ) / scale
        distance = (
            np.linalg.norm(coords, axis=1, keepdims=True) * scale / np.sqrt(row_sums)
        )
        threshold = _NOISE_THRESHOLD_FACTOR * np.quantile(
            distance, 0.5, weights=row_sums, method="inverted_cdf"
        )
        denoised = coords * np.clip(
            1 - threshold / np.maximum(distance, 1e-12), 0.01, 1
        )
        # The extra axes only aid convergence. Truncate to the leading ones halfway through.
        if iterations_left <= _POWER_ITERATIONS // 2:
            axes, _, rotation = np.linalg.svd(denoised, full_matrices=False)
            axes = axes[:, :topics]
            coords = coords @ rotation[: max(topics - 1, 1)].T
        else:
            axes = denoised / max(np.abs(denoised).max(), 1e-12)

    seeds = np.argsort(-np.linalg.norm(coords, axis=1))[: topics * _SEEDS_PER_TOPIC]
    directions = _cluster_directions(coords[seeds], topics)
    for _ in range(_REFINEMENT_ITERATIONS):
        loadings = coords @ directions.T
        assignment_weights = np.where(
            loadings == loadings.max(axis=1, keepdims=True), loadings**3, 0
        )
        directions = _l2_normalize(assignment_weights.T @ coords)
    return coords @ directions.T / scale


def _multiply_co_occurrence(
    articles: DataFrame, used: np.ndarray, axes: np.ndarray
) -> np.ndarray:
    """Multiply the co-occurrence matrix by ``axes``, which has one row per ``used`` bucket.

    Pairs in long articles are down-weighted.
    """
    sc = articles.sparkSession.sparkContext
    broadcast_axes = sc.broadcast((used, axes.astype(np.float32)))
    columns = [f"axis_{i}" for i in range(axes.shape[1])]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buckets, factors = broadcast_axes.value
        products = np.zeros(factors.shape)
        for batch in batches:
            for rows in _iter_bucket_indices(batch["slots"], buckets):
                article_factors = factors[rows]
                products[rows] += (article_factors.sum(axis=0) - article_factors) / max(
                    len(rows), 1
                )
        nonzero_rows = np.flatnonzero(products.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *products[nonzero_rows].T.astype(np.float32)],
            ["row", *columns],
        )

    # Compute one partial product per core, not per input split, to keep the aggregation small.
    coalesced = articles.select("slots").coalesce(sc.defaultParallelism)
    partial_products = coalesced.mapInArrow(
        multiply_partition, "row long" + "".join(f", {c} float" for c in columns)
    )
    table = (
        partial_products.groupBy("row")
        .agg(*(F.sum(c).cast("float") for c in columns))
        .toArrow()
    )
    broadcast_axes.destroy()
    products = np.zeros(axes.shape, np.float32)
    products[table["row"].to_numpy()] = np.column_stack(table.columns[1:])
    return products


def _iter_bucket_indices(
    bucket_lists: pa.Array, used: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices of each article's buckets in ``used``, skipping unused buckets."""
    bucket_to_index = np.full(_NUM_HASH_BUCKETS, -1)
    bucket_to_index[used] = np.arange(len(used))
    for buckets in bucket_lists.to_numpy(zero_copy_only=False):
        rows = bucket_to_index[buckets]
        yield rows[rows >= 0]


def _predict_topic(
    articles: DataFrame, used: np.ndarray, weights: np.ndarray
) -> Column:
    broadcast_model = articles.sparkSession.sparkContext.broadcast((used, weights))

    @arrow_udf("int")
    def predict(bucket_lists: pa.Array) -> pa.Array:
        buckets, topic_weights = broadcast_model.value
        article_weights = (
            topic_weights[rows] for rows in _iter_bucket_indices(bucket_lists, buckets)
        )
        return pa.array(
            [w.sum(0).argmax() + 1 if len(w) else None for w in article_weights],
            "int32",
        )

    return predict("slots").alias("topic")


def _get_top_terms(assignments: DataFrame) -> DataFrame:
    """Return each topic's most overrepresented terms, relative to their overall frequency."""
    occurrences = assignments.dropna(subset="topic").select(
        "topic", explode("terms").alias("term")
    )
    counts = stage(occurrences.groupBy("topic", "term").count())
    topic_totals = counts.groupBy("topic").agg(F.sum("count").alias("topic_uses"))
    term_total = F.sum("count").over(Window.partitionBy("term"))
    expected = term_total * (col("topic_uses") / counts.agg(F.sum("count")).scalar())
    rank_window = Window.partitionBy("topic").orderBy(desc("excess"), "term")
    ranked = (
        counts.join(topic_totals, "topic")
        .withColumn("excess", col("count") * log(col("count") / expected))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= _WORDS_PER_TOPIC)
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    return ranked.groupBy("topic").agg(array_join(sorted_terms, " "))


def _cluster_directions(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Cluster points agglomeratively by direction, and return a unit vector per cluster."""
    sums = points.copy()
    while len(sums) > num_clusters:
        norms = np.linalg.norm(sums, axis=1)
        merged_sq_norms = norms[:, None] ** 2 + norms**2 + 2 * sums @ sums.T
        merge_cost = norms[:, None] + norms - np.sqrt(np.maximum(merged_sq_norms, 0))
        np.fill_diagonal(merge_cost, np.inf)
        target, source = np.unravel_index(merge_cost.argmin(), merge_cost.shape)
        sums[target] += sums[source]
        sums = np.delete(sums, source, axis=0)
    return _l2_normalize(sums)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
