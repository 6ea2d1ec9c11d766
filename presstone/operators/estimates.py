"""Approximate aggregations using fixed-size sketches and deterministic sampling."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from presstone.functions.times import truncate_to_day, seconds_between, truncate_to_week
from presstone.operators.joins import salted_join
from presstone.operators.ordered import with_running_total
from presstone.operators.scoring import valid_scores
from presstone.operators.versions import ARTICLE_KEY, article_dates, article_keys

# 2^14 HyperLogLog registers give a standard error of 0.8 percent in at most 16 KB.
_SKETCH_BITS = 14

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000

# Number of tasks in the first stage of merging one outlet's frequent-items sketches.
_MERGE_TASKS = 512


def build_daily_link_sketches(sightings: DataFrame) -> DataFrame:
    """Return the sighting count and a mergeable HLL sketch of links per outlet and load date."""
    return (
        sightings.filter(isnotnull("link"))
        .groupBy("source", truncate_to_day("loaded_at").alias("load_date"))
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg(xxhash64("link"), _SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_links(sketches: DataFrame) -> DataFrame:
    """Estimate distinct links per outlet and week from daily sketches; a null week is the total."""
    sketches_with_week = sketches.withColumn(
        "load_week", explode(array(truncate_to_week("load_date"), lit(None)))
    )
    return sketches_with_week.groupBy("source", "load_week").agg(
        F.sum("sightings").alias("sightings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_links"),
    )


def estimate_tone_quantiles(sightings: DataFrame, scores: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 sentiment scores per outlet and week."""
    dated_articles = article_dates(sightings).filter(isnotnull("published_at"))
    scored_articles = salted_join(
        scores.filter(isnotnull("sentiment_score")), dated_articles, "link"
    )
    group_keys = ["source", truncate_to_week("published_at").alias("week_start")]
    return _aggregate_quantiles(
        scored_articles, group_keys, "sentiment_score", p10=0.1, p50=0.5, p90=0.9
    )


def estimate_arrival_lag(sightings: DataFrame) -> DataFrame:
    """Estimate per-outlet percentiles of the lag from earliest publication to first load."""
    lags = (
        sightings.filter(isnotnull("link") & isnotnull("published_at"))
        .groupBy(*ARTICLE_KEY)
        .agg(seconds_between(F.min("published_at"), F.min("loaded_at")).alias("lag"))
    )
    return _aggregate_quantiles(
        lags, ["source"], "lag", p50_seconds=0.5, p90_seconds=0.9, p99_seconds=0.99
    )


def find_frequent_links(sightings: DataFrame, support: float = 0.002) -> DataFrame:
    """Find links whose fraction of their outlet's sightings exceeds ``support``.

    False positives are possible, but never below half of ``support``. Frequent-items sketches are
    built in one pass and merged in two stages so that no task receives all of an outlet's sketches.
    They are sized for an error below a quarter of ``support``, and links are kept if their
    estimated frequency exceeds three quarters of it.
    """
    top_k = lit(math.ceil(2 / support))
    max_items_tracked = lit(math.ceil(16 / support))
    sketch = call_function("approx_top_k_accumulate", col("link"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_links = call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        sightings.filter(isnotnull("link"))
        .groupBy("source", spark_partition_id() % _MERGE_TASKS)
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("source")
        .agg(top_links.alias("top_links"), F.sum("rows").alias("source_rows"))
        .select("source", inline("top_links").alias("link", "sightings"), "source_rows")
        .filter(col("sightings") > 0.75 * support * col("source_rows"))
    )


def sample_scored_links(
    sightings: DataFrame,
    scores: DataFrame,
    seed: int,
    downsample_factor: int = 10,
    min_size: int = 100,
) -> DataFrame:
    """Draw an exact-size uniform sample of each outlet's scored links, without replacement.

    Links with the lowest seeded hashes are selected, so the sample depends on the seed and not on
    input order or partitioning. ``articles`` is the outlet's population size.
    """
    population = article_keys(sightings).join(
        valid_scores(scores).drop("scored_at"), "link"
    )
    sort_keys = [xxhash64(lit(seed).cast("long"), *ARTICLE_KEY), "link"]
    sample_size = greatest(ceil(col("group_total") / downsample_factor), lit(min_size))
    return (
        with_running_total(population, ["source"], sort_keys, lit(1))
        .filter(col("running_total") <= sample_size)
        .select(*ARTICLE_KEY, "sentiment_score", col("group_total").alias("articles"))
    )


def estimate_mean_tone(sample: DataFrame) -> DataFrame:
    """Estimate each outlet's mean sentiment score from its sampled links."""
    return sample.groupBy("source", "articles").agg(
        count("*").alias("sample_size"), avg("sentiment_score").alias("estimated_avg")
    )


def _aggregate_quantiles(
    df: DataFrame,
    group_keys: list[str | Column],
    value_col: str,
    **probabilities: float,
) -> DataFrame:
    quantiles = percentile_approx(
        value_col, [*probabilities.values()], _QUANTILE_ACCURACY
    )
    return df.groupBy(*group_keys).agg(
        count("*").alias("articles"),
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
    )
