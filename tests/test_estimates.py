"""Test that approximate aggregates stay within their error bounds of the exact results."""

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from presstone.operators import estimates
from presstone.queries import estimates as queries
from presstone.queries.layers_sql import LAYERS
from presstone.queries.scenario import read_history
from tests.helpers import run_sql


def values_by_key(data_dir, sql):
    groups = defaultdict(list)
    for *key, value in run_sql(data_dir, f"WITH {LAYERS} {sql}")[1]:
        groups[tuple(key)].append(value)
    return groups


def assert_quantiles(result_df, groups, probabilities, rank_error):
    rows = result_df.collect()
    assert len(rows) == len(groups)
    for *key, count, low, middle, high in rows:
        values = groups[tuple(key)]
        assert count == len(values) and low <= middle <= high
        for probability, estimate in zip(probabilities, (low, middle, high)):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / count
                <= probability + rank_error
            )
            assert (
                sum(value <= estimate for value in values) / count
                >= probability - rank_error
            )


def test_tone_quantiles(spark, data_dir):
    scores = values_by_key(
        data_dir,
        """SELECT source, date_trunc('week', published_at)::DATE, sentiment_score FROM gold_articles
           WHERE published_at IS NOT NULL AND sentiment_score IS NOT NULL""",
    )
    assert_quantiles(
        queries.approx_tone_quantiles(spark, data_dir), scores, (0.1, 0.5, 0.9), 0.01
    )


def test_arrival_lag(spark, data_dir):
    lags = values_by_key(
        data_dir,
        """SELECT source, (epoch_us(min(loaded_at)) - epoch_us(min(published_at))) / 1e6
           FROM raw_articles WHERE link IS NOT NULL AND published_at IS NOT NULL
           GROUP BY source, link""",
    )
    assert_quantiles(
        queries.approx_arrival_lag(spark, data_dir), lags, (0.5, 0.9, 0.99), 0.002
    )


def test_distinct_links(spark, data_dir):
    links = values_by_key(
        data_dir,
        """SELECT source, unnest([date_trunc('week', loaded_at)::DATE, NULL]), link
           FROM raw_articles WHERE link IS NOT NULL""",
    )
    rows = queries.approx_distinct_links(spark, data_dir).collect()
    assert len(rows) == len(links)
    for source, week, row_count, estimate in rows:
        assert row_count == len(links[source, week])
        assert estimate == pytest.approx(len(set(links[source, week])), rel=0.05, abs=2)


def test_frequent_links(spark, data_dir):
    links = values_by_key(
        data_dir, "SELECT source, link FROM raw_articles WHERE link IS NOT NULL"
    )
    rows_by_key = {
        row[:2]: row for row in queries.approx_frequent_links(spark, data_dir).collect()
    }
    for (source,), source_links in links.items():
        for link, count in Counter(source_links).items():
            if row := rows_by_key.pop((source, link), None):
                assert row.source_rows == len(source_links) and count >= 0.001 * len(
                    source_links
                )
                assert abs(row.sightings - count) <= 0.001 * len(source_links)
            else:
                assert count <= 0.002 * len(source_links)
    assert not rows_by_key


def test_frequent_links_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    unique_link = col("id").cast("string")
    link = when(bucket < 21, "often").when(bucket < 30, "seldom").otherwise(unique_link)
    raw_df = spark.range(400_000).select(lit("bbc").alias("source"), link.alias("link"))
    (row,) = estimates.find_frequent_links(raw_df).collect()
    assert row.link == "often" and abs(row.sightings - 21 * 40) <= 400


def test_sampled_tone(spark, data_dir):
    scores = values_by_key(
        data_dir,
        "SELECT source, sentiment_score FROM silver JOIN valid_scores USING (link)",
    )
    rows = queries.sampled_tone_estimate(spark, data_dir).collect()
    assert len(rows) == len(scores)
    for source, article_count, sample_size, estimate in rows:
        population = scores[(source,)]
        assert article_count == len(population)
        assert sample_size == min(
            article_count, max(100, math.ceil(article_count / 10))
        )
        tolerance = (
            0
            if sample_size == article_count
            else 5 * statistics.pstdev(population) / math.sqrt(sample_size)
        )
        assert abs(estimate - statistics.mean(population)) <= tolerance + 1e-9


def test_sample_depends_on_seed_not_partitioning(spark, sample_dir):
    raw_df, scores_df = read_history(spark, sample_dir)

    def collect_sample(df, seed):
        return set(estimates.sample_scored_links(df, scores_df, seed).collect())

    assert (
        collect_sample(raw_df, 1)
        == collect_sample(raw_df.repartition(7), 1)
        != collect_sample(raw_df, 2)
    )
