"""Approximate and machine learning queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from presstone.learning import tone_model, tone_words, topics
from presstone.operators import estimates
from presstone.queries.scenario import CUTOFF, read_history, read_sightings
from presstone.sources.scratch import create_scratch_dir
from presstone.sources.warehouse import Warehouse


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each outlet's weekly and overall distinct link counts from stored daily sketches."""
    sketches = estimates.build_daily_link_sketches(read_sightings(spark, data_dir))
    table = Warehouse.temporary(spark).link_sketches
    table.upsert(sketches, ["source", "load_date"])
    return estimates.distinct_links(table.read())


def approx_tone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper tone quantiles per outlet and week."""
    return estimates.estimate_tone_quantiles(*read_history(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each outlet's arrival lag, to help size the lookback window for late articles."""
    return estimates.estimate_arrival_lag(read_sightings(spark, data_dir))


def approx_frequent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency links, such as live pages, in each outlet's raw rows."""
    return estimates.find_frequent_links(read_sightings(spark, data_dir))


def sampled_tone_estimate(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate each outlet's mean tone from a 10% random sample of its scored articles."""
    sample = estimates.sample_scored_links(*read_history(spark, data_dir), seed)
    return estimates.estimate_mean_tone(
        Warehouse.temporary(spark).sampled_links.replace(sample)
    )


def learn_tone_scorer(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train a local tone model and return its predictions for the held-out articles."""
    sightings, scores = read_history(spark, data_dir)
    model_dir = create_scratch_dir(spark, "model")
    predictions, _ = tone_model.train_tone_scorer(sightings, scores, cutoff, model_dir)
    return predictions


def learn_tone_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sentiment lexicon of term weights on the scored headlines."""
    term_weights = tone_words.fit_term_weights(*read_history(spark, data_dir))
    return Warehouse.temporary(spark).learned_words.replace(term_weights)


def topic_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics to articles and aggregate tone by topic and outlet."""
    sightings, scores = read_history(spark, data_dir)
    return topics.aggregate_tone_by_topic(topics.assign_topics(sightings), scores)
