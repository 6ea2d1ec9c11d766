"""Streaming queries that process all available input and return the sink table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from presstone.operators.extraction import conform_articles
from presstone.plans.score import ScoringRun
from presstone.queries.scenario import HISTORY_CLOCK
from presstone.scorers import WordListScorer
from presstone.sources.inputs import InputTables
from presstone.sources.warehouse import Warehouse
from presstone.streaming import articles, monitors, tone


def ingest_payloads_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed payloads and return each article with its source payload and position."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    payloads = inputs.stream("landed_payloads")
    articles.ingest_payloads_stream(
        warehouse, payloads, inputs.landing
    ).awaitTermination()
    return conform_articles(warehouse.raw.read())


def load_incremental_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's raw articles incrementally by high-water mark and return the bronze table."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    articles.load_incremental_stream(
        warehouse, inputs.stream("raw_articles")
    ).awaitTermination()
    return warehouse.bronze.read()


def latest_articles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's current version, occurrence count, and first and last seen times."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    articles.latest_articles_stream(
        warehouse, inputs.stream("raw_articles")
    ).awaitTermination()
    return warehouse.tracked_articles.read()


def score_articles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first occurrence of each unscored link with the word-list scorer."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.scores.point_at(inputs.path("article_scores"))
    scorer = WordListScorer(inputs.read("tone_words"))
    tone.score_articles_stream(
        warehouse, inputs.stream("raw_articles"), scorer
    ).awaitTermination()
    new_scores = ScoringRun(warehouse.score_attempts.read()).scores
    return new_scores.withColumnRenamed("scored_at", "first_seen")


def scores_in_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each article was scored within 48 hours of first being loaded."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raw_articles = inputs.stream("raw_articles")
    scores = inputs.stream("article_scores")
    monitors.score_timeliness_stream(warehouse, raw_articles, scores).awaitTermination()
    return warehouse.score_matches.read()


def sentiment_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sentiment report incrementally from the raw article and score streams."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raw_articles = inputs.stream("raw_articles")
    scores = inputs.stream("article_scores")
    tone.sentiment_daily_stream(warehouse, raw_articles, scores).awaitTermination()
    return warehouse.gold_daily.read()


def feed_outages_stream(
    spark: SparkSession, data_dir: str, clock: datetime = HISTORY_CLOCK
) -> DataFrame:
    """Detect outages in which no rows were loaded for an outlet for more than 24 hours."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raw_articles = inputs.stream("raw_articles")
    monitors.feed_outages_stream(
        warehouse, raw_articles, lambda: clock
    ).awaitTermination()
    return warehouse.outages.read()


def quality_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null fields, blank bodies and future dates per outlet and load date."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    monitors.quality_monitor_stream(
        warehouse, inputs.stream("raw_articles")
    ).awaitTermination()
    return warehouse.load_quality.read()
