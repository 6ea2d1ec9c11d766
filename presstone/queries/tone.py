"""Queries for the sentiment reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from presstone.operators import reports, trends
from presstone.operators.joins import null_safe_join
from presstone.operators.reports import SOURCE_DATE_KEY
from presstone.operators.versions import article_dates, current_articles
from presstone.plans import load, publish, upkeep
from presstone.queries.scenario import (
    CUTOFF,
    split_at,
    read_history,
    warehouse_with_history,
)
from presstone.sources.warehouse import Warehouse


def articles_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of articles joined to their scores."""
    raw_articles, scores = read_history(spark, data_dir)
    scored_articles = reports.articles_scored(current_articles(raw_articles), scores)
    return Warehouse.temporary(spark).gold_articles.replace(scored_articles)


def sentiment_by_source_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: mean sentiment and scored article count per outlet and day.

    Rows are sorted by date, descending.
    """
    report = reports.sentiment_by_source_daily(_daily_tone(spark, data_dir))
    return reports.sort_daily_report(
        Warehouse.temporary(spark).gold_daily.replace(report)
    )


def sentiment_by_source_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's all-time mean sentiment and scored article count."""
    report = reports.sentiment_by_source_total(_daily_tone(spark, data_dir))
    return Warehouse.temporary(spark).gold_total.replace(report)


def backfill_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily report from daily incremental loads with the one from a full refresh."""
    warehouse = warehouse_with_history(spark, data_dir)
    load.load_daily_batches(warehouse.bronze, warehouse.raw.read())
    daily_tone = reports.daily_tone(
        load.build_silver(warehouse), warehouse.scores.read()
    )
    warehouse.gold_daily.replace(reports.sentiment_by_source_daily(daily_tone))
    return publish.backfill(warehouse)


def merge_daily_report(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build the daily report as of the cutoff, then merge in the remaining rows.

    ``previous_articles`` holds the article count before the merge.
    """
    warehouse = Warehouse.temporary(spark)
    raw_articles, scores = read_history(spark, data_dir)
    old_articles, new_articles = split_at(raw_articles, "loaded_at", cutoff)
    old_scores, new_scores = split_at(scores, "scored_at", cutoff)

    upkeep.merge_daily_report(warehouse, old_articles, old_scores, load_id="history")
    previous_report = warehouse.gold_daily.read()
    upkeep.merge_daily_report(warehouse, new_articles, new_scores, load_id="arrivals")

    previous_counts = previous_report.select(
        *SOURCE_DATE_KEY, col("total_articles").alias("previous_articles")
    )
    return null_safe_join(
        warehouse.gold_daily.read(), previous_counts, SOURCE_DATE_KEY, "left"
    )


def sentiment_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's seven-day moving average sentiment and the previous week's value."""
    return trends.sentiment_rolling_week(_daily_tone(spark, data_dir))


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sentiment by week, by month and over all time, per outlet and across all outlets."""
    return reports.sentiment_rollup(_daily_tone(spark, data_dir))


def outlet_tone_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's daily sentiment minus that of all other outlets."""
    return trends.outlet_tone_gap(_daily_tone(spark, data_dir))


def outlet_tone_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlation of daily sentiment between outlets."""
    return trends.outlet_tone_correlation(_daily_tone(spark, data_dir))


def outlet_tone_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each outlet's bias, adjusted for overall sentiment on the days it published."""
    return trends.outlet_tone_adjusted(_daily_tone(spark, data_dir))


def outlet_tone_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sentiment per outlet with a 95% confidence interval, to tell bias from noise."""
    return trends.outlet_tone_intervals(_daily_tone(spark, data_dir))


def tone_shift_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an outlet's sentiment deviates sharply from its previous two weeks."""
    return trends.tone_shift_days(_daily_tone(spark, data_dir))


def extreme_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most negative and five most positive articles per outlet and week."""
    return reports.extreme_articles(*read_history(spark, data_dir))


def tone_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's score distribution over eight buckets, from negative to positive."""
    return reports.tone_distribution(*read_history(spark, data_dir))


def headline_term_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sentiment per outlet and headline term."""
    return reports.headline_term_tone(*read_history(spark, data_dir))


def _daily_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_articles, scores = read_history(spark, data_dir)
    return reports.daily_tone(article_dates(raw_articles), scores)
