"""Freshness and data quality queries. Check failures are returned as rows, never raised."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from presstone.functions.scores import MAX_SCORE, MIN_SCORE
from presstone.functions.times import truncate_to_day
from presstone.operators import checks, freshness, reports
from presstone.operators.joins import salted_join
from presstone.operators.versions import article_dates, current_headlines, union_sources
from presstone.outlets import OUTLETS
from presstone.plans import gates
from presstone.plans.publish import rebuild
from presstone.queries.scenario import (
    HISTORY_CLOCK,
    read_history,
    read_sightings,
    warehouse_with_history,
)
from presstone.sources.scratch import stage


def source_freshness(
    spark: SparkSession, data_dir: str, clock: datetime = HISTORY_CLOCK
) -> DataFrame:
    """Report the age of each outlet's latest article: warn after 24 hours, fail after 48."""
    return gates.run_freshness_gate(
        warehouse_with_history(spark, data_dir), clock
    ).report


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's freshness status as of the end of each day."""
    return freshness.compute_freshness_history(read_sightings(spark, data_dir))


def quality_report_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for the 36 checks on the bronze and silver tables."""
    warehouse = warehouse_with_history(spark, data_dir)
    rebuild(warehouse, ["bronze", "silver"])
    return gates.run_quality_gate(
        warehouse, gates.silver_suites(warehouse), HISTORY_CLOCK
    ).report


def quality_report_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for the 23 checks on the gold tables."""
    warehouse = warehouse_with_history(spark, data_dir)
    rebuild(warehouse)
    return gates.run_quality_gate(
        warehouse, gates.gold_suites(warehouse), HISTORY_CLOCK
    ).report


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for all 59 checks after a full rebuild."""
    warehouse = warehouse_with_history(spark, data_dir)
    rebuild(warehouse)
    suites = gates.silver_suites(warehouse) + gates.gold_suites(warehouse)
    return gates.run_quality_gate(warehouse, suites, HISTORY_CLOCK).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver articles with nulls in required columns, one row per article and null column."""
    required_columns = ("source", "link", "headline", "published_at")
    silver = current_headlines(read_sightings(spark, data_dir))
    violations = checks.find_row_violations(
        silver, [checks.NotNull(column) for column in required_columns]
    )
    return violations.select("column_name", *required_columns)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate links in the silver, score and scored article tables."""
    silver, scores, scored_articles = _layers_without_text(spark, data_dir)
    tables = {"silver": silver, "scores": scores, "gold_articles": scored_articles}
    return _union_violations(checks.Unique("link"), tables)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown outlet codes in the silver and gold tables, with their row counts."""
    silver, _, scored_articles = _layers_without_text(spark, data_dir)
    tables = {"silver": silver, **_gold_tables(scored_articles)}
    return _union_violations(checks.AcceptedValues("source", [*OUTLETS]), tables)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links in the score and scored article tables with no matching article in silver."""
    silver, scores, scored_articles = _layers_without_text(spark, data_dir)
    tables = {"scores": scores, "gold_articles": scored_articles}
    return _union_violations(checks.Relationship("link", silver, "link"), tables)


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range scores and mean scores in the gold tables."""
    gold = _gold_tables(_layers_without_text(spark, data_dir)[2])
    null_link = lit(None).cast("string")
    null_date = lit(None).cast("date")
    columns_by_table = {
        "gold_articles": ("link", truncate_to_day("published_at"), "sentiment_score"),
        "gold_daily": (null_link, "article_date", "avg_sentiment_score"),
        "gold_total": (null_link, null_date, "avg_sentiment_score"),
    }
    tables = {
        name: gold[name]
        .select("source", *columns)
        .toDF("source", "link", "article_date", "score")
        for name, columns in columns_by_table.items()
    }
    return _union_violations(checks.Between("score", MIN_SCORE, MAX_SCORE), tables)


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which no rows were loaded for an outlet."""
    daily_loads = freshness.summarize_daily_loads(read_sightings(spark, data_dir)).drop(
        "newest"
    )
    return checks.Positive("rows_loaded").violations(daily_loads)


def _layers_without_text(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows of silver, the scores and the scored articles, omitting headline and body."""
    raw_articles, scores = read_history(spark, data_dir)
    silver = article_dates(raw_articles)
    return silver, scores, salted_join(scores, silver, "link")


def _gold_tables(scored_articles: DataFrame) -> dict[str, DataFrame]:
    scored_articles = stage(scored_articles)
    daily_tone = reports.daily_tone_from_scored(scored_articles)
    return {
        "gold_articles": scored_articles,
        "gold_daily": reports.sentiment_by_source_daily(daily_tone),
        "gold_total": reports.sentiment_by_source_total(daily_tone),
    }


def _union_violations(
    check: checks.Check, tables: Mapping[str, DataFrame]
) -> DataFrame:
    return union_sources(
        check.violations(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
