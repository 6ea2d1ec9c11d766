"""Split articles into valid rows and rows that would fail a data quality check."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from presstone.operators.versions import ARTICLE_KEY
from presstone.outlets import OUTLETS


def filter_valid_articles(
    articles: DataFrame, sources: Collection[str] = OUTLETS
) -> DataFrame:
    """Return rows that have a link, a headline, a publication time and a known source."""
    return articles.filter(_rejection_reason(sources).isNull())


def filter_invalid_articles(
    articles: DataFrame, sources: Collection[str] = OUTLETS
) -> DataFrame:
    """Return rows that fail validation, with the first failed check as the ``reason``."""
    return articles.withColumn("reason", _rejection_reason(sources)).filter(
        isnotnull("reason")
    )


def find_duplicate_link_articles(
    articles: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Return articles dropped when deduplicating links across sources, with a ``reason``."""
    duplicates = articles.join(
        deduplicated.select(*ARTICLE_KEY), [*ARTICLE_KEY], "left_anti"
    )
    return duplicates.withColumn("reason", lit("shared_link"))


def _rejection_reason(sources: Collection[str]) -> Column:
    return (
        when(isnull("link"), "null_link")
        .when(isnull("headline"), "null_headline")
        .when(isnull("published_at"), "undated")
        .when(isnull("source") | ~col("source").isin(*sources), "unknown_source")
    )
