"""Deduplicate raw article records (``sightings``) into current versions or a revision history.

Articles are keyed by source and link. Both are matched exactly, and all null links within a source
count as one article.
"""

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when, xxhash64

from presstone import schemas
from presstone.functions.text import digest
from presstone.operators.keyed import (
    SortOrder,
    first_per_key,
    timestamp_desc,
    nulls_last,
)
from presstone.operators.ordered import with_adjacent_rows

ARTICLE_KEY = ("source", "link")


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def text_order(articles: DataFrame) -> SortOrder:
    """Return an ascending sort order on headline, then body, skipping missing columns.

    Omitting the body never changes which headline sorts first, so jobs that don't need it can drop
    it before any shuffle.
    """
    return nulls_last(
        *(column for column in ("headline", "body") if column in articles.columns)
    )


def version_order(articles: DataFrame) -> SortOrder:
    """Return a sort order that puts the latest version first, breaking ties by text.

    Null publication times sort first so that undated versions reach the data quality checks.
    """
    return [timestamp_desc("published_at"), *text_order(articles)]


def latest_per_link_source(sightings: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Return each article's current version, with named ``aggregates`` over all of its records."""
    # Links share long prefixes, so sorting by a hash first avoids most string comparisons.
    hashed = sightings.withColumn("_hash", xxhash64(*ARTICLE_KEY))
    keys = ["_hash", *ARTICLE_KEY]
    return first_per_key(hashed, keys, version_order(sightings), **aggregates).drop(
        "_hash"
    )


def current_articles(sightings: DataFrame) -> DataFrame:
    """Return the article columns of each current version, as stored by a full refresh."""
    return latest_per_link_source(sightings.select(*schemas.ARTICLES.names))


def current_headlines(sightings: DataFrame) -> DataFrame:
    """Return ``current_articles`` without reading or shuffling the body column."""
    return latest_per_link_source(
        sightings.select(*ARTICLE_KEY, "headline", "published_at")
    )


def latest_per_link(articles: DataFrame) -> DataFrame:
    """Return the latest row per link across sources, breaking ties by ascending source and text."""
    order = [
        timestamp_desc("published_at"),
        *nulls_last("source"),
        *text_order(articles),
    ]
    return first_per_key(articles, ["link"], order)


def merge_sighting_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per article.

    Each row holds a version plus ``sightings``, ``first_seen`` and ``last_seen``. The output can be
    merged again, so a streaming job can update it incrementally.
    """
    return latest_per_link_source(
        summaries,
        sightings=F.sum("sightings"),
        first_seen=F.min("first_seen"),
        last_seen=F.max("last_seen"),
    )


def current_published_at() -> Column:
    """Return an aggregate expression for the publication time of a group's current version."""
    has_no_nulls = count("published_at") == count("*")
    return when(has_no_nulls, F.max("published_at")).alias("published_at")


def article_keys(sightings: DataFrame) -> DataFrame:
    """Return the distinct (source, link) pairs."""
    return sightings.select(*ARTICLE_KEY).distinct()


def article_dates(sightings: DataFrame) -> DataFrame:
    """Return each article's current publication time without reading or shuffling its text."""
    return sightings.groupBy(*ARTICLE_KEY).agg(current_published_at())


def article_revisions(sightings: DataFrame) -> DataFrame:
    """Return numbered versions with change flags for articles that have multiple versions.

    A version is a distinct headline, body and publication time. A live page can have any number of
    versions, so numbering is split across partitions and bodies are compared by SHA-256 digest.
    """
    versions = (
        sightings.filter(col("link").isNotNull())
        .groupBy(*ARTICLE_KEY, "headline", "body", "published_at")
        .agg(
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
            count("*").alias("sightings"),
        )
        .withColumn("body_digest", digest(col("body")))
    )
    history = with_adjacent_rows(
        versions,
        ARTICLE_KEY,
        order=["first_seen", *nulls_last("published_at", "headline"), isnull("body")],
        columns=["first_seen", "headline", "body_digest"],
        tie_break=["body"],
    )
    has_previous = isnotnull("previous")
    has_next = isnotnull("next")

    def has_changed(column: str) -> Column:
        return has_previous & ~col(column).eqNullSafe(col("previous")[column])

    return history.filter(has_previous | has_next).select(
        *ARTICLE_KEY,
        col("place").cast("int").alias("version_number"),
        "headline",
        "published_at",
        "first_seen",
        "last_seen",
        col("next.first_seen").alias("next_seen"),
        "sightings",
        has_changed("headline").alias("headline_changed"),
        has_changed("body_digest").alias("body_changed"),
    )
