"""Article extraction from parsed responses of all formats into a single table."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from presstone import schemas
from presstone.functions.markup import unescape_html
from presstone.operators.paging import RESULT_LIMIT, search_results
from presstone.operators.responses import is_from_outlets, explode_entries
from presstone.operators.salvage import recover_entries
from presstone.operators.scraping import resolve_links, scraped_entries
from presstone.operators.versions import union_sources
from presstone.outlets import (
    CONTENT_API,
    LINKED_FEED,
    OUTLETS,
    RSS_FEED,
    SEARCH_API,
    Outlets,
    filter_outlets_by_format,
)


@dataclass(frozen=True)
class ExtractionRules:
    """Extraction settings: each outlet's format, the search result limit, and whether to recover
    complete items from malformed feeds."""

    outlets: Outlets = field(default_factory=lambda: OUTLETS)
    result_limit: int = RESULT_LIMIT
    salvage_feeds: bool = False


def conform_articles(entries: DataFrame) -> DataFrame:
    """Select the lineage columns (``payload_id``, ``position``) followed by the article columns."""
    return entries.select("payload_id", "position", *schemas.ARTICLES.names)


def decode_teasers(entries: DataFrame) -> DataFrame:
    """Unescape HTML entities in feed bodies, which contain HTML embedded in XML."""
    return entries.withColumn("body", unescape_html(col("body")))


def extract_articles(
    responses: DataFrame,
    lookups: DataFrame,
    pages: DataFrame,
    rules: ExtractionRules = ExtractionRules(),
) -> DataFrame:
    """Return one row per occurrence of an article in a response, without deduplication.

    ``responses`` is scanned once per format, so stage it first to avoid repeated parsing.
    """
    extractors = {
        CONTENT_API: _extract_entries,
        SEARCH_API: lambda df: conform_articles(search_results(df, rules.result_limit)),
        RSS_FEED: lambda df: decode_teasers(_extract_feed_entries(df, rules)),
        LINKED_FEED: lambda df: scraped_entries(
            _extract_feed_entries(df, rules), lookups, pages
        ),
    }
    formats = sorted(set(rules.outlets.values()))
    return union_sources(
        extractors[fmt](_filter_by_format(responses, fmt, rules)) for fmt in formats
    )


def extract_linked_urls(
    responses: DataFrame, lookups: DataFrame, rules: ExtractionRules = ExtractionRules()
) -> DataFrame:
    """Return the page ``url`` to fetch for each link in the linked-feed responses."""
    entries = _extract_feed_entries(
        _filter_by_format(responses, LINKED_FEED, rules), rules
    )
    return resolve_links(entries, lookups).select(col("decoded_url").alias("url"))


def _filter_by_format(
    responses: DataFrame, fmt: str, rules: ExtractionRules
) -> DataFrame:
    return responses.filter(
        is_from_outlets(filter_outlets_by_format(fmt, outlets=rules.outlets))
    )


def _extract_entries(responses: DataFrame) -> DataFrame:
    return conform_articles(explode_entries(responses, "payload_id", "source"))


def _extract_feed_entries(feeds: DataFrame, rules: ExtractionRules) -> DataFrame:
    if not rules.salvage_feeds:
        return _extract_entries(feeds)
    recovered_entries = conform_articles(recover_entries(feeds).filter("complete"))
    return _extract_entries(feeds).unionByName(recovered_entries)
