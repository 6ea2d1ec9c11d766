"""Resolve aggregator links to publisher URLs, fetch the pages and extract their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when, zeroifnull

from presstone.functions.markup import extract_main_text
from presstone.functions.times import truncate_to_day
from presstone.operators.calls import Service
from presstone.operators.fetchers import Fetcher, as_fetcher
from presstone.operators.joins import salted_join
from presstone.operators.keyed import first_per_key, integer_desc, timestamp_desc
from presstone.sources.scratch import stage


def get_latest_decoded_urls(lookups: DataFrame) -> DataFrame:
    """Return each link's latest successfully resolved ``decoded_url``, ignoring later failures."""
    successes = _successful_lookups(lookups).select(
        "link", "decoded_url", "looked_up_at", "lookup_id"
    )
    order = [timestamp_desc("looked_up_at"), integer_desc("lookup_id")]
    return first_per_key(successes, ["link"], order).select("link", "decoded_url")


def resolve_links(entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each resolved feed link with its decoded URL and number of ``entries``."""
    entry_counts = entries.groupBy("link").agg(count("*").alias("entries"))
    return get_latest_decoded_urls(lookups).join(entry_counts, "link")


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Extract ``main_text`` from the latest non-empty download of each URL.

    Text is extracted before deduplication to avoid shuffling HTML.
    """
    texts = pages.filter(_has_html()).select(
        "url",
        "fetched_at",
        "fetch_id",
        extract_main_text(col("html")).alias("main_text"),
    )
    return first_per_key(texts, ["url"], _latest_download_order()).select(
        "url", "main_text"
    )


def extract_link_texts(
    links: DataFrame, lookups: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return ``url``, ``has_page`` and ``main_text`` for each resolved link.

    Only the pages these links resolve to are parsed, so a small batch stays cheap regardless of
    how many downloads are stored.
    """
    resolved = get_latest_decoded_urls(lookups).join(
        links.select("link").distinct(), "link"
    )
    link_urls = stage(resolved.withColumnRenamed("decoded_url", "url"))
    matched_pages = salted_join(
        pages, link_urls.select("url").distinct(), "url", "left_semi"
    )
    texts = extract_page_texts(matched_pages).withColumn("has_page", lit(True))
    return salted_join(link_urls, texts, "url", "left")


def scraped_entries(
    entries: DataFrame, lookups: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return entries with scraped text, using it as the body and the publisher URL as the link."""
    texts = extract_link_texts(entries, lookups, pages).filter(isnotnull("main_text"))
    return (
        salted_join(entries, texts, "link")
        .withColumns({"link": col("url"), "body": col("main_text")})
        .select(*entries.columns)
    )


def scrape_funnel(
    entries: DataFrame, lookups: DataFrame, pages: DataFrame
) -> DataFrame:
    """Count feed entries per fetch date by outcome: ingested, or the first step that failed."""
    outcome = (
        when(isnull("url"), "unresolved")
        .when(isnull("has_page"), "no_page")
        .when(isnull("main_text"), "no_text")
        .otherwise("ingested")
    )
    outcome_counts = (
        F.sum(when(outcome == name, col("count")).otherwise(0)).alias(name)
        for name in ("unresolved", "no_page", "no_text", "ingested")
    )
    entry_counts = stage(
        entries.groupBy(
            truncate_to_day("fetched_at").alias("fetch_date"), "link"
        ).count()
    )
    return (
        entry_counts.join(
            extract_link_texts(entry_counts, lookups, pages), "link", "left"
        )
        .groupBy("fetch_date")
        .agg(F.sum("count").alias("entries"), *outcome_counts)
    )


def resolved_urls(lookups: DataFrame) -> DataFrame:
    """Return the distinct ``url`` values from all successful lookups."""
    return (
        _successful_lookups(lookups).select(col("decoded_url").alias("url")).distinct()
    )


def fetch_pages(
    urls: DataFrame, page_source: DataFrame | Fetcher | Service
) -> DataFrame:
    """Return the ``html`` and ``outcome`` (ok, empty or missing) for each distinct ``url``.

    ``page_source`` is a table of downloads or a fetcher. A fetcher adds a failed outcome and an
    ``error`` column. Its results are materialized eagerly so later actions never refetch them.
    """
    urls = stage(urls.select("url").distinct())
    if not isinstance(page_source, DataFrame):
        fetched = as_fetcher(page_source).fetch(urls.withColumn("attempt", lit(1)))
        return stage(fetched.select("url", "outcome", _html_or_null(), "error"))
    matched_pages = salted_join(page_source, urls, "url", "left_semi").fillna(
        "", "html"
    )
    latest = first_per_key(
        matched_pages, ["url"], [~_has_html(), *_latest_download_order()]
    )
    outcome = when(_has_html(), "ok").when(isnull("html"), "missing").otherwise("empty")
    return urls.join(latest, "url", "left").select(
        "url", outcome.alias("outcome"), _html_or_null()
    )


def urls_without_page(urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that has no page yet, with its next ``attempt`` number."""
    fetch_stats = pages.groupBy("url").agg(
        count("*").alias("tries"), F.max(_has_html()).alias("has_page")
    )
    pending = (
        urls.select("url")
        .distinct()
        .join(fetch_stats, "url", "left")
        .filter("has_page IS NOT TRUE")
    )
    return pending.select("url", (zeroifnull("tries") + 1).alias("attempt"))


def _successful_lookups(lookups: DataFrame) -> DataFrame:
    return lookups.filter(col("status") & isnotnull("decoded_url"))


def _has_html() -> Column:
    return col("html") != ""


def _html_or_null() -> Column:
    return when(_has_html(), col("html")).alias("html")


def _latest_download_order() -> list[Column]:
    return [timestamp_desc("fetched_at"), integer_desc("fetch_id")]
