"""Queries on landed responses and pages."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from presstone import schemas
from presstone.functions import markup
from presstone.functions.times import timestamp_literal
from presstone.operators import boilerplate, paging, scraping
from presstone.operators.extraction import ExtractionRules, decode_teasers
from presstone.operators.fetchers import ReplayFetcher
from presstone.operators.responses import (
    is_from_outlets,
    explode_entries,
    parse_responses,
    poll_overlap,
)
from presstone.operators.salvage import recover_entries
from presstone.outlets import (
    CONTENT_API,
    FEED_FORMATS,
    LINKED_FEED,
    RSS_FEED,
    SEARCH_API,
    Outlets,
    filter_outlets_by_format,
)
from presstone.plans.ingest import ingest, quarantine_responses
from presstone.queries.scenario import RUN_CLOCK, read_sightings
from presstone.sources.inputs import InputTables, LandedData, spread
from presstone.sources.scratch import stage
from presstone.sources.warehouse import Warehouse


def extract_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every article sighting from the JSON, RSS and pages of all outlets."""
    return _run_ingest(spark, data_dir, sources=None)


def ingest_guardian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest articles from the content API responses."""
    return _run_ingest(spark, data_dir, filter_outlets_by_format(CONTENT_API))


def ingest_nytimes(
    spark: SparkSession, data_dir: str, result_limit: int = paging.RESULT_LIMIT
) -> DataFrame:
    """Ingest each paginated search's first results; blank abstracts use the lead paragraph."""
    rules = ExtractionRules(result_limit=result_limit)
    return _run_ingest(spark, data_dir, filter_outlets_by_format(SEARCH_API), rules)


def ingest_rss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest articles from the outlets' own RSS feeds, decoding HTML entities in teasers."""
    return _run_ingest(spark, data_dir, filter_outlets_by_format(RSS_FEED))


def ingest_linked_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest aggregator feed articles with their publisher URL and page text."""
    return _run_ingest(spark, data_dir, filter_outlets_by_format(LINKED_FEED))


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid responses and entries without a parseable date."""
    return quarantine_responses(
        Warehouse.temporary(spark), _parse_all_responses(spark, data_dir)
    )


def normalize_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's publication date as raw text and as a UTC timestamp."""
    entries = explode_entries(_parse_all_responses(spark, data_dir), "payload_id")
    return entries.select("payload_id", "position", "date_text", "published_at")


def unescape_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode one level of HTML entities in the stored article bodies."""
    body = markup.unescape_html(col("body")).alias("body")
    return read_sightings(spark, data_dir).select("source", "link", "loaded_at", body)


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregator feed links that resolve to a publisher URL."""
    inputs = InputTables(spark, data_dir)
    entries = explode_entries(_parse_responses_by_format(inputs, LINKED_FEED))
    return scraping.resolve_links(entries, inputs.read("link_lookups"))


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the page for each resolved URL in the stored downloads."""
    inputs = InputTables(spark, data_dir)
    urls = scraping.resolved_urls(inputs.read("link_lookups"))
    return scraping.fetch_pages(urls, inputs.read("fetched_pages"))


def download_linked_articles(
    spark: SparkSession, data_dir: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Simulate two daily runs that download linked pages and return every request.

    Recorded downloads are replayed in place of live requests. Each row has the request's outcome,
    page text and article count. The second run retries the pages that the first failed to fetch.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    landing = LandedData(
        spread(inputs.read("landed_payloads")), inputs.read("link_lookups")
    )
    fetcher = ReplayFetcher(inputs.read("fetched_pages"))
    for run_time in (clock, clock + timedelta(days=1)):
        ingest(
            warehouse,
            landing,
            run_time,
            sources=filter_outlets_by_format(LINKED_FEED),
            fetcher=fetcher,
        )
    request_key = col("link").alias("url"), col("loaded_at").alias("fetched_at")
    article_counts = warehouse.raw.read().groupBy(*request_key).count()
    return (
        warehouse.downloads.read()
        .withColumn("body", markup.extract_main_text(col("html")))
        .join(article_counts, ["url", "fetched_at"], "left")
        .withColumn(
            "run_number",
            when(col("fetched_at") == timestamp_literal(clock), 1).otherwise(2),
        )
        .select(
            "url",
            "run_number",
            "outcome",
            "body",
            zeroifnull("count").alias("articles"),
        )
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each downloaded page's article text, excluding navigation, scripts and footer."""
    pages = spread(InputTables(spark, data_dir).read("fetched_pages"))
    main_text = markup.extract_main_text(col("html")).alias("main_text")
    return pages.select("fetch_id", "url", main_text)


def extract_text_any_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article text from the downloads and other sites' pages, regardless of layout."""
    inputs = InputTables(spark, data_dir)

    def read_pages(table_name: str, id_col: str) -> DataFrame:
        origin = lit(table_name).alias("origin")
        return inputs.read(table_name).select(
            origin, col(id_col).alias("page_id"), "url", "html"
        )

    pages = read_pages("fetched_pages", "fetch_id").union(
        read_pages("pages", "page_id")
    )
    return boilerplate.extract_main_content(spread(pages))


def recover_broken_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover entries from truncated and malformed RSS responses."""
    responses = stage(
        _parse_responses_by_format(InputTables(spark, data_dir), *FEED_FORMATS).drop(
            "entries"
        )
    )
    return decode_teasers(recover_entries(responses))


def scrape_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily drop-off of aggregator entries at link resolution, fetch and text extraction."""
    inputs = InputTables(spark, data_dir)
    entries = explode_entries(
        _parse_responses_by_format(inputs, LINKED_FEED), "fetched_at"
    )
    pages = spread(inputs.read("fetched_pages"))
    return scraping.scrape_funnel(entries, inputs.read("link_lookups"), pages)


def search_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rate limits, pages read, results kept and stop reason for each paginated search."""
    return paging.search_paging_audit(
        stage(_parse_responses_by_format(InputTables(spark, data_dir), SEARCH_API))
    )


def first_n_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's unmodified results up to the limit, including blank ones."""
    results = paging.first_n_results(
        stage(_parse_responses_by_format(InputTables(spark, data_dir), SEARCH_API))
    )
    return results.select(
        "batch_id", "payload_id", "position", "headline", "link", "body", "lead"
    )


def feed_poll_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each poll's overlap with the outlet's earlier polls to find gaps and redundancy."""
    return poll_overlap(
        _parse_responses_by_format(
            InputTables(spark, data_dir), CONTENT_API, SEARCH_API, *FEED_FORMATS
        )
    )


def _parse_all_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_responses(spread(InputTables(spark, data_dir).read("landed_payloads")))


def _parse_responses_by_format(inputs: InputTables, *formats: str) -> DataFrame:
    outlets = filter_outlets_by_format(*formats)
    payloads = inputs.read("landed_payloads").filter(is_from_outlets(outlets))
    return parse_responses(spread(payloads), outlets)


def _run_ingest(
    spark: SparkSession,
    data_dir: str,
    sources: Outlets | None,
    rules: ExtractionRules = ExtractionRules(),
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    landing = InputTables(spark, data_dir).landing()
    result = ingest(Warehouse.temporary(spark), landing, clock, rules, sources)
    return result.articles.select(*schemas.ARTICLES.names)
