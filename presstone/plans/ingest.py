"""Ingest landed responses into the raw table, and backfill from archived feeds."""

import functools
import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, monotonically_increasing_id

from presstone import schemas
from presstone.functions.times import timestamp_literal
from presstone.operators.calls import Service
from presstone.operators.extraction import (
    ExtractionRules,
    decode_teasers,
    extract_articles,
    extract_linked_urls,
)
from presstone.operators.fetchers import Fetcher, as_fetcher
from presstone.operators.incremental import with_published_day
from presstone.operators.responses import (
    is_from_outlets,
    explode_entries,
    explode_rejects,
    parse_feed_files,
    parse_responses,
    rejected_responses,
)
from presstone.operators.scraping import urls_without_page
from presstone.operators.versions import latest_per_link_source
from presstone.sources.feed_files import read_feed_files
from presstone.sources.inputs import LandedData
from presstone.sources.scratch import staged
from presstone.sources.tables import Table
from presstone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The rows one load appended to the raw table, and the sources requested for that load."""

    articles: DataFrame
    total_rows: int
    sources: Collection[str]

    @functools.cached_property
    def rows_by_source(self) -> dict[str, int]:
        """The number of ingested rows per source."""
        counts = dict(rows_per_source(self.articles).collect())
        return {source: counts.get(source, 0) for source in self.sources}


def ingest(
    warehouse: Warehouse,
    landing: LandedData,
    run_time: datetime,
    rules: ExtractionRules = ExtractionRules(),
    sources: Collection[str] | None = None,
    load_id: str | None = None,
    fetcher: Fetcher | Service | None = None,
) -> IngestResult:
    """Append articles from landed responses to the raw table, and quarantine rejected records.

    ``sources`` limits the job to the given sources. With a ``fetcher``, missing linked pages are
    downloaded first. Each response is parsed once. Entries already in the raw table are skipped,
    so runs can have overlapping input, and a later run can pick up entries whose page download
    failed.
    """
    payloads = landing.payloads
    if sources is not None:
        rules = replace(
            rules, outlets={source: rules.outlets[source] for source in sources}
        )
        payloads = payloads.filter(is_from_outlets(rules.outlets))

    appended = warehouse.raw.loaded(load_id)
    if appended is None:
        with staged(parse_responses(payloads, rules.outlets)) as responses:
            quarantine_responses(warehouse, responses, load_id)
            if fetcher is not None:
                urls = extract_linked_urls(responses, landing.lookups, rules)
                download_pages(
                    warehouse, urls, fetcher, run_time, landing.pages, load_id
                )
            pages = _known_pages(warehouse, landing.pages)
            articles = extract_articles(responses, landing.lookups, pages, rules)
            new_articles = _filter_new_rows(
                warehouse.raw, articles, responses, "position"
            )
            raw_articles = with_published_day(new_articles).withColumn(
                "loaded_at", timestamp_literal(run_time)
            )
            appended = warehouse.raw.append(raw_articles, load_id)

    result = IngestResult(appended, warehouse.raw.rows_loaded(load_id), rules.outlets)
    log.info("Loaded %d articles", result.total_rows)
    return result


def download_pages(
    warehouse: Warehouse,
    urls: DataFrame,
    fetcher: Fetcher | Service,
    run_time: datetime,
    landed_pages: DataFrame | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Fetch each distinct ``url`` that has no page in the stored downloads or ``landed_pages``.

    Every download is stored and returned with its ``outcome`` and ``error``. Each URL is requested
    once per run, and those that return no page are retried on the next run.
    """
    if (already_loaded := warehouse.downloads.loaded(load_id)) is not None:
        return already_loaded
    existing_pages = _known_pages(warehouse, landed_pages)
    max_fetch_id = existing_pages.agg(F.max("fetch_id")).first()[0] or 0
    fetch_id = monotonically_increasing_id() + max_fetch_id + 1
    audit_cols = {"fetch_id": fetch_id, "fetched_at": timestamp_literal(run_time)}
    with staged(urls_without_page(urls, existing_pages)) as requests:
        fetched = as_fetcher(fetcher).fetch(requests)
        return warehouse.downloads.append(fetched.withColumns(audit_cols), load_id)


def quarantine_responses(
    warehouse: Warehouse, responses: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Quarantine the parsed responses that were rejected, and return one row per rejection."""
    quarantine = warehouse.payload_quarantine
    rejected = _filter_new_rows(quarantine, rejected_responses(responses), responses)
    return explode_rejects(quarantine.append(rejected, load_id))


def append_articles(
    raw: Table, raw_articles: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Append already extracted articles and return the number of ``rows`` per source."""
    without_lineage = raw_articles.withColumns(
        {"payload_id": lit(None), "position": lit(None)}
    )
    return rows_per_source(raw.append(with_published_day(without_lineage), load_id))


def rows_per_source(articles: DataFrame) -> DataFrame:
    """Count the ``rows`` per source."""
    return articles.groupBy("source").agg(count("*").alias("rows"))


def ingest_feed_files(warehouse: Warehouse, archive_path: str) -> DataFrame:
    """Store the current version and occurrence count of each article in a feed archive.

    Malformed files produce no articles and are recorded in the file quarantine table.
    """
    with staged(
        parse_feed_files(read_feed_files(warehouse.spark, archive_path))
    ) as feeds:
        malformed_files = feeds.filter(isnull("entries")).withColumn(
            "reason", lit("malformed")
        )
        warehouse.file_quarantine.replace(malformed_files)
        raw_articles = decode_teasers(explode_entries(feeds, "source")).select(
            *schemas.ARTICLES.names
        )
        articles = latest_per_link_source(raw_articles, sightings=count("*"))
        return warehouse.archived_articles.replace(articles)


def _known_pages(warehouse: Warehouse, landed_pages: DataFrame | None) -> DataFrame:
    stored = warehouse.downloads.read().select(*schemas.FETCHED_PAGES.names)
    return (
        stored
        if landed_pages is None
        else landed_pages.select(*stored.columns).unionByName(stored)
    )


def _filter_new_rows(
    table: Table, df: DataFrame, responses: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return rows not yet in ``table``, matching on ``payload_id`` and ``extra_keys``.

    Row groups for older responses are pruned, and the shuffle is skipped when nothing overlaps.
    """
    if not table.exists():
        return df
    join_keys = ["payload_id", *extra_keys]
    min_payload_id = responses.agg(F.min("payload_id")).scalar()
    existing_keys = (
        table.read().filter(col("payload_id") >= min_payload_id).select(*join_keys)
    )
    return (
        df
        if existing_keys.isEmpty()
        else df.join(existing_keys, join_keys, "left_anti")
    )
