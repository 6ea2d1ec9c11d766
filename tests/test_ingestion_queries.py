"""Compare the markup-parsing queries row by row with a reference built on Python's parsers."""

import html
from collections import Counter

import pytest

from presstone.outlets import OUTLETS
from presstone.queries import ingestion, streams
from tests import by_hand
from tests.helpers import (
    assert_records_equal,
    assert_rows_equal,
    read_landed_tables,
    read_records,
)


@pytest.fixture(scope="module")
def landed(data_dir):
    return read_landed_tables(data_dir)


@pytest.mark.parametrize(
    ("query", "sources"),
    [
        (ingestion.extract_all_sources, OUTLETS),
        (ingestion.ingest_guardian, ["guardian"]),
        (ingestion.ingest_nytimes, ["nytimes"]),
        (ingestion.ingest_rss, ["bbc", "foxnews", "npr"]),
        (ingestion.ingest_linked_feed, ["cnn"]),
        (streams.ingest_payloads_stream, OUTLETS),
    ],
)
def test_extracted_articles(spark, data_dir, landed, query, sources):
    expected = [row for row in by_hand.extract_all(*landed) if row["source"] in sources]
    assert {row["source"] for row in expected} == set(sources)
    assert_records_equal(query(spark, data_dir), expected)


def test_payload_rejects(spark, data_dir, landed):
    expected = []
    for response in landed[0]:
        error, entries = by_hand.parse_response(response)
        expected += [{**response, "position": 0, "reason": error}] if error else []
        expected += [
            {**e, "reason": "undated"} for e in entries if e["published_at"] is None
        ]
    assert_records_equal(ingestion.payload_rejects(spark, data_dir), expected)


def test_normalize_timestamp(spark, data_dir, landed):
    expected = by_hand.extract_entries(landed[0], *OUTLETS)
    assert_records_equal(ingestion.normalize_timestamp(spark, data_dir), expected)


def test_unescape_html(spark, data_dir):
    raw_articles = read_records(data_dir, "raw_articles")
    expected = [
        {**row, "body": row["body"] and html.unescape(row["body"])}
        for row in raw_articles
    ]
    assert_records_equal(ingestion.unescape_html(spark, data_dir), expected)


def test_extract_main_text(spark, data_dir, landed):
    expected = [
        {**page, "main_text": by_hand.main_text(page["html"])} for page in landed[2]
    ]
    assert_records_equal(ingestion.extract_main_text(spark, data_dir), expected)


def test_resolve_links(spark, data_dir, landed):
    counts = Counter(
        (e["link"], e["url"]) for e in by_hand.resolve_aggregator_entries(*landed)
    )
    expected = [
        (link, url, count) for (link, url), count in counts.items() if url is not None
    ]
    assert_rows_equal(ingestion.resolve_links(spark, data_dir), expected)


def test_scrape_funnel(spark, data_dir, landed):
    dated_entries = [
        {**e, "day": e["fetched_at"].date()}
        for e in by_hand.resolve_aggregator_entries(*landed)
    ]
    outcomes = ("unresolved", "no_page", "no_text", "ingested")
    expected = [
        (
            day,
            len(entries),
            *(sum(e["fate"] == outcome for e in entries) for outcome in outcomes),
        )
        for (day,), entries in by_hand.group_records(dated_entries, "day").items()
    ]
    assert_rows_equal(ingestion.scrape_funnel(spark, data_dir), expected)


def test_search_paging_audit(spark, data_dir, landed):
    expected = []
    for (source, batch_id), responses in by_hand.group_records(
        landed[0], "source", "batch_id"
    ).items():
        if source == "nytimes":
            pages, exhausted = by_hand.parse_search_pages(responses)
            rate_limited_count = sum(
                response["http_status"] == 429 for response in responses
            )
            doc_count = sum(map(len, pages))
            article_count = len(list(by_hand.extract_search_articles(pages)))
            stop_reason = (
                "limit"
                if doc_count >= 100
                else "exhausted" if exhausted else "incomplete"
            )
            expected.append(
                (
                    batch_id,
                    len(responses),
                    rate_limited_count,
                    len(pages),
                    doc_count,
                    article_count,
                    stop_reason,
                )
            )
    assert_rows_equal(ingestion.search_paging_audit(spark, data_dir), expected)


def test_first_n_results(spark, data_dir, landed):
    searches = by_hand.group_records(
        (r for r in landed[0] if r["source"] == "nytimes"), "batch_id"
    )
    search_results = (
        sum(by_hand.parse_search_pages(responses)[0], [])
        for responses in searches.values()
    )
    expected = [
        document for documents in search_results for document in documents[:100]
    ]
    assert_records_equal(ingestion.first_n_results(spark, data_dir), expected)


def test_feed_poll_overlap(spark, data_dir, landed):
    entries = [
        e for e in by_hand.extract_entries(landed[0], *OUTLETS) if e["link"] is not None
    ]
    entries.sort(key=lambda entry: (entry["fetched_at"], entry["batch_id"]))
    first_seen = {
        key: rows[0]
        for key, rows in by_hand.group_records(entries, "source", "link").items()
    }
    expected = []
    polls = by_hand.group_records(
        (r for r in landed[0] if r["source"] in OUTLETS), "source", "batch_id"
    )
    for (source, batch_id), responses in polls.items():
        links = {
            entry["link"] for entry in by_hand.extract_entries(responses, source)
        } - {None}
        new_count = sum(
            first_seen[source, link]["batch_id"] == batch_id for link in links
        )
        overlap = 1 - new_count / len(links) if links else None
        error = min(
            {by_hand.parse_response(r)[0] for r in responses} - {None}, default=None
        )
        fetched_at = min(r["fetched_at"] for r in responses)
        expected.append(
            (source, batch_id, fetched_at, error, len(links), new_count, overlap)
        )
    assert any(row[-1] is None for row in expected)
    assert_rows_equal(ingestion.feed_poll_overlap(spark, data_dir), expected)


def test_download_linked_articles(spark, data_dir, landed):
    entry_counts = Counter(
        entry["url"] for entry in by_hand.resolve_aggregator_entries(*landed)
    )
    sorted_pages = sorted(
        landed[2], key=lambda page: (page["fetched_at"], page["fetch_id"])
    )
    expected = []
    for url in entry_counts.keys() - {None}:
        pages = [page["html"] for page in sorted_pages if page["url"] == url]
        outcomes = [{None: "failed", "": "empty"}.get(page, "ok") for page in pages]
        for run, outcome, page in zip(
            (1, 2), outcomes + ["missing"] * 2, pages + [None] * 2
        ):
            body = by_hand.main_text(page)
            expected.append((url, run, outcome, body, entry_counts[url] if body else 0))
            if outcome == "ok":
                break
    assert_rows_equal(ingestion.download_linked_articles(spark, data_dir), expected)
