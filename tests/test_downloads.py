"""Test refresh runs that download pages, using fake hosts and pages."""

import itertools
import time
from dataclasses import replace

import pytest

from presstone import schemas
from presstone.operators.fetchers import RateLimitedFetcher
from presstone.operators.scraping import fetch_pages
from presstone.plans.refresh import RefreshRun
from presstone.sources.inputs import LandedData
from presstone.sources.literals import create_literal_df
from tests.helpers import assert_rows_equal, at, create_df
from tests.made_up import response, rss
from tests.test_scoring import FakeScoringService


@pytest.mark.parametrize("per_host", [1, 3])
def test_enforces_per_host_concurrency_limit_and_delay_across_tasks(spark, per_host):
    def timed_fetch(url):
        start = time.monotonic()
        time.sleep(0.03)
        return f"{start} {time.monotonic()}"

    url_templates = ("https://{}.example/{}", "HTTP://user@{}.EXAMPLE:80/a b{}")
    urls = [
        (url.format(host, n),)
        for url in url_templates
        for host in "xy"
        for n in range(5)
    ]
    fetcher = RateLimitedFetcher(timed_fetch, per_host, pause_seconds=0.05, tasks=4)
    pages = fetch_pages(create_literal_df(spark, urls, "url STRING"), fetcher).collect()
    for host in ("x.example", "y.example"):
        intervals = [
            map(float, page.html.split()) for page in pages if host in page.url.lower()
        ]
        events = sorted(
            event
            for start, end in intervals
            for event in ((start, 1), (end + 0.05, -1))
        )
        assert len(intervals) == 10
        assert max(itertools.accumulate(delta for _, delta in events)) <= per_host


def test_failed_download_is_retried_next_run_without_appending_duplicates(
    spark, warehouse, tmp_path
):
    feed = rss({"link": "1"}, {"link": "1"}, {"link": "2"})
    payloads_df = create_df(
        spark, schemas.PAYLOADS, [response(1, "cnn", feed), response(2, "bbc", feed)]
    )
    lookups = [(1, "1", True, "good", at(1)), (2, "2", True, "flaky", at(1))]
    landed_data = LandedData(
        payloads_df, create_literal_df(spark, lookups, schemas.LINK_LOOKUPS)
    )
    site = FakeScoringService(
        tmp_path / "calls", {"good": ["<p>a"], "flaky": [TimeoutError("slow"), "<p>b"]}
    )
    fetcher = RateLimitedFetcher(site.answer, pause_seconds=0)
    run = RefreshRun(
        warehouse, landed_data, str, at(2), sources=["cnn"], fetcher=fetcher
    )

    row_counts = [
        replace(run, clock=at(day)).extract().row_count for day in (2, 2, 3, 4)
    ]
    assert row_counts == [2, 2, 1, 0] and site.calls() == ["flaky", "flaky", "good"]
    assert_rows_equal(
        warehouse.raw.read().select("position", "body"), [(1, "a"), (2, "a"), (3, "b")]
    )
    downloads_df = warehouse.downloads.read()
    assert downloads_df.select("fetch_id").distinct().count() == 3
    assert_rows_equal(
        downloads_df.drop("fetch_id", "html"),
        [
            ("good", at(2), "ok", None),
            ("flaky", at(2), "failed", "TimeoutError: slow"),
            ("flaky", at(3), "ok", None),
        ],
    )
    assert replace(run, sources=None).extract().row_count == 3
