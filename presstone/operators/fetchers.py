"""Page fetchers for a DataFrame of URLs: rate-limited downloads or replay of recorded responses."""

import re
import time
from abc import ABC, abstractmethod
from dataclasses import dataclass
from queue import SimpleQueue

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lower,
    regexp_extract,
    row_number,
    when,
    xxhash64,
)

from presstone.operators.calls import Service, call_service

# Spark and Python both extract the host with this regex, so they agree even on malformed URLs.
_HOST = r"//(?:[^/?#]*@)?([^/?#:]*)"


class Fetcher(ABC):
    """Interface for fetching pages for a DataFrame of requests."""

    @abstractmethod
    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch pages, given one row per ``url`` with its ``attempt`` number.

        Returns one row per request with ``url``, ``html``, ``error`` (if the download failed) and
        ``outcome``: ok, empty, failed or missing.
        """


@dataclass(frozen=True)
class RateLimitedFetcher(Fetcher):
    """Fetches pages with a function that maps a URL to HTML, or to None if the page does not exist.

    An exception fails only that page. Each host has ``per_host`` concurrent request slots, and each
    slot waits ``pause_seconds`` between requests. The limit applies to the whole job because URLs
    are partitioned by host; more tasks cannot raise a host's request rate. Each of the ``tasks``
    runs up to ``threads`` concurrent requests. Speculative execution should be disabled.
    """

    function: Service
    per_host: int = 1
    pause_seconds: float = 1.0
    tasks: int | None = None
    threads: int = 8

    def __post_init__(self) -> None:
        if self.per_host < 1:
            raise ValueError("A host must be allowed at least one request at a time.")

    def fetch(self, requests: DataFrame) -> DataFrame:
        num_partitions = (
            self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        )
        rate_limited_fetch = _rate_limit(
            self.function, self.per_host, self.pause_seconds
        )
        response = call_service(
            rate_limited_fetch, col("url"), max(self.threads, self.per_host)
        )
        return (
            requests.repartition(num_partitions, lower(regexp_extract("url", _HOST, 1)))
            .sortWithinPartitions(xxhash64("url"))
            .withColumn("call", response)
            .select("url", col("call.answer").alias("html"), "call.error")
            .withColumn("outcome", _classify_outcome())
        )


@dataclass(frozen=True)
class ReplayFetcher(Fetcher):
    """Replays recorded downloads: a URL's n-th attempt returns its n-th recorded download."""

    pages: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        max_attempt = requests.agg(F.max("attempt")).first()[0] or 0
        attempt_number = row_number().over(
            Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
        )
        # The window limit is applied before the shuffle, so frequently fetched URLs do not cause skew.
        attempts = self.pages.select("url", "fetch_id", attempt_number.alias("attempt"))
        matched_attempts = attempts.filter(col("attempt") <= max_attempt).join(
            requests, ["url", "attempt"]
        )
        error = when(isnull("html"), "the recorded download has no page").alias("error")
        responses = self.pages.join(matched_attempts, "fetch_id", "left_semi").select(
            "url", "html", error
        )
        return (
            requests.select("url")
            .join(responses, "url", "left")
            .withColumn("outcome", _classify_outcome())
        )


def as_fetcher(fetcher: Fetcher | Service) -> Fetcher:
    """Wrap a URL-to-HTML function in a default ``RateLimitedFetcher``; return a fetcher as is."""
    return fetcher if isinstance(fetcher, Fetcher) else RateLimitedFetcher(fetcher)


def _classify_outcome() -> Column:
    return (
        when(isnotnull("error"), "failed")
        .when(isnull("html"), "missing")
        .when(col("html") == "", "empty")
        .otherwise("ok")
    )


def _rate_limit(fetch_fn: Service, per_host: int, pause_seconds: float) -> Service:
    """Rate-limit ``fetch_fn`` with ``per_host`` slots per host, each holding its next start time."""
    slots_by_host: dict[str, SimpleQueue] = {}

    def fetch(url: str) -> str | None:
        initial_slots = SimpleQueue()
        for _ in range(per_host):
            initial_slots.put(time.monotonic())
        host_match = re.search(_HOST, url)
        host_slots = slots_by_host.setdefault(
            host_match[1].lower() if host_match else "", initial_slots
        )
        time.sleep(max(0.0, host_slots.get() - time.monotonic()))
        try:
            return fetch_fn(url)
        finally:
            host_slots.put(time.monotonic() + pause_seconds)

    return fetch
