"""Streaming monitors for data quality, feed outages and score timeliness.

The two streaming aggregations keep one state row per outlet and day. The state is small enough to
need no watermark, so late rows are never dropped. Their writes omit the load ID: a replayed batch
must be evaluated for Spark to commit its state, and upserting the same totals is idempotent.
"""

import functools
import threading
from collections.abc import Callable, Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from presstone.functions.times import utc_now
from presstone.operators.freshness import (
    FreshnessThresholds,
    load_quality,
    load_spells,
    outages,
)
from presstone.operators.versions import ARTICLE_KEY
from presstone.outlets import OUTLETS
from presstone.plans.upkeep import SCORE_DEADLINE, merge_score_matches
from presstone.sources.warehouse import Warehouse
from presstone.streaming.batches import (
    start_foreach_batch,
    start_paired_foreach_batch,
    register_idle_callback,
)


def quality_monitor_stream(
    warehouse: Warehouse,
    sightings: DataFrame,
    sources: Collection[str] = OUTLETS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts invalid row counts per outlet and load date."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        warehouse.load_quality.upsert(batch_df, ["source", "load_date"])

    counts_df = load_quality(sightings, sources)
    return start_foreach_batch(
        warehouse, "quality_monitor", counts_df, process_batch, interval
    )


def feed_outages_stream(
    warehouse: Warehouse,
    sightings: DataFrame,
    clock: Callable[[], datetime] = utc_now,
    thresholds: FreshnessThresholds = FreshnessThresholds(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the table of past and ongoing outages as of ``clock``.

    No batch arrives when every outlet is down, so the table is also refreshed at startup and while
    the query is idle. The streaming state depends on the warning threshold, so that threshold must
    not change across restarts.
    """
    write_lock = threading.Lock()

    def refresh_outages() -> None:
        with write_lock:
            if warehouse.load_spells.exists():
                publish_outages(warehouse, clock(), thresholds)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        warehouse.load_spells.upsert(batch_df, ["source", "period"])
        refresh_outages()

    refresh_outages()
    load_intervals_df = load_spells(sightings, thresholds)
    query = start_foreach_batch(
        warehouse, "feed_outages", load_intervals_df, process_batch, interval
    )
    if interval:
        register_idle_callback(warehouse.spark, query, refresh_outages)
    return query


def publish_outages(
    warehouse: Warehouse,
    as_of: datetime,
    thresholds: FreshnessThresholds = FreshnessThresholds(),
) -> DataFrame:
    """Overwrite the outages table with the outages computed at ``as_of``."""
    return warehouse.outages.replace(
        outages(warehouse.load_spells.read(), as_of, thresholds)
    )


def score_timeliness_stream(
    warehouse: Warehouse,
    sightings: DataFrame,
    scores: DataFrame,
    deadline: timedelta = SCORE_DEADLINE,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that tracks whether each article was scored within ``deadline``.

    A stream-stream join would send every sighting of a live page to one task and pair each with
    every score. Instead, each batch is reduced to one row per article before matching.
    """
    load_times_df = sightings.select(*ARTICLE_KEY, "loaded_at")
    merge_batch = functools.partial(merge_score_matches, warehouse, deadline=deadline)
    return start_paired_foreach_batch(
        warehouse, "scores_in_time", load_times_df, scores, merge_batch, interval
    )
