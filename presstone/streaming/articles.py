"""Streams that fill raw, bronze and silver.

Their state is the stored table itself, not a state store, which would hold a second copy of every
article.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from presstone.functions.times import utc_now
from presstone.operators.extraction import ExtractionRules
from presstone.plans.ingest import ingest
from presstone.plans.load import load_daily_batches
from presstone.plans.upkeep import merge_sightings
from presstone.sources.inputs import LandedData
from presstone.sources.warehouse import Warehouse
from presstone.streaming.batches import start_foreach_batch


def ingest_payloads_stream(
    warehouse: Warehouse,
    payloads: DataFrame,
    landing_for: Callable[[DataFrame], LandedData],
    rules: ExtractionRules = ExtractionRules(),
    clock: Callable[[], datetime] = utc_now,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the articles of responses to raw as they land, and their rejects to the quarantine.

    The pages of one search must land together. ``landing_for`` completes a batch of responses with
    the lookups and downloads that are stored by then, as ``Inputs.landing`` does.
    """

    def handle(batch: DataFrame, load_id: str) -> None:
        ingest(warehouse, landing_for(batch), clock(), rules, load_id=load_id)

    return start_foreach_batch(warehouse, "ingest_payloads", payloads, handle, interval)


def load_incremental_stream(
    warehouse: Warehouse, sightings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Load bronze by each outlet's high-water mark. Sightings must land in whole days, in order.

    Each day counts as one load, also when several come in one batch. A watermark could not do this
    job: it is common to all outlets, and it moves once per batch.
    """

    def handle(batch: DataFrame, load_id: str) -> None:
        load_daily_batches(warehouse.bronze, batch, load_id)

    return start_foreach_batch(
        warehouse, "load_incremental", sightings, handle, interval
    )


def latest_articles_stream(
    warehouse: Warehouse, sightings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep the current version of every article in silver. No sighting is too late."""

    def handle(batch: DataFrame, load_id: str) -> None:
        merge_sightings(warehouse, batch, load_id)

    return start_foreach_batch(
        warehouse, "latest_articles", sightings, handle, interval
    )
