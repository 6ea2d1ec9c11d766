"""Streaming jobs that score articles and incrementally update the daily sentiment report."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from presstone.operators.calls import Service
from presstone.operators.scoring import build_first_sighting_prompts, filter_new_links
from presstone.operators.versions import ARTICLE_KEY
from presstone.plans.score import score_prompts
from presstone.plans.upkeep import merge_daily_report
from presstone.scorers import Scorer
from presstone.sources.scratch import staged
from presstone.sources.warehouse import Warehouse
from presstone.streaming.batches import start_foreach_batch, start_paired_foreach_batch


def score_articles_stream(
    warehouse: Warehouse,
    sightings: DataFrame,
    scorer: Scorer | Service,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each unscored link on its first sighting. Sightings must arrive in load order.

    The score is timestamped with that sighting's load time to identify the version scored. Each
    link is attempted once; failures are left for the next batch scoring run.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        scores_df = warehouse.scores.read()
        attempts_df = warehouse.score_attempts.read()
        attempted_links_df = scores_df.select("link").union(attempts_df.select("link"))
        with staged(build_first_sighting_prompts(batch_df)) as prompts_df:
            score_prompts(
                warehouse,
                filter_new_links(prompts_df, attempted_links_df),
                scorer,
                load_id,
            )

    return start_foreach_batch(
        warehouse, "score_articles", sightings, process_batch, interval
    )


def sentiment_daily_stream(
    warehouse: Warehouse,
    sightings: DataFrame,
    scores: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the daily report as sightings, revisions and scores arrive in any order.

    A streaming aggregation cannot retract a row, which is required when a revision moves an article
    to another date. Each batch is therefore merged into the stored report.
    """
    publish_times_df = sightings.select(*ARTICLE_KEY, "published_at")
    merge_batch = functools.partial(merge_daily_report, warehouse)
    return start_paired_foreach_batch(
        warehouse, "sentiment_daily", publish_times_df, scores, merge_batch, interval
    )
