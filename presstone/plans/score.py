"""Incremental article scoring and score table maintenance."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, pmod, xxhash64

from presstone import schemas
from presstone.functions.times import timestamp_literal
from presstone.operators.calls import Service
from presstone.operators.joins import salted_join
from presstone.operators.score_audits import stale_scores
from presstone.operators.scoring import (
    to_excerpts,
    attempts_per_link,
    parse_replies,
    build_link_prompts,
    removed_scores,
    replies_until_scored,
    unscored_articles,
    unscored_sightings,
    valid_scores,
)
from presstone.operators.versions import union_sources
from presstone.scorers import Scorer, as_scorer
from presstone.sources.scratch import stage, staged
from presstone.sources.tables import Table
from presstone.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ScoringRun:
    """The persisted attempts of a scoring run: every submitted link and its outcome."""

    attempts: DataFrame

    @property
    def scores(self) -> DataFrame:
        """The scores added by this run."""
        return self.attempts.filter(isnotnull("sentiment_score")).select(
            *schemas.SCORES.names
        )

    @property
    def rejects(self) -> DataFrame:
        """The failed attempts; ``outcome``, ``reply`` and ``error`` give the reason."""
        return self.attempts.filter(isnull("sentiment_score")).drop("sentiment_score")


def score_incremental(
    warehouse: Warehouse,
    articles: DataFrame,
    scorer: Scorer | Service,
    clock: datetime,
    load_id: str | None = None,
) -> ScoringRun:
    """Call the scorer once per unscored link and append the valid scores.

    A missing score table is treated as empty, and existing scores are never modified. Failed links
    stay unscored, so the next run retries them.
    """
    prompts = _with_scored_at(_pending_prompts(articles, warehouse.scores), clock)
    return score_prompts(warehouse, prompts, scorer, load_id)


def score_prompts(
    warehouse: Warehouse,
    prompts: DataFrame,
    scorer: Scorer | Service,
    load_id: str | None = None,
) -> ScoringRun:
    """Score a DataFrame with ``link``, ``prompt`` and ``scored_at`` columns.

    Replies are persisted before any downstream use, so deriving both scores and rejects runs the
    scorer only once, and a rerun with the same ``load_id`` incurs no scoring cost.
    """
    attempts = []
    for run, batch_id in _score_in_batches(warehouse, prompts, scorer, load_id):
        append_scores(warehouse.scores, run.scores, batch_id)
        attempts.append(run.attempts)
    return ScoringRun(union_sources(attempts))


def rescore_stale_articles(
    warehouse: Warehouse,
    scorer: Scorer | Service,
    clock: datetime,
    load_id: str | None = None,
) -> ScoringRun:
    """Rescore the current version of each link revised since it was last scored.

    The scorer is called once per stale link. A valid score atomically replaces all of that link's
    rows, so an interrupted run leaves either the old rows or the new one. Failed links keep their
    old rows and appear in the rejects.
    """
    sightings = warehouse.raw.require()
    stale = stage(
        stale_scores(sightings, warehouse.scores.read()).select("link").distinct()
    )
    prompts = build_link_prompts(
        salted_join(to_excerpts(sightings), stale, "link", "left_semi")
    )
    attempts = []
    for run, batch_id in _score_in_batches(
        warehouse, _with_scored_at(prompts, clock), scorer, load_id
    ):
        if not run.scores.isEmpty():
            warehouse.scores.upsert(run.scores, ["link"], batch_id)
        attempts.append(run.attempts)
    return ScoringRun(union_sources(attempts))


def append_scores(table: Table, scores: DataFrame, load_id: str | None = None) -> None:
    """Append scores, creating the table if needed. No-op if ``scores`` is empty."""
    if not scores.isEmpty():
        table.append(scores, load_id)


def score_with_retries(
    warehouse: Warehouse,
    articles: DataFrame,
    scorer: Scorer | Service,
    clock: datetime,
    runs: int,
) -> DataFrame:
    """Score pending links and retry failures, making at most ``runs`` attempts per link.

    Returns each link's attempts and status. Links still pending are left for a later run.
    """
    if runs < 1:
        raise ValueError("At least one run is needed.")
    pending = _with_scored_at(_pending_prompts(articles, warehouse.scores), clock)
    attempts = []
    for _ in range(runs):
        pending = stage(pending)
        run = score_prompts(warehouse, pending, scorer)
        attempts.append(run.attempts)
        if run.rejects.isEmpty():
            break
        pending = unscored_articles(pending, run.scores)
    return attempts_per_link(attempts[0].select("link"), union_sources(attempts))


def score_from_reply_log(
    warehouse: Warehouse, articles: DataFrame, replies: DataFrame, clock: datetime
) -> DataFrame:
    """Replay a reply log until each link is scored or its replies are exhausted.

    Returns each link's attempts and status. Every consumed reply is stored as an attempt.
    """
    pending = _pending_links(articles, warehouse.scores)
    consumed_replies = _with_scored_at(replies_until_scored(pending, replies), clock)
    run = ScoringRun(warehouse.score_attempts.append(consumed_replies))
    append_scores(warehouse.scores, run.scores)
    return attempts_per_link(pending, run.attempts)


def compact_scores(warehouse: Warehouse, load_id: str | None = None) -> DataFrame:
    """Deduplicate to one valid score per link and return each with a ``rows_removed`` count.

    Removed rows are quarantined before the table is overwritten, so an interruption loses no data.
    """
    existing = warehouse.scores.read()
    valid = stage(valid_scores(existing))
    removed = warehouse.score_quarantine.append(
        removed_scores(existing, valid), load_id
    )
    compacted = warehouse.scores.replace(valid, load_id)
    removed_counts = removed.groupBy("link").agg(F.sum("copies").alias("rows_removed"))
    return compacted.join(removed_counts, "link", "left").fillna(0, ["rows_removed"])


def _pending_links(articles: DataFrame, scores: Table) -> DataFrame:
    return stage(
        unscored_articles(articles.select("link").dropna().distinct(), scores.read())
    )


def _pending_prompts(articles: DataFrame, scores: Table) -> DataFrame:
    if scores.exists():
        articles = unscored_sightings(to_excerpts(articles), scores.read())
    return build_link_prompts(articles)


def _with_scored_at(df: DataFrame, clock: datetime) -> DataFrame:
    return df.withColumn("scored_at", timestamp_literal(clock))


def _score_in_batches(
    warehouse: Warehouse,
    prompts: DataFrame,
    scorer: Scorer | Service,
    load_id: str | None,
) -> Iterator[tuple[ScoringRun, str | None]]:
    """Yield each batch's persisted attempts and load ID before scoring the next batch."""
    scorer = as_scorer(scorer)

    def score_batch(
        batch: DataFrame, batch_id: str | None
    ) -> tuple[ScoringRun, str | None]:
        attempts = parse_replies(scorer.ask(batch))
        return ScoringRun(warehouse.score_attempts.append(attempts, batch_id)), batch_id

    num_batches = scorer.instalments
    if num_batches == 1:
        yield score_batch(prompts, load_id)
        return
    # Hash on the link alone so that a resumed run gets the same batch assignments.
    bucketed = prompts.withColumn("part", pmod(xxhash64("link"), num_batches))
    with staged(bucketed.repartitionByRange("part", "link")) as staged_prompts:
        for index in range(num_batches):
            batch_id = load_id and f"{load_id}/{index}-of-{num_batches}"
            yield score_batch(
                staged_prompts.filter(col("part") == index).drop("part"), batch_id
            )
