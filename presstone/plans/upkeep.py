"""Incremental merges of new batches into stored results, without a full recompute.

The final tables do not depend on batch order or batch boundaries. Each batch is aggregated and
sized first. For small batches, the stored tables are only scanned for the affected links and are
never shuffled. Merges are idempotent per ``load_id``: replaying a batch, after an interruption or
by mistake, is a no-op.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    unix_date,
)

from presstone import schemas
from presstone.functions.times import truncate_to_day
from presstone.operators import reports
from presstone.operators.joins import null_safe_join
from presstone.operators.score_audits import scores_in_time
from presstone.operators.versions import (
    ARTICLE_KEY,
    article_dates,
    current_published_at,
    merge_sighting_summaries,
)
from presstone.sources.scratch import staged
from presstone.sources.warehouse import Warehouse

SCORE_DEADLINE = timedelta(hours=48)


def merge_sightings(warehouse: Warehouse, sightings: DataFrame, load_id: str) -> None:
    """Upsert each article's current version and sighting summary, including late arrivals.

    Silver references the same data files, so it is up to date after every batch.
    """
    summaries = sightings.select(
        *schemas.ARTICLES.names,
        lit(1).alias("sightings"),
        col("loaded_at").alias("first_seen"),
        col("loaded_at").alias("last_seen"),
    )
    table = warehouse.tracked_articles
    if table.exists():
        with staged(merge_sighting_summaries(summaries)) as incoming:
            existing = table.lookup(incoming.select(*ARTICLE_KEY))
            table.upsert(
                merge_sighting_summaries(existing.unionByName(incoming)),
                ARTICLE_KEY,
                load_id,
            )
    else:
        table.replace(merge_sighting_summaries(summaries), load_id)
    warehouse.silver.share_rows_of(table)


def merge_daily_report(
    warehouse: Warehouse, sightings: DataFrame, scores: DataFrame, load_id: str
) -> None:
    """Merge new sightings and scores into the daily report, updating only the affected days.

    The report covers only merged data, so the first batch must include the history. Each article
    is stored with its tone and previous publication date. A revision updates both the previous and
    the new day, and a day with no scored articles left is deleted. Affected days are re-aggregated
    rather than adjusted by deltas, so rounding errors cannot accumulate.
    """
    new_scores = warehouse.report_scores.append(
        reports.aggregate_tone(scores, "link"), load_id
    )
    with staged(article_dates(sightings.filter(isnotnull("link")))) as incoming:
        links = _distinct_links(incoming, new_scores)
        date_changes = _get_date_changes(
            _filter_by_links(warehouse.report_articles.read(), links), incoming
        )
        tone = reports.roll_up_tone(
            _filter_by_links(warehouse.report_scores.read(), links), "link"
        )
        upserted = warehouse.report_articles.upsert(
            date_changes.join(tone, "link", "left"), ARTICLE_KEY, load_id
        )

    is_scored = isnotnull("total_articles")
    affected_date = explode(
        array(truncate_to_day("published_at"), "previous_date")
    ).alias("article_date")
    with staged(
        upserted.filter(is_scored).select("source", affected_date).distinct()
    ) as days:
        articles = warehouse.report_articles.read().filter(is_scored)
        articles = articles.withColumn("article_date", truncate_to_day("published_at"))
        affected_articles = null_safe_join(
            articles, days, reports.SOURCE_DATE_KEY, "left_semi"
        )
        report = reports.sentiment_by_source_daily(
            reports.roll_up_tone(affected_articles, *reports.SOURCE_DATE_KEY)
        )
        warehouse.gold_daily.upsert(
            report, reports.SOURCE_DATE_KEY, load_id, covering=days
        )


def merge_score_matches(
    warehouse: Warehouse,
    sightings: DataFrame,
    scores: DataFrame,
    load_id: str,
    deadline: timedelta = SCORE_DEADLINE,
) -> None:
    """Upsert each article's earliest score within ``deadline`` of its first sighting.

    Scores are also persisted, since they may arrive before their articles. However late a batch
    is, it reads only the scores in the date range where its articles can match.
    """
    non_null_scores = scores.dropna(subset=["link", "sentiment_score"])
    non_null_scores = non_null_scores.withColumn(
        "scored_day", _day_number(col("scored_at"))
    )
    new_scores = warehouse.watched_scores.append(non_null_scores, load_id)
    articles = sightings.filter(isnotnull("link")).withColumnRenamed(
        "loaded_at", "first_seen"
    )
    with staged(_first_seen(articles)) as incoming:
        existing = _filter_by_links(
            warehouse.score_matches.read(), _distinct_links(incoming, new_scores)
        )
        with staged(
            _first_seen(incoming.unionByName(existing.select(*incoming.columns)))
        ) as affected:
            min_day, max_day = affected.agg(
                _day_number(F.min("first_seen")),
                _day_number(F.max("first_seen") + lit(deadline)),
            ).first()
            candidates = warehouse.watched_scores.read().filter(
                col("scored_day").between(min_day, max_day)
            )
            matches = scores_in_time(affected, candidates, deadline)
            warehouse.score_matches.upsert(matches, ARTICLE_KEY, load_id)


def _day_number(timestamp: Column) -> Column:
    """Convert to epoch days, since Spark cannot prune Parquet row groups on TIMESTAMP_NTZ."""
    return unix_date(timestamp.cast("date"))


def _distinct_links(articles: DataFrame, scores: DataFrame) -> DataFrame:
    return articles.select("link").union(scores.select("link")).distinct()


def _filter_by_links(rows: DataFrame, links: DataFrame) -> DataFrame:
    return rows.join(links, "link", "left_semi")


def _first_seen(articles: DataFrame) -> DataFrame:
    return articles.groupBy(*ARTICLE_KEY).agg(F.min("first_seen").alias("first_seen"))


def _get_date_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each article's publication time after the merge and its date before the merge.

    For new articles and undated ones (which stay undated), ``previous_date`` falls back to the
    post-merge date, so no other day is affected.
    """
    previous = existing.select(
        *incoming.columns, truncate_to_day("published_at").alias("stored_date")
    )
    return (
        previous.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*ARTICLE_KEY)
        .agg(current_published_at(), F.max("stored_date").alias("stored_date"))
        .withColumn(
            "previous_date", coalesce("stored_date", truncate_to_day("published_at"))
        )
    )
