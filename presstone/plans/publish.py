"""Full rebuilds of the derived tables and cross-layer reconciliation."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
)

from presstone.functions.times import timestamp_literal
from presstone.operators import reports
from presstone.operators.versions import union_sources
from presstone.plans.load import build_silver, load_full_refresh
from presstone.sources.scratch import staged
from presstone.sources.warehouse import Warehouse

LAYERS = ("bronze", "silver", "gold")
MAIN_TABLES = (
    "raw",
    "bronze",
    "silver",
    "scores",
    "gold_articles",
    "gold_daily",
    "gold_total",
)


def build_gold(warehouse: Warehouse) -> DataFrame:
    """Overwrite the three gold tables and return the scored articles.

    The join is written once, and both reports share a single read of three of its columns.
    """
    scored = reports.articles_scored(
        warehouse.silver.require(), warehouse.scores.read()
    )
    scored = warehouse.gold_articles.replace(scored)
    with staged(reports.daily_tone_from_scored(scored)) as daily_tone:
        # One row per outlet and day fits in a single partition, which avoids shuffles.
        warehouse.gold_daily.replace(
            reports.sentiment_by_source_daily(daily_tone.coalesce(1))
        )
        warehouse.gold_total.replace(
            reports.sentiment_by_source_total(daily_tone.coalesce(1))
        )
    return scored


def rebuild(warehouse: Warehouse, layers: Collection[str] = LAYERS) -> None:
    """Rebuild the given layers from raw and the stored scores, in dependency order."""
    if unknown := sorted(set(layers) - set(LAYERS)):
        raise ValueError(f"No such layers: {', '.join(unknown)}")
    if "bronze" in layers:
        load_full_refresh(warehouse.bronze, warehouse.raw.require())
    if "silver" in layers:
        build_silver(warehouse)
    if "gold" in layers:
        build_gold(warehouse)


def backfill(warehouse: Warehouse) -> DataFrame:
    """Rebuild to backfill late articles and return a before/after diff of the daily report."""
    previous_report = warehouse.gold_daily.read()
    rebuild(warehouse)
    return reports.compare_daily_reports(previous_report, warehouse.gold_daily.read())


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return each outlet's row counts from raw through the daily report, and its mean score."""
    tables_by_metric = {
        "raw_rows": warehouse.raw,
        "silver_rows": warehouse.silver,
        "scored_rows": warehouse.gold_articles,
        "report_days": warehouse.gold_daily,
    }
    tagged_rows = union_sources(
        table.read().select("source", lit(name).alias("counts_as"))
        for name, table in tables_by_metric.items()
    )
    counts = tagged_rows.groupBy("source").agg(
        *(count_if(col("counts_as") == name).alias(name) for name in tables_by_metric)
    )
    avg_scores = warehouse.gold_total.read().select("source", "avg_sentiment_score")
    return counts.join(avg_scores, "source", "left")


def run_summary(warehouse: Warehouse, clock: datetime) -> DataFrame:
    """Summarize the rows appended and scored at ``clock``, with totals, for each outlet in raw."""
    is_appended = isnotnull("payload_id") & (
        col("loaded_at") == timestamp_literal(clock)
    )
    raw = (
        warehouse.raw.read()
        .groupBy("source")
        .agg(count_if(is_appended).alias("rows_appended"))
    )
    attempts = warehouse.score_attempts.read().filter(
        col("scored_at") == timestamp_literal(clock)
    )
    silver = (
        warehouse.silver.read()
        .join(attempts.filter(isnotnull("sentiment_score")), "link", "left")
        .groupBy("source")
        .agg(
            count("*").alias("silver_rows"),
            count("sentiment_score").alias("new_scores"),
            avg("sentiment_score").alias("new_avg_score"),
        )
    )
    metrics = raw.join(silver, "source", "left").join(
        warehouse.gold_total.read(), "source", "left"
    )
    return metrics.fillna(0, ["silver_rows", "total_articles", "new_scores"]).select(
        "source",
        "rows_appended",
        "silver_rows",
        "total_articles",
        "avg_sentiment_score",
        "new_scores",
        "new_avg_score",
    )


def table_sizes(
    warehouse: Warehouse, table_names: Collection[str] = MAIN_TABLES
) -> DataFrame:
    """Return each table's row count and, if it has a ``link`` column, its distinct link count."""

    def compute_counts(name: str) -> DataFrame:
        df = warehouse.tables[name].read()
        link_count = (
            count_distinct("link") if "link" in df.columns else lit(None).cast("long")
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            link_count.alias("link_count"),
        )

    return union_sources(map(compute_counts, table_names))
