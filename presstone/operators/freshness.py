"""Source freshness monitoring: the age of each outlet's latest article and daily load metrics."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnull,
    lead,
    lit,
    sequence,
    when,
)

from presstone.functions.text import is_blank
from presstone.functions.times import truncate_to_day, hours_between, timestamp_literal
from presstone.outlets import OUTLETS


@dataclass(frozen=True)
class FreshnessThresholds:
    """Age thresholds above which a freshness check warns or fails."""

    warn_after: timedelta = timedelta(hours=24)
    fail_after: timedelta = timedelta(hours=48)

    def status(self, age: Column) -> Column:
        """Classify an age interval as pass, warn or fail. A null age fails."""
        return (
            when(age.isNull() | (age > lit(self.fail_after)), "fail")
            .when(age > lit(self.warn_after), "warn")
            .otherwise("pass")
        )


def source_freshness(
    sightings: DataFrame,
    as_of: datetime,
    thresholds: FreshnessThresholds = FreshnessThresholds(),
    sources: Collection[str] = OUTLETS,
) -> DataFrame:
    """Return the latest article's age and status per expected outlet, including those with no rows."""
    expected_sources = sightings.sparkSession.range(0, 1, numPartitions=1).select(
        _explode_sources(sources)
    )
    latest_published = (
        sightings.filter(col("source").isin(*sources))
        .select("source", "published_at")
        .unionByName(expected_sources, allowMissingColumns=True)
        .groupBy("source")
        .agg(F.max("published_at").alias("newest_published_at"))
    )
    return _with_age(latest_published, timestamp_literal(as_of), thresholds)


def summarize_daily_loads(
    sightings: DataFrame, sources: Collection[str] = OUTLETS
) -> DataFrame:
    """Return ``rows_loaded`` and the ``newest`` publication time per expected outlet and day.

    Dates span the first to the last load across all outlets. Days without loads have a count of 0.
    """
    daily_loads = sightings.groupBy(
        "source", truncate_to_day("loaded_at").alias("load_date")
    ).agg(count("*").alias("rows_loaded"), F.max("published_at").alias("newest"))
    date_range = sequence(
        F.min(truncate_to_day("loaded_at")), F.max(truncate_to_day("loaded_at"))
    )
    date_spine = sightings.agg(explode(date_range).alias("load_date")).select(
        _explode_sources(sources), "load_date"
    )
    return date_spine.join(daily_loads, ["source", "load_date"], "left").fillna(
        0, ["rows_loaded"]
    )


def compute_freshness_history(
    sightings: DataFrame,
    thresholds: FreshnessThresholds = FreshnessThresholds(),
    sources: Collection[str] = OUTLETS,
) -> DataFrame:
    """Compute ``source_freshness`` results as of midnight at the end of each day."""
    cumulative_window = Window.partitionBy("source").orderBy("load_date")
    latest_published = summarize_daily_loads(sightings, sources).select(
        "source",
        "load_date",
        F.max("newest").over(cumulative_window).alias("newest_published_at"),
    )
    return _with_age(
        latest_published, date_add("load_date", 1).cast("timestamp_ntz"), thresholds
    )


def load_quality(sightings: DataFrame, sources: Collection[str] = OUTLETS) -> DataFrame:
    """Count data quality issues by type per outlet and load date, for batch or streaming input."""
    return (
        sightings.groupBy("source", truncate_to_day("loaded_at").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("link")).alias("null_links"),
            count_if(isnull("headline")).alias("null_headlines"),
            count_if(isnull("published_at")).alias("undated"),
            count_if(is_blank(col("body"))).alias("blank_bodies"),
            count_if(col("published_at") > col("loaded_at")).alias("future_dated"),
        )
        .withColumn("known_source", col("source").isin(*sources))
    )


def load_spells(
    sightings: DataFrame, thresholds: FreshnessThresholds = FreshnessThresholds()
) -> DataFrame:
    """Return each outlet's first and last load time per time bucket of length ``warn_after``.

    A reportable gap cannot fit inside one bucket, so ``outages`` needs only these two timestamps,
    regardless of how many rows were loaded between them. Supports batch and streaming input.
    """
    elapsed = col("loaded_at") - timestamp_literal(datetime.min)
    period = call_function("div", elapsed, lit(thresholds.warn_after)).alias("period")
    return sightings.groupBy("source", period).agg(
        F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load")
    )


def outages(
    load_periods: DataFrame,
    as_of: datetime,
    thresholds: FreshnessThresholds = FreshnessThresholds(),
) -> DataFrame:
    """Find gaps between an outlet's loads, or from its last load to ``as_of``, that warn or fail."""
    resumed_at = lead("first_load").over(Window.partitionBy("source").orderBy("period"))
    start = col("last_load")
    end = coalesce(resumed_at, timestamp_literal(as_of))
    gaps = load_periods.select(
        "source",
        start.alias("silent_from"),
        resumed_at.alias("resumed_at"),
        hours_between(start, end).alias("silent_hours"),
        thresholds.status(end - start).alias("status"),
    )
    return gaps.filter(col("status") != "pass")


def _explode_sources(sources: Collection[str]) -> Column:
    return explode(lit([*sources])).alias("source")


def _with_age(
    df: DataFrame, as_of: Column, thresholds: FreshnessThresholds
) -> DataFrame:
    published_at = col("newest_published_at")
    return df.withColumns(
        {
            "age_hours": hours_between(published_at, as_of),
            "status": thresholds.status(as_of - published_at),
        }
    )
