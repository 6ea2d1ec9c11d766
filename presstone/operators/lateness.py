"""Data loss from high-water mark loading: missed late articles, and future dates that block them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    getbit,
    greatest,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from presstone.functions.times import truncate_to_day, hours_between
from presstone.operators.incremental import (
    daily_load_order,
    with_daily_high_water_marks,
)
from presstone.operators.keyed import timestamp_desc, build_sort_struct
from presstone.operators.ordered import with_running_total
from presstone.operators.versions import ARTICLE_KEY, version_order
from presstone.sources.scratch import stage


def late_articles_missed(sightings: DataFrame) -> DataFrame:
    """Return articles that are missing or different after daily loads, compared to a full refresh.

    A single aggregation selects both versions of an article, so neither table is materialized.
    """
    compared_columns = ("headline", "body", "published_at")
    full_version = build_sort_struct(version_order(sightings), compared_columns)
    daily_version = when(
        col("passes"), build_sort_struct(daily_load_order(sightings), compared_columns)
    )
    versions = (
        with_daily_high_water_marks(sightings)
        .groupBy(*ARTICLE_KEY)
        .agg(F.min(full_version).alias("full"), F.min(daily_version).alias("daily"))
    )

    def get_content(version: str) -> Column:
        return struct(*(f"{version}.{column}" for column in compared_columns))

    return versions.filter(
        isnull("daily") | (get_content("full") != get_content("daily"))
    ).select(
        *ARTICLE_KEY,
        when(isnull("daily"), "missing").otherwise("different").alias("problem"),
        col("full.published_at").alias("full_published_at"),
        col("daily.published_at").alias("daily_published_at"),
    )


def allowance_recovery(
    sightings: DataFrame, allowance_hours: Sequence[int] = (1, 6, 24, 72, 168)
) -> DataFrame:
    """Count articles missed by daily loads, and those recoverable, per outlet and allowed lateness.

    An article is recoverable (``within_reach``) if one of its sightings lagged that day's
    high-water mark by less than the allowed lateness. The marks are those of a load that allows no
    lateness.
    """
    hours_behind = hours_between(col("published_at"), col("mark"))
    allowed_lateness = explode(lit([*allowance_hours])).alias("allowance_hours")
    return (
        with_daily_high_water_marks(sightings)
        .groupBy(*ARTICLE_KEY)
        .agg(
            count_if("passes").alias("candidates"),
            F.min(hours_behind).alias("hours_behind"),
        )
        .filter(col("candidates") == 0)
        .select("source", "hours_behind", allowed_lateness)
        .groupBy("source", "allowance_hours")
        .agg(
            count("*").alias("lost_articles"),
            count_if(col("hours_behind") < col("allowance_hours")).alias(
                "within_reach"
            ),
        )
    )


def future_dated_articles(sightings: DataFrame) -> DataFrame:
    """Return articles dated after their load time, with the number of links that each one blocks.

    A link is blocked if the same outlet first delivered it on a later day and none of its dates is
    after the future date. Counting with a join would pair every future-dated article with every
    link. Instead, both are bucketed by ``_explode_day_buckets`` and counted with a running total in
    publication order; each row is replicated about log2(days) times.
    """
    articles = stage(_aggregate_article_times(sightings))
    bucket_keys = ["source", "day_group"]
    first_load_day = unix_date("first_day")
    blocker_load_day = unix_date(truncate_to_day("loaded_at"))
    min_day, max_day = articles.agg(
        zeroifnull(F.min(first_load_day)),
        zeroifnull(F.max(greatest(first_load_day, blocker_load_day))),
    ).first()
    num_bits = (max_day - min_day + 1).bit_length()

    blockers = articles.filter(isnotnull("loaded_at")).select(
        *ARTICLE_KEY,
        "published_at",
        "loaded_at",
        _explode_day_buckets(blocker_load_day - min_day, num_bits, as_later=False),
        lit(0).alias("links"),
    )
    # Most links are dated after every blocker in their bucket, so filter them out before the sort.
    upper_bounds = stage(
        blockers.groupBy(*bucket_keys).agg(F.max("published_at").alias("reach"))
    )
    link_counts = (
        articles.filter(isnotnull("link"))
        .select(
            "source",
            "newest",
            _explode_day_buckets(first_load_day - min_day, num_bits, as_later=True),
        )
        .join(upper_bounds, bucket_keys)
        .filter(col("newest") <= col("reach"))
        .groupBy(*bucket_keys, col("newest").alias("published_at"))
        .agg(count("*").alias("links"))
    )
    is_blocker = isnotnull("loaded_at")
    running_counts = with_running_total(
        blockers.unionByName(link_counts, allowMissingColumns=True),
        keys=bucket_keys,
        order=["published_at", is_blocker, "link"],
        amount=col("links"),
    )
    return (
        running_counts.filter(is_blocker)
        .groupBy(*ARTICLE_KEY, "published_at", "loaded_at")
        .agg(F.sum("running_total").alias("blocked_links"))
    )


def _aggregate_article_times(sightings: DataFrame) -> DataFrame:
    """Return each article's first load day, latest date, and latest future-dated sighting, if any."""
    is_future_dated = col("published_at") > col("loaded_at")
    latest_first = build_sort_struct(
        [timestamp_desc("published_at"), "loaded_at"], ["published_at"]
    )
    return (
        sightings.groupBy(*ARTICLE_KEY)
        .agg(
            F.min(truncate_to_day("loaded_at")).alias("first_day"),
            F.max("published_at").alias("newest"),
            F.min(when(is_future_dated, latest_first)).alias("future"),
        )
        .select(
            *ARTICLE_KEY,
            "first_day",
            "newest",
            "future.published_at",
            "future.loaded_at",
        )
    )


def _explode_day_buckets(day: Column, num_bits: int, as_later: bool) -> Column:
    """Explode a day number into buckets so that an earlier and a later day share exactly one.

    At the highest bit where two day numbers differ, the later has a 1 and the earlier a 0. A bucket
    encodes that bit position and the common prefix above it. Equal days, or days in reverse order,
    share no bucket.
    """
    buckets = (
        when(
            getbit(day, lit(bit)) == int(as_later),
            shiftright(day + (1 << num_bits), bit + 1),
        )
        for bit in range(num_bits)
    )
    return explode(array_compact(array(*buckets))).alias("day_group")
