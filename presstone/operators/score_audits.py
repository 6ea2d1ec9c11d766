"""Audits of stored sentiment scores for staleness, coverage and reproducibility."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    signum,
    sqrt,
    struct,
    var_samp,
    when,
)

from presstone.functions.scores import in_range
from presstone.functions.statistics import correlation, value_range
from presstone.functions.text import trim_whitespace
from presstone.functions.times import truncate_to_day, hours_between
from presstone.operators.joins import salted_join
from presstone.operators.keyed import build_sort_struct
from presstone.operators.ordered import with_running_total
from presstone.operators.reports import SOURCE_DATE_KEY
from presstone.operators.scoring import to_excerpts, valid_scores
from presstone.operators.versions import (
    ARTICLE_KEY,
    article_dates,
    article_keys,
    version_order,
)

_URL_STRIP_PATTERN = r"(?s)\Ahttps?://|/?(?:[?#].*)?\z"


def stale_scores(raw_articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Return articles whose headline or body excerpt changed after their link was last scored."""
    last_scored = scores.groupBy("link").agg(F.max("scored_at").alias("last_scored_at"))
    version = build_sort_struct(version_order(raw_articles))
    was_loaded = col("loaded_at") <= col("last_scored_at")
    versions = (
        salted_join(to_excerpts(raw_articles), last_scored, "link")
        .groupBy(*ARTICLE_KEY, "last_scored_at")
        .agg(
            F.min(when(was_loaded, version)).alias("scored"),
            F.min(version).alias("current"),
        )
    )
    headline_changed = ~col("scored.headline").eqNullSafe(col("current.headline"))
    body_changed = ~col("scored.body").eqNullSafe(col("current.body"))
    return versions.filter(
        isnotnull("scored") & (headline_changed | body_changed)
    ).select(
        *ARTICLE_KEY,
        "last_scored_at",
        col("scored.headline").alias("scored_headline"),
        col("current.headline").alias("current_headline"),
        body_changed.alias("body_changed"),
    )


def scores_in_time(
    articles: DataFrame, scores: DataFrame, deadline: timedelta
) -> DataFrame:
    """Left join each article to its earliest score within ``deadline`` after ``first_seen``."""
    first_seen = col("first_seen")
    earliest_scores = (
        salted_join(scores.filter(isnotnull("sentiment_score")), articles, "link")
        .filter(col("scored_at").between(first_seen, first_seen + lit(deadline)))
        .groupBy(*ARTICLE_KEY)
        .agg(F.min(struct("scored_at", "sentiment_score")).alias("score"))
    )
    joined = articles.join(earliest_scores, [*ARTICLE_KEY], "left")
    return joined.select(
        *articles.columns, "score.*", isnotnull("score").alias("in_time")
    )


def scoring_coverage_daily(raw_articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the fraction of articles scored and the median scoring latency per source and day.

    The median is exact. Spark's built-in median would hold all of a day's latencies in one task,
    so this uses a distributed running count to select the middle values instead.
    """
    first_scored = (
        scores.filter(isnotnull("sentiment_score"))
        .groupBy("link")
        .agg(F.min("scored_at").alias("scored_at"))
    )
    latency = hours_between(col("published_at"), col("scored_at"))
    latency_counts = (
        article_dates(raw_articles)
        .join(first_scored, "link", "left")
        .groupBy(
            "source",
            truncate_to_day("published_at").alias("article_date"),
            latency.alias("wait"),
        )
        .agg(count("*").alias("articles"), count("scored_at").alias("scored"))
    )
    frequency = when(isnotnull("wait"), col("scored")).otherwise(0)
    running_total = col("running_total")
    is_median_row = col("group_total").between(
        2 * (running_total - frequency), 2 * running_total
    )
    return (
        with_running_total(latency_counts, SOURCE_DATE_KEY, ["wait"], frequency)
        .groupBy(*SOURCE_DATE_KEY)
        .agg(
            F.sum("articles").alias("articles"),
            F.sum("scored").alias("scored_articles"),
            (F.sum("scored") / F.sum("articles")).alias("coverage"),
            avg(when(is_median_row, col("wait"))).alias("median_wait_hours"),
        )
    )


def scorer_agreement(
    articles: DataFrame, candidate: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compare candidate scores with stored scores per source. Both must have one row per link."""
    candidate = candidate.select("link", col("sentiment_score").alias("candidate"))
    stored = stored.select("link", col("sentiment_score").alias("stored"))
    pairs = candidate.join(stored, "link").dropna()
    difference = col("candidate") - col("stored")
    same_sign = signum("candidate") == signum("stored")
    has_variance = (value_range("candidate") > 0) & (value_range("stored") > 0)
    return (
        article_keys(articles)
        .join(pairs, "link")
        .groupBy("source")
        .agg(
            count("*").alias("pairs"),
            avg(difference).alias("mean_difference"),
            avg(F.abs(difference)).alias("mean_absolute_difference"),
            avg(same_sign.cast("int")).alias("same_sign_share"),
            when(has_variance, correlation("candidate", "stored")).alias("correlation"),
        )
    )


def score_repeatability(raw_articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Measure the model's consistency per source, using links that were scored more than once.

    ``model_noise`` is the pooled within-link standard deviation. No other scorer can be expected
    to match the model more closely. Identical rows are treated as duplicates and dropped.
    """
    score = col("sentiment_score")
    rescored_links = (
        scores.filter(in_range(score))
        .distinct()
        .groupBy("link")
        .agg(
            (count("*") - 1).alias("repeats"),
            var_samp(score).alias("variance"),
            (F.min(score) == F.max(score)).alias("same_score"),
            ((F.min(score) < 0) & (F.max(score) > 0)).alias("opposite_signs"),
        )
        .filter(col("repeats") > 0)
    )
    pooled_variance = F.sum(col("variance") * col("repeats")) / F.sum("repeats")
    return (
        article_keys(raw_articles)
        .join(rescored_links, "link")
        .groupBy("source")
        .agg(
            count("*").alias("rescored_links"),
            count_if("same_score").alias("same_score"),
            count_if("opposite_signs").alias("opposite_signs"),
            sqrt(pooled_variance).alias("model_noise"),
        )
    )


def link_variants(raw_articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Find normalized URLs with multiple link variants in a source, and count the scored variants.

    Links are matched exactly everywhere else, so each variant is counted and billed separately.
    Normalization lowercases the link and strips surrounding whitespace, the scheme, query string,
    fragment and trailing slash. Distinct articles collide if only their query strings differ.
    """
    normalized_url = regexp_replace(
        lower(trim_whitespace(col("link"))), _URL_STRIP_PATTERN, ""
    )
    return (
        article_keys(raw_articles)
        .join(valid_scores(scores), "link", "left")
        .groupBy("source", normalized_url.alias("address"))
        .agg(
            count("*").alias("links"),
            F.min("link").alias("lowest_link"),
            count("sentiment_score").alias("scored_links"),
            value_range("sentiment_score").alias("score_range"),
        )
        .filter(col("links") > 1)
    )
