"""Sentiment trends over time and comparisons between sources.

All operators take daily tone aggregates (see ``reports``) and ignore undated articles and null
scores. Their windows and joins process one row per source and day, regardless of article volume.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    isnotnull,
    least,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from presstone.functions.statistics import correlation, value_range
from presstone.operators.reports import SOURCE_DATE_KEY, mean_score

# Variation below this tolerance is treated as floating-point error.
_EPSILON = 1e-9


def sentiment_rolling_week(daily_tone: DataFrame) -> DataFrame:
    """Compute each source's rolling 7-day mean score and the mean of the preceding 7 days."""
    current_week = _lookback_window(6, 0)
    previous_week = _lookback_window(13, 7)
    return _scored_days(daily_tone).select(
        *SOURCE_DATE_KEY,
        F.sum("score_count").over(current_week).alias("week_articles"),
        _mean_over(current_week).alias("week_avg"),
        _mean_over(previous_week).alias("previous_week_avg"),
    )


def tone_shift_days(
    daily_tone: DataFrame,
    lookback_days: int = 14,
    min_days: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Return days whose absolute z-score against the trailing baseline exceeds ``threshold``."""
    baseline_window = _lookback_window(lookback_days, 1)
    baseline_avg = avg("mean").over(baseline_window)
    stddev = stddev_samp("mean").over(baseline_window)
    daily_stats = _scored_days(daily_tone).select(
        *SOURCE_DATE_KEY,
        col("mean").alias("avg_sentiment_score"),
        "total_articles",
        count("*").over(baseline_window).alias("baseline_days"),
        baseline_avg.alias("baseline_avg"),
        when(stddev > _EPSILON, (col("mean") - baseline_avg) / stddev).alias("z_score"),
    )
    return daily_stats.filter(
        (col("baseline_days") >= min_days) & (F.abs("z_score") > threshold)
    )


def outlet_tone_gap(daily_tone: DataFrame) -> DataFrame:
    """Compare each source's daily mean score with the pooled mean of all other sources."""

    def sum_other_sources(column: str) -> Column:
        # Subtracting a source from the daily total would lose precision when the others are small.
        window = Window.partitionBy("article_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        before, after = (
            F.sum(column).over(window.orderBy(sort_fn("source")))
            for sort_fn in (asc, desc)
        )
        return zeroifnull(before) + zeroifnull(after)

    others_avg = try_divide(
        sum_other_sources("score_sum"), sum_other_sources("score_count")
    )
    return _scored_days(daily_tone).select(
        *SOURCE_DATE_KEY,
        col("score_count").alias("articles"),
        col("mean").alias("outlet_avg"),
        sum_other_sources("score_count").alias("other_articles"),
        others_avg.alias("others_avg"),
        (col("mean") - others_avg).alias("tone_gap"),
    )


def outlet_tone_correlation(daily_tone: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute the mean difference and correlation of daily means for each pair of sources.

    Only shared days count. The pairwise self-join runs on daily aggregates, never on articles.
    """

    def select_daily_means(alias: str) -> DataFrame:
        return _scored_days(daily_tone).select(
            "article_date",
            col("source").alias(f"source_{alias}"),
            col("mean").alias(alias),
        )

    can_correlate = (count("*") >= min_days) & (
        least(value_range("a"), value_range("b")) >= _EPSILON
    )
    return (
        select_daily_means("a")
        .join(select_daily_means("b"), "article_date")
        .filter(col("source_a") < col("source_b"))
        .groupBy("source_a", "source_b")
        .agg(
            count("*").alias("shared_days"),
            avg(col("a") - col("b")).alias("mean_gap"),
            when(can_correlate, correlation("a", "b")).alias("correlation"),
        )
    )


def outlet_tone_adjusted(daily_tone: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each source's effect on the score (``lean``), controlling for day effects.

    Scores are modelled as a day effect plus a source effect and estimated by backfitting. Source
    effects start at zero. Each iteration fits day effects, then source effects, to the residuals.
    """

    def mean_residual(effect_col: str, partition_col: str) -> Column:
        return _mean_over(Window.partitionBy(partition_col), less=col(effect_col))

    effects = _scored_days(daily_tone).withColumn("lean", lit(0.0))
    for _ in range(iterations):
        effects = effects.withColumn(
            "mood", mean_residual("lean", partition_col="article_date")
        )
        effects = effects.withColumn(
            "lean", mean_residual("mood", partition_col="source")
        )
    return effects.groupBy("source").agg(
        F.sum("score_count").alias("articles"),
        (F.sum("score_sum") / F.sum("score_count")).alias("plain_avg"),
        F.max("lean").alias("lean"),
    )


def outlet_tone_intervals(daily_tone: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute each source's mean score and confidence interval (null with fewer than two days).

    Articles from the same day cover the same news and are not independent, so the standard error
    is clustered by day.
    """
    source_mean = _mean_over(Window.partitionBy("source"))
    num_days = count("*")
    num_articles = F.sum("score_count")
    mean = F.sum("score_sum") / num_articles
    std_error = (
        sqrt(F.sum(col("surplus") ** 2) * try_divide(num_days, num_days - 1))
        / num_articles
    )
    margin = std_error * NormalDist().inv_cdf((1 + confidence) / 2)
    return (
        _scored_days(daily_tone)
        .withColumn("surplus", col("score_sum") - col("score_count") * source_mean)
        .groupBy("source")
        .agg(
            num_days.alias("days"),
            num_articles.alias("articles"),
            mean.alias("avg_sentiment_score"),
            std_error.alias("standard_error"),
            (mean - margin).alias("lower_bound"),
            (mean + margin).alias("upper_bound"),
        )
    )


def _scored_days(daily_tone: DataFrame) -> DataFrame:
    days = daily_tone.filter(isnotnull("article_date") & (col("score_count") > 0))
    return days.withColumn("mean", mean_score())


def _lookback_window(start_days_ago: int, end_days_ago: int) -> WindowSpec:
    window = Window.partitionBy("source").orderBy(unix_date("article_date"))
    return window.rangeBetween(-start_days_ago, -end_days_ago)


def _mean_over(window: WindowSpec, less: Column | float = 0.0) -> Column:
    """Return the article-weighted mean over a window, subtracting ``less`` from each score."""
    total = F.sum(col("score_sum") - col("score_count") * less).over(window)
    return total / F.sum("score_count").over(window)
