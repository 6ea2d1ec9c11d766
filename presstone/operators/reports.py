"""Tone reports: scored articles, and average sentiment by outlet and period.

Most reports are built from the *daily tone* aggregate: one row per outlet and publication day, with
the additive measures ``total_articles``, ``score_count`` and ``score_sum``. That table grows with
days rather than articles, and means derived from it are still means over articles, not means of
means.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    desc,
    desc_nulls_last,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    posexplode,
    row_number,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from presstone import schemas
from presstone.functions.scores import in_range
from presstone.functions.text import terms
from presstone.functions.times import truncate_to_day, truncate_to_week
from presstone.operators.joins import null_safe_join, salted_join
from presstone.operators.scoring import first_scores
from presstone.operators.versions import article_keys, current_headlines

SOURCE_DATE_KEY = ("source", "article_date")

_TONE_SUM_COLUMNS = ("total_articles", "score_count", "score_sum")


def articles_scored(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Join each article to all scores for its link, dropping unscored articles."""
    return salted_join(scores, articles, "link").select(*schemas.GOLD_ARTICLES.names)


def aggregate_tone(scored: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute the additive tone measures per key. Null scores count only in ``total_articles``."""
    return scored.groupBy(*keys).agg(
        count("*").alias("total_articles"),
        count("sentiment_score").alias("score_count"),
        F.sum("sentiment_score").alias("score_sum"),
    )


def roll_up_tone(tone: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up the tone measures to a coarser grain."""
    return tone.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _TONE_SUM_COLUMNS)
    )


def mean_score() -> Column:
    """Compute the mean score from a row's tone measures, or null if it has no scores."""
    return try_divide("score_sum", "score_count")


def daily_tone(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute daily tone from deduplicated articles and the score table.

    Scores are pre-aggregated by link, so the join is one-to-one even for a link with many scores.
    """
    joined = articles.join(aggregate_tone(scores, "link"), "link")
    return roll_up_tone(joined, "source", _article_date())


def daily_tone_from_scored(scored: DataFrame) -> DataFrame:
    """Compute daily tone from articles that are already joined to their scores."""
    return aggregate_tone(scored, "source", _article_date())


def sentiment_by_source_daily(tone: DataFrame) -> DataFrame:
    """Return each outlet's mean score and scored article count per day."""
    return _select_report_columns(tone, *SOURCE_DATE_KEY)


def sort_daily_report(report: DataFrame) -> DataFrame:
    """Sort the daily report by date descending with nulls last, then by outlet."""
    return report.orderBy(desc_nulls_last("article_date"), "source")


def sentiment_by_source_total(tone: DataFrame) -> DataFrame:
    """Return each outlet's all-time mean score and scored article count."""
    return _select_report_columns(roll_up_tone(tone, "source"), "source")


def sentiment_rollup(tone: DataFrame) -> DataFrame:
    """Roll up tone by week, by month and over all time. A null source denotes all outlets combined."""
    period_starts = create_map(
        *(lit("week"), truncate_to_week("article_date")),
        *(lit("month"), trunc("article_date", "month")),
        *(lit("all"), lit(None)),
    )
    periods = (
        tone.select("*", explode(period_starts).alias("grain", "period_start"))
        .filter(isnotnull("period_start") | (col("grain") == "all"))
        .withColumn("source", explode(array("source", lit(None))))
    )
    keys = ("grain", "period_start", "source")
    return _select_report_columns(roll_up_tone(periods, *keys), *keys)


def compare_daily_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two daily reports with a full outer join on outlet and day."""

    def suffix_metrics(report: DataFrame, suffix: str) -> DataFrame:
        return report.withColumnsRenamed(
            {
                "total_articles": f"articles_{suffix}",
                "avg_sentiment_score": f"avg_{suffix}",
            }
        )

    count_columns = ["articles_before", "articles_after"]
    joined = null_safe_join(
        suffix_metrics(before, "before"),
        suffix_metrics(after, "after"),
        SOURCE_DATE_KEY,
        "full",
    )
    return joined.select(
        *SOURCE_DATE_KEY, *count_columns, "avg_before", "avg_after"
    ).fillna(0, count_columns)


def tone_distribution(
    articles: DataFrame, scores: DataFrame, buckets_per_side: int = 4
) -> DataFrame:
    """Build each outlet's score histogram from -1 to 1, with ``buckets_per_side`` each side of zero.

    Buckets have equal width and include their lower bound; the last also includes 1. Empty buckets
    appear in the output.
    """
    score = col("sentiment_score")
    last_bucket = 2 * buckets_per_side - 1
    bucket = least(
        floor(score * buckets_per_side) + buckets_per_side, lit(last_bucket)
    ).alias("bucket")
    counts_per_link = scores.filter(in_range(score)).groupBy("link", bucket).count()
    bucket_counts = (
        F.sum(when(col("bucket") == i, col("count"))) for i in range(last_bucket + 1)
    )
    outlet_window = Window.partitionBy("source")
    outlet_total = F.sum("articles").over(outlet_window)
    return (
        article_keys(articles)
        .join(counts_per_link, "link")
        .groupBy("source")
        .agg(array(*map(zeroifnull, bucket_counts)).alias("counts"))
        .select("source", posexplode("counts").alias("bucket", "articles"))
        .withColumn("share", col("articles") / outlet_total)
        .withColumn(
            "cumulative_share",
            F.sum("articles").over(outlet_window.orderBy("bucket")) / outlet_total,
        )
    )


def extreme_articles(
    sightings: DataFrame, scores: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each outlet's most negative and most positive articles per week, by first score.

    Spark applies the rank limit in each task before the shuffle, so high-volume weeks stay small.
    """
    score = col("sentiment_score")
    rank_window = Window.partitionBy("source", "week_start", "side").orderBy(
        F.abs(score).desc(), desc("published_at"), "link"
    )
    return (
        current_headlines(sightings)
        .join(first_scores(scores), "link")
        .filter(isnotnull("published_at") & (score != 0))
        .withColumn("week_start", truncate_to_week("published_at"))
        .withColumn("side", when(score < 0, "negative").otherwise("positive"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "source",
            "week_start",
            "side",
            "place",
            "link",
            "headline",
            "sentiment_score",
        )
    )


def headline_term_tone(
    sightings: DataFrame, scores: DataFrame, min_articles: int = 5
) -> DataFrame:
    """Return each headline term's mean tone per outlet, alongside its mean across all outlets."""
    link_tone = aggregate_tone(scores.filter(isnotnull("sentiment_score")), "link")
    scored = current_headlines(sightings).join(link_tone, "link")
    scored_terms = scored.withColumn("term", explode(terms(col("headline"))))
    term_window = Window.partitionBy("term")
    term_article_count = F.sum("score_count").over(term_window)
    return (
        roll_up_tone(scored_terms, "term", "source")
        .select(
            "term",
            "source",
            col("score_count").alias("articles"),
            mean_score().alias("outlet_avg"),
            term_article_count.alias("all_articles"),
            (F.sum("score_sum").over(term_window) / term_article_count).alias(
                "all_avg"
            ),
        )
        .filter(col("articles") >= min_articles)
    )


def _article_date() -> Column:
    return truncate_to_day("published_at").alias("article_date")


def _select_report_columns(tone: DataFrame, *keys: str) -> DataFrame:
    return tone.select(
        *keys, mean_score().alias("avg_sentiment_score"), "total_articles"
    )
